"""Read a folder of raw files into the ``landed_files`` schema."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.folders import qualified_uri
from stockwright.functions.dates import moment


def read_landing_folder(
    spark: SparkSession, folder: str, time_zone: str, since: datetime | None = None
) -> DataFrame:
    """Return one row per file under ``<folder>/<dataset>``.

    ``landed_at`` is the file's modification time in ``time_zone``. Paths are percent-decoded, so a
    page can be saved under its URL. Contents are read as UTF-8. Files that landed more than a day
    before ``since`` are not opened, and Spark skips empty files.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    if since:
        cutoff = since.replace(tzinfo=UTC) - timedelta(days=1)
        files = files.filter(F.col("modificationTime") >= cutoff)
    depth = unquote(urlsplit(qualified_uri(spark, folder)).path).rstrip("/").count("/")
    path_segments = F.split(
        F.regexp_replace("path", r"\A[^/]*(//[^/]*)?/", ""), "/", depth + 2
    )
    since_epoch = F.make_dt_interval(
        secs=F.unix_seconds("modificationTime").cast("decimal(18,6)")
    )
    modified_at_utc = moment(datetime(1970, 1, 1)) + since_epoch
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.get(path_segments, depth).alias("dataset"),
        _percent_decode(F.get(path_segments, depth + 1)).alias("path"),
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), modified_at_utc).alias(
            "landed_at"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    ).dropna(subset="path")


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs and percent signs that do not start an escape."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.regexp_replace(escaped, r"\+", "%2B"))
