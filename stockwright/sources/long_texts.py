"""Read and write Parquet tables in which each row holds the contents of a whole file.

Spark decodes batches of 4,096 rows regardless of row size, and before applying filters. With files
of a few hundred kilobytes, that takes about a gigabyte of memory per task.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from stockwright.folders import materialize
from stockwright.session import configured

TEXTS_PER_BATCH = 16
# A batch never spans row groups, so a table written with these options is safe to read under any
# settings. Sizes are in compressed bytes, and Snappy never compresses text much beyond 20x.
SMALL_ROW_GROUP_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 1 << 21,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": TEXTS_PER_BATCH,
}


def use_small_read_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily lowers the Parquet reader's batch size."""
    return configured(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": str(TEXTS_PER_BATCH)}
    )


def stage_landed_files(files: DataFrame) -> DataFrame:
    """Copy landed files to a staging table for parsing, in a single pass with small batches.

    The table is partitioned by dataset, so each parser reads only its own files. Small row groups
    spread the work across tasks and limit memory per task, regardless of the input layout.
    """
    spark = files.sparkSession
    # Keeping one writer open per dataset avoids sorting the large rows.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
    with use_small_read_batches(spark), configured(spark, writer_conf):
        return materialize(files, SMALL_ROW_GROUP_OPTIONS, divided_by="dataset").select(
            files.columns
        )
