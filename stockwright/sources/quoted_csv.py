"""Read CSV files with multiline quoted fields in parallel, using one task per split (byte range).

A task starting mid-file cannot tell whether it is inside quotes, which is why Spark reads such a
file in a single task. There are only two possible states, so each split is summarized for both, and
a prefix scan over the few summaries resolves each split's actual starting state. Lines before a
split's first record are then reassigned to the split in which their record began.

Each line or split is described by two flags: whether it ends inside quotes when it starts outside
them (``opens``), and when it starts inside them (``stays``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.folders import materialize
from stockwright.functions import csv_text
from stockwright.session import configured

# Spark creates one split per core, but by default no split is smaller than 4 MB.
_MIN_SPLIT_SIZE_CONF = {"spark.sql.files.openCostInBytes": "64k"}
_SPLIT_KEYS = ["file", "range"]
_OWNER_KEYS = ["task", "file", "owner"]


class QuotedCsvReader:
    """Parallel reader for the UTF-8 CSV files at a path, with LF or CRLF line endings.

    As in Python's ``csv``, a quote opens a field only at its start, and blank lines are skipped.
    A file that ends inside quotes is considered truncated and raises an error.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Split boundaries depend on the cores available at read time, so read the files only once.
        with configured(spark, _MIN_SPLIT_SIZE_CONF):
            self._lines = materialize(_read_lines_with_metadata(spark, path))
        self._path, self.ranges = path, materialize(
            _resolve_split_states(_summarize_splits(self._lines))
        )
        summary = self.ranges.selectExpr(
            "count(*)", "min(IF(is_last AND ends_inside, file, NULL))"
        )
        self._range_count, truncated_file = summary.first()
        if truncated_file:
            raise ValueError(f"{truncated_file} ends inside a quoted field")

    def header(self) -> list[str | None]:
        """Return the column names from the first record, which must match across all files."""
        last_header_split = (
            self.ranges.filter("records_before <= 1").agg(F.max("range")).first()[0]
        )
        line_filter = (F.col("range") <= last_header_split) & F.expr(
            "place <= coalesce(first_end, place)"
        )
        header_records = self._records(line_filter).filter("record_no = 0")
        headers = (
            header_records.select(F.transform("fields", csv_text.value))
            .distinct()
            .take(2)
        )
        if len(headers) > 1:
            raise ValueError(
                f"in {self._path}, one file's header does not conform to another's"
            )
        return headers[0][0] if headers else []

    def records(self) -> DataFrame:
        """Return the data records as ``file``, ``record_no``, ``first_line`` and raw ``fields``."""
        return self._records(F.lit(True)).filter("record_no > 0")

    def _records(self, line_filter: Column) -> DataFrame:
        num_partitions = max(self._range_count, 1)
        assigned_lines = (
            self._lines.join(self.ranges, _SPLIT_KEYS)
            .filter(line_filter)
            .selectExpr(
                "*",
                "IF(place >= first_own_place, range_no, earlier_owner) AS owner",
                "lines_before + place - first_place + 1 AS line_no",
                f"int(pmod(bigint(hash(file)) + owner, {num_partitions})) AS task",
            )
        )
        # Hash partitioning would give some tasks several splits and others none.
        assigned_lines = assigned_lines.repartitionById(num_partitions, "task")
        window = Window.partitionBy(*_OWNER_KEYS).orderBy("line_no")
        starts_unquoted = ~_starts_in_quotes(False)
        numbered = (
            _add_cumulative_quote_state(assigned_lines, window)
            .filter(~(starts_unquoted & F.col("is_blank")))
            .withColumns(
                {
                    "first_line": F.max(F.when(starts_unquoted, F.col("line_no"))).over(
                        window
                    ),
                    "number": F.col("records_before")
                    + F.count_if(starts_unquoted).over(window)
                    - 1,
                }
            )
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
        )
        records = numbered.groupBy(*_OWNER_KEYS, "first_line").agg(
            F.min("number").alias("record_no"), F.rtrim(text, F.lit("\r")).alias("text")
        )
        # The generator makes Spark parse each record once, however many columns are selected from it.
        fields = F.explode(F.array(_parse_and_validate_fields(F.col("text")))).alias(
            "fields"
        )
        return records.select("file", "record_no", "first_line", fields)


def _read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    line = F.col("value")
    has_quote = line.contains('"')
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("place"),
        (has_quote & csv_text.ends_inside_quotes(line)).alias("opens"),
        (~has_quote | csv_text.ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "stays"
        ),
        line.isin("", "\r").alias("is_blank"),
        line.alias("line"),
    )


def _add_cumulative_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative quote state of the preceding segments, for use by ``_starts_in_quotes``.

    A segment (a line or a split) preserves the state, flips it, or resets it to a fixed value. The
    result therefore depends only on the last reset and the parity of the flips since then.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = F.count_if(F.expr("opens AND NOT stays")).over(preceding)
    last_reset = F.last(
        F.expr("IF(opens = stays, opens != is_flipped, NULL)"), ignorenulls=True
    )
    with_parity = segments.withColumn("is_flipped", flip_count % 2 == 1)
    return with_parity.withColumn("settled", last_reset.over(preceding))


def _starts_in_quotes(initially_in_quotes: bool) -> Column:
    return F.coalesce("settled", F.lit(initially_in_quotes)) != F.col("is_flipped")


def _ends_in_quotes(initially_in_quotes: bool) -> Column:
    return F.when(_starts_in_quotes(initially_in_quotes), F.col("stays")).otherwise(
        F.col("opens")
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one summary row per split, without reading the text of its lines."""

    def summarize_for_state(initially_in_quotes: bool) -> Column:
        starts_unquoted = ~_starts_in_quotes(initially_in_quotes)
        ends_record = ~(_ends_in_quotes(initially_in_quotes) | F.col("is_blank"))
        return F.struct(
            F.count_if(starts_unquoted & ~F.col("is_blank")).alias("records"),
            F.min(F.when(starts_unquoted, F.col("place"))).alias("first_own_place"),
            F.min(F.when(ends_record, F.col("place"))).alias("first_end"),
        )

    with_state = _add_cumulative_quote_state(
        lines, Window.partitionBy(_SPLIT_KEYS).orderBy("place")
    )
    return with_state.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("first_place"),
        F.max_by(_ends_in_quotes(False), "place").alias("opens"),
        F.max_by(_ends_in_quotes(True), "place").alias("stays"),
        summarize_for_state(False).alias("from_outside"),
        summarize_for_state(True).alias("from_inside"),
    )


def _resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Resolve each split's starting quote state and its line and record offsets within its file."""
    window = Window.partitionBy("file").orderBy("range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    resolved = F.when(_starts_in_quotes(False), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    owner = F.when(resolved["first_own_place"].isNotNull(), F.col("range_no"))
    numbered = summaries.withColumn("range_no", F.row_number().over(window))
    return _add_cumulative_quote_state(numbered, window).select(
        *_SPLIT_KEYS,
        "range_no",
        "first_place",
        *(resolved[name].alias(name) for name in ("first_own_place", "first_end")),
        F.max(owner).over(preceding).alias("earlier_owner"),
        F.zeroifnull(F.sum("lines").over(preceding)).alias("lines_before"),
        F.zeroifnull(F.sum(resolved["records"]).over(preceding)).alias(
            "records_before"
        ),
        _ends_in_quotes(False).alias("ends_inside"),
        F.lead("range").over(window).isNull().alias("is_last"),
    )


def _parse_and_validate_fields(record: Column) -> Column:
    has_unquoted_cr = record.contains("\r") & ~csv_text.is_single_record(record)
    error_message = F.format_string(
        "line %d has a carriage return outside quotes", "first_line"
    )
    return F.when(has_unquoted_cr, F.raise_error(error_message)).otherwise(
        csv_text.fields(record)
    )
