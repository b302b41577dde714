"""Test input tables, reports, stored tables and scratch directories."""

import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockwright.folders import (
    estimate_input_bytes,
    materialize,
    materialize_narrow,
    new_scratch_path,
)
from stockwright.sources import reports as report_files
from stockwright.sources.reports import Reports
from stockwright.sources.stored import StoredTable
from stockwright.sources.tables import SchemaError, read_stream, read_table
from tests.support import (
    configured,
    create_input_df,
    read_report_rows,
    collect_tuples,
    fail_on_write,
)

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


@pytest.fixture
def reports(spark, tmp_path):
    return Reports(spark, str(tmp_path), MONDAY)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), "key string, n int", ("key",), compact_after=4
    )


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n int")


def test_columns_are_resolved_by_name_and_upcast_to_schema(spark, tmp_path):
    row = {"code": "007", "branch_id": 3, "available": 2.0}
    expected_df = create_input_df(spark, "branch_stock", [row])
    reordered_df = expected_df.selectExpr(
        "1 AS extra", "int(available)", "* EXCEPT (available)"
    )
    reordered_df.write.parquet(f"{tmp_path}/branch_stock.parquet")
    actual_df = read_table(spark, str(tmp_path), "branch_stock")
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_column_raises_schema_error(spark, tmp_path, read):
    create_input_df(spark, "products", []).drop("soh").write.parquet(
        f"{tmp_path}/products.parquet"
    )
    with pytest.raises(SchemaError, match="products has no column soh"):
        read(spark, str(tmp_path), "products")


def test_read_stream_accepts_empty_directory(spark, tmp_path):
    (tmp_path / "so_lines.parquet").mkdir()
    assert read_stream(spark, str(tmp_path), "so_lines").isStreaming


def test_missing_nested_field_raises_schema_error(spark, tmp_path):
    line_items = F.transform("line_items", lambda line: line.dropFields("holding_qty"))
    orders_df = create_input_df(spark, "sales_orders", []).withColumn(
        "line_items", line_items
    )
    orders_df.write.parquet(f"{tmp_path}/sales_orders.parquet")
    with pytest.raises(SchemaError, match="line_items.holding_qty"):
        read_table(spark, str(tmp_path), "sales_orders")


def test_string_in_numeric_column_raises_analysis_exception(spark, tmp_path):
    products_df = create_input_df(spark, "products", [{"code": "a"}]).withColumn(
        "rebate", F.lit("ask")
    )
    products_df.write.parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(AnalysisException, match="rebate"):
        read_table(spark, str(tmp_path), "products")


def test_report_round_trips_arbitrary_text(spark, reports):
    # Build synthetic fuzz input from every character that CSV treats specially.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "😀",
        "null",
        "0",
    ]
    rng = random.Random(1)

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 5)))] * 9]
        )

    rows = [(generate_text(), row_id, generate_text()) for row_id in range(5000)] + [
        ("<p>é</p>\n" * 50000, -1, "")
    ]
    published_df = reports.publish(
        "texts", spark.createDataFrame(rows, "a string, id int, b string")
    )
    assert set(map(tuple, published_df.collect())) == set(rows)
    csv_rows = {tuple(row.values()) for row in read_report_rows(reports.root, "texts")}
    assert csv_rows == {(a or "", str(row_id), b or "") for a, row_id, b in rows}


def test_report_round_trips_all_types(spark, reports):
    rows = [
        (0.1 + 0.2, 2**62, True, MONDAY, datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (-1e-300, -1, False, date(1, 1, 1), datetime(9999, 12, 31)),
        (None,) * 5,
    ]
    typed_df = spark.createDataFrame(
        rows, "a double, b long, c boolean, d date, e timestamp_ntz"
    )
    assert collect_tuples(reports.publish("typed", typed_df)) == collect_tuples(
        typed_df
    )


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, reports):
    reports.publish("stock", pairs(spark, ("old", 1)))
    reports.dated(TUESDAY).publish("stock", pairs(spark, ("next", 2)))
    assert reports.publish("stock", pairs(spark)).collect() == []
    assert read_report_rows(reports.root, "stock", TUESDAY) == [
        {"key": "next", "n": "2"}
    ]
    (csv_file,) = Path(reports.folder("stock")).glob("*.csv")
    assert csv_file.read_text() == "key,n\n"


def test_rerun_refuses_to_delete_unmanaged_files(spark, reports):
    reports.publish("stock", pairs(spark, ("a", 1)))
    notes_file = Path(reports.folder("stock"), "notes.txt")
    notes_file.write_text("checked")
    with pytest.raises(FileExistsError, match="notes.txt"):
        reports.publish("stock", pairs(spark))
    assert notes_file.exists() and reports.is_published("stock")


def test_partially_written_report_is_not_published(spark, reports):
    with pytest.raises(Exception, match="stopped"):
        reports.publish("stock", fail_on_write(pairs(spark, ("a", 1))))
    assert not reports.is_published("stock")
    with pytest.raises(FileNotFoundError):
        reports.read("stock", "key string, n int")


def test_undated_report_stays_readable_when_either_write_fails(
    spark, reports, monkeypatch
):
    undated = reports.dated(None)
    original_overwrite = report_files._overwrite

    def publish_with_failure(failing_write_no, key):
        write_numbers = iter([1, 2])

        def failing_overwrite(rows, *args, **kwargs):
            if next(write_numbers) == failing_write_no:
                # Fail inside the write tasks, after Spark has already cleared the directory.
                rows = rows.withColumn(
                    "key", F.raise_error(F.lit("stopped")).cast("string")
                )
            original_overwrite(rows, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(report_files, "_overwrite", failing_overwrite)
            undated.publish("stock", pairs(spark, (key, 1)))
        return collect_tuples(
            undated.read("stock", "key string, n int")
        ), undated.is_published("stock")

    undated.publish("stock", pairs(spark, ("first", 1)))
    assert publish_with_failure(1, "second") == ([("first", 1)], True)
    assert publish_with_failure(2, "third") == ([("third", 1)], False)
    assert publish_with_failure(1, "fourth") == ([("third", 1)], False)
    assert publish_with_failure(2, "fifth") == ([("fifth", 1)], True)
    assert collect_tuples(undated.publish("stock", pairs(spark, ("last", 1)))) == [
        ("last", 1)
    ]
    assert undated.readable_folder("stock") == undated.folder("stock")


@pytest.mark.parametrize("day", [MONDAY, None])
def test_rerun_keeps_old_report_on_failure_and_sort_order_on_success(
    spark, reports, day
):
    reports = reports.dated(day)
    reports.publish("stock", pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        reports.publish("stock", fail_on_write(pairs(spark, ("b", 2))))
    assert read_report_rows(reports.root, "stock", day) == [{"key": "a", "n": "1"}]
    reports.publish("stock", spark.range(5000).repartition(3).orderBy(F.desc("id")))
    report_rows = read_report_rows(reports.root, "stock", day)
    assert [int(row["id"]) for row in reversed(report_rows)] == list(range(5000))


def test_outputs_are_committed_when_success_markers_are_disabled(spark, reports, table):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.upsert(reports.publish("stock", pairs(spark, ("a", 1))))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_upsert_replaces_all_rows_for_key_and_supports_deletes(spark, table):
    assert not table.exists() and table.read().collect() == []
    table.replace(pairs(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4)))
    table.upsert(
        pairs(spark, ("b", 5), ("b", 5), ("c", 0), ("e", 6)), delete=F.col("n") == 0
    )
    assert collect_tuples(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("b", 5),
        ("d", 4),
        ("e", 6),
    ]
    keys_df = pairs(spark, ("c", 0), ("e", 0)).select("key")
    assert collect_tuples(table.read(matching=keys_df)) == [("e", 6)]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(pairs(spark, ("a", 1)), "first")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(fail_on_write(pairs(spark, ("a", 2))), "second")
    assert collect_tuples(table.read()) == [("a", 1)]
    assert table.has("first") and not table.has("second")
    table.upsert(pairs(spark, ("a", 3)), "second")
    assert collect_tuples(table.read()) == [("a", 3)]


def test_compaction_preserves_data_and_bounds_files_per_bucket(spark, table):
    rng, expected = random.Random(2), {}
    for _ in range(9):
        updates = {key: rng.randint(0, 3) for key in rng.sample("abcdef", 3)}
        table.upsert(pairs(spark, *updates.items()), delete=F.col("n") == 0)
        expected = {key: n for key, n in {**expected, **updates}.items() if n}
        assert collect_tuples(table.read()) == sorted(expected.items())
    files_per_bucket = Counter(
        Path(file).parent.name for file in table.read().inputFiles()
    )
    assert max(files_per_bucket.values()) <= table.compact_after


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, table):
    table.replace(pairs(spark, *((str(n), n) for n in range(200))))
    for n in range(table.compact_after):
        table.upsert(pairs(spark, ("7", n)))
    matched_df = table.read(matching=pairs(spark, ("7", 0)).select("key"))
    assert collect_tuples(matched_df) == [("7", table.compact_after - 1)]
    (compacted_file,) = matched_df.inputFiles()
    assert [file for file in table.read().inputFiles() if "-full" not in file] == [
        compacted_file
    ]
    assert table.read().count() == 200


def test_unbucketed_table_supports_upsert_and_read(spark, table):
    unbucketed_df = pairs(spark, ("a", 1), ("b", 2)).selectExpr(
        "*", "false AS _deleted", "1 AS _commit"
    )
    unbucketed_df.write.parquet(f"{table.folder}/00000001-full-load")
    table.upsert(pairs(spark, ("b", 3)))
    assert collect_tuples(table.read(matching=unbucketed_df.select("key"))) == [
        ("a", 1),
        ("b", 3),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(pairs(spark, ("a", 1)).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_materialize_narrow_scales_partitions_with_input_size(spark):
    ids_df = materialize(spark.range(20_000))
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": str(4 * min_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def count_output_files(task_bytes):
        materialized_df = materialize_narrow(ids_df.distinct(), task_bytes)
        assert materialized_df.count() == 20_000
        return len(materialized_df.inputFiles())

    with configured(spark, fixed_partitions_conf):
        assert count_output_files(estimate_input_bytes(ids_df)) == min_partitions
        assert (
            count_output_files(estimate_input_bytes(ids_df) // (2 * min_partitions))
            == 2 * min_partitions
        )
        assert count_output_files(1) == 4 * min_partitions
