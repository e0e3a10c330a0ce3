"""Writes to stored tables are atomic and rewrite only the affected folders."""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tidemark.errors import ConcurrentWriteError, MissingTableError, SchemaDriftError
from tidemark.session import run_concurrently, session_settings
from tidemark.sources.scratch import materialize, temporary_tables
from tidemark.sources.table import Epoch, StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.read(if_missing="n int").count() == 0
    assert not table.exists()


def test_empty_table_exists_and_preserves_schema(table, frame):
    assert table.replace(frame("n int, s string")) == 0
    assert table.exists()
    assert table.read().dtypes == [("n", "int"), ("s", "string")]


def test_reads_are_isolated_from_later_writes(table, frame):
    table.append(frame("n int", 1))
    before_df = table.read()
    table.replace(frame("s string", "x"))
    assert (
        collect_sorted_rows(before_df, "n"),
        collect_sorted_rows(table.read(), "s"),
    ) == ([1], ["x"])


def test_failed_and_unpublished_writes_are_not_visible(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(0, 8, numPartitions=8).select(
        F.expr("if(id = 7, raise_error('lost'), id) AS id")
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    staged = table.stage(spark.range(5))
    assert collect_sorted_rows(table.read(), "id") == [0, 1]
    assert staged.path in table.unused_folders()
    assert not any(
        Path(folder).name in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_append_matches_columns_by_name_and_rejects_schema_drift(table, frame):
    table.append(frame("a int, b int", (1, 2)))
    table.append(frame("b int, a int", (4, 3)))
    for drifted_schema in ("a int", "a int, b bigint", "a int, b int, c int"):
        with pytest.raises(SchemaDriftError):
            table.append(frame(drifted_schema))
    assert collect_sorted_rows(table.read()) == [(1, 2), (3, 4)]


def test_publish_from_stale_snapshot_raises_concurrent_write_error(table, frame):
    base_snapshot = table.snapshot()
    staged = table.stage(frame("n int", 1))
    table.append(frame("n int", 2))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged, base_snapshot)
    assert collect_sorted_rows(table.read(), "n") == [2]


def test_concurrent_appends_are_all_committed(spark, table, frame):
    staged_writes = run_concurrently(
        spark, [partial(table.stage, frame("n int", n)) for n in range(17)]
    )
    run_concurrently(
        spark, [partial(table.publish, staged) for staged in staged_writes]
    )
    assert (collect_sorted_rows(table.read(), "n"), table.snapshot().version) == (
        list(range(17)),
        17,
    )


def test_append_is_idempotent_for_replayed_micro_batches(table, frame):
    epochs = [Epoch("a", 0), Epoch("a", 1), Epoch("a", 1), Epoch("b", 0), Epoch("a", 0)]
    assert [table.append(frame("n int", 1), epoch) for epoch in epochs] == [
        1,
        1,
        0,
        1,
        0,
    ]
    assert table.read().count() == 3


def test_update_and_delete_rewrite_only_affected_folders(spark, table):
    for start in range(0, 8, 2):
        table.append(
            spark.range(start, start + 2).withColumn("tag", F.lit(None).cast("string"))
        )
    original_folders = set(table.snapshot().folders)
    assert table.update(F.col("id") == 0, {"tag": F.lit("gone")}) == 1
    assert len(original_folders - set(table.snapshot().folders)) == 1
    assert table.delete(F.col("tag") == "gone") == 1
    assert table.delete(F.col("id") == 7) == 1
    assert len(original_folders - set(table.snapshot().folders)) == 2
    version = table.snapshot().version
    assert table.delete(F.col("id") == 99) == 0
    assert (collect_sorted_rows(table.read(), "id"), table.snapshot().version) == (
        [1, 2, 3, 4, 5, 6],
        version,
    )

    unused_files = {
        file
        for folder in table.unused_folders()
        for file in Path(folder).glob("*.parquet")
    }
    assert len(set(Path(table.path).rglob("*.parquet")) - unused_files) == len(
        table.read().inputFiles()
    )


def test_cleanup_removes_only_folders_written_by_current_run(spark, table):
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    other_run_folder = Path(table.path, "data", "written-by-another-run")
    other_run_folder.mkdir()
    assert (
        table.remove_own_unused_folders()
        == table.unused_folders()
        == [str(other_run_folder)]
    )
    assert table.read().count() == 3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_clustered_write_range_partitions_files_and_splits_skewed_key(
    spark, tmp_path, adaptive
):
    table = StoredTable(spark, str(tmp_path), cluster_by=["market"])
    markets_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "market", F.expr("if(id % 2 = 0, -1, id % 50)")
    )
    skewed_df = markets_df.selectExpr("market", "if(market < 0, 0, hash(id)) AS v")
    small_file_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    small_file_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "100b"
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": adaptive, **small_file_conf}
    ):
        assert table.replace(skewed_df) == 60_000
    per_file = table.read().groupBy("_metadata.file_name")
    ranges = collect_sorted_rows(
        per_file.agg(F.min("market"), F.max("market")).drop("file_name")
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert sum(low == -1 for low, _ in ranges) > 2
    assert sum(high > 0 for _, high in ranges) > 2


def test_materialize_writes_to_checkpoint_dir(spark):
    result = materialize(
        spark.range(10).groupBy("id").count().filter("id > 99"),
        "test",
        most=F.max("id"),
    )
    assert result.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (result.rows, result.metrics, result.read().columns) == (
        0,
        {"most": None},
        ["id", "count"],
    )


def test_cleanup_after_error_removes_only_temporary_tables(spark):
    with pytest.raises(ZeroDivisionError), temporary_tables(spark) as create_temp_table:
        temp_table = create_temp_table(spark.range(3))
        materialized = materialize(temp_table.read(), "test")
        raise ZeroDivisionError
    assert not Path(temp_table.path).parent.exists()
    assert materialized.read().count() == 3
