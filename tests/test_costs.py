"""Append and merge costs scale with the incoming data, and joins handle skew without AQE or auto-broadcast."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.homes import HOME, HOMES_DOMAIN
from tidemark import Batch, Zones, enforce_checks, load_tables
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.plans.loader import get_incremental_rows, get_stored_watermark
from tidemark.plans.merging import upsert_delivery
from tidemark.plans.upkeep import recluster, roll_back
from tidemark.rentals.loading.tables import load_clustered
from tidemark.session import session_settings
from tidemark.sources import keyed_table, raw_files
from tidemark.sources.table import StoredTable

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def homes(ids_df, rooms=3, later_by=0):
    """Return one raw home row per id, with a change timestamp ``id + later_by`` seconds after the start of 2024."""
    return ids_df.selectExpr(
        "string(id) AS id",
        f"'{rooms}' AS rooms",
        "'Ann' AS owner",
        f"timestampadd(SECOND, id + {later_by}, TIMESTAMP_NTZ '2024-01-01') AS changed",
        "changed AS landed",
    )


def count_scanned_rows(df):
    with session_settings(df.sparkSession, NO_AQE_OR_BROADCAST_CONF):
        df = df.select("*")
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_append_reads_only_new_raw_files(spark, tmp_path, monkeypatch):
    zones = Zones(spark, str(tmp_path / "a lake"), HOMES_DOMAIN)
    homes(spark.range(0, 20_000, numPartitions=20)).write.parquet(zones.raw_path(HOME))
    load_tables(zones, Batch("b1"), ["HOME"])
    for start, end in ((19_900, 20_050), (0, 30)):
        homes(spark.range(start, end, numPartitions=1)).write.parquet(
            zones.raw_path(HOME), mode="append"
        )

    scanned_row_counts = []
    original_stage = StoredTable.stage

    def spy_on_stage(table, df, files=None):
        if df.inputFiles():
            scanned_row_counts.append(count_scanned_rows(df))
        return original_stage(table, df, files)

    monkeypatch.setattr(StoredTable, "stage", spy_on_stage)
    assert load_tables(zones, Batch("b2"), ["HOME"])[0].rows_loaded == 50
    # The change timestamps of both new files are scanned, but only the first file is read in full.
    assert scanned_row_counts == [180, 150]
    assert load_tables(zones, Batch("b3"), ["HOME"])[0].rows_loaded == 0
    assert sum(scanned_row_counts[2:]) == 0
    assert (
        roll_back(zones, "HOME", "b2")
        == load_tables(zones, Batch("b4"), ["HOME"])[0].rows_loaded
        == 50
    )


@pytest.mark.parametrize("named_files", [1, 1000])
def test_append_does_not_skip_previously_filtered_rows_or_overwritten_files(
    spark, zones, monkeypatch, named_files
):
    monkeypatch.setattr(raw_files, "NAMED_FILES", named_files)
    homes(spark.range(0, 40, numPartitions=4)).write.parquet(zones.raw_path(HOME))
    overwritten_path = f"{zones.raw_path(HOME)}/replaced.parquet"
    pq.write_table(homes(spark.range(1)).toArrow(), overwritten_path)
    filtered_source = replace(zones.raw, visible=F.second("changed") < 15)
    assert (
        load_tables(zones, tables=["HOME"], source=filtered_source)[0].rows_loaded == 16
    )
    pq.write_table(homes(spark.range(40, 43)).toArrow(), overwritten_path)
    assert load_tables(zones, tables=["HOME"])[0].rows_loaded == 28
    watermark = get_stored_watermark(
        zones.cleaned("HOME"), zones.cleaned("HOME").snapshot(), HOME
    )
    assert watermark == str(datetime(2024, 1, 1, 0, 0, 42))
    assert get_incremental_rows(
        zones, HOME, zones.raw, zones.raw(HOME), watermark
    ).isEmpty()


def test_upsert_writes_only_inserted_and_updated_rows(spark, zones):
    zones = zones.with_views()
    table = zones.cleaned("HOME")
    versions_table = zones.side_table("HOME")
    upsert_delivery(zones, "HOME", homes(spark.range(20_000)), Batch("b1"))
    initial_folders = table.snapshot().folders
    newer_df = homes(spark.range(0, 20_100, 100), 4, later_by=1)
    stale_df = homes(spark.range(1, 50), 5, later_by=-1)
    assert upsert_delivery(zones, "HOME", newer_df.union(stale_df), Batch("b2")) == 201
    assert (table.snapshot().folders[:-1], versions_table.read().count()) == (
        initial_folders,
        20_201,
    )

    expected = [(3, 19_800), (4, 201)]
    for current_df in (table.read(), spark.newSession().table("DEV_RCZ_TEST.HOME")):
        assert collect_sorted_rows(current_df.groupBy("rooms").count()) == expected
    enforce_checks(zones, tables=["HOME"])
    recluster(table)
    assert (
        collect_sorted_rows(versions_table.read().groupBy("rooms").count()) == expected
    )
    assert (
        upsert_delivery(
            zones, "HOME", homes(spark.range(1), 6, later_by=2), Batch("b3")
        )
        == 1
    )
    assert collect_sorted_rows(
        table.read().filter("home_id = '0'"), "rooms", "first_batch_id"
    ) == [(6, "b1")]


def test_superseded_versions_are_compacted_and_do_not_reappear_after_delete(
    spark, zones, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_BETWEEN_FOLDS", 2)
    table, version_counts = zones.cleaned("HOME"), []
    for rooms in range(1, 5):
        upsert_delivery(
            zones, "HOME", homes(spark.range(10), rooms, later_by=rooms), Batch()
        )
        version_counts.append(zones.side_table("HOME").read().count())
    assert (version_counts, zones.audit_log.read().count()) == ([10, 20, 10, 20], 4)
    assert table.delete((F.col("rooms") == 4) & (F.col("home_id") != "7")) == 9
    assert collect_sorted_rows(table.read(), "home_id", "rooms") == [("7", 4)]


def test_clustered_file_ranges_overlap_only_at_boundaries(spark, sample_folder):
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        file_stats_df = load_clustered(spark, sample_folder)
    ranges = collect_sorted_rows(file_stats_df.dropna(), "first_market", "last_market")
    assert len(ranges) == 8
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert (
        sum(collect_sorted_rows(file_stats_df, "row_count"))
        == pq.read_metadata(f"{sample_folder}/raw_property.parquet").num_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_balances_partitions(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, 90_000, numPartitions=4).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 90_000, 2).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS value"
    )
    with session_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert partition_sizes[-1] < 0.2 * sum(partition_sizes)


def test_hot_key_salt_buckets_are_deterministic(spark):
    df = spark.range(0, 90_000, numPartitions=4).selectExpr("id % 5 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert hot_keys(df, ["key"]) == hot_keys(df, ["key"]) != {}
