"""Estimates stay within their documented error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tidemark.operators import sketches
from tidemark.rentals import RENTALS
from tidemark.rentals.quality import checks, estimates
from tidemark.rentals.raw import RawTables
from tidemark.sources.table import StoredTable
from tidemark.specs import NotNull, Rule


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_column_values(spark, folder, table, column):
    return (
        RawTables(spark, folder)
        .cleaned(table)
        .select(column)
        .dropna()
        .toArrow()[0]
        .to_pylist()
    )


def test_approx_distinct_keys(spark, folder):
    actual = {
        (row.table_name, row.landed_month): row
        for row in estimates.approx_distinct_keys(spark, folder).collect()
    }
    for spec in RENTALS.tables:
        df = (
            RawTables(spark, folder)
            .cleaned(spec.name, keep=["landed_at"])
            .dropna(subset="landed_at")
        )
        month_key_pairs = [
            (landed_at.date().replace(day=1), key)
            for landed_at, key in collect_sorted_rows(df, "landed_at", spec.record_id)
        ]
        seen_keys = set()
        for month in sorted({month for month, _ in month_key_pairs}):
            keys = [
                key for landed_month, key in month_key_pairs if landed_month == month
            ]
            seen_keys |= set(keys)
            row = actual.pop((spec.name, month))
            assert row.row_count == len(keys)
            assert row.month_ids == pytest.approx(len(set(keys) - {None}), rel=0.03)
            assert row.ids_to_date == pytest.approx(len(seen_keys - {None}), rel=0.03)
    assert not actual


def test_approx_range_bounds(spark, folder):
    rows = estimates.approx_range_bounds(spark, folder).collect()
    assert len(rows) == 6
    for row in rows:
        values = sorted(
            map(
                float,
                collect_column_values(spark, folder, row.table_name, row.column_name),
            )
        )
        assert row.value_count == len(values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            rank_tolerance = 0.001 * len(values) + 1
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_approx_hot_keys(spark, folder):
    rows = estimates.approx_hot_keys(spark, folder).collect()
    for table, columns in estimates.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            counts = Counter(collect_column_values(spark, folder, table, column))
            total = counts.total()
            actual = {
                row.hot_value: row
                for row in rows
                if (row.table_name, row.column_name) == (table, column)
            }
            assert {value for value, n in counts.items() if n >= 0.01 * total} <= set(
                actual
            )
            for value, row in actual.items():
                assert row.value_count == total
                assert counts[value] >= 0.005 * total
                assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_approx_orphan_screen(spark, folder):
    parent_keys = set(collect_column_values(spark, folder, "PROPERTY", "property_id"))
    orphans = Counter(
        key
        for key in collect_column_values(spark, folder, "WORK_ORDER", "property_id")
        if key not in parent_keys
    )
    actual = dict(estimates.approx_orphan_screen(spark, folder).collect())
    assert actual.items() <= orphans.items()
    assert len(orphans) - len(actual) <= max(2, 0.05 * len(orphans))


def test_bloom_filter_finds_same_orphans_with_and_without_broadcast(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    sketches.write_bloom_filter(table, spark.range(20_000), "id")
    broadcast_orphans, shuffle_orphans = (
        collect_sorted_rows(
            sketches.screen_orphans(spark.range(40_000), "id", table.read(), limit),
            "id",
        )
        for limit in (10**6, 0)
    )
    assert broadcast_orphans == shuffle_orphans
    assert min(map(int, broadcast_orphans)) >= 20_000
    assert len(broadcast_orphans) >= 0.99 * 20_000
    assert table.read().count() < 20_000 / 3


def test_sampled_quality_estimate(spark, folder):
    report_df = checks.quality_report(spark, folder).filter(
        "table_name = 'WORK_ORDER' AND check_type != 'unique'"
    )
    exact_counts = {
        (row.check_type, row.detail): row.fail_count for row in report_df.collect()
    }
    total = RawTables(spark, folder).read("WORK_ORDER").count()
    first_run, second_run = (
        sorted(estimates.sampled_quality_estimate(spark, folder).collect())
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(first_run) == len(exact_counts)
    for row in first_run:
        failures = exact_counts[row.check_type, row.detail]
        assert row.row_count == total
        assert abs(row.sampled_rows - total / 10) <= 1.5 * math.sqrt(total) + 2
        assert abs(row.estimated_failures - failures) <= (
            15 * math.sqrt(failures) + 20 if failures else 0
        )


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(10_000).withColumn("same", F.lit(None).cast("int"))
    rules = [Rule(1, "T", NotNull("same"))]
    single_partition, multi_partition = (
        sketches.estimate_failures_from_sample(
            df.repartition(n), rules, F.col("id")
        ).collect()
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert single_partition[0].estimated_failures == pytest.approx(10_000, rel=0.1)


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, sample_folder, tmp_path
):
    orders_df = (
        RawTables(spark, sample_folder).read("WORK_ORDER").limit(1500).coalesce(1)
    )
    partitioned_df = orders_df.withColumn(
        "part", F.floor(F.monotonically_increasing_id() / 3)
    )
    partitioned_df.write.partitionBy("part").parquet(
        str(tmp_path / "raw_work_order.parquet")
    )
    (sample_size,) = set(
        collect_sorted_rows(
            estimates.sampled_quality_estimate(spark, str(tmp_path)), "sampled_rows"
        )
    )
    assert abs(sample_size - 150) <= 1.5 * math.sqrt(1500) + 2
