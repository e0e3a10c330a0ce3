"""Tests that physical query plans avoid operations that scale poorly."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tidemark.operators.cleaning import prepare_load_rows
from tidemark.operators.frames import lookup
from tidemark.rentals import RENTALS
from tidemark.rentals.audit import health
from tidemark.rentals.quality import checks, estimates, findings
from tidemark.rentals.raw import RawTables
from tidemark.rentals.reports import homes, leasing, maintenance
from tidemark.session import session_settings
from tidemark.sources.table import StoredTable
from tidemark.specs.batch import Batch

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        checks.quality_report,
        findings.column_profile,
        findings.quality_by_market,
        findings.overlapping_leases,
        findings.category_drift,
        estimates.approx_hot_keys,
        health.audit_summary,
        homes.property_overview,
        leasing.monthly_rent_roll,
        maintenance.work_order_backlog,
        maintenance.failed_inspection_followups,
        maintenance.work_order_lease_attribution,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_folder, job):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoop",
            get_executed_plan(job(spark, sample_folder)),
        )


@pytest.mark.parametrize("spec", RENTALS.tables, ids=lambda spec: spec.name)
def test_cleaning_uses_single_codegen_stage_without_shuffle(spark, sample_folder, spec):
    raw_df = RawTables(spark, sample_folder).of(spec)
    plan = get_executed_plan(prepare_load_rows(raw_df, spec, "TEST", Batch()))
    assert "Exchange" not in plan
    assert all("*(1)" in line for line in plan.splitlines() if "FileScan" not in line)


def test_row_rules_scan_each_table_once_and_referential_checks_avoid_joins(
    spark, sample_folder
):
    assert (
        get_executed_plan(checks.check_not_null(spark, sample_folder)).count("FileScan")
        == 5
    )
    report_plan = get_executed_plan(checks.quality_report(spark, sample_folder))
    # Five scans for row rules, five for IDs and four for foreign keys. The only join adds the rule descriptions.
    assert (report_plan.count("FileScan"), report_plan.count("Join ")) == (14, 1)


def test_deduplication_reduces_rows_before_shuffle_and_prunes_columns(
    spark, sample_folder
):
    plan = get_executed_plan(RawTables(spark, sample_folder).markets())
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]) == [
        "prop_id",
        "mkt_cd",
        "updated_dt",
        "landed_at",
    ]


def test_history_without_hot_keys_shuffles_rows_once(spark, sample_folder):
    plan = get_executed_plan(
        maintenance.work_order_status_durations(spark, sample_folder)
    )
    assert plan.count("Exchange hashpartitioning(work_order_id") == 1
    assert plan.count("Exchange") == 2


def test_lookup_uses_skew_join_even_against_aggregate(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_rejects_mismatched_join_key_types(frame):
    with pytest.raises(TypeError, match="key"):
        lookup(frame("key int", 1), frame("key bigint", 1), ["key"])


def test_filter_on_clustering_column_enables_data_skipping(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), cluster_by=["day"])
    table.replace(
        spark.range(1_000_000).selectExpr(
            "id", "date_add(DATE '2024-01-01', int(id % 500)) AS day"
        )
    )
    filtered_df = table.read().where("day BETWEEN '2024-06-01' AND '2024-06-02'")
    assert len(filtered_df.collect()) == 4_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200_000
