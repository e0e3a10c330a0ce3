"""Retrying a task that failed midway does not affect the stored rows or the logged row counts."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tests.compare import collect_sorted_rows
from tidemark import Batch, load_tables
from tidemark.plans.merging import upsert_delivery

NUM_ROWS = 40_000


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it has emitted thousands of them."""

    @F.udf(BooleanType())
    def fail_on_first_attempt(row_id):
        if row_id % 10_000 == 9_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")
        return True

    return df.filter(fail_on_first_attempt.asNondeterministic()("id"))


def test_load_counts_and_writes_each_row_once(spark, zones):
    visits_df = inject_task_failures(
        spark.range(0, NUM_ROWS, numPartitions=4)
    ).withColumn("home", F.lit("h1"))
    (load,) = load_tables(zones, tables=["VISIT"], source=lambda spec: visits_df)
    assert collect_sorted_rows(load.target, "visit_id") == list(range(NUM_ROWS))
    assert collect_sorted_rows(
        zones.audit_log.read(), "rows_loaded", "pipeline_status"
    ) == [(NUM_ROWS, "SUCCESS")]


def test_upsert_keeps_latest_version_of_each_record(spark, zones):
    def build_versions(ids_df):
        return ids_df.selectExpr(
            "string(id % 100) AS id",
            "string(id) AS rooms",
            "'Ann' AS owner",
            "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS changed",
            "changed AS landed",
        )

    upsert_delivery(zones, "HOME", build_versions(spark.range(50)), Batch("b1"))
    updates_df = build_versions(
        inject_task_failures(spark.range(0, NUM_ROWS, numPartitions=4))
    )
    assert upsert_delivery(zones, "HOME", updates_df, Batch("b2")) == 100
    assert collect_sorted_rows(zones.cleaned("HOME").read(), "rooms") == list(
        range(NUM_ROWS - 100, NUM_ROWS)
    )
