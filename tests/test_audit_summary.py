"""The audit summary ranks loads like the rank() window function, and its view reflects changes to the audit log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tidemark.operators.audit import summarize_loads
from tidemark.rentals.audit.health import audit_summary
from tidemark.rentals.raw import RawTables


def test_recency_rank_matches_window_rank(frame):
    rng = random.Random(9)
    start_times = [
        None,
        *(datetime(2024, 3, 10) + timedelta(minutes=20 * step) for step in range(12)),
    ]
    rows = [
        (
            audit_id,
            rng.choice(["A", "A", "a", None]),
            rng.choice(start_times),
            None,
            None,
        )
        for audit_id in range(200)
    ]
    schema = "audit_id int, table_name string, started_at timestamp_ntz, pipeline_status string, rows_loaded int"
    log_df = frame(schema, *rows)
    expected_rank = F.rank().over(
        Window.partitionBy("table_name").orderBy(F.desc_nulls_first("started_at"))
    )
    assert collect_sorted_rows(
        summarize_loads(log_df), "audit_id", "recency_rank"
    ) == collect_sorted_rows(log_df.select("audit_id", expected_rank))


def test_view_is_empty_without_log_and_reflects_external_writes(
    spark, sample_folder, tmp_path
):
    reader_session = spark.newSession()
    log_df = RawTables(spark, sample_folder).audit_log()
    empty_summary_df = audit_summary(reader_session, str(tmp_path))
    assert (
        empty_summary_df.count(),
        reader_session.table("audit_summary").count(),
    ) == (0, 0)

    log_df.write.parquet(str(tmp_path / "load_audit_log.parquet"))
    assert reader_session.table("audit_summary").count() == log_df.count()
    log_df.write.parquet(str(tmp_path / "load_audit_log.parquet"), mode="append")
    assert reader_session.table("audit_summary").count() == 2 * log_df.count()
    assert reader_session.table("audit_summary").dtypes == empty_summary_df.dtypes
