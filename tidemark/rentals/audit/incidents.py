"""Load failure reports, freshness alerts and volume anomalies from the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import alerts
from tidemark.rentals.raw import RawTables


def audit_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's streaks of consecutive failed loads, with the time to recovery.

    A streak counts as one incident regardless of the number of retries. It ends at the next load that did not fail;
    until then its recovery time is null.
    """
    return alerts.failure_streaks(RawTables(spark, folder).audit_log())


def audit_freshness_alerts(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Report whether each table was loaded, and received rows, in the 48 hours up to ``as_of``.

    This catches problems that per-load health checks miss: a table that is no longer scheduled, or whose source has
    stopped producing data.
    """
    return alerts.freshness_alerts(RawTables(spark, folder).audit_log(), as_of)


def audit_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return loads whose row count is over five times, or under a fifth of, the median of the table's prior 14 loads.

    A duplicated or truncated extract loads without error and is only detectable by its size. Only successful loads
    are considered.
    """
    return alerts.volume_anomalies(RawTables(spark, folder).audit_log())


def audit_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed loads per table and check by parsing the logged failure summaries.

    This shows which rules fail the most runs. Failures that name no check for their own table count as ``other``.
    """
    return alerts.failure_causes(RawTables(spark, folder).audit_log())
