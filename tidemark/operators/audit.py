"""Views over the audit log: load health, retry candidates, and totals per day, batch and run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import truncate_to_day
from tidemark.operators.frames import labelled, union_all

SUCCESS = "SUCCESS"
FAILED = "FAILED"
EMPTY_LOAD = "EMPTY_LOAD"
HEALTHY = "HEALTHY"

# Error message prefix for loads that failed quality checks.
CHECK_FAILURE_PREFIX = "QC: "

SALT_BUCKETS_PER_START = 1024

_HOURLY_WINDOW_SQL = (
    "PARTITION BY load_hour, table_name ORDER BY lot IS NOT NULL, started_at DESC"
)
_HEALTH_STATUS_SQL = f"if(pipeline_status = '{FAILED}', '{FAILED}', if(rows_loaded = 0, '{EMPTY_LOAD}', '{HEALTHY}'))"


def is_failed_load() -> Column:
    """Return whether an audit row is a failed load. The result is never null."""
    return F.col("pipeline_status").eqNullSafe(FAILED)


def health_status() -> Column:
    """Return ``FAILED`` if the load failed, ``EMPTY_LOAD`` if it loaded exactly 0 rows, and ``HEALTHY`` otherwise."""
    return F.expr(_HEALTH_STATUS_SQL)


def latest_load_agg(*tiebreakers: str | Column) -> Column:
    """Build an aggregate that selects the latest audit row, as a struct of ``started_at`` and ``tiebreakers``.

    A null ``started_at`` counts as latest. Ties are resolved by the greatest values of ``tiebreakers``.
    """
    return F.max(
        F.struct(F.isnull("started_at").alias("unstarted"), "started_at", *tiebreakers)
    )


def build_summary_query(audit_table: str) -> str:
    """Build the SQL that adds health status, date, hour and ``recency_rank`` to every row of ``audit_table``.

    Returns SQL text so it can define a view. Each table's loads are ranked from 1, latest first, with null start times
    first and gaps after ties. The rank is computed as one plus the number of newer loads, counted per hour and per
    distinct start time within the hour, so a table that dominates the log is never processed by a single task. Loads
    that share a start time are also spread across tasks, by salting with a hash of ``audit_id``.
    """
    return f"""
        WITH dated AS (
            SELECT *, {_HEALTH_STATUS_SQL} AS health_status, CAST(started_at AS DATE) AS load_date,
                   CAST(load_date AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(started_at)) AS load_hour,
                   pmod(xxhash64(audit_id), {SALT_BUCKETS_PER_START}) AS lot
            FROM {audit_table}
        ),
        starts AS (
            SELECT table_name, load_hour, started_at, lot, count(*) AS loads FROM dated GROUP BY ALL
        ),
        newer_hours AS (
            SELECT table_name, load_hour, (sum(sum(loads)) OVER newest_first) - sum(loads) AS loads
            FROM starts
            GROUP BY table_name, load_hour
            WINDOW newest_first AS (PARTITION BY table_name ORDER BY load_hour DESC NULLS FIRST)
        ),
        -- One row per hour with the loads of all newer hours opens that hour's running sum.
        ranks AS (
            SELECT table_name, started_at, lot, 1 + sum(loads) OVER so_far - sum(loads) OVER tied AS recency_rank
            FROM (
                SELECT table_name, load_hour, NULL AS started_at, NULL AS lot, loads FROM newer_hours
                UNION ALL
                SELECT table_name, load_hour, started_at, lot, loads FROM starts
            )
            WINDOW so_far AS ({_HOURLY_WINDOW_SQL}), tied AS ({_HOURLY_WINDOW_SQL} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)
        )
        SELECT d.* EXCEPT (lot), r.recency_rank
        FROM dated d
        LEFT JOIN ranks r ON d.lot = r.lot AND d.started_at <=> r.started_at AND d.table_name <=> r.table_name
    """


def build_latest_loads_query(audit_table: str) -> str:
    """Build the SQL for each table's latest load and its health status. It shuffles only one row per table and task."""
    return f"""
        SELECT * EXCEPT (recency_rank), {_HEALTH_STATUS_SQL} AS health_status
        FROM (
            SELECT *, rank() OVER (PARTITION BY table_name ORDER BY started_at DESC NULLS FIRST) AS recency_rank
            FROM {audit_table}
        )
        WHERE recency_rank = 1
    """


def summarize_loads(audit_log: DataFrame) -> DataFrame:
    """Add ``health_status``, ``load_date``, ``load_hour`` and ``recency_rank`` to every audit row."""
    return audit_log.sparkSession.sql(build_summary_query("{log}"), log=audit_log)


def retry_candidates(audit_log: DataFrame) -> DataFrame:
    """Return the tables whose latest load failed. If several loads tie for latest, any failure qualifies."""
    latest_df = audit_log.groupBy("table_name").agg(
        latest_load_agg(is_failed_load().alias("failed")).alias("newest")
    )
    return latest_df.filter("newest.failed").select("table_name")


def table_health(audit_log: DataFrame) -> DataFrame:
    """Return each table's load count, failed load count, and latest load with its health status.

    Uses a single aggregation, so ``audit_log`` may be a streaming DataFrame.
    """
    table_stats = audit_log.groupBy("table_name").agg(
        F.count("*").alias("loads"),
        F.count_if(is_failed_load()).alias("failed_loads"),
        latest_load_agg("audit_id", health_status().alias("health_status")).alias(
            "newest"
        ),
    )
    return table_stats.select(
        "table_name",
        "loads",
        "failed_loads",
        F.col("newest.audit_id").alias("last_audit_id"),
        F.col("newest.started_at").alias("last_started_at"),
        "newest.health_status",
    )


def run_manifests(audit_log: DataFrame, environment: str) -> DataFrame:
    """Return one row per batch and invocation, with the completion time of its last load."""
    runs = audit_log.groupBy("batch_id", "invocation_id").agg(
        F.max("completed_at").alias("loader_completed_at")
    )
    return runs.select(
        "batch_id",
        F.lit(environment).alias("env_prefix"),
        "loader_completed_at",
        "invocation_id",
    )


def health_dashboard(audit_log: DataFrame) -> DataFrame:
    """Count loads by health status at four levels: ``table_day``, ``table``, ``day`` and ``total``.

    Subtotals are rolled up from the finest grain, so the log is scanned and shuffled once. The total row
    is present even if the log is empty.
    """
    health = health_status()
    measures = {
        "loads": F.count("*"),
        "failed_loads": F.count_if(health == FAILED),
        "empty_loads": F.count_if(health == EMPTY_LOAD),
        "healthy_loads": F.count_if(health == HEALTHY),
        "rows_loaded": F.sum("rows_loaded"),
    }
    table_day_stats = audit_log.groupBy(
        "table_name", truncate_to_day(F.col("started_at")).alias("load_date")
    ).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        F.sum("duration_seconds").alias("seconds"),
        F.count("duration_seconds").alias("timed_loads"),
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    mean_duration = F.try_divide(
        F.sum("seconds").cast("double"), F.sum("timed_loads")
    ).alias("avg_duration_seconds")
    grouping_sets = {
        "table_day": ["table_name", "load_date"],
        "table": ["table_name"],
        "day": ["load_date"],
        "total": [],
    }
    return union_all(
        labelled(
            table_day_stats.groupBy(*group_cols).agg(*totals, mean_duration), level=name
        )
        for name, group_cols in grouping_sets.items()
    )


def batch_outcomes(audit_log: DataFrame) -> DataFrame:
    """Return each batch's overall outcome, with counts of tables that still failed after retries or recovered."""
    latest_load = latest_load_agg("audit_id", is_failed_load().alias("failed"))
    table_stats = audit_log.groupBy("batch_id", "table_name").agg(
        F.count("*").alias("loads"),
        latest_load["failed"].alias("failed"),
        F.bool_or(is_failed_load()).alias("ever_failed"),
    )
    batch_stats = table_stats.groupBy("batch_id").agg(
        F.sum("loads").alias("loads"),
        F.count("*").alias("table_count"),
        F.count_if("failed").alias("failed_tables"),
        F.count_if(F.col("ever_failed") & ~F.col("failed")).alias("recovered_tables"),
    )
    invocation_counts = audit_log.groupBy("batch_id").agg(
        F.count_distinct("invocation_id").alias("invocations")
    )
    outcome = (
        F.when(F.col("failed_tables") > 0, FAILED)
        .when(F.col("recovered_tables") > 0, "RECOVERED")
        .otherwise(SUCCESS)
    )
    return batch_stats.join(invocation_counts, "batch_id").select(
        "batch_id",
        "loads",
        "invocations",
        "table_count",
        "failed_tables",
        "recovered_tables",
        outcome.alias("outcome"),
    )
