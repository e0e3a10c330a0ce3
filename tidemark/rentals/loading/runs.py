"""End-to-end rental pipeline runs. A run that fails its checks still loads data, so its audit log is reported."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import QualityGateError
from tidemark.operators.frames import labelled, union_all
from tidemark.plans.loader import LoadResult, load_tables
from tidemark.plans.run import retry_failed, run_batch
from tidemark.rentals.loading.counts import count_snapshot_rows
from tidemark.rentals.raw import (
    MID_2024,
    MID_2025,
    START_2025,
    RawTables,
    create_empty_zones,
)
from tidemark.rentals.tables import INSPECTION, LEASE, RENTALS, RESIDENT
from tidemark.session import run_concurrently
from tidemark.sources.zones import DEFAULT_ENVIRONMENT, RawSource, Zones
from tidemark.specs.batch import Batch

LOAD_KEY_COLUMNS = ["batch_id", "table_name"]


def load_validate_audit_run(
    spark: SparkSession,
    folder: str,
    batch_id: str = "b1",
    tables: Sequence[str] | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Run the regular job once against empty zones and return the audit log, with one row per table.

    All tables are loaded and logged before any checks run. A table that fails a rule of severity ``error``
    keeps its rows, but its audit entry is marked ``FAILED`` and lists the failures of the entire run.
    """
    zones = create_empty_zones(spark, environment=environment)
    with suppress(QualityGateError):
        run_batch(zones, Batch(batch_id), tables, source=RawTables(spark, folder).of)
    return zones.audit_log.read()


def scheduled_run_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Run four batches against a growing raw zone and report the final health status of each load.

    The second run finds no new data. Checks cover entire tables, so once a record has a second version, its table
    fails the checks in every later run. Those runs still load data.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    sources = {
        "b1": raw.before(START_2025),
        "b2": raw.before(START_2025),
        "b3": raw.before(MID_2025),
        "b4": raw.of,
    }
    snapshots = {}
    for batch_id, source in sources.items():
        with suppress(QualityGateError):
            run_batch(zones, Batch(batch_id), source=source)
        snapshots.update(
            {
                (batch_id, spec.name): zones.cleaned(spec.name).read()
                for spec in RENTALS.tables
            }
        )
    loads_df = zones.audit_log.summary().join(
        count_snapshot_rows(snapshots, "batch_id string, table_name string"),
        LOAD_KEY_COLUMNS,
    )
    return loads_df.select(
        *LOAD_KEY_COLUMNS,
        "rows_loaded",
        "target_rows",
        "error_message",
        "health_status",
        "recency_rank",
    )


def load_selected_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report the loads from one batch of selected tables and one of all tables, with inspections disabled.

    Table names are case-insensitive, tables load in spec order, and disabled tables are skipped even when selected.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark, RENTALS.edited(INSPECTION.name, enabled=False))
    batches = {
        "s1": (["lease", "Property", "inspection"], raw.before(START_2025)),
        "s2": ([], raw.of),
    }
    snapshots = {
        (batch_id, result.table, load_order): result.target
        for batch_id, (tables, source) in batches.items()
        for load_order, result in enumerate(
            load_tables(zones, Batch(batch_id), tables, source=source), 1
        )
    }
    loads_df = zones.audit_log.read().join(
        count_snapshot_rows(
            snapshots, "batch_id string, table_name string, load_order int"
        ),
        LOAD_KEY_COLUMNS,
    )
    return loads_df.select(
        *LOAD_KEY_COLUMNS, "load_order", "load_strategy", "rows_loaded", "target_rows"
    )


def retry_failed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log after a run and a retry that rebuilds failed tables from each record's latest version.

    The retry reuses the batch ID, so a table that fails again has both audit entries marked with the new failures.
    A table that recovers keeps its original failed entry alongside the new successful one.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    initial_batch = Batch("b1")
    with suppress(QualityGateError):
        run_batch(zones, initial_batch, source=raw.of)
    with suppress(QualityGateError):
        retry_failed(zones, Batch("b1"), source=raw.of, rebuild=True)
    attempt = (
        F.when(F.col("invocation_id") == initial_batch.invocation_id, 1)
        .otherwise(2)
        .alias("attempt")
    )
    return zones.audit_log.read().select(
        attempt, "table_name", "rows_loaded", "pipeline_status", "error_message"
    )


def load_per_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Report target and audit row counts for the same specs in three environments with separate zones under one root.

    Production gets all residents and inspections. The default environment and ``QA`` get older, smaller extracts.
    """
    raw = RawTables(spark, folder)
    default_zones = create_empty_zones(spark)
    specs = [RESIDENT, INSPECTION]

    def load_environment(zones: Zones, source: RawSource) -> DataFrame:
        run_concurrently(
            spark,
            [
                partial(source(spec).write.parquet, zones.raw_path(spec))
                for spec in specs
            ],
        )
        snapshots = {
            (result.table,): result.target
            for result in load_tables(zones, tables=[spec.name for spec in specs])
        }
        audit_counts_df = (
            zones.audit_log.read()
            .groupBy(*LOAD_KEY_COLUMNS)
            .agg(F.count("*").alias("audit_rows"))
        )
        return labelled(
            audit_counts_df.join(
                count_snapshot_rows(snapshots, "table_name string"), "table_name"
            ),
            env_prefix=zones.environment,
            raw_zone=zones.raw_zone,
            cleaned_zone=zones.cleaned_zone,
            audit_zone=zones.audit_zone,
        )

    load_tasks = [
        partial(load_environment, default_zones, raw.before(MID_2024)),
        partial(
            load_environment,
            replace(default_zones, environment="QA"),
            raw.before(MID_2025),
        ),
        partial(load_environment, replace(default_zones, environment="PROD"), raw.of),
    ]
    return union_all(run_concurrently(spark, load_tasks)).select(
        "env_prefix",
        "table_name",
        "raw_zone",
        "cleaned_zone",
        "audit_zone",
        "batch_id",
        "target_rows",
        "audit_rows",
    )


def zone_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the leases and read them back as a downstream job would, using only the root, environment and table name."""
    writer_zones = create_empty_zones(spark, environment="QA")
    load_tables(
        writer_zones,
        Batch(run_date=START_2025),
        [LEASE.name],
        source=RawTables(spark, folder).of,
    )
    return (
        Zones(spark, writer_zones.root, RENTALS, "QA")
        .cleaned("lease")
        .read()
        .select(*LEASE.targets)
    )


def summarize_loaded_tables(
    load_results: Sequence[LoadResult], batch_ids: Sequence[str]
) -> DataFrame:
    """Report each table's row count per batch, distinct ID count and latest change timestamp, to verify a restart."""

    def summarize_table(result: LoadResult) -> DataFrame:
        spec = RENTALS.table(result.table)
        change_time = (
            F.col(spec.change_column)
            if spec.change_time
            else F.lit(None).cast("timestamp_ntz")
        )
        return result.target.agg(
            F.lit(spec.name).alias("table_name"),
            *(
                F.count_if(F.col("batch_id") == batch_id).alias(f"{batch_id}_rows")
                for batch_id in batch_ids
            ),
            F.count_distinct(spec.record_id).alias("distinct_ids"),
            F.max(change_time).alias("newest_change"),
        )

    return union_all(map(summarize_table, load_results))
