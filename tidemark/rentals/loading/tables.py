"""Single-table loads, replayed using the raw rows' landing timestamps.

An append loads only rows that changed strictly after the table's high-water mark. It does not update or deduplicate,
so duplicate rows and IDs are retained. Rows with an equal, earlier or null change timestamp require a full load.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import LoadError
from tidemark.operators.frames import labelled, union_all
from tidemark.plans.loader import LoadResult, load_tables
from tidemark.rentals.loading.counts import count_snapshot_rows
from tidemark.rentals.raw import (
    MID_2024,
    MID_2025,
    START_2025,
    START_2026,
    RawTables,
    create_empty_zones,
)
from tidemark.rentals.tables import (
    INSPECTION,
    LANDED_AT,
    LEASE,
    PROPERTY,
    RENTALS,
    RESIDENT,
    WORK_ORDER,
)
from tidemark.session import run_concurrently
from tidemark.sources.zones import RawSource, Zones
from tidemark.specs import FULL_REFRESH, Domain, TableSpec
from tidemark.specs.batch import Batch


def load_property(spark: SparkSession, folder: str) -> DataFrame:
    """Return the properties after an initial full load and an incremental append a year later.

    Floor areas are rounded to whole square feet and prices to cents. Each row carries the ID of the batch that
    loaded it.
    """
    return _build_yearly_loaded_table(spark, folder, PROPERTY)


def load_resident(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residents after two full refreshes, with names and contact details masked.

    The source updates residents in place and has no change timestamp, so each load overwrites the table. Hashing is
    deterministic, which lets downstream jobs match residents without access to their PII.
    """
    return _build_yearly_loaded_table(spark, folder, RESIDENT)


def load_work_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work orders after a full load and an append, with days to complete and cost variance.

    Both derived columns use the cleaned inputs: calendar days instead of elapsed time, and costs rounded to cents.
    """
    return _build_yearly_loaded_table(spark, folder, WORK_ORDER)


def load_lease(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leases after a full load and an append, with each active flag computed as of its load's run date.

    The lease term is the number of month boundaries crossed. Stored flags go stale; ``refresh_active_lease_flags``
    recomputes them.
    """
    return _build_yearly_loaded_table(spark, folder, LEASE)


def load_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspections and their grades after a full load and an append.

    The grade is derived from the unrounded score, and a null score is graded F.
    """
    return _build_yearly_loaded_table(spark, folder, INSPECTION)


def load_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the properties after a full refresh, which includes late-arriving rows and replaces earlier batch IDs."""
    target_df = _build_yearly_loaded_table(
        spark, folder, PROPERTY, RENTALS.edited(PROPERTY.name, strategy=FULL_REFRESH)
    )
    return target_df.select(*PROPERTY.targets, "batch_id")


def load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run half-yearly loads and return each stored property version with the batch that loaded it."""
    target_df = _run_half_yearly_loads(spark, folder, PROPERTY)["b4"].target
    return target_df.select(*PROPERTY.key, PROPERTY.change_column, "batch_id")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count observed during the write and the resulting table count for each half-yearly lease load."""
    return union_all(
        result.target.agg(
            F.lit(batch_id).alias("batch_id"),
            F.lit(result.mode).alias("load_mode"),
            F.lit(result.rows_loaded).cast("bigint").alias("rows_loaded"),
            F.count("*").alias("target_rows"),
        )
        for batch_id, result in _run_half_yearly_loads(spark, folder, LEASE).items()
    )


def load_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Load the properties and report each file's min and max market code, distinct market count and row count.

    A filter on a market reads every file whose range includes it. Ranges can overlap only at their endpoints, so every
    file read contains matching rows.
    """
    (result,) = load_tables(
        create_empty_zones(spark),
        tables=[PROPERTY.name],
        source=RawTables(spark, folder).of,
    )
    file_stats_df = result.target.groupBy("_metadata.file_path").agg(
        F.min("market_code").alias("first_market"),
        F.max("market_code").alias("last_market"),
        F.count_distinct("market_code").alias("markets"),
        F.count("*").alias("row_count"),
    )
    return file_stats_df.drop("file_path")


def load_bootstrap_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load mode and row counts for work orders in five target and spec scenarios.

    The loader rebuilds the table if it is missing, the spec does not map its watermark column, or a full refresh is
    forced. Otherwise it appends, even to an empty table. The audit log always records the configured strategy rather
    than the mode used.
    """
    raw = RawTables(spark, folder)
    tables = [WORK_ORDER.name]

    def run_scenario(
        scenario: str,
        initial_source: RawSource | None,
        domain: Domain,
        full_refresh: bool,
    ) -> tuple[LoadResult, DataFrame]:
        zones = create_empty_zones(spark)
        if initial_source:
            load_tables(zones, Batch("earlier"), tables, source=initial_source)
        (result,) = load_tables(
            zones.with_domain(domain),
            Batch(scenario),
            tables,
            source=raw.of,
            full_refresh=full_refresh,
        )
        return result, zones.audit_log.read().withColumnRenamed("batch_id", "scenario")

    pre_2025_source = raw.before(START_2025)
    scenarios = {
        "missing": (None, RENTALS, False),
        "empty": (lambda spec: raw.of(spec).filter(F.lit(False)), RENTALS, False),
        "filled": (pre_2025_source, RENTALS, False),
        "unmapped": (
            pre_2025_source,
            RENTALS.edited(WORK_ORDER.name, watermark=LANDED_AT),
            False,
        ),
        "forced": (pre_2025_source, RENTALS, True),
    }
    outcomes = run_concurrently(
        spark, [partial(run_scenario, name, *args) for name, args in scenarios.items()]
    )
    snapshots = {
        (name, result.mode): result.target
        for name, (result, _) in zip(scenarios, outcomes, strict=True)
    }
    audit_df = union_all(log_df for _, log_df in outcomes)
    loads_df = audit_df.join(
        count_snapshot_rows(snapshots, "scenario string, load_mode string"), "scenario"
    )
    return loads_df.select(
        "scenario", "load_mode", "load_strategy", "rows_loaded", "target_rows"
    )


def failed_refresh_keeps_target(spark: SparkSession, folder: str) -> DataFrame:
    """Report the audit log and property table totals after a successful refresh and a refresh from the text import.

    A single cast error fails the second refresh, and the rows from the first remain readable.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    summary_dfs = []
    for batch_id, source in (
        ("b1", raw.of),
        ("b2", lambda spec: raw.read("PROPERTY_IMPORT")),
    ):
        with suppress(LoadError):
            load_tables(
                zones,
                Batch(batch_id),
                [PROPERTY.name],
                source=source,
                full_refresh=True,
            )
        target_df = zones.cleaned(PROPERTY.name).read(
            if_missing="batch_id string, list_price_usd decimal(12,2)"
        )
        summary_df = target_df.agg(
            F.count("*").alias("target_rows"),
            F.max("batch_id").alias("target_batch_id"),
            F.sum("list_price_usd").alias("list_price_total"),
        )
        summary_dfs.append(labelled(summary_df, batch_id=batch_id))
    audit_df = zones.audit_log.read().select(
        "batch_id", "pipeline_status", "rows_loaded", "error_message"
    )
    return audit_df.join(union_all(summary_dfs), "batch_id")


def append_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report three lease batches under schema drift: reordering columns succeeds, while dropping a column fails.

    Appends resolve columns by name. A batch whose columns or types differ from the target schema is logged as failed
    before anything is written.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    rent = LEASE.column("monthly_rent_usd")
    deposit = LEASE.column("security_deposit_usd")
    reordered_columns = [
        {rent: deposit, deposit: rent}.get(column, column) for column in LEASE.columns
    ]
    columns_without_deposit = [column for column in LEASE.columns if column != deposit]
    batches = [
        ("b1", LEASE.columns, raw.before(START_2025)),
        ("b2", reordered_columns, raw.before(MID_2025)),
        ("b3", columns_without_deposit, raw.of),
    ]
    for batch_id, columns, source in batches:
        updated_zones = zones.with_domain(RENTALS.edited(LEASE.name, columns=columns))
        with suppress(LoadError):
            load_tables(updated_zones, Batch(batch_id), [LEASE.name], source=source)

    leases_df = zones.cleaned(LEASE.name).read()
    batch_totals_df = leases_df.groupBy("batch_id").agg(
        F.count("*").alias("stored_rows"),
        F.sum(rent.target).alias("rent_total"),
        F.sum(deposit.target).alias("deposit_total"),
    )
    audit_df = zones.audit_log.read().select("batch_id", "pipeline_status")
    return audit_df.join(batch_totals_df, "batch_id", "left").fillna(0, ["stored_rows"])


def load_two_years(zones: Zones, raw: RawTables, tables: list[str]) -> list[LoadResult]:
    """Load rows that landed before 2025 as batch ``b1``, then run ``b2`` on all rows and return its results."""
    load_tables(zones, Batch("b1", START_2025), tables, source=raw.before(START_2025))
    return load_tables(zones, Batch("b2", START_2026), tables, source=raw.of)


def _build_yearly_loaded_table(
    spark: SparkSession, folder: str, spec: TableSpec, domain: Domain = RENTALS
) -> DataFrame:
    (result,) = load_two_years(
        create_empty_zones(spark, domain), RawTables(spark, folder), [spec.name]
    )
    return result.target


def _run_half_yearly_loads(
    spark: SparkSession, folder: str, spec: TableSpec
) -> dict[str, LoadResult]:
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    sources = {
        "b1": raw.before(MID_2024),
        "b2": raw.before(START_2025),
        "b3": raw.before(MID_2025),
        "b4": raw.of,
    }
    return {
        batch_id: load_tables(zones, Batch(batch_id), [spec.name], source=source)[0]
        for batch_id, source in sources.items()
    }
