"""Loads that handle nested fields, spec changes, late-arriving parent records and data erasure."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casts import Number, Timestamp
from tidemark.functions.masking import SHA256
from tidemark.operators.frames import labelled, ensure_parallelism, union_all
from tidemark.plans.erasure import erase_records
from tidemark.plans.loader import append_delivery, load_tables
from tidemark.plans.migration import migrate
from tidemark.plans.routing import (
    ARRIVED_BATCH_COLUMN,
    FAILED_RULES_COLUMN,
    compute_delivery_epoch,
    load_and_release,
)
from tidemark.rentals.raw import (
    MID_2025,
    START_2025,
    RawTables,
    split_into_deliveries,
    create_empty_zones,
    landed_before,
)
from tidemark.rentals.tables import (
    INSPECTION,
    LANDED_AT,
    LEASE,
    PROPERTY,
    RENTALS,
    RESIDENT,
)
from tidemark.session import run_concurrently
from tidemark.sources.json_lines import as_documents
from tidemark.specs import AcceptedValues, Derived
from tidemark.specs.batch import Batch
from tidemark.specs.config import read_domain


def load_nested_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device feed after a full load and an append, using a spec that extracts nested JSON fields.

    Nested fields get the same strict casts and masks as top-level columns, and the full device object is preserved.
    Lines that are not a single JSON object are skipped.
    """
    with as_file(files(__package__) / "device_visits.yaml") as spec_file:
        zones = create_empty_zones(spark, read_domain(spec_file))
    lines_df = ensure_parallelism(RawTables(spark, folder).read("INSPECTION_FEED"))
    load_tables(
        zones,
        Batch("b1"),
        source=partial(as_documents, lines_df.filter(landed_before(START_2025))),
    )
    (result,) = load_tables(zones, Batch("b2"), source=partial(as_documents, lines_df))
    target_df = result.target.select(
        *zones.domain.table(result.table).targets, "batch_id"
    )
    return target_df.withColumn("device_json", F.to_json("device_json"))


def migrate_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspections after an initial load, a schema migration and an append.

    The migration renames the change timestamp, masks the inspector ID, widens a score, drops the notes and adds two
    columns. Existing rows keep their lineage, rounded scores and grades, and an inspector ID hashes to the same value
    in both batches.
    """
    column_overrides = {
        "inspection_timestamp": {"target": "inspected_at"},
        "inspector_id": {"mask": SHA256},
        "overall_score": {"cast": Number(6, 3)},
        "inspection_notes": {
            "source": LANDED_AT,
            "target": "received_at",
            "cast": Timestamp(),
        },
    }
    columns = [
        replace(column, **column_overrides.get(column.target, {}))
        for column in INSPECTION.columns
    ]
    columns.append(Derived("inspection_year", "year(inspection_date)"))

    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    load_tables(zones, Batch("b1"), [INSPECTION.name], source=raw.before(START_2025))
    updated_zones = zones.with_domain(RENTALS.edited(INSPECTION.name, columns=columns))
    migrate(updated_zones, INSPECTION)
    (result,) = load_tables(
        updated_zones, Batch("b2"), [INSPECTION.name], source=raw.of
    )
    return result.target.select(*(column.target for column in columns), "batch_id")


def release_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lease row with its arrival batch and either the batch that loaded it or the rules it still fails.

    Each of three batches validates its own rows and those still in quarantine. A lease is released once its property
    and resident have landed, or when the last batch adds HOLDOVER to the accepted statuses.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    updated_checks = [
        (
            replace(check, values=[*check.values, "HOLDOVER"])
            if isinstance(check, AcceptedValues)
            else check
        )
        for check in LEASE.checks
    ]

    def load_parent_table(table: str, df: DataFrame, batch: Batch) -> None:
        append_delivery(zones, table, df, batch, compute_delivery_epoch(batch, df))

    domains = {
        "b1": RENTALS,
        "b2": RENTALS,
        "b3": RENTALS.edited(LEASE.name, checks=updated_checks),
    }
    deliveries = (
        split_into_deliveries(raw.of(spec), START_2025, MID_2025)
        for spec in (PROPERTY, RESIDENT, LEASE)
    )
    for batch, properties_df, residents_df, leases_df in zip(
        map(Batch, domains), *deliveries, strict=True
    ):
        parent_dfs = {PROPERTY.name: properties_df, RESIDENT.name: residents_df}
        run_concurrently(
            spark,
            [
                partial(load_parent_table, table, df, batch)
                for table, df in parent_dfs.items()
            ],
        )
        load_and_release(
            zones.with_domain(domains[batch.batch_id]), LEASE.name, leases_df, batch
        )

    loaded_df = (
        zones.cleaned(LEASE.name)
        .read()
        .withColumnRenamed("batch_id", "loaded_batch_id")
    )
    all_leases_df = union_all(
        [loaded_df, zones.quarantine(LEASE.name, "WAITING").read()]
    )
    return all_leases_df.select(
        "lease_id",
        "property_id",
        "modified_timestamp",
        ARRIVED_BATCH_COLUMN,
        "loaded_batch_id",
        FAILED_RULES_COLUMN,
    )


def erase_former_residents(
    spark: SparkSession, folder: str, cutoff: date = START_2025
) -> DataFrame:
    """Return the residents and leases after an initial load, erasure of former residents and a second load.

    A resident is erased if all their stored tenancies ended before ``cutoff``. Their leases are retained with the
    resident reference removed. The second load does not restore erased residents, although they remain in the raw zone.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    tables = [RESIDENT.name, LEASE.name]
    load_tables(zones, Batch("b1"), tables, source=raw.before(START_2025))
    has_left = F.bool_and((F.col("lease_end_date") < cutoff).eqNullSafe(True)).alias(
        "has_left"
    )
    residents_df = (
        zones.cleaned(RESIDENT.name).read().groupBy("resident_id").agg(has_left)
    )
    erase_records(
        zones, RESIDENT.name, residents_df.filter("has_left").select("resident_id")
    )

    combined_df = union_all(
        labelled(
            result.target.withColumnRenamed("primary_resident_id", "resident_id"),
            table_name=result.table,
        )
        for result in load_tables(zones, Batch("b2"), tables, source=raw.of)
    )
    return combined_df.select(
        "table_name",
        "resident_id",
        "lease_id",
        "property_id",
        "lease_end_date",
        "batch_id",
    )
