"""Loads that upsert by key, quarantine invalid rows or reject invalid deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import failed_rules_expr, disposition
from tidemark.operators.frames import labelled, union_all
from tidemark.plans.feeds import load_json_lines
from tidemark.plans.merging import (
    FIRST_BATCH_COLUMN,
    merge_action,
    merge_text_import,
    overwrite_with_latest,
    upsert_delivery,
)
from tidemark.plans.routing import (
    load_with_quarantine,
    publish_if_valid,
    quarantine_with_dependents,
)
from tidemark.rentals.raw import (
    MID_2024,
    MID_2025,
    START_2025,
    RawTables,
    split_into_deliveries,
    create_empty_zones,
)
from tidemark.rentals.tables import INSPECTION, LEASE, PROPERTY, RESIDENT, WORK_ORDER
from tidemark.sources.json_lines import LOADED
from tidemark.specs.batch import Batch


def upsert_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert three deliveries and return one row per work order, with its current and first batch IDs.

    Unlike appends, upserts keep IDs unique. The latest version replaces the entire stored row, regardless of arrival
    order. Rows without an ID are quarantined.
    """
    zones = create_empty_zones(spark)
    for batch_number, delivery_df in enumerate(
        split_into_deliveries(
            RawTables(spark, folder).of(WORK_ORDER), START_2025, MID_2025
        ),
        1,
    ):
        upsert_delivery(zones, WORK_ORDER.name, delivery_df, Batch(f"b{batch_number}"))
    return (
        zones.cleaned(WORK_ORDER.name)
        .read()
        .select(*WORK_ORDER.targets, "batch_id", FIRST_BATCH_COLUMN)
    )


def merge_property_import(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the manually maintained import into the current properties and return each with its merge action.

    Manual entry is error-prone, so rows that fail to cast are quarantined instead of failing the load. An imported
    row updates an existing property only if its change timestamp is later. No properties are deleted.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    overwrite_with_latest(zones, PROPERTY.name, raw.of(PROPERTY), Batch("start"))
    merge_text_import(
        zones, PROPERTY.name, raw.read("PROPERTY_IMPORT"), Batch("import")
    )
    return (
        zones.cleaned(PROPERTY.name)
        .read()
        .select(*PROPERTY.targets, merge_action("import").alias("merge_action"))
    )


def load_inspection_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the device feed and return each line with its cleaned inspection or its rejection reason.

    A line is ``malformed`` if it is not a single JSON object, and ``unfit`` if a value cannot be cast to its column
    type. These lines are quarantined unchanged, so one faulty device cannot block the others.
    """
    zones = create_empty_zones(spark)
    load_json_lines(
        zones,
        INSPECTION.name,
        RawTables(spark, folder).read("INSPECTION_FEED"),
        Batch(),
    )
    loaded_df = labelled(zones.cleaned(INSPECTION.name).read(), outcome=LOADED)
    lines_df = union_all([loaded_df, zones.quarantine(INSPECTION.name, "LINES").read()])
    return lines_df.select("line_id", "outcome", "bad_column", *INSPECTION.targets)


def publish_after_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run write-audit-publish on four inspection deliveries and report the outcome and failed rules of each.

    The regular job runs checks after the rows are visible to readers. Here each delivery is validated first, together
    with the published data, and a single error rejects the entire delivery.
    """
    zones, outcome_dfs = create_empty_zones(spark), []
    inspections_df = RawTables(spark, folder).of(INSPECTION)
    for batch_number, delivery_df in enumerate(
        split_into_deliveries(inspections_df, MID_2024, START_2025, MID_2025), 1
    ):
        result = publish_if_valid(
            zones, INSPECTION.name, delivery_df, Batch(f"delivery-{batch_number}")
        )
        outcome_dfs.append(
            result.target.agg(
                F.lit(batch_number).alias("delivery"),
                F.lit(result.staged_rows).cast("bigint").alias("staged_rows"),
                F.lit(", ".join(result.failures) or None)
                .cast("string")
                .alias("failures"),
                F.lit(result.published).alias("published"),
                F.count("*").alias("published_rows"),
            )
        )
    return union_all(outcome_dfs)


def quarantine_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the work orders and return every cleaned and quarantined row with its failed rules.

    A row that fails an error-level rule is ``quarantined``, so the table passes those rules by construction. A row
    that fails only warning-level rules is loaded and reported as ``warned``.
    """
    zones = create_empty_zones(spark)
    load_with_quarantine(
        zones, WORK_ORDER.name, RawTables(spark, folder).of(WORK_ORDER), Batch()
    )
    validation_columns = {
        "disposition": disposition(WORK_ORDER),
        "failed_rules": failed_rules_expr(WORK_ORDER),
    }
    loaded_df = zones.cleaned(WORK_ORDER.name).read().withColumns(validation_columns)
    quarantined_df = labelled(
        zones.quarantine(WORK_ORDER.name, "RULES").read(), disposition="quarantined"
    )
    return union_all([loaded_df, quarantined_df]).select(
        "work_order_id", "property_id", "last_updated_at", *validation_columns
    )


def cascade_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the properties, residents, leases and inspections quarantined so that the rest pass all rules.

    Removing an invalid property would orphan its residents and their leases, so rejection cascades along foreign keys.
    In order of precedence, the reason is ``own`` for a failed row-level rule, ``orphan`` for a missing parent or
    ``parent`` for a rejected parent.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    specs = [PROPERTY, RESIDENT, LEASE, INSPECTION]
    quarantine_with_dependents(zones, {spec.name: raw.current(spec) for spec in specs})
    return union_all(
        zones.quarantine(spec.name, "CASCADE")
        .read()
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.record_id).alias("record_id"),
            "reason",
        )
        for spec in specs
    )
