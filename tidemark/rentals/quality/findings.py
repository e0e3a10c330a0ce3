"""Root-cause diagnostics for bad data, and checks for issues that single-table rules cannot detect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import truncate_to_month
from tidemark.operators.checks import group_row_rules_by_table
from tidemark.operators.diagnostics import (
    find_duplicate_keys,
    count_failing_rows,
    find_orphan_values,
    find_unaccepted_values,
)
from tidemark.operators.frames import labelled, union_all
from tidemark.operators.intervals import count_overlaps
from tidemark.operators.ordered import get_top_row_per_key
from tidemark.operators.profiling import profile_group_sizes, profile_columns
from tidemark.operators.trend import compute_category_drift
from tidemark.operators.versions import changed_columns_expr
from tidemark.rentals.raw import RawTables
from tidemark.rentals.tables import (
    INSPECTION,
    LANDED_AT,
    LEASE,
    RENTALS,
    RESIDENT,
    WORK_ORDER,
)
from tidemark.specs import AcceptedValues, References, rules_of


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs that fail uniqueness checks, with their row and distinct version counts.

    Multiple versions mean the record changed; more rows than versions mean it was redelivered.
    """
    raw = RawTables(spark, folder)
    return union_all(
        labelled(
            find_duplicate_keys(raw.cleaned(spec.name), spec), table_name=spec.name
        )
        for spec in RENTALS.tables
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that fail referential integrity checks, with a suggested ID for mistyped ones.

    A value counts as mistyped if it matches a known ID after trimming and uppercasing.
    """
    return find_orphan_values(
        RawTables(spark, folder).cleaned, rules_of(RENTALS.tables, References)
    )


def unaccepted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes that fail accepted-values checks, with a suggested correction for mistyped ones.

    Mistyped codes should be fixed at the source. A frequent code with no correction is probably new and should be
    added to the accepted values.
    """
    raw = RawTables(spark, folder)
    rules_by_table = group_row_rules_by_table(rules_of(RENTALS.tables, AcceptedValues))
    return union_all(
        labelled(
            find_unaccepted_values(raw.cleaned(table), [rule.check for rule in rules]),
            table_name=table,
        )
        for table, rules in rules_by_table.items()
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every mapped column of the five tables with exact counts, to help choose casts, keys and checks.

    Masked columns are profiled by their hashes. Empty strings count as values, not nulls.
    """
    raw = RawTables(spark, folder)
    return union_all(
        labelled(
            profile_columns(
                raw.cleaned(spec.name).select(*(c.target for c in spec.mapped))
            ),
            table_name=spec.name,
        )
        for spec in RENTALS.tables
    )


def masked_value_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure re-identification risk for each masked column and for the full name.

    Reports the number of hashes that identify a single row and the row count of the most frequent hash. Hashes are
    unsalted, so a unique one still tracks a person and a frequent one is easy to guess. Only counts are returned.
    """
    column_sets = [
        *([column.target] for column in RESIDENT.mapped if column.mask),
        ["first_name", "last_name"],
    ]
    return profile_group_sizes(
        RawTables(spark, folder).cleaned(RESIDENT.name), column_sets
    )


def quality_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with errors and rows with only warnings, per table and property market.

    This shows which offices enter bad data. Rows with an unknown property are grouped under a null market, so every
    row is counted once.
    """
    raw = RawTables(spark, folder)
    count_cols = ("row_count", "error_rows", "warn_rows")
    # Pre-aggregate to one row per table and property to avoid join skew, even if one property has a third of all rows.
    per_property_df = union_all(
        labelled(
            count_failing_rows(raw.cleaned(spec.name), spec, ["property_id"]),
            table_name=spec.name,
        )
        for spec in (RESIDENT, WORK_ORDER, LEASE, INSPECTION)
    )
    return (
        per_property_df.join(raw.markets(), "property_id", "left")
        .groupBy("table_name", "market_code")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "clean_share", F.expr("(row_count - error_rows - warn_rows) / row_count")
        )
    )


def resident_lease_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find residents whose denormalized lease terms differ from their latest lease.

    The source copies the property, dates and rent onto the resident record, and these copies drift out of sync. The
    latest lease is the one with the latest start date.
    """
    raw = RawTables(spark, folder)
    terms = ["property_id", "lease_start_date", "lease_end_date", "monthly_rent_usd"]
    leases_df = raw.current(LEASE, "primary_resident_id", *terms).withColumnRenamed(
        "primary_resident_id", "resident_id"
    )
    latest_df = get_top_row_per_key(
        leases_df.dropna(subset="resident_id"),
        ["resident_id"],
        ["lease_start_date", "lease_id"],
    )
    residents_df = raw.current(RESIDENT, *terms).select(
        "resident_id", F.struct(*terms).alias("copy")
    )
    joined_df = residents_df.join(
        latest_df.select("resident_id", "lease_id", F.struct(*terms).alias("lease")),
        "resident_id",
    )
    return joined_df.select(
        "resident_id",
        "lease_id",
        changed_columns_expr("copy", "lease", terms).alias("mismatched_columns"),
        (F.col("copy.monthly_rent_usd") - F.col("lease.monthly_rent_usd")).alias(
            "rent_gap_usd"
        ),
    ).dropna(subset="mismatched_columns")


def overlapping_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Find leases that overlap other leases on the same property by at least a day, with their overlap counts.

    A double-booked property has two different lease IDs, so uniqueness rules miss it. A renewal that starts the next
    day is not an overlap.
    """
    range_cols = ("property_id", "lease_start_date", "lease_end_date")
    return count_overlaps(
        RawTables(spark, folder).current(LEASE, *range_cols), *range_cols
    ).filter("overlap_count > 0")


def category_drift(
    spark: SparkSession, folder: str, baseline_year: int = 2024
) -> DataFrame:
    """Measure each work order code column's distribution drift from a baseline year, per subsequent landing month.

    Reports the population stability index (PSI) and the number of codes absent from the baseline. This detects source
    changes even when every code is still an accepted value.
    """
    orders_df = RawTables(spark, folder).cleaned(
        WORK_ORDER.name, keep=[truncate_to_month(F.col(LANDED_AT)).alias("month")]
    )
    month = F.col("month")
    code_cols = ["work_order_type", "work_order_status", "priority_code"]
    filtered_df = orders_df.filter(month >= date(baseline_year, 1, 1))
    drift_df = compute_category_drift(
        filtered_df, code_cols, is_baseline=F.year(month) == baseline_year, period=month
    )
    return drift_df.withColumnRenamed("period", "landed_month")
