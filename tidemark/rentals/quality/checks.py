"""Data quality reports over all cleaned rows, including historical versions and duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import QualityGateError
from tidemark.functions.calendar import MonthStarts
from tidemark.operators import checks
from tidemark.operators.trend import build_quality_history, find_regressions
from tidemark.plans.gate import enforce_checks
from tidemark.plans.run import run_batch
from tidemark.rentals.raw import (
    END_2025,
    REPORTING_MONTHS,
    START_2025,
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
from tidemark.specs import (
    ERROR,
    AcceptedValues,
    Check,
    Matches,
    NotNull,
    Range,
    References,
    Rule,
    TableSpec,
    Unique,
    rules_of,
)
from tidemark.specs.batch import DEFAULT_BATCH_ID, Batch

# On-demand checks, in addition to those that run with every load.
FORMAT_CHECKS = {
    PROPERTY: [Matches("property_id", "PR-[0-9]{9}", severity=ERROR)],
    RESIDENT: [Matches("email_address", "[0-9a-f]{64}", severity=ERROR)],
    WORK_ORDER: [
        Matches("property_id", "PR-[0-9]{9}", severity=ERROR),
        Matches("priority_code", "P[1-4]|URGENT"),
        Matches("vendor_id", "VN-[0-9]{9}"),
    ],
}
COMPOSITE_KEY_CHECKS = {
    RESIDENT: [Unique(["first_name", "last_name", "email_address"])],
    WORK_ORDER: [Unique(["work_order_id", "last_updated_at"], severity=ERROR)],
    LEASE: [Unique(["property_id", "lease_start_date", "lease_status"])],
}
DERIVED_VALUE_CHECKS = {
    WORK_ORDER: [
        Range("days_to_complete", low=0, severity=ERROR),
        Range("cost_variance_usd", high=5000),
    ],
    LEASE: [AcceptedValues("lease_term_months", [1, 6, 12, 18, 24])],
}
EXPRESSION_CHECKS = {
    WORK_ORDER: [
        Range("completed_date", "CREATED_DATE", "CURRENT_DATE()", severity=ERROR),
        Range("actual_cost_usd", high="3*ESTIMATED_COST_USD"),
    ],
    LEASE: [
        Range("lease_end_date", low="LEASE_START_DATE", severity=ERROR),
        Range("modified_timestamp", high="CURRENT_DATE()", severity=ERROR),
        Range("security_deposit_usd", 0, "2*MONTHLY_RENT_USD"),
        Matches("property_id", "[[:upper:]]{2}-[[:digit:]]+"),
    ],
}


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failure count and status of every rule on the five tables.

    A rule with no failures is ``OK``; otherwise it is ``FAIL`` or ``WARN`` depending on its severity. All rules are
    evaluated, so a single report shows every failure. No data is loaded and the audit log is not updated.
    """
    return _build_report(spark, folder, rules_of(RENTALS.tables))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Run the not-null checks, counting the nulls in each required column."""
    return _build_report(spark, folder, rules_of(RENTALS.tables, NotNull))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Run the uniqueness checks, counting the IDs that have duplicates."""
    return _build_report(spark, folder, rules_of(RENTALS.tables, Unique))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Run the range checks on sizes, amounts and scores, counting out-of-range rows."""
    return _build_report(spark, folder, rules_of(RENTALS.tables, Range))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Run the accepted-values checks, counting rows with a code outside the allowed list."""
    return _build_report(spark, folder, rules_of(RENTALS.tables, AcceptedValues))


def check_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Run the referential integrity checks, counting rows that reference an unknown property or resident."""
    return _build_report(spark, folder, rules_of(RENTALS.tables, References))


def check_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Check that IDs, codes and hashes fully match their expected patterns.

    A trailing space or line break is a failure. The hash check verifies that no email address is stored in plaintext.
    """
    return _build_report(spark, folder, _build_override_rules(FORMAT_CHECKS))


def check_unique_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Check residents, work order versions and lease terms for duplicates on composite keys.

    Append-only tables contain duplicate IDs by design; including the change timestamp in the key finds rows that were
    delivered twice.
    """
    return _build_report(spark, folder, _build_override_rules(COMPOSITE_KEY_CHECKS))


def check_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check that completion times, cost variances and lease terms are plausible.

    Rules on derived columns catch cross-column inconsistencies, such as a work order completed before it was created.
    """
    return _build_report(spark, folder, _build_override_rules(DERIVED_VALUE_CHECKS))


def check_expression_bounds(
    spark: SparkSession, folder: str, run_date: date = END_2025
) -> DataFrame:
    """Check dates and amounts against bounds computed from the same row or from the run date.

    Detects work orders completed before they were created and future-dated changes. Null bounds are ignored.
    """
    resolved_checks = {
        spec: [check.as_of(run_date) for check in table_checks]
        for spec, table_checks in EXPRESSION_CHECKS.items()
    }
    return _build_report(spark, folder, _build_override_rules(resolved_checks))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check properties, residents and leases for batch ``manual`` and return an updated copy of the audit log.

    Checks can run without a load, for example after a rule changes. All of the batch's audit entries for a failing
    table are marked as failed, regardless of age, making the table eligible for retry. Passing does not clear earlier
    failures.
    """
    return run_gate_on_audit_log(
        RawTables(spark, folder), [PROPERTY.name, RESIDENT.name, LEASE.name]
    )


def check_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property and inspection rules whose failure counts increase between two runs.

    Once a rule fails it keeps failing, so new failures show up only in the stored results, not in its status.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    for batch_id, source in (("b1", raw.before(START_2025)), ("b2", raw.of)):
        with suppress(QualityGateError):
            run_batch(
                zones, Batch(batch_id), [PROPERTY.name, INSPECTION.name], source=source
            )
    return find_regressions(zones.check_results.read())


def quality_trend(
    spark: SparkSession, folder: str, months: MonthStarts = REPORTING_MONTHS
) -> DataFrame:
    """Write and return each rule's result as of each month start, using the rows that had landed by then.

    Shows when a problem began. Failure counts never decrease, except for referential integrity failures, which resolve
    when a late-arriving parent record lands.
    """
    raw = RawTables(spark, folder)
    history_table = create_empty_zones(spark).audit_table("CHECK_HISTORY")

    def read_with_landed_at(table: str) -> DataFrame:
        return raw.cleaned(table, keep=[LANDED_AT])

    history_table.replace(
        build_quality_history(
            spark, read_with_landed_at, rules_of(RENTALS.tables), months, LANDED_AT
        )
    )
    return history_table.read()


def run_gate_on_audit_log(raw: RawTables, tables: Sequence[str]) -> DataFrame:
    """Seed the audit log with past loads, run the quality gate on manual loads of ``tables`` and return the log."""
    zones = create_empty_zones(raw.spark)
    zones.audit_log.table.append(raw.audit_log())
    with suppress(QualityGateError):
        enforce_checks(zones, DEFAULT_BATCH_ID, tables, cleaned=raw.cleaned)
    return zones.audit_log.read()


def _build_report(spark: SparkSession, folder: str, rules: Sequence[Rule]) -> DataFrame:
    return checks.build_quality_report(spark, RawTables(spark, folder).cleaned, rules)


def _build_override_rules(
    check_overrides: Mapping[TableSpec, Sequence[Check]],
) -> list[Rule]:
    """Build the rules for each spec, replacing its configured checks with the given overrides."""
    return rules_of(
        replace(spec, checks=table_checks)
        for spec, table_checks in check_overrides.items()
    )
