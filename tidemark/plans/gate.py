"""Data quality gate: check stored tables, persist the results, mark failures in the audit log and raise one error."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import QualityGateError, SpecError
from tidemark.operators.checks import (
    FAIL,
    OK,
    REPORT_SCHEMA,
    CleanedTableProvider,
    build_quality_report,
)
from tidemark.session import run_concurrently, create_local_df
from tidemark.sources.zones import Zones
from tidemark.specs import Matches, Rule, rules_of
from tidemark.specs.batch import DEFAULT_BATCH_ID, utc_now

logger = logging.getLogger(__name__)

RESULTS_SCHEMA = (
    f"batch_id string, checked_at timestamp_ntz, {REPORT_SCHEMA}, rule_id string"
)


def enforce_checks(
    zones: Zones,
    batch_id: str = DEFAULT_BATCH_ID,
    tables: Sequence[str] | None = None,
    *,
    cleaned: CleanedTableProvider | None = None,
    run_date: date | None = None,
) -> list[Row]:
    """Run all checks on the enabled tables, optionally limited to ``tables``, and return the report.

    The report is also appended to ``zones.check_results``. If a check with severity ``error`` fails, the batch's audit
    rows for each failed table are marked with all of the run's failures, and ``QualityGateError`` is raised.
    The checked data is not modified.

    Args:
        cleaned: Provider of the tables to check. Defaults to the cleaned zone.
        run_date: Value of ``CURRENT_DATE()`` in the checks. Defaults to today in UTC.
    """
    rules = rules_of(
        spec.as_of(run_date or utc_now().date()) for spec in zones.domain.select(tables)
    )
    report = run_checks(
        zones.spark, cleaned or (lambda name: zones.cleaned(name).read()), rules
    )
    failures = failed_rules(rules, report)
    tokens = [rule.token for rule in failures]
    failed_tables = list(dict.fromkeys(rule.table for rule in failures))

    writes = [partial(_write_report, zones, batch_id, rules, report)]
    if failures:
        writes.append(
            partial(zones.audit_log.mark_failed, batch_id, failed_tables, tokens)
        )
    run_concurrently(zones.spark, writes)
    if failures:
        raise QualityGateError(tokens, failed_tables, report)
    return report


def run_checks(
    spark: SparkSession, tables: CleanedTableProvider, rules: Sequence[Rule]
) -> list[Row]:
    """Evaluate the rules, log each result, and return one report row per rule, in rule order."""
    report = sorted(
        build_quality_report(spark, tables, rules).collect(),
        key=lambda row: row.ordinal,
    )
    for row in report:
        level = {OK: logging.INFO, FAIL: logging.ERROR}.get(row.status, logging.WARNING)
        logger.log(
            level,
            "%(status)s %(table_name)s %(check_type)s %(detail)s: %(fail_count)d failures",
            row.asDict(),
        )
    return report


def failed_rules(rules: Sequence[Rule], report: Sequence[Row]) -> list[Rule]:
    """Return the rules with status ``FAIL`` in the report, in rule order."""
    failed_ordinals = {row.ordinal for row in report if row.status == FAIL}
    return [rule for rule in rules if rule.ordinal in failed_ordinals]


def require_valid_patterns(spark: SparkSession, rules: Sequence[Rule]) -> None:
    """Raise ``SpecError`` if a regex does not compile. Patterns use Java syntax, so Spark must validate them."""
    for rule in rules:
        if isinstance(rule.check, Matches):
            try:
                create_local_df(spark, [("",)], "text string").select(
                    F.col("text").rlike(rule.check.pattern)
                ).collect()
            except PySparkException as error:
                raise SpecError(f"{rule.token} has an invalid pattern") from error


def _write_report(
    zones: Zones, batch_id: str, rules: Sequence[Rule], report: Sequence[Row]
) -> None:
    checked_at = utc_now().replace(tzinfo=None)
    rows = [
        (batch_id, checked_at, *result, rule.identity)
        for rule, result in zip(rules, report, strict=True)
    ]
    zones.check_results.append(
        create_local_df(zones.spark, rows, RESULTS_SCHEMA).coalesce(1)
    )
