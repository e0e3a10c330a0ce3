"""Loads that keep invalid data out of a table by quarantining individual rows or an entire delivery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.audit import CHECK_FAILURE_PREFIX
from tidemark.operators.cascade import find_rejected_records
from tidemark.operators.checks import (
    violates_any_rule,
    failed_rules_expr,
    add_failed_rules,
)
from tidemark.operators.cleaning import build_lineage_columns, prepare_load_rows
from tidemark.operators.frames import row_hash
from tidemark.plans.gate import failed_rules, run_checks
from tidemark.plans.loader import APPEND, write_with_audit
from tidemark.session import run_concurrently
from tidemark.sources.audit_log import LoadRecord
from tidemark.sources.scratch import temporary_tables
from tidemark.sources.table import Epoch, StoredTable
from tidemark.sources.zones import Zones
from tidemark.specs import ERROR, rules_of
from tidemark.specs.batch import Batch, utc_now
from tidemark.specs.tables import LINEAGE_COLUMNS

FAILED_RULES_COLUMN = "failed_rules"
ARRIVED_BATCH_COLUMN = "arrived_batch_id"


@dataclass(frozen=True)
class PublishResult:
    """The result of validating a staged delivery. It was published if ``failures`` is empty."""

    staged_rows: int
    failures: Sequence[str]
    target: DataFrame

    @property
    def published(self) -> bool:
        return not self.failures


def compute_delivery_epoch(batch: Batch, delivery_df: DataFrame) -> Epoch:
    """Build a delivery's idempotency key from its batch id, row count and checksum.

    The batch id alone is not enough, since different deliveries may share one.
    """
    row_count, checksum = delivery_df.agg(
        F.count("*"), F.sum(row_hash(delivery_df).cast("decimal(20,0)"))
    ).collect()[0]
    return Epoch(f"delivery {batch.batch_id} {row_count} {checksum}", 0)


def load_with_quarantine(zones: Zones, table: str, raw: DataFrame, batch: Batch) -> int:
    """Append the rows that pass all row-level rules of severity ``error``, and log the load.

    Invalid rows are written in full to the ``RULES`` quarantine, with their violations in ``failed_rules``. Reloading
    the same rows with the same batch id completes an interrupted load and is otherwise a no-op.
    """
    spec = zones.domain.table(table).as_of(batch.run_date)
    prepared_df = prepare_load_rows(raw, spec, zones.domain.source_system, batch)
    is_invalid = violates_any_rule(spec, ERROR)
    invalid_df = prepared_df.filter(is_invalid).withColumn(
        FAILED_RULES_COLUMN, failed_rules_expr(spec)
    )

    def write(target: StoredTable) -> int:
        routes = [
            (zones.quarantine(spec.name, "RULES"), invalid_df),
            (target, prepared_df.filter(~is_invalid)),
        ]
        return append_to_tables(routes, compute_delivery_epoch(batch, raw))

    return write_with_audit(zones, batch, spec.name, APPEND, write)


def append_to_tables(
    routes: Sequence[tuple[StoredTable, DataFrame]], epoch: Epoch
) -> int:
    """Stage appends concurrently, publish them in order, and return the number of rows added to the last table.

    Nothing is published unless all staging writes succeed. Each table commits an epoch at most once, so a run that
    fails between commits can be completed by retrying it.
    """
    staged_writes = run_concurrently(
        routes[0][0].spark, [partial(table.stage, df) for table, df in routes]
    )
    return [
        table.publish(staged, epoch=epoch)
        for (table, _), staged in zip(routes, staged_writes, strict=True)
    ][-1]


def load_and_release(zones: Zones, table: str, raw: DataFrame, batch: Batch) -> int:
    """Validate incoming rows and those in the ``WAITING`` quarantine, append the valid ones, and log the load.

    All rules except uniqueness apply, regardless of severity, so a row stays quarantined until its parent is loaded
    or the rule is fixed. Rows keep their original batch id in ``arrived_batch_id`` and get the lineage of the batch
    that loads them.

    Validation results for all rows are saved to the quarantine in a single commit. Only then are valid rows moved to
    the target, by this run or, if it fails, by the next. No rows are lost or duplicated, and reruns are idempotent.
    """
    spec = zones.domain.table(table).as_of(batch.run_date)
    quarantine = zones.quarantine(spec.name, "WAITING")
    is_valid = F.isnull(FAILED_RULES_COLUMN)
    incoming_df = prepare_load_rows(
        raw,
        spec,
        zones.domain.source_system,
        batch,
        F.lit(batch.batch_id).alias(ARRIVED_BATCH_COLUMN),
    )
    lineage_exprs = dict(
        zip(
            LINEAGE_COLUMNS,
            build_lineage_columns(spec, zones.domain.source_system, batch),
            strict=True,
        )
    )

    def release_valid_rows(target: StoredTable) -> int:
        release_epoch = Epoch(
            f"released from {quarantine.identity()}", quarantine.snapshot().version
        )
        released_count = target.append(
            quarantine.read().filter(is_valid).drop(FAILED_RULES_COLUMN), release_epoch
        )
        quarantine.delete(is_valid)
        return released_count

    def write(target: StoredTable) -> int:
        has_pending_release = (
            quarantine.exists() and not quarantine.read().filter(is_valid).isEmpty()
        )
        released_count = release_valid_rows(target) if has_pending_release else 0
        epoch = compute_delivery_epoch(batch, raw)
        base_snapshot = quarantine.snapshot()
        if base_snapshot.includes(epoch):
            return released_count
        quarantined_df = (
            quarantine.read(base_snapshot, if_missing=incoming_df.schema)
            .drop(FAILED_RULES_COLUMN)
            .withColumns(lineage_exprs)
        )
        candidates_df = incoming_df.unionByName(quarantined_df)
        checked_df = add_failed_rules(
            candidates_df,
            spec,
            lambda name: zones.cleaned(name).read(),
            FAILED_RULES_COLUMN,
        )
        quarantine.publish_instead(
            quarantine.stage(checked_df), base_snapshot, epoch=epoch
        )
        return released_count + release_valid_rows(target)

    return write_with_audit(zones, batch, spec.name, APPEND, write)


def publish_if_valid(
    zones: Zones, table: str, raw: DataFrame, batch: Batch
) -> PublishResult:
    """Append a delivery only if the resulting table would pass all checks of severity ``error``.

    This follows the write-audit-publish pattern: the delivery is staged, invisible to readers, and validated together
    with the published rows. If it fails, the entire delivery goes to the ``HELD`` quarantine for repair. One audit
    log row is written in either case.
    """
    spec = zones.domain.table(table).as_of(batch.run_date)
    started_at = utc_now()
    rules = [rule for rule in rules_of([spec]) if rule.check.severity == ERROR]
    prepared_df = prepare_load_rows(raw, spec, zones.domain.source_system, batch)

    def write(target: StoredTable) -> PublishResult:
        base_snapshot = target.snapshot()
        staged = target.stage(prepared_df)
        base_snapshot.require_columns(staged.schema)
        combined_df = target.read(base_snapshot, if_missing=staged.schema).unionByName(
            staged.read()
        )

        def read_cleaned(name: str) -> DataFrame:
            return (
                combined_df
                if name.upper() == spec.name.upper()
                else zones.cleaned(name).read()
            )

        failures = [
            rule.token
            for rule in failed_rules(
                rules, run_checks(zones.spark, read_cleaned, rules)
            )
        ]
        if failures:
            zones.quarantine(spec.name, "HELD").append(
                staged.read(), compute_delivery_epoch(batch, raw)
            )
        else:
            target.publish(staged, base_snapshot)
        return PublishResult(
            staged.rows, failures, target.read(if_missing=staged.schema)
        )

    result = write_with_audit(zones, batch, spec.name, APPEND, write)
    if not result.published:
        message = CHECK_FAILURE_PREFIX + ", ".join(result.failures)
        zones.audit_log.record(
            batch, [LoadRecord(spec.name, APPEND, 0, message, started_at)]
        )
    return result


def quarantine_with_dependents(zones: Zones, records: Mapping[str, DataFrame]) -> None:
    """Quarantine current records that violate a row-level rule or foreign key, cascading to their dependents.

    Each table is overwritten with its valid records, and its ``CASCADE`` quarantine with the rejected records and
    their ``reason``. ``records`` must include all referenced tables.
    """
    specs = [zones.domain.table(name) for name in records]
    with temporary_tables(zones.spark) as write_temp_table:
        temp_tables = run_concurrently(
            zones.spark, [partial(write_temp_table, df) for df in records.values()]
        )
        current_by_table = {
            spec.name: temp_table.read()
            for spec, temp_table in zip(specs, temp_tables, strict=True)
        }
        rejections_by_table = find_rejected_records(
            specs, current_by_table, write_temp_table
        )

        writes = []
        for spec in specs:
            df, rejections_df = (
                current_by_table[spec.name],
                rejections_by_table[spec.name],
            )
            valid_df, rejected_df = df.join(
                rejections_df, spec.record_id, "left_anti"
            ), df.join(rejections_df, spec.record_id)
            writes.append(partial(zones.cleaned(spec.name).replace, valid_df))
            writes.append(
                partial(zones.quarantine(spec.name, "CASCADE").replace, rejected_df)
            )
        run_concurrently(zones.spark, writes)
