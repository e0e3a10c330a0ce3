"""Load raw tables into the cleaned zone, by full refresh or by appending above the high-water mark."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import TypeVar

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tidemark.errors import LoadError, SpecError, TidemarkError
from tidemark.functions.casts import (
    MAX_TIMESTAMP_PRECISION,
    Timestamp,
    extract_cast_error_message,
)
from tidemark.functions.nested import resolve_source_type
from tidemark.functions.sql_text import is_name
from tidemark.operators.cleaning import build_load_projection, prepare_load_rows
from tidemark.operators.incremental import read_watermark, filter_after_watermark
from tidemark.session import try_run_concurrently, run_concurrently
from tidemark.sources.audit_log import LoadRecord, build_load_commit_metadata
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.raw_files import FileChangeTimes, FileSource
from tidemark.sources.scratch import WriteResult
from tidemark.sources.table import Epoch, Snapshot, StoredTable
from tidemark.sources.zones import RawSource, Zones
from tidemark.specs import INCREMENTAL, Range, TableSpec
from tidemark.specs.batch import Batch, utc_now

logger = logging.getLogger(__name__)

T = TypeVar("T")

FULL = "full"
APPEND = "append"


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed table load. ``target`` holds the table's contents immediately after the load."""

    table: str
    mode: str
    rows_loaded: int
    target: DataFrame


@dataclass(frozen=True)
class _PlannedLoad:
    """A spec resolved against its source and target tables, before anything is written."""

    zones: Zones
    spec: TableSpec
    mode: str
    source: RawSource
    raw: DataFrame
    project: Callable[[DataFrame], DataFrame]
    target: StoredTable
    base: Snapshot


def load_tables(
    zones: Zones,
    batch: Batch | None = None,
    tables: Sequence[str] | None = None,
    *,
    source: RawSource | None = None,
    full_refresh: bool = False,
) -> list[LoadResult]:
    """Load the enabled tables, optionally limited to ``tables``, and append one audit row per load.

    Tables are staged concurrently and then published in domain order. If a table fails, earlier tables are published,
    it is logged as ``FAILED``, later tables are left unchanged, and ``LoadError`` is raised. Rerunning the batch
    neither loses nor duplicates rows, and logs any load that a crashed run published but did not log.

    Args:
        source: Source of the raw rows. Defaults to the environment's raw zone.
        full_refresh: Also rebuild incremental tables, for example to pick up late-arriving rows.
    """
    batch, started_at = batch or Batch(), utc_now()
    specs = zones.domain.select(tables)
    planners = [
        partial(_plan_load, zones, spec, batch, source or zones.raw, full_refresh)
        for spec in specs
    ]

    results = []
    try:
        for spec, future in zip(specs, _stage_all(zones, planners), strict=True):
            with logging_failure(zones, batch, spec.name, spec.strategy, started_at):
                results.append(_publish_load(*future.result()))
    finally:
        run_concurrently(
            zones.spark,
            [
                partial(zones.audit_log.catch_up, zones.cleaned(load.table))
                for load in results
            ],
        )
    return results


def append_delivery(
    zones: Zones,
    table: str,
    raw_df: DataFrame,
    batch: Batch,
    epoch: Epoch | None = None,
) -> int:
    """Clean and append all rows of a delivery known to be new, ignoring the watermark, and log the load."""
    spec = zones.domain.table(table)
    cleaned_df = prepare_load_rows(raw_df, spec, zones.domain.source_system, batch)
    return write_with_audit(
        zones, batch, spec.name, APPEND, lambda target: target.append(cleaned_df, epoch)
    )


def load_mode(spec: TableSpec, target_exists: bool, full_refresh: bool = False) -> str:
    """Return ``append`` for an existing incremental table that stores its watermark, otherwise ``full``.

    ``full_refresh`` always forces ``full``.
    """
    can_append = (
        spec.strategy == INCREMENTAL and target_exists and spec.change_time is not None
    )
    return APPEND if can_append and not full_refresh else FULL


def get_stored_watermark(
    target: StoredTable, snapshot: Snapshot, spec: TableSpec
) -> str:
    """Return a stored table's high-water mark, skipping writes that a later append is known to exceed."""
    return read_watermark(
        target.read(snapshot.holding_greatest(spec.change_column)), spec
    )


def get_incremental_rows(
    zones: Zones,
    spec: TableSpec,
    source: RawSource,
    raw_df: DataFrame,
    watermark: str | Column,
) -> DataFrame:
    """Return the rows of ``raw_df`` that changed after the watermark, skipping files known to contain none."""
    file_change_times = _refresh_file_change_times(zones, spec, source)
    return filter_after_watermark(
        (
            raw_df.filter(file_change_times.above(watermark))
            if file_change_times
            else raw_df
        ),
        spec,
        watermark,
    )


def write_with_audit(
    zones: Zones,
    batch: Batch,
    table: str,
    strategy: str,
    write: Callable[[KeyedTable], T],
) -> T:
    """Call ``write`` on a cleaned table and record its commits in the audit log.

    Failures are also logged, then raised as ``LoadError``.
    """
    started_at = utc_now()
    target = replace(
        zones.cleaned(table),
        receipt=build_load_commit_metadata(batch, table, strategy, started_at),
    )
    try:
        with logging_failure(zones, batch, table, strategy, started_at):
            return write(target)
    finally:
        zones.audit_log.catch_up(target)


@contextmanager
def logging_failure(
    zones: Zones, batch: Batch, table: str, strategy: str, started_at: datetime
) -> Iterator[None]:
    """Log any exception in the block as a failed load and re-raise it as ``LoadError``."""
    try:
        yield
    except Exception as error:
        reason = format_failure_reason(error)
        zones.audit_log.record(
            batch, [LoadRecord(table, strategy, 0, reason, started_at)]
        )
        raise LoadError(table, reason) from error


def format_failure_reason(error: Exception) -> str:
    """Format a load failure for the audit log. Spark's own messages are omitted because they may contain row data."""
    if isinstance(error, TidemarkError):
        return str(error)
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return (
        extract_cast_error_message(error)
        or f"the load stopped with {condition or type(error).__name__}"
    )


def _stage_all(
    zones: Zones, planners: Sequence[Callable[[], _PlannedLoad]]
) -> list[Future]:
    """Plan and stage the loads, returning one future per table. An invalid spec raises before any table is written."""
    plan_futures = try_run_concurrently(zones.spark, planners)
    for future in plan_futures:
        if isinstance(future.exception(), SpecError):
            raise future.exception()
    # The run stops at the first failed table, so later tables do not need to be staged.
    plans_to_stage = [
        future.result()
        for future in takewhile(lambda future: future.exception() is None, plan_futures)
    ]
    return (
        try_run_concurrently(
            zones.spark, [partial(_stage_load, plan) for plan in plans_to_stage]
        )
        + plan_futures[len(plans_to_stage) :]
    )


def _plan_load(
    zones: Zones, spec: TableSpec, batch: Batch, source: RawSource, full_refresh: bool
) -> _PlannedLoad:
    started_at, raw_df = utc_now(), source(spec)
    try:
        project = build_load_projection(
            spec, raw_df.schema, zones.domain.source_system, batch
        )
        cleaned_df = project(raw_df)
        _require_usable_watermark(spec, raw_df.schema, cleaned_df.schema)
        _require_usable_expressions(spec, cleaned_df)
    except (AnalysisException, SpecError) as error:
        raise SpecError(
            f"table {spec.name}: {str(error).strip().splitlines()[0]}"
        ) from error

    target = replace(
        zones.cleaned(spec.name),
        receipt=build_load_commit_metadata(batch, spec.name, spec.strategy, started_at),
    )
    snapshot = target.snapshot()
    mode = load_mode(spec, snapshot.exists, full_refresh)
    if mode == APPEND:
        snapshot.require_columns(cleaned_df.schema)
    elif spec.strategy == INCREMENTAL and spec.change_time is None:
        logger.warning(
            "%s is incremental but does not store its watermark, so it is rebuilt",
            spec.name,
        )
    return _PlannedLoad(zones, spec, mode, source, raw_df, project, target, snapshot)


def _stage_load(plan: _PlannedLoad) -> tuple[_PlannedLoad, WriteResult]:
    zones, spec = plan.zones, plan.spec
    if plan.mode == APPEND:
        incremental_df = get_incremental_rows(
            zones,
            spec,
            plan.source,
            plan.raw,
            get_stored_watermark(plan.target, plan.base, spec),
        )
        return plan, plan.target.stage(plan.project(incremental_df))
    staged = plan.target.stage(plan.project(plan.raw))
    if load_mode(spec, target_exists=True) == APPEND:
        _refresh_file_change_times(zones, spec, plan.source)
    return plan, staged


def _refresh_file_change_times(
    zones: Zones, spec: TableSpec, source: RawSource
) -> FileChangeTimes | None:
    """Refresh and return the source's per-file change times, or None if the source is not a directory of files."""
    file_change_times = (
        source.change_times(spec, zones.audit_table)
        if isinstance(source, FileSource)
        else None
    )
    if file_change_times:
        file_change_times.update()
    return file_change_times


def _publish_load(plan: _PlannedLoad, staged: WriteResult) -> LoadResult:
    if plan.mode == APPEND:
        rows_loaded = plan.target.publish(
            staged, plan.base, above=plan.spec.change_column
        )
    else:
        rows_loaded = plan.target.publish_instead(staged, plan.base)
    logger.info("%s: %s load of %d rows", plan.spec.name, plan.mode, rows_loaded)
    return LoadResult(plan.spec.name, plan.mode, rows_loaded, plan.target.read())


def _require_usable_watermark(
    spec: TableSpec, raw_schema: StructType, cleaned_schema: StructType
) -> None:
    column = spec.change_time
    if spec.strategy != INCREMENTAL or column is None:
        return
    stored_type = cleaned_schema[column.target].dataType
    timestamp_types = TimestampType | TimestampNTZType
    if not isinstance(stored_type, timestamp_types | DateType):
        raise SpecError(
            f"watermark {column.source} must be stored as a date or timestamp"
        )
    if isinstance(stored_type, DateType) and isinstance(
        resolve_source_type(raw_schema, column.source), timestamp_types
    ):
        raise SpecError(
            f"storing watermark {column.source} as a date would skip the rest of each day"
        )
    if (
        isinstance(column.cast, Timestamp)
        and column.cast.precision < MAX_TIMESTAMP_PRECISION
    ):
        raise SpecError(
            f"storing watermark {column.source} with fewer digits would skip rows within the last one"
        )


def _require_usable_expressions(spec: TableSpec, cleaned_df: DataFrame) -> None:
    """Validate the SQL expressions used for clustering and range bounds with Spark's analyzer."""
    cluster_exprs = [entry for entry in spec.cluster_by if not is_name(entry)]
    range_predicates = [
        check.broken()
        for check in spec.checks
        if isinstance(check, Range) and check.expressions
    ]
    if cluster_exprs or range_predicates:
        cleaned_df.select(*map(F.expr, cluster_exprs), *range_predicates)
