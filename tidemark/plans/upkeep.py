"""Maintenance for append-based tables: backfill, rollback, derived column refresh and compaction."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import SpecError
from tidemark.functions.calendar import timestamp_ntz_literal
from tidemark.operators.cleaning import (
    clean,
    derived_column_expr,
    build_lineage_columns,
)
from tidemark.operators.incremental import missing_rows
from tidemark.plans.loader import (
    write_with_audit,
    get_incremental_rows,
    get_stored_watermark,
)
from tidemark.plans.merging import FIRST_BATCH_COLUMN
from tidemark.sources.table import StoredTable
from tidemark.sources.zones import RawSource, Zones
from tidemark.specs.batch import Batch
from tidemark.specs.tables import CURRENT_TIMESTAMP_FUNCTIONS, RUN_DATE_COLUMN

BACKFILL = "backfill"
ROWS_PER_FILE = 2_000_000
MIN_ROWS_PER_FILE = 25_000


def backfill(
    zones: Zones,
    table: str,
    source: RawSource | DataFrame,
    batch: Batch,
    lookback: timedelta | None = None,
) -> int:
    """Append missing rows, such as those the watermark skipped (late arrivals, ties, nulls), and log the load.

    Afterwards the table has the same rows as after a full refresh, and a second backfill appends nothing.
    Columns derived from the run date differ between runs, so they are excluded from the comparison.

    With a ``lookback``, only rows changed within that interval before the watermark are compared, and newer rows are
    appended without comparison. This is cheap enough to replace the regular load, but skips older rows and rows with
    a null timestamp.
    """
    spec = zones.domain.table(table)
    target = zones.cleaned(table)
    raw_df = source if isinstance(source, DataFrame) else source(spec)
    clean_rows = partial(clean, spec=spec, run_date=batch.run_date, strict=True)
    base_snapshot = target.snapshot()
    stored_df = target.read(base_snapshot)
    if lookback is None:
        missing_df = missing_rows(
            clean_rows(raw_df), stored_df, ignore=spec.run_dependent
        )
    else:
        watermark = get_stored_watermark(target, base_snapshot, spec)
        change_time = F.col(spec.change_column)
        lookback_start = timestamp_ntz_literal(watermark) - lookback
        recent_df = clean_rows(
            get_incremental_rows(zones, spec, source, raw_df, lookback_start)
        )
        late_df = missing_rows(
            recent_df.filter(change_time <= watermark),
            stored_df.filter(change_time > lookback_start),
            ignore=spec.run_dependent,
        )
        missing_df = late_df.unionByName(recent_df.filter(change_time > watermark))
    backfill_df = missing_df.select(
        *spec.targets, *build_lineage_columns(spec, zones.domain.source_system, batch)
    )
    return write_with_audit(
        zones,
        batch,
        spec.name,
        BACKFILL,
        lambda audited_table: audited_table.publish(
            audited_table.stage(backfill_df), base_snapshot
        ),
    )


def roll_back(zones: Zones, table: str, batch_id: str) -> int:
    """Delete the rows appended by a batch and return the number deleted.

    This also rewinds the watermark, so the next run reloads them. The batch's audit rows are retained.
    """
    target = zones.cleaned(table)
    if FIRST_BATCH_COLUMN in target.read().columns:
        raise SpecError(
            f"table {table} is merged, and no longer holds the versions that a batch replaced"
        )
    return target.delete(F.col("batch_id") == batch_id)


def refresh_derived_column(
    zones: Zones, table: str, column: str, run_date: date
) -> DataFrame:
    """Recompute a derived column for a new run date from the stored values, and return the changed rows.

    The raw table is not read, lineage is preserved, and only directories containing changed rows are rewritten.
    """
    spec = zones.domain.table(table)
    target = zones.cleaned(table)
    derived = spec.column(column)
    if derived.target not in spec.run_dependent:
        raise SpecError(f"table {table}: {column} is not derived from the run date")
    if derived.mentions & set(CURRENT_TIMESTAMP_FUNCTIONS):
        raise SpecError(
            f"table {table}: {column} reads the clock; derive it from {RUN_DATE_COLUMN} or CURRENT_DATE() instead"
        )

    def add_recomputed_column(df: DataFrame) -> DataFrame:
        new_run_date_df = df.withColumns(
            {"_loaded_on": F.col(RUN_DATE_COLUMN), RUN_DATE_COLUMN: F.lit(run_date)}
        )
        return new_run_date_df.withColumns(
            {
                "_fresh": derived_column_expr(derived),
                RUN_DATE_COLUMN: F.col("_loaded_on"),
            }
        ).drop("_loaded_on")

    def find_stale_rows(df: DataFrame) -> DataFrame:
        return (
            add_recomputed_column(df)
            .filter(~F.col("_fresh").eqNullSafe(F.col(column)))
            .drop("_fresh")
        )

    def refresh_rows(df: DataFrame) -> DataFrame:
        return (
            add_recomputed_column(df)
            .withColumn(derived.target, F.col("_fresh"))
            .drop("_fresh")
        )

    original_df = target.read()
    target.rewrite(find_stale_rows, refresh_rows)
    return refresh_rows(find_stale_rows(original_df))


def recluster(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite a table into evenly sized files whose clustering key ranges overlap only at their boundaries.

    Each append is clustered independently, so over time every key is spread across many small files. Superseded
    versions are also removed from merged tables. A table without clustering is only compacted.
    """
    base_snapshot = table.snapshot()
    df = table.read(base_snapshot)
    row_count = df.count()
    parallelism = min(
        table.spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_FILE
    )
    table.publish_instead(
        table.stage(
            df, files=max(math.ceil(row_count / rows_per_file), parallelism, 1)
        ),
        base_snapshot,
    )
