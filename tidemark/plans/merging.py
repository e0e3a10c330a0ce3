"""Upsert loads that keep one row per record by merging on the key instead of appending."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import prevent_inlining, named
from tidemark.functions.nested import is_comparable, resolve_source_type
from tidemark.operators.cleaning import (
    clean,
    build_cast_error_exprs,
    flatten_nested_fields,
    build_lineage_columns,
    prepare_load_rows,
    masked_raw_column_expr,
)
from tidemark.operators.incremental import missing_rows
from tidemark.operators.ordered import get_top_row_per_key
from tidemark.operators.versions import (
    has_key,
    is_text_change_time,
    get_latest_rows,
    get_version_order_columns,
)
from tidemark.plans.loader import write_with_audit
from tidemark.session import run_concurrently
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.table import Epoch, StoredTable
from tidemark.sources.zones import Zones
from tidemark.specs import TableSpec
from tidemark.specs.batch import Batch

MERGE = "merge"
MISSING_KEY = "missing key"

# Extra columns that follow a merged table's lineage columns: the batch that first inserted the record, and the raw
# values that are lost in cleaning but needed to rank the record against versions that arrive later.
FIRST_BATCH_COLUMN = "first_batch_id"
RAW_VALUE_PREFIX = "raw__"


def upsert_delivery(
    zones: Zones, table: str, raw: DataFrame, batch: Batch, epoch: Epoch | None = None
) -> int:
    """Upsert a delivery, keeping the latest version of each record, and log the load.

    The result does not depend on how rows are batched or ordered: a late-arriving older version never overwrites
    a newer one, and replays are idempotent. Rows with a null key go to the ``UNKEYED`` quarantine.
    """
    raw, spec = flatten_nested_fields(raw, zones.domain.table(table))
    has_valid_key = has_key(raw, spec)
    ranking, raw_values = _get_stored_ranking(raw, spec)
    raw_value_exprs = [value.alias(name) for name, value in raw_values.items()]
    versions_df = clean(
        raw.filter(has_valid_key),
        spec,
        batch.run_date,
        strict=True,
        keep=raw_value_exprs,
    )
    lineage_columns = [
        *build_lineage_columns(spec, zones.domain.source_system, batch),
        _first_batch_expr(batch),
    ]
    changes_df = get_top_row_per_key(versions_df, spec.key, ranking).select(
        *spec.targets, *lineage_columns, *raw_values
    )
    missing_key_df = _build_rejected_rows(
        raw.filter(~has_valid_key), spec, F.lit(MISSING_KEY)
    )
    return _merge_with_audit(
        zones,
        spec,
        batch,
        changes_df,
        ranking,
        zones.quarantine(spec.name, "UNKEYED"),
        missing_key_df,
        epoch,
    )


def merge_text_import(
    zones: Zones, table: str, import_df: DataFrame, batch: Batch
) -> int:
    """Merge manually maintained text rows into a table initialized by ``overwrite_with_latest``, and log the load.

    Rows with an invalid value or a null key go to the ``IMPORT`` quarantine uncast, with the rejection reason.
    The latest valid row for each key is inserted, or replaces a stored row with an earlier change time.
    """
    import_df, spec = flatten_nested_fields(import_df, zones.domain.table(table))
    cast_errors = [
        F.concat(F.lit(f"{column}: "), error)
        for column, error in build_cast_error_exprs(spec, import_df.schema).items()
    ]
    reason = F.concat_ws(
        ", ", *cast_errors, F.when(~has_key(import_df, spec), MISSING_KEY)
    )
    validated_df = import_df.withColumn("_reason", prevent_inlining(reason))
    valid_df = validated_df.filter("_reason = ''")
    rejected_df = _build_rejected_rows(
        validated_df.filter("_reason != ''"), spec, F.col("_reason")
    )

    # Strings sort lexicographically rather than by value, so rank versions after casting.
    arrival = (named(spec.arrival) if spec.arrival else F.lit(0)).alias("_arrival")
    versions_df = prepare_load_rows(
        valid_df,
        spec,
        zones.domain.source_system,
        batch,
        _first_batch_expr(batch),
        arrival,
    )
    ranking = [
        spec.change_column,
        "_arrival",
        *(column.target for column in spec.mapped),
    ]
    changes_df = get_top_row_per_key(versions_df, spec.key, ranking).drop("_arrival")
    return _merge_with_audit(
        zones,
        spec,
        batch,
        changes_df,
        [spec.change_column],
        zones.quarantine(spec.name, "IMPORT"),
        rejected_df,
    )


def overwrite_with_latest(
    zones: Zones, table: str, raw: DataFrame, batch: Batch
) -> int:
    """Overwrite a table with the latest row for each key, as the starting point for text imports."""
    spec = zones.domain.table(table)
    latest_df = prepare_load_rows(
        get_latest_rows(raw, spec),
        spec,
        zones.domain.source_system,
        batch,
        _first_batch_expr(batch),
    )
    return write_with_audit(
        zones, batch, spec.name, MERGE, lambda target: target.start_merging(latest_df)
    )


def merge_action(batch_id: str) -> Column:
    """Label each row of a merged table as ``inserted``, ``updated`` or ``unchanged`` by the given batch."""
    action = F.when(F.col(FIRST_BATCH_COLUMN) == batch_id, "inserted").otherwise(
        "updated"
    )
    return F.when(F.col("batch_id") == batch_id, action).otherwise("unchanged")


def _merge_with_audit(
    zones: Zones,
    spec: TableSpec,
    batch: Batch,
    changes_df: DataFrame,
    ranking: Sequence[str],
    quarantine: StoredTable,
    rejected_df: DataFrame,
    epoch: Epoch | None = None,
) -> int:
    """Merge the changes and log the load. Rejected rows are published only after the merge, once per batch id."""
    snapshot = quarantine.snapshot()
    rejected_df = rejected_df.withColumn("batch_id", F.lit(batch.batch_id))
    if snapshot.folders:
        rejected_df = missing_rows(
            rejected_df,
            quarantine.read(snapshot).filter(F.col("batch_id") == batch.batch_id),
        )

    def write(target: KeyedTable) -> int:
        merge = partial(target.upsert, changes_df, ranking, [FIRST_BATCH_COLUMN], epoch)
        rows_merged, staged_rejects = run_concurrently(
            zones.spark, [merge, partial(quarantine.stage, rejected_df)]
        )
        quarantine.publish(staged_rejects, snapshot)
        return rows_merged

    return write_with_audit(zones, batch, spec.name, MERGE, write)


def _get_stored_ranking(
    raw: DataFrame, spec: TableSpec
) -> tuple[list[str], dict[str, Column]]:
    """Return the stored columns that rank versions, plus expressions for the raw ranking values lost in cleaning.

    Masked columns are ranked by their digest, since their plaintext must not be stored.
    """
    order_preserving_targets = {
        column.source.lower(): column.target
        for column in spec.mapped
        if is_comparable(raw_type := resolve_source_type(raw.schema, column.source))
        and (
            column.cast is None
            or column.cast.spark_type == raw_type.simpleString()
            or is_text_change_time(raw, spec, column.source)
        )
    }
    order_columns = [
        name.lower()
        for name in get_version_order_columns(spec, _get_storable_columns(raw, spec))
    ]
    raw_order_columns = [
        name for name in order_columns if name not in order_preserving_targets
    ]
    raw_values = {
        RAW_VALUE_PREFIX + name: masked_raw_column_expr(spec, raw.schema, name)
        for name in raw_order_columns
    }
    return [
        order_preserving_targets.get(name, RAW_VALUE_PREFIX + name)
        for name in order_columns
    ], raw_values


def _build_rejected_rows(raw: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
    column_exprs = [
        masked_raw_column_expr(spec, raw.schema, name).alias(name)
        for name in _get_storable_columns(raw, spec)
    ]
    return raw.select(*column_exprs, reason.alias("reason"))


def _get_storable_columns(raw: DataFrame, spec: TableSpec) -> list[str]:
    """Return the raw columns referenced by the spec. Other columns may contain PII that it deliberately drops."""
    spec_columns = (
        spec.watermark,
        spec.arrival,
        *(column.source for column in spec.mapped),
    )
    allowed_names = {name.lower() for name in spec_columns if name}
    return [name for name in raw.columns if name.lower() in allowed_names]


def _first_batch_expr(batch: Batch) -> Column:
    return F.lit(batch.batch_id).alias(FIRST_BATCH_COLUMN)
