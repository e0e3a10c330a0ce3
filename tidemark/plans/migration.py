"""Migrate a stored table to an updated spec without reading its source."""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import SpecError
from tidemark.operators.cleaning import derived_column_expr, mapped_column_expr
from tidemark.sources.keyed_table import MERGE_NUMBER
from tidemark.sources.table import Epoch
from tidemark.sources.zones import Zones
from tidemark.specs import Derived, Mapped, TableSpec

# Key in a table's progress metadata that stores the fingerprint of the spec it was last migrated to.
MIGRATED_TO = "migrated to"


def migrate(zones: Zones, old_spec: TableSpec) -> int:
    """Migrate a table from ``old_spec`` to its current spec in ``zones`` and return the number of rows rewritten.

    Columns are matched by source name, so they can be renamed, cast, masked or dropped. Newly mapped columns are
    null. New or modified derived columns are computed from the stored values; other derived columns and lineage
    columns keep their values. The migration is atomic and idempotent.

    Raises:
        SpecError: The change would unmask a column or requires the raw data. Nothing was written.
    """
    new_spec = zones.domain.table(old_spec.name)
    target = zones.cleaned(old_spec.name)
    base_snapshot = target.snapshot()
    stored_fingerprint = base_snapshot.progress.get(
        MIGRATED_TO, _compute_spec_fingerprint(old_spec)
    )
    if stored_fingerprint == _compute_spec_fingerprint(new_spec):
        return 0
    stored_df = target.read(base_snapshot)
    if stored_fingerprint != _compute_spec_fingerprint(old_spec) or not {
        name.lower() for name in stored_df.columns
    } >= {*map(str.lower, old_spec.targets)}:
        raise SpecError(
            f"table {old_spec.name} is not stored by the spec that is given as the old one"
        )
    if MERGE_NUMBER in stored_df.columns:
        raise SpecError(
            f"table {old_spec.name} is merged, and ranks its versions by raw values; load it anew instead"
        )
    try:
        migrated_df = _migrate_rows(stored_df, old_spec, new_spec)
    except AnalysisException as error:
        raise SpecError(
            f"table {old_spec.name}: a derived column cannot be computed from the stored ones"
        ) from error
    return target.publish_instead(
        target.stage(migrated_df),
        base_snapshot,
        epoch=Epoch(MIGRATED_TO, _compute_spec_fingerprint(new_spec)),
    )


def _migrate_rows(
    stored_df: DataFrame, old_spec: TableSpec, new_spec: TableSpec
) -> DataFrame:
    unchanged_derived = [
        column.target
        for column in new_spec.columns
        if isinstance(column, Derived) and column in old_spec.columns
    ]
    passthrough_columns = stored_df.drop(*old_spec.targets).columns
    mapped_exprs = [
        _migrate_column(column, old_spec, stored_df).alias(column.target)
        for column in new_spec.mapped
    ]
    migrated_df = stored_df.select(
        *mapped_exprs, *unchanged_derived, *passthrough_columns
    )
    for column in new_spec.columns:
        if isinstance(column, Derived) and column.target not in unchanged_derived:
            migrated_df = migrated_df.withColumn(
                column.target, derived_column_expr(column)
            )
    return migrated_df.select(*new_spec.targets, *passthrough_columns)


def _migrate_column(
    column: Mapped, old_spec: TableSpec, stored_df: DataFrame
) -> Column:
    """Build the expression for a mapped column from a stored column with the same source.

    To minimize information loss, prefer a column with the same cast and mask, then an unmasked one.
    """
    candidates = [
        old_column
        for old_column in old_spec.mapped
        if old_column.source.lower() == column.source.lower()
    ]
    if not candidates:
        if not (column.cast or column.mask):
            raise SpecError(
                f"table {old_spec.name}: the new column {column.target} needs a cast, which gives its type"
            )
        return F.lit(None).cast("string" if column.mask else column.cast.spark_type)
    old_column = max(
        candidates,
        key=lambda c: ((c.cast, c.mask) == (column.cast, column.mask), not c.mask),
    )
    if not old_column.mask:
        return mapped_column_expr(
            Mapped(old_column.target, column.target, column.cast, column.mask),
            stored_df.schema,
            strict=True,
        )
    if old_column.mask != column.mask:
        raise SpecError(
            f"table {old_spec.name}: {old_column.target} is stored masked, and cannot be unmasked"
        )
    return F.col(old_column.target)


def _compute_spec_fingerprint(spec: TableSpec) -> int:
    """Return a hash of the spec's column definitions that is stable across processes."""
    column_definitions = [
        (
            (
                column.target,
                getattr(column.expression, "__qualname__", column.expression),
                column.inputs,
            )
            if isinstance(column, Derived)
            else column
        )
        for column in spec.columns
    ]
    return int(sha256(repr(column_definitions).encode()).hexdigest()[:15], 16)
