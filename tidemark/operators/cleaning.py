"""Clean raw rows in a single projection: rename, cast, mask, and add derived and lineage columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from tidemark.functions.casts import Variant
from tidemark.functions.columns import named
from tidemark.functions.masking import MASKS
from tidemark.functions.nested import to_comparable, resolve_source_column
from tidemark.functions.sql_text import replace_current_date
from tidemark.specs.batch import Batch, utc_now
from tidemark.specs.tables import (
    LINEAGE_COLUMNS,
    RUN_DATE_COLUMN,
    Derived,
    Mapped,
    TableSpec,
)


def clean(
    raw: DataFrame,
    spec: TableSpec,
    run_date: date | None = None,
    *,
    strict: bool = False,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Select the spec's cleaned columns, followed by the raw columns or expressions in ``keep``.

    With ``strict``, an invalid value fails the job, as required for loads. Otherwise, overlong strings are kept
    intact and other invalid values become null, which suits read-only jobs.
    """
    dated_df = raw.withColumn(RUN_DATE_COLUMN, F.lit(run_date or utc_now().date()))
    return dated_df.select(*_build_cleaned_columns(spec, raw.schema, strict), *keep)


def prepare_load_rows(
    raw: DataFrame,
    spec: TableSpec,
    source_system: str,
    batch: Batch,
    *extra_columns: str | Column,
) -> DataFrame:
    """Prepare raw rows for loading: clean in strict mode, then append lineage columns and ``extra_columns``."""
    return build_load_projection(spec, raw.schema, source_system, batch)(
        raw, *extra_columns
    )


def build_load_projection(
    spec: TableSpec, schema: StructType, source_system: str, batch: Batch
) -> Callable[..., DataFrame]:
    """Build the ``prepare_load_rows`` projection for ``schema``, so it can be validated before it is applied."""
    columns = [
        *_build_cleaned_columns(spec, schema, strict=True),
        *build_lineage_columns(spec, source_system, batch),
    ]
    return lambda raw, *extra_columns: raw.withColumn(
        RUN_DATE_COLUMN, F.lit(batch.run_date)
    ).select(*columns, *extra_columns)


def build_lineage_columns(
    spec: TableSpec, source_system: str, batch: Batch
) -> list[Column]:
    """Build the lineage columns that record a row's source and the run that loaded it."""
    values = (
        source_system,
        spec.name,
        batch.batch_id,
        batch.started_at,
        batch.run_date,
    )
    return [
        F.lit(value).alias(name)
        for name, value in zip(LINEAGE_COLUMNS, values, strict=True)
    ]


def mapped_column_expr(
    column: Mapped, schema: StructType, strict: bool = False
) -> Column:
    """Build the expression that applies a mapped column's cast and mask, resolved against the raw ``schema``."""
    value, source_type = _resolve_source_column(column, schema)
    if column.cast:
        value = (
            column.cast.strict(value, source_type, column.source)
            if strict
            else column.cast.convert(value, source_type)
        )
    return MASKS[column.mask](value) if column.mask else value


def derived_column_expr(column: Derived) -> Column:
    """Build the expression for a derived column, replacing ``CURRENT_DATE()`` with the run date."""
    if callable(column.expression):
        return column.expression(*map(named, column.inputs))
    return F.expr(replace_current_date(column.expression, RUN_DATE_COLUMN))


def masked_raw_column_expr(spec: TableSpec, schema: StructType, name: str) -> Column:
    """Return a raw column for storage outside the raw zone, applying the spec's mask (if any) but not its cast."""
    masks = {
        column.source.lower(): MASKS[column.mask]
        for column in spec.mapped
        if column.mask
    }
    value = to_comparable(*resolve_source_column(schema, name))
    return masks[name.lower()](value) if name.lower() in masks else value


def build_cast_error_exprs(spec: TableSpec, schema: StructType) -> dict[str, Column]:
    """Map each raw column that has a cast to an expression for its cast error, which is null for valid values."""
    errors_by_source: dict[str, list[Column]] = {}
    for column in spec.mapped:
        if column.cast:
            errors_by_source.setdefault(column.source, []).append(
                column.cast.fault(*_resolve_source_column(column, schema))
            )
    return {source: F.coalesce(*errors) for source, errors in errors_by_source.items()}


def flatten_nested_fields(
    raw: DataFrame, spec: TableSpec
) -> tuple[DataFrame, TableSpec]:
    """Flatten mapped nested fields into top-level columns and return the DataFrame with a spec updated to match."""
    top_level_names = {name.lower() for name in raw.columns}
    flat_names = {
        column: f"nested_{column.target}"
        for column in spec.mapped
        if column.source.lower() not in top_level_names
    }
    if not flat_names:
        return raw, spec
    fields = {
        name: _resolve_source_column(column, raw.schema)[0]
        for column, name in flat_names.items()
    }
    columns = [
        replace(column, source=flat_names[column]) if column in flat_names else column
        for column in spec.columns
    ]
    watermark = flat_names.get(spec.change_time, spec.watermark)
    return raw.withColumns(fields), replace(spec, columns=columns, watermark=watermark)


def _resolve_source_column(
    column: Mapped, schema: StructType
) -> tuple[Column, DataType]:
    """Return a mapped column's raw value and type. A variant that is masked or cast to a scalar is read as a string."""
    value, source_type = resolve_source_column(schema, column.source)
    keep_variant = column.mask is None and isinstance(column.cast, Variant | None)
    return (
        (value.cast("string"), StringType())
        if source_type == VariantType() and not keep_variant
        else (value, source_type)
    )


def _build_cleaned_columns(
    spec: TableSpec, schema: StructType, strict: bool
) -> list[Column]:
    def build_expr(column: Mapped | Derived) -> Column:
        return (
            derived_column_expr(column)
            if isinstance(column, Derived)
            else mapped_column_expr(column, schema, strict)
        )

    # Use these in a single select, so that lateral column aliases resolve and raw column names take precedence.
    return [build_expr(column).alias(column.target) for column in spec.columns]
