"""Latest-record selection, SCD Type 2 history and change detection for data with one row per record version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.errors import SpecError
from tidemark.functions.calendar import MonthStarts
from tidemark.functions.columns import all_of, concat_matching_labels
from tidemark.functions.nested import (
    to_comparable,
    resolve_source_type,
    resolve_source_column,
)
from tidemark.operators.cleaning import clean, mapped_column_expr
from tidemark.operators.ordered import (
    HOT_KEY_ROWS,
    Ordering,
    apply_ordered_by_key,
    get_top_row_per_key,
)
from tidemark.specs.tables import TableSpec


def get_version_order_columns(spec: TableSpec, raw_columns: Sequence[str]) -> list[str]:
    """Return the raw columns that rank a record's versions: change time, arrival, then the rest in table order.

    Ranking on every column keeps the result deterministic regardless of partitioning or row order.
    """
    change_time = (spec.watermark or "").lower()
    arrival = (spec.arrival or "").lower()
    return sorted(
        raw_columns,
        key=lambda name: (name.lower() != change_time, name.lower() != arrival),
    )


def is_text_change_time(raw_df: DataFrame, spec: TableSpec, name: str) -> bool:
    """Return whether a raw column holds the change time as a string, which does not sort chronologically."""
    is_change_time = (
        spec.change_time is not None and name.lower() == spec.change_time.source.lower()
    )
    return is_change_time and isinstance(
        resolve_source_type(raw_df.schema, name), StringType
    )


def build_version_ranking(raw_df: DataFrame, spec: TableSpec) -> list[Column]:
    """Build sort expressions for ``get_version_order_columns``. A string or nested change time is converted first."""
    names = [
        name
        for name in get_version_order_columns(spec, raw_df.columns)
        if not is_text_change_time(raw_df, spec, name)
    ]
    sort_exprs = [
        to_comparable(*resolve_source_column(raw_df.schema, name)) for name in names
    ]
    if spec.change_time and spec.change_time.source.lower() not in map(
        str.lower, names
    ):
        sort_exprs.insert(0, mapped_column_expr(spec.change_time, raw_df.schema))
    return sort_exprs


def build_key_columns(raw_df: DataFrame, spec: TableSpec) -> list[Column]:
    """Build the expressions that derive the cleaned key from a raw row."""
    if not spec.key:
        raise SpecError(f"table {spec.name}: this job needs a key")
    return [mapped_column_expr(spec.column(name), raw_df.schema) for name in spec.key]


def has_key(raw_df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate that is true when all of a raw row's key columns are non-null."""
    return all_of(key.isNotNull() for key in build_key_columns(raw_df, spec))


def get_latest_rows(
    raw_df: DataFrame, spec: TableSpec, per: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest raw row for each key, optionally also grouped by ``per``. Rows with a null key are dropped."""
    return get_top_row_per_key(
        raw_df.filter(has_key(raw_df, spec)),
        [*build_key_columns(raw_df, spec), *per],
        build_version_ranking(raw_df, spec),
    )


def prune_columns(
    raw_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> tuple[DataFrame, TableSpec]:
    """Prune the raw DataFrame and spec to what is needed for the key and ``columns`` of the latest rows.

    Columns ranked after the last required one only break ties between rows that match on all required columns,
    so they are neither read nor shuffled.
    """
    pruned_spec = spec.only([*spec.key, *columns])
    required_columns = {
        name for column in pruned_spec.columns for name in column.mentions
    }
    order_columns = get_version_order_columns(spec, raw_df.columns)
    last_required = max(
        position
        for position, name in enumerate(order_columns)
        if name.lower() in required_columns
    )
    return raw_df.drop(*order_columns[last_required + 1 :]), pruned_spec


def get_current_records(
    raw_df: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Return the cleaned latest version of each record, with the key and ``columns`` (all columns by default)."""
    if columns is None:
        return clean(get_latest_rows(raw_df, spec), spec, run_date)
    raw_df, pruned_spec = prune_columns(raw_df, spec, columns)
    return clean(get_latest_rows(raw_df, pruned_spec), pruned_spec, run_date).select(
        *spec.key, *columns
    )


def get_monthly_versions(
    raw_df: DataFrame, spec: TableSpec, columns: Sequence[str], months: MonthStarts
) -> DataFrame:
    """Return the cleaned versions that were current, by change time, on at least one month start.

    The result has the key, ``columns``, and each version's validity range as the month numbers ``first_month``
    and ``last_month``.
    """
    raw_df, pruned_spec = prune_columns(raw_df, spec, [spec.change_column, *columns])
    month = months.first_after(
        mapped_column_expr(pruned_spec.change_time, raw_df.schema)
    )
    # Keeping one version per month bounds the size of each window partition below.
    monthly_df = get_latest_rows(
        raw_df.filter(month.isNotNull()), pruned_spec, per=[month]
    )
    versions_df = clean(monthly_df, pruned_spec, keep=[month.alias("first_month")])
    next_version_month = F.lead("first_month", default=months.count).over(
        Window.partitionBy(*spec.key).orderBy("first_month")
    )
    return versions_df.select(
        *spec.key, *columns, "first_month", (next_version_month - 1).alias("last_month")
    )


def build_scd2_history(
    raw_df: DataFrame,
    spec: TableSpec,
    tracked_columns: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build the SCD Type 2 history of each record's ``tracked_columns``, based on change time.

    Returns the key, a 1-based ``version``, the tracked columns, ``valid_from``, the exclusive ``valid_to`` and
    ``next_state``, a struct of the next version's values. The last two are null for the current version. Versions
    with the same change time are deduplicated to the latest, and those with a null change time are dropped.
    """
    key = spec.record_id
    time_column = spec.change_column
    raw_df, pruned_spec = prune_columns(raw_df, spec, [time_column, *tracked_columns])
    tiebreaker = F.struct(*build_version_ranking(raw_df, pruned_spec)).alias("_version")
    versions_df = clean(raw_df, pruned_spec, keep=[tiebreaker]).dropna(
        subset=time_column
    )
    states_df = versions_df.select(
        key,
        F.col(time_column).alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
        "_version",
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_state": F.lag("state").over(window)}

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "valid_to": F.lead("valid_from").over(window),
            "next_state": F.lead("state").over(window),
        }

    def build_intervals(df: DataFrame, ordering: Ordering) -> DataFrame:
        changes_df = ordering.neighbours(df, 1, build_lag_columns).filter(
            ~F.col("state").eqNullSafe(F.col("previous_state"))
        )
        numbered_df = ordering.sum_before(
            ordering.neighbours(changes_df, 1, build_lead_columns), F.lit(1), "earlier"
        )
        version = (F.col("earlier") + 1).cast("int").alias("version")
        return numbered_df.select(
            key, version, "state.*", "valid_from", "valid_to", "next_state"
        )

    return apply_ordered_by_key(
        states_df,
        key,
        ["valid_from"],
        build_intervals,
        tie_ranking=["_version"],
        hot_key_rows=hot_key_rows,
    )


def changed_columns_expr(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe), or null if none do."""
    return concat_matching_labels(
        {name: ~F.col(left)[name].eqNullSafe(F.col(right)[name]) for name in columns},
        ",",
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the records ``added``, ``changed`` or ``removed`` between two snapshots with one row per key.

    The result has the keys, ``change_type``, ``changed_columns`` and both rows as the structs ``old`` and ``new``.
    """
    value_struct = F.struct(*old_df.drop(*keys).columns)
    before_df = old_df.select(*keys, value_struct.alias("old"))
    after_df = new_df.select(*keys, value_struct.alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changes_df = before_df.join(after_df, list(keys), "full").select(
        *keys,
        change_type.alias("change_type"),
        F.when(
            change_type == "changed",
            changed_columns_expr("old", "new", compare_columns),
        ).alias("changed_columns"),
        "old",
        "new",
    )
    return changes_df.filter(
        (F.col("change_type") != "changed") | F.col("changed_columns").isNotNull()
    )
