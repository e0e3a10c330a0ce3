"""Find the rows and values that cause quality check and load failures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.errors import SpecError
from tidemark.functions.casts import CAST_ERRORS, Integer, Number
from tidemark.functions.columns import any_of
from tidemark.functions.nested import resolve_source_column
from tidemark.operators.checks import (
    CleanedTableProvider,
    KeyRuleGroup,
    violates_any_rule,
    child_rows,
    group_rules_by_key,
)
from tidemark.operators.cleaning import build_cast_error_exprs, mapped_column_expr
from tidemark.operators.frames import (
    lookup,
    unpivot_columns,
    compute_summaries,
    union_all,
)
from tidemark.session import create_local_df
from tidemark.specs import ERROR, WARN, AcceptedValues, Rule, TableSpec

CONTROL_TOTAL_TYPE = "decimal(38,6)"


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a cleaned table's duplicate keys with their row count, distinct version count and change time range.

    Null keys are included. A row count above the version count means that rows were redelivered.
    """
    change_time = (
        F.col(spec.change_column)
        if spec.change_time
        else F.lit(None).cast("timestamp_ntz")
    )
    versions_df = df.groupBy(*(column.target for column in spec.mapped)).agg(
        F.count("*").alias("_copies")
    )
    key_stats_df = versions_df.groupBy(
        F.col(spec.record_id).cast("string").alias("record_id")
    ).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min(change_time).alias("first_change"),
        F.max(change_time).alias("last_change"),
    )
    return key_stats_df.filter(F.col("row_count") > 1)


def normalize_key(value: Column) -> Column:
    """Normalize a key by trimming whitespace and uppercasing ASCII letters."""
    return F.translate(
        F.btrim(value, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase
    )


def find_orphan_values(
    tables: CleanedTableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Return each orphaned foreign key value, its row count, and any parent key it matches once normalized."""
    tables = cache(tables)
    return union_all(
        _find_orphans_for_key(group, tables)
        for group in group_rules_by_key(rules)
        if group.references
    )


def find_unaccepted_values(
    df: DataFrame, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Return each value that fails a check, its row count, and any accepted value it matches once normalized."""

    def build_violation_struct(position: int, check: AcceptedValues) -> Column:
        value = F.when(check.broken(), F.col(check.column).cast("string"))
        return F.struct(
            F.lit(position).alias("position"), value.alias("unaccepted_value")
        )

    invalid_df = df.filter(any_of(check.broken() for check in checks))
    values_df = invalid_df.select(
        F.inline(F.array(*starmap(build_violation_struct, enumerate(checks))))
    ).dropna()
    position = F.col("position")
    normalized = normalize_key(F.col("unaccepted_value"))
    repaired = F.array(
        *(F.when(normalized.isin(*check.values), normalized) for check in checks)
    )[position]
    return (
        values_df.groupBy("position", "unaccepted_value")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "column_name": F.lit([check.subject for check in checks])[position],
                "repaired_value": repaired,
            }
        )
        .select("column_name", "unaccepted_value", "row_count", "repaired_value")
    )


def compute_rounding_losses(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rounded value count and the raw and cleaned totals for each decimal column that cleaning rounds.

    Values that overflow are excluded from both totals; ``build_conversion_report`` reports those.
    """
    summaries = []
    for column in spec.mapped:
        value, raw_type = resolve_source_column(raw_df.schema, column.source)
        if (
            isinstance(raw_type, DecimalType)
            and isinstance(column.cast, Integer | Number)
            and not column.mask
        ):
            cleaned = mapped_column_expr(column, raw_df.schema)
            original = F.when(cleaned.isNotNull(), value)
            metrics = {
                "column_name": F.lit(column.target),
                "value_count": F.count(cleaned),
                "rounded_count": F.count_if(cleaned != original),
                "raw_total": F.sum(original).cast(CONTROL_TOTAL_TYPE),
                "cleaned_total": F.sum(cleaned).cast(CONTROL_TOTAL_TYPE),
            }
            summaries.append(
                F.struct(*(metric.alias(name) for name, metric in metrics.items()))
            )
    if not summaries:
        raise SpecError(f"table {spec.name}: it rounds no decimal column")
    return compute_summaries(raw_df, summaries)


def build_conversion_report(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the null, overlong, malformed, overflowing and valid values in each mapped raw column."""
    cast_errors = build_cast_error_exprs(spec, raw_df.schema)
    valid_status = F.lit("fit")
    status_exprs = {
        name: F.coalesce(
            F.when(resolve_source_column(raw_df.schema, name)[0].isNull(), "null"),
            cast_errors.get(name, valid_status),
            valid_status,
        )
        for name in (column.source for column in spec.mapped)
    }
    counts_df = (
        unpivot_columns(raw_df, status_exprs, "source_column", "verdict")
        .groupBy("source_column", "verdict")
        .count()
    )
    all_columns_df = create_local_df(
        raw_df.sparkSession, [(name,) for name in status_exprs], "source_column string"
    )
    totals = [
        F.sum(F.when(F.col("verdict") == status, F.col("count")).otherwise(0)).alias(
            f"{status}_count"
        )
        for status in ("null", *CAST_ERRORS, "fit")
    ]
    return union_all([counts_df, all_columns_df]).groupBy("source_column").agg(*totals)


def count_failing_rows(df: DataFrame, spec: TableSpec, by: Sequence[str]) -> DataFrame:
    """Count total rows, rows with errors, and rows with only warnings in each group."""
    has_error = violates_any_rule(spec, ERROR)
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(has_error).alias("error_rows"),
        F.count_if(~has_error & violates_any_rule(spec, WARN)).alias("warn_rows"),
    )


def _find_orphans_for_key(
    group: KeyRuleGroup, tables: CleanedTableProvider
) -> DataFrame:
    child_structs = [
        F.struct(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.check.subject).alias("column_name"),
            F.col(child_rows(rule)).alias("child_rows"),
        )
        for rule in group.references
    ]
    value = F.col(group.key[0]).cast("string")
    orphans_df = (
        group.counts(tables)
        .filter(F.col("own_rows") == 0)
        .select(
            value.alias("orphan_value"),
            normalize_key(value).alias("tidied"),
            F.inline(F.array(*child_structs)),
        )
        .filter(F.col("child_rows") > 0)
    )
    parent_keys_df = (
        tables(group.table)
        .select(F.col(group.columns[0]).cast("string").alias("tidied"))
        .distinct()
    )
    repaired_df = lookup(
        orphans_df,
        parent_keys_df.withColumn("repaired_value", F.col("tidied")),
        ["tidied"],
    )
    return repaired_df.select(
        "table_name", "column_name", "orphan_value", "child_rows", "repaired_value"
    )
