"""Evaluate data quality checks.

All row-level checks on a table share one scan. Uniqueness and referential integrity checks on the same key
share one aggregation: parent and child keys are counted together, which avoids a join, reads the parent
once, and pre-aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import any_of, concat_matching_labels
from tidemark.operators.frames import unpivot_columns, union_all
from tidemark.operators.skew import add_membership_flag
from tidemark.session import create_local_df
from tidemark.specs import (
    ERROR,
    WARN,
    References,
    RowCheck,
    Rule,
    TableSpec,
    Unique,
    rules_of,
)

OK = "OK"
WARNED = "WARN"
FAIL = "FAIL"

RULE_SCHEMA = (
    "ordinal int, table_name string, check_type string, detail string, severity string"
)
REPORT_SCHEMA = f"{RULE_SCHEMA}, fail_count bigint, status string"
REPORT_COLUMNS = (
    "ordinal",
    "table_name",
    "check_type",
    "detail",
    "severity",
    "fail_count",
    "status",
)

CleanedTableProvider = Callable[[str], DataFrame]
"""Returns the cleaned DataFrame for a table name."""


@dataclass
class KeyRuleGroup:
    """A table key with the uniqueness rules on it and the referential rules that point to it."""

    table: str
    columns: Sequence[str]
    unique: list[Rule] = field(default_factory=list)
    references: list[Rule] = field(default_factory=list)

    @property
    def key(self) -> list[str]:
        return [f"key_{position}" for position in range(len(self.columns))]

    def counts(self, tables: CleanedTableProvider, by: Sequence[str] = ()) -> DataFrame:
        """Count rows per key and group: ``own_rows``, plus ``child_rows_<ordinal>`` for each referential rule."""

        def select_keys(table: str, columns: Sequence[str], origin: int) -> DataFrame:
            key_columns = (
                F.col(column).alias(name)
                for column, name in zip(columns, self.key, strict=True)
            )
            return tables(table).select(
                *key_columns, *by, F.lit(origin).alias("origin")
            )

        child_dfs = [
            select_keys(rule.table, rule.check.inputs, rule.ordinal).filter(
                F.isnotnull(self.key[0])
            )
            for rule in self.references
        ]
        origin = F.col("origin")
        return (
            union_all([select_keys(self.table, self.columns, 0), *child_dfs])
            .groupBy(*self.key, *by)
            .agg(
                F.count_if(origin == 0).alias("own_rows"),
                *(
                    F.count_if(origin == rule.ordinal).alias(child_rows(rule))
                    for rule in self.references
                ),
            )
        )


def child_rows(rule: Rule) -> str:
    """Return the name of a referential rule's count column in ``KeyRuleGroup.counts``."""
    return f"child_rows_{rule.ordinal}"


def group_rules_by_key(rules: Iterable[Rule]) -> list[KeyRuleGroup]:
    """Group uniqueness and referential rules by the key they check or reference."""
    groups: dict[tuple[str, ...], KeyRuleGroup] = {}

    def get_or_create_group(table: str, columns: Sequence[str]) -> KeyRuleGroup:
        return groups.setdefault(
            tuple(name.upper() for name in (table, *columns)),
            KeyRuleGroup(table, columns),
        )

    for rule in rules:
        if isinstance(rule.check, Unique):
            get_or_create_group(rule.table, rule.check.inputs).unique.append(rule)
        elif isinstance(rule.check, References):
            get_or_create_group(
                rule.check.parent_table, [rule.check.parent_column]
            ).references.append(rule)
    return list(groups.values())


def group_row_rules_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    """Group row-level rules by table."""
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        if isinstance(rule.check, RowCheck):
            grouped.setdefault(rule.table, []).append(rule)
    return grouped


def build_quality_report(
    spark: SparkSession, tables: CleanedTableProvider, rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate every rule on its full table and return one row per rule with its failure count and status."""
    tables = cache(tables)
    count_dfs = [
        count_row_failures(tables(table), table_rules).drop("row_count")
        for table, table_rules in group_row_rules_by_table(rules).items()
    ]
    count_dfs += [
        _count_key_failures(group, tables) for group in group_rules_by_key(rules)
    ]
    if not count_dfs:
        return create_local_df(spark, [], REPORT_SCHEMA)
    return add_rule_details(union_all(count_dfs), rules).select(*REPORT_COLUMNS)


def build_failure_count_exprs(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregate expressions for the total row count and each row-level rule's failure count."""
    failure_counts = (
        F.count_if(rule.check.broken()).alias(f"rule_{rule.ordinal}") for rule in rules
    )
    return [F.count("*").alias("row_count"), *failure_counts]


def unpivot_failure_counts(
    counts_df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``build_failure_count_exprs`` results into one row per rule, with ``ordinal`` and ``fail_count``."""
    counts = {rule.ordinal: F.col(f"rule_{rule.ordinal}") for rule in rules}
    return unpivot_columns(
        counts_df, counts, "ordinal", "fail_count", keep=[*keep, "row_count"]
    )


def count_row_failures(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``ordinal`` and ``fail_count`` per group and row-level rule, using a single scan."""
    return unpivot_failure_counts(
        df.groupBy(*by).agg(*build_failure_count_exprs(rules)), rules, keep=by
    )


def create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame of the rule metadata shown in the report."""
    rows = [
        (
            rule.ordinal,
            rule.table,
            rule.check.kind,
            rule.check.detail,
            rule.check.severity,
        )
        for rule in rules
    ]
    return create_local_df(spark, rows, RULE_SCHEMA)


def add_rule_details(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each rule's metadata and status to a DataFrame with ``ordinal`` and ``fail_count`` columns."""
    status = (
        F.when(F.col("fail_count") == 0, OK)
        .when(F.col("severity") == ERROR, FAIL)
        .otherwise(WARNED)
    )
    # Safe to broadcast: there is only one row per configured rule.
    return counts_df.join(
        F.broadcast(create_rules_df(counts_df.sparkSession, rules)), "ordinal"
    ).withColumn("status", status)


def failed_rules_expr(spec: TableSpec) -> Column:
    """Concatenate the tokens of the row-level rules a cleaned row violates, in rule order; null if all pass."""
    return _concat_failed_rule_tokens(
        (rule, rule.check.broken()) for rule in rules_of([spec], RowCheck)
    )


def add_failed_rules(
    df: DataFrame, spec: TableSpec, tables: CleanedTableProvider, output_column: str
) -> DataFrame:
    """Add the tokens of the row-level and referential rules each row violates, in rule order; null if all pass."""
    flagged_df, violations = df, []
    for rule in rules_of([spec]):
        if isinstance(check := rule.check, RowCheck):
            violations.append((rule, check.broken()))
        elif isinstance(check, References):
            parent_keys_df = (
                tables(check.parent_table).select(check.parent_column).distinct()
            )
            flag_column = f"_found_{rule.ordinal}"
            flagged_df = add_membership_flag(
                flagged_df, check.column, parent_keys_df, flag_column
            )
            violations.append((rule, F.isnotnull(check.column) & ~F.col(flag_column)))
    return flagged_df.select(
        *df.columns, _concat_failed_rule_tokens(violations).alias(output_column)
    )


def violates_any_rule(spec: TableSpec, severity: str | None = None) -> Column:
    """Return whether a cleaned row violates any row-level rule, optionally of a given severity. Never null."""
    checks = [
        check
        for check in spec.checks
        if isinstance(check, RowCheck) and severity in (None, check.severity)
    ]
    return any_of(check.broken() for check in checks).eqNullSafe(True)


def disposition(spec: TableSpec) -> Column:
    """Classify a row by its most severe violation: ``quarantined`` (error), ``warned`` (warn) or ``clean`` (none)."""
    return (
        F.when(violates_any_rule(spec, ERROR), "quarantined")
        .when(violates_any_rule(spec, WARN), "warned")
        .otherwise("clean")
    )


def _concat_failed_rule_tokens(violations: Iterable[tuple[Rule, Column]]) -> Column:
    conditions_by_token: dict[str, list[Column]] = {}
    for rule, is_violated in violations:
        conditions_by_token.setdefault(rule.token, []).append(is_violated)
    return concat_matching_labels(
        {
            token: any_of(conditions)
            for token, conditions in conditions_by_token.items()
        },
        ", ",
    )


def _count_key_failures(group: KeyRuleGroup, tables: CleanedTableProvider) -> DataFrame:
    rows_per_key = F.col("own_rows")
    failure_counts = {
        rule.ordinal: F.count_if(rows_per_key > 1) for rule in group.unique
    }
    for rule in group.references:
        failure_counts[rule.ordinal] = F.zeroifnull(
            F.sum(F.when(rows_per_key == 0, F.col(child_rows(rule))))
        )
    totals_df = group.counts(tables).agg(
        *(count.alias(f"rule_{ordinal}") for ordinal, count in failure_counts.items())
    )
    return unpivot_columns(
        totals_df,
        {ordinal: F.col(f"rule_{ordinal}") for ordinal in failure_counts},
        "ordinal",
        "fail_count",
    )
