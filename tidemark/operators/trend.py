"""Data quality trends and categorical drift over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import MonthStarts
from tidemark.operators.checks import (
    REPORT_COLUMNS,
    CleanedTableProvider,
    KeyRuleGroup,
    child_rows,
    add_rule_details,
    build_failure_count_exprs,
    group_rules_by_key,
    unpivot_failure_counts,
    create_rules_df,
)
from tidemark.operators.frames import unpivot_columns, union_all
from tidemark.sources.scratch import materialize
from tidemark.specs import RowCheck, Rule


def build_quality_history(
    spark: SparkSession,
    tables: CleanedTableProvider,
    rules: Sequence[Rule],
    months: MonthStarts,
    arrival_column: str,
) -> DataFrame:
    """Build the quality report as of each month start, using rows whose ``arrival_column`` precedes it.

    Instead of rerunning the checks for every month, a single pass computes the monthly delta of each count.
    The history is the cumulative sum of those deltas.
    """

    @cache
    def read_with_month(name: str) -> DataFrame:
        return (
            tables(name)
            .withColumn("month", months.first_after(F.col(arrival_column)))
            .filter(F.isnotnull("month"))
        )

    deltas_df = union_all(
        [
            create_rules_df(spark, rules).select("ordinal", F.lit(0).alias("month")),
            *(
                _compute_row_deltas(read_with_month(table), table, rules)
                for table in dict.fromkeys(rule.table for rule in rules)
            ),
            *(
                _compute_key_deltas(rule_group, read_with_month)
                for rule_group in group_rules_by_key(rules)
            ),
        ]
    )
    totals_df = (
        deltas_df.withColumn("month", F.explode(months.numbers_from(F.col("month"))))
        .groupBy("ordinal", months.date_of(F.col("month")).alias("as_of"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("fail_count", "row_count")
            )
        )
    )
    return add_rule_details(totals_df, rules).select(
        "as_of", *REPORT_COLUMNS, "row_count"
    )


def find_regressions(results_df: DataFrame) -> DataFrame:
    """Return the rules whose latest stored check result has more failures than the previous one.

    Rules are identified by their full definition, so editing a rule resets its history.
    """
    rule_columns = ["rule_id", "table_name", "check_type", "detail", "severity"]
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*rule_columns).orderBy(F.desc("checked_at"))
    )
    last_two_runs_df = results_df.withColumn("age", recency_rank).filter("age <= 2")
    comparison_df = last_two_runs_df.groupBy(*rule_columns).agg(
        F.max_by("fail_count", "age").alias("failures_before"),
        F.min_by("fail_count", "age").alias("failures_now"),
    )
    return comparison_df.filter("failures_now > failures_before").drop("rule_id")


def compute_category_drift(
    df: DataFrame, columns: Sequence[str], is_baseline: Column, period: Column
) -> DataFrame:
    """Compute the population stability index (PSI) against the baseline rows for each column and ``period``.

    Returns ``column_name``, ``period``, ``row_count``, ``new_values`` and ``psi``. Null counts as a category.
    Add-one smoothing is applied to every category on either side to avoid zero proportions. ``period`` must
    have low cardinality, such as months.
    """
    with_period_df = df.withColumn("period", F.when(~is_baseline, period)).filter(
        is_baseline | F.isnotnull("period")
    )
    values_df = unpivot_columns(
        with_period_df,
        {name: F.col(name).cast("string") for name in columns},
        "column_name",
        "value",
        ["period"],
    )
    counts_df = materialize(
        values_df.groupBy("column_name", "value", "period").count(), "categories"
    ).read()

    observed_df = counts_df.filter(F.isnotnull("period"))
    periods_df = observed_df.groupBy("column_name").agg(
        F.collect_set("period").alias("periods")
    )
    # The broadcast side has one row per column.
    expected_df = counts_df.filter(F.isnull("period")).join(
        F.broadcast(periods_df), "column_name"
    )
    group_columns = ["column_name", "period"]
    combined_df = observed_df.select(
        *group_columns, "value", F.col("count").alias("now"), F.lit(0).alias("base")
    ).union(
        expected_df.select(
            "column_name", F.explode("periods"), "value", F.lit(0), "count"
        )
    )
    categories_df = combined_df.groupBy(*group_columns, "value").agg(
        F.sum("now").alias("now"), F.sum("base").alias("base")
    )

    # Each side's proportions sum to 1, so the totals inside the logarithm cancel and one aggregation is enough.
    smoothed_observed = F.col("now") + 1
    smoothed_baseline = F.col("base") + 1
    log_ratio = F.log(smoothed_observed / smoothed_baseline)
    psi = F.sum(smoothed_observed * log_ratio) / F.sum(smoothed_observed) - F.sum(
        smoothed_baseline * log_ratio
    ) / F.sum(smoothed_baseline)
    return categories_df.groupBy(*group_columns).agg(
        F.sum("now").alias("row_count"),
        F.count_if(F.col("base") == 0).alias("new_values"),
        F.when(F.min(log_ratio) < F.max(log_ratio), F.greatest(psi, F.lit(0.0)))
        .otherwise(0.0)
        .alias("psi"),
    )


def _compute_row_deltas(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Count new rows per month for every rule on a table, plus new failures for row-level rules."""
    table_rules = [rule for rule in rules if rule.table == table]
    row_rules = [rule for rule in table_rules if isinstance(rule.check, RowCheck)]
    key_rule_placeholders = [
        F.lit(0).cast("bigint").alias(f"rule_{rule.ordinal}")
        for rule in table_rules
        if rule not in row_rules
    ]
    return unpivot_failure_counts(
        df.groupBy("month").agg(
            *build_failure_count_exprs(row_rules), *key_rule_placeholders
        ),
        table_rules,
        keep=["month"],
    )


def _compute_key_deltas(
    rule_group: KeyRuleGroup, tables: CleanedTableProvider
) -> DataFrame:
    """Compute monthly failure count deltas for uniqueness and referential integrity rules.

    A key is a duplicate from the month its second row arrives. Its child rows are orphans until the month its
    first row arrives.
    """
    prior_months = (
        Window.partitionBy(*rule_group.key)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_before = F.zeroifnull(F.sum("own_rows").over(prior_months))
    count_after = count_before + F.col("own_rows")
    deltas = {
        rule: ((count_before <= 1) & (count_after > 1)).cast("bigint")
        for rule in rule_group.unique
    }
    for rule in rule_group.references:
        child_count = F.col(child_rows(rule))
        deltas[rule] = F.when(count_after == 0, child_count).when(
            count_before == 0, -F.sum(child_count).over(prior_months)
        )
    aliases = {rule: f"rule_{rule.ordinal}" for rule in deltas}
    monthly_df = (
        rule_group.counts(tables, by=["month"])
        .select(
            "month", *(delta.alias(aliases[rule]) for rule, delta in deltas.items())
        )
        .groupBy("month")
        .agg(
            F.lit(0).alias("row_count"),
            *(F.sum(name).alias(name) for name in aliases.values()),
        )
    )
    return unpivot_failure_counts(monthly_df, list(deltas), keep=["month"])
