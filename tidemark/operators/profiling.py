"""Exact column profiling. All columns of a table share one scan and one pre-aggregated shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.columns import all_of, any_of, named
from tidemark.operators.frames import unpivot_columns
from tidemark.session import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency, and maximum string length."""
    # Unpivot to count all columns together. One value column per data type avoids casting to string.
    data_types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    value_cols = [f"slot_{position}" for position in range(len(data_types))]
    typed_nulls = [F.lit(None).cast(data_type) for data_type in data_types]
    stack_args = []
    for position, field in enumerate(df.schema):
        type_index = data_types.index(field.dataType)
        stack_args += [
            F.lit(position),
            *typed_nulls[:type_index],
            named(field.name),
            *typed_nulls[type_index + 1 :],
        ]
    unpivoted_df = df.select(
        F.stack(F.lit(len(df.columns)), *stack_args).alias("position", *value_cols)
    )
    column_name = F.lit(df.columns)[F.col("position")]
    counts = (
        unpivoted_df.groupBy("position", *value_cols)
        .count()
        .withColumn("column_name", column_name)
    )

    count = F.col("count")
    is_not_null = any_of(map(F.isnotnull, value_cols))
    metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(F.when(~is_not_null, count)),
        "distinct_count": F.count_if(is_not_null),
        "top_count": F.max(F.when(is_not_null, count)),
    }
    return _summarize(
        counts,
        "column_name",
        df.columns,
        metrics,
        F.max(F.length(value_cols[0])).alias("max_length"),
    )


def profile_group_sizes(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return group size statistics per column set, skipping rows with a null in the set. No values are exposed.

    On masked columns, this measures the re-identification risk of unsalted hashes: a unique hash singles out a
    person, and a very common one is vulnerable to frequency analysis.
    """
    group_keys = {
        ",".join(columns): F.when(
            all_of(map(F.isnotnull, columns)),
            F.array(*(F.col(c).cast("string") for c in columns)),
        )
        for columns in column_sets
    }
    non_null_df = unpivot_columns(df, group_keys, "column_set", "value").filter(
        F.isnotnull("value")
    )
    metrics = {
        "row_count": F.sum("count"),
        "group_count": F.count("*"),
        "unique_rows": F.count_if(F.col("count") == 1),
        "largest_group": F.max("count"),
    }
    return _summarize(
        non_null_df.groupBy("column_set", "value").count(),
        "column_set",
        list(group_keys),
        metrics,
    )


def _summarize(
    counts: DataFrame,
    label_col: str,
    labels: Sequence[str],
    metrics: dict[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate by ``label_col``. Labels with no rows are included, with 0 for each of the ``metrics``."""
    summary = counts.groupBy(label_col).agg(
        *(metric.alias(name) for name, metric in metrics.items()), *extra_aggs
    )
    labels_df = create_local_df(
        counts.sparkSession, [(label,) for label in labels], f"{label_col} string"
    )
    # The summary has only one row per label, so it is safe to broadcast.
    return labels_df.join(F.broadcast(summary), label_col, "left").fillna(
        0, list(metrics)
    )
