"""General-purpose utilities for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import named
from tidemark.functions.nested import to_comparable
from tidemark.session import get_conf_bytes, estimate_size_bytes

COPIES_PER_TASK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def unpivot_columns(
    rows: DataFrame,
    values: Mapping[object, Column],
    label_column: str,
    value_column: str,
    keep: Sequence = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry in ``values``, whose columns must all have the same type."""
    stack_args = [
        arg for name, column in values.items() for arg in (F.lit(name), column)
    ]
    return rows.select(
        *keep,
        F.stack(F.lit(len(values)), *stack_args).alias(label_column, value_column),
    )


def compute_summaries(rows: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute one row per summary in a single scan. Summaries are structs of aggregates with identical fields."""
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from a
    shuffle, which is not true of an aggregate on the same key. Also joining on a hash of the keys forces a
    shuffle on each side, so ``rows`` can be arbitrarily skewed. The hash also sorts faster than IDs with a long
    common prefix. Spark still broadcasts a side that it measures as small. Join key types must match.
    """
    left_types, right_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (rows, table)
    )
    if mismatched_keys := [
        key for key in keys if left_types[key.lower()] != right_types[key.lower()]
    ]:
        raise TypeError(
            f"the two sides of a lookup differ in the type of {', '.join(mismatched_keys)}"
        )
    right_keys = {key: f"_their_{key}" for key in keys}
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*right_keys.values())]
    join_conditions += [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to split. Use before compute-heavy work."""
    spark = rows.sparkSession
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    return (
        rows.repartition(num_cores)
        if estimate_size_bytes(rows) < num_cores * min_split_bytes
        else rows
    )


def range_partition_and_sort(
    rows: DataFrame, sort_columns: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``sort_columns``, so partition ranges overlap only at their boundaries.

    A hash of the row and its input partition ID breaks ties. This spreads a skewed value, or even identical rows,
    across adjacent partitions, and is deterministic across task retries.
    """
    if num_partitions is None and _fits_in_one_partition(rows):
        return rows.coalesce(1).sortWithinPartitions(*sort_columns)
    salted_df = rows.withColumn(
        "_place", F.xxhash64(F.spark_partition_id(), row_hash(rows))
    )
    partitioned_df = salted_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_columns, "_place"
    ).drop("_place")
    return (
        partitioned_df.sortWithinPartitions(*sort_columns)
        if sort_columns
        else partitioned_df
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns in a row."""
    return F.xxhash64(
        *(to_comparable(named(field.name), field.dataType) for field in rows.schema)
    )


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, splitting large counts across tasks."""
    count = F.col(count_column)
    offsets = F.sequence(
        F.lit(0).cast("bigint"), count - 1, F.lit(COPIES_PER_TASK).cast("bigint")
    )
    chunks_df = rows.filter(count > 0).withColumn("_offset", F.explode(offsets))
    chunk_size = F.least(count - F.col("_offset"), F.lit(COPIES_PER_TASK)).cast("int")
    repartitioned_df = chunks_df.repartition(*chunks_df.columns)
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop(count_column, "_offset", "_copy")


def _fits_in_one_partition(rows: DataFrame) -> bool:
    """Return whether AQE would coalesce all range partitions into one, making a pass to sample bounds unnecessary."""
    spark = rows.sparkSession
    aqe_prefix = "spark.sql.adaptive"
    flag_keys = ("enabled", "coalescePartitions.enabled")
    if any(
        spark.conf.get(f"{aqe_prefix}.{name}").lower() != "true" for name in flag_keys
    ):
        return False
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    return estimate_size_bytes(rows) <= min(
        get_conf_bytes(spark, f"{aqe_prefix}.{name}") for name in size_keys
    )
