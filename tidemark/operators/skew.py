"""Salted joins that handle arbitrary key skew regardless of the session configuration."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import lookup
from tidemark.session import (
    get_conf_bytes,
    estimate_size_bytes,
    get_shuffle_partitions,
    create_local_df,
)

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to be worth salting.
MIN_SAMPLE_COUNT = 5
# Salt buckets are hash-partitioned, so several can land in one partition. Smaller buckets even out the load.
SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return ``df.join(lookup_df, keys, how)``, salting hot keys to distribute their rows across tasks.

    A key is hot if it has more rows in ``df`` than an average shuffle partition. Its rows are salted by input
    partition and the ``spread_by`` columns, and its rows in ``lookup_df`` are replicated for every salt value. Hot
    keys are detected by sampling, which affects only how the work is distributed. Sampling scans the keys of ``df``
    an extra time, so ``df`` should be cheap to compute. Salting is skipped if ``lookup_df`` is small enough for
    Spark to broadcast. The join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be spread: it would repeat the unmatched rows of the table"
        )
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the two sides of a join differ in the types of {', '.join(keys)}"
        )
    join = (
        lookup
        if nulls_match
        else lambda left, right, on, join_type: left.join(right, on, join_type)
    )
    is_broadcast = estimate_size_bytes(lookup_df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    salt_counts = {} if is_broadcast else hot_keys(df, keys)
    if not salt_counts:
        return join(df, lookup_df, list(keys), how)

    salt_counts_df = F.broadcast(
        create_local_df(
            df.sparkSession, salt_counts.items(), "_hot_key bigint, _slices bigint"
        )
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            salt_counts_df, F.xxhash64(*keys) == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn("_hot_slice", salt).drop("_hot_key", "_slices")

    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(salted_df, replicated_df, [*keys, "_hot_slice"], how).drop("_hot_slice")


def add_membership_flag(
    df: DataFrame, column: str, values_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` appears in ``values_df``, a single column of distinct values."""
    common_type = df.select(column).union(values_df).schema[0].dataType
    lookup_df = values_df.toDF("_value").select(
        F.col("_value").cast(common_type), F.lit(True).alias(flag_column)
    )
    joined_df = salted_join(
        df.withColumn("_value", F.col(column).cast(common_type)),
        lookup_df,
        ["_value"],
        "left",
    )
    return joined_df.withColumn(flag_column, F.isnotnull(flag_column)).drop("_value")


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets. There are fewer hot keys than shuffle partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.select(F.xxhash64(*keys).alias("key")).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    hot_key_counts = {
        key: count
        for key, count in key_counts.items()
        if count > max(rows_per_partition, MIN_SAMPLE_COUNT)
    }
    return {
        key: ceil(SALTS_PER_PARTITION * count / rows_per_partition)
        for key, count in hot_key_counts.items()
    }
