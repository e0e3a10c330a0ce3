"""Approximate statistics from fixed-size or compact sketches, for tables too large to check exactly on every run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.checks import unpivot_failure_counts, create_rules_df
from tidemark.operators.frames import compute_summaries
from tidemark.sources.table import StoredTable
from tidemark.specs import Rule

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Four keys per 64-bit word, each setting five bits, give a Bloom filter false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MAX_BROADCAST_WORDS = 2_000_000


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact ``row_count`` and a HyperLogLog ``sketch`` of its non-null values.

    Sketches can be merged later within or across groups, so incremental updates are append-only.
    """
    # Hash first to support any data type, as well as empty strings, which the sketch would otherwise skip.
    value_hash = F.when(F.isnotnull(value_col), F.xxhash64(value_col))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_counts(
    sketches: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return the row count and estimated ``in_period`` and ``to_date`` distinct counts per key and period."""
    merged_df = sketches.groupBy(*keys, period_col).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return merged_df.select(
        *keys,
        period_col,
        "row_count",
        F.hll_sketch_estimate("sketch").alias("in_period"),
        F.hll_sketch_estimate(cumulative_sketch).alias("to_date"),
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each column's exact ``value_count`` and approximate quantiles (not interpolated) in one scan."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in columns
    ]
    quantile_exprs = [
        F.get("found", position).alias(name) for position, name in enumerate(quantiles)
    ]
    return compute_summaries(df, summaries).select(
        "column_name", "value_count", *quantile_exprs
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters in one scan, without shuffling the raw values.

    Reports every value whose fraction of the non-null rows is at least ``min_support``, and none below half that
    threshold. The sketch tracks enough items to keep the frequency error within a tenth of ``min_support``.
    """
    top_k = round(4 / min_support)
    max_items_tracked = round(30 / min_support)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.call_function(
                "approx_top_k",
                F.col(name).cast("string"),
                F.lit(top_k),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
        for name in columns
    ]
    top_items = compute_summaries(df, summaries).select("*", F.inline("top"))
    return top_items.filter(
        F.isnotnull("item")
        & (F.col("count") >= 0.75 * min_support * F.col("value_count"))
    ).select(
        "column_name",
        F.col("item").alias("hot_value"),
        "value_count",
        F.col("count").alias("estimated_rows"),
    )


def write_bloom_filter(table: StoredTable, parent_df: DataFrame, key: str) -> None:
    """Write a Bloom filter of a parent table's keys, using about two bytes per key.

    The filter is blocked: all bits for a key fall in one 64-bit word, and the table has one row per word. It can
    therefore be built with an aggregation and probed with a join, and never has to fit on one machine.
    """
    keys_df = parent_df.select(F.col(key).cast("string").alias("key")).filter(
        F.isnotnull("key")
    )
    num_words = (
        keys_df.agg(F.approx_count_distinct("key")).collect()[0][0] // KEYS_PER_WORD + 1
    )
    bloom_filter = keys_df.groupBy(
        _bloom_word_index(F.col("key"), num_words).alias("word")
    ).agg(F.bit_or(_bloom_bit_mask(F.col("key"))).alias("bits"))
    table.replace(bloom_filter.withColumn("words", F.lit(num_words).cast("bigint")))


def screen_orphans(
    child_df: DataFrame,
    foreign_key: str,
    bloom_filter: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return foreign key values that are definitely absent from the Bloom filter, with exact ``child_rows`` counts.

    A small filter is broadcast and applied before any shuffle. For a larger one, the rows are first aggregated
    to one per value.
    """
    metadata = bloom_filter.select("words").first()
    num_words = metadata.words if metadata else 1
    keys_df = child_df.select(F.col(foreign_key).cast("string")).filter(
        F.isnotnull(foreign_key)
    )

    def count_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(foreign_key).agg(F.count("*").alias("child_rows"))

    def find_unmatched(df: DataFrame, filter_df: DataFrame) -> DataFrame:
        mask = _bloom_bit_mask(F.col(foreign_key))
        might_contain = (
            filter_df.word == _bloom_word_index(F.col(foreign_key), num_words)
        ) & (filter_df.bits.bitwiseAND(mask) == mask)
        return df.join(filter_df, might_contain, "left_anti")

    if num_words <= max_broadcast_words:
        return count_by_key(find_unmatched(keys_df, F.broadcast(bloom_filter)))
    return find_unmatched(count_by_key(keys_df), bloom_filter)


def estimate_failures_from_sample(
    df: DataFrame,
    rules: Sequence[Rule],
    row_id: Column,
    sampling_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate each row-level rule's failure count from a sample of about 1 / ``sampling_factor`` of the rows.

    Rows are sampled by hashing ``row_id``, which must be unique even across duplicate rows. Unlike ``sample``,
    this is deterministic regardless of partitioning or task retries.
    """
    is_sampled = F.col("_drawn")
    counts = df.withColumn(
        "_drawn", F.pmod(F.xxhash64(row_id, F.lit(seed)), sampling_factor) == 0
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_sampled).alias("sampled_rows"),
        *(
            F.count_if(is_sampled & rule.check.broken()).alias(f"rule_{rule.ordinal}")
            for rule in rules
        ),
    )
    sample_failures = unpivot_failure_counts(counts, rules, keep=["sampled_rows"]).join(
        create_rules_df(df.sparkSession, rules), "ordinal"
    )
    return sample_failures.select(
        "check_type",
        "detail",
        "row_count",
        "sampled_rows",
        (F.col("fail_count") * sampling_factor).alias("estimated_failures"),
    )


def _bloom_word_index(key: Column, num_words: int) -> Column:
    """Return the index of the Bloom filter word that a key hashes to."""
    return F.pmod(F.xxhash64(key), num_words)


def _bloom_bit_mask(key: Column) -> Column:
    """Return the bit mask a key sets in its word. Each bit position comes from six bits of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    masks = [F.call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
