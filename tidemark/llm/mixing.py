"""Mix the sources of a corpus to target weights using Poisson resampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import salted_join
from tidemark.session import get_shuffle_partitions, create_local_df
from tidemark.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Column], Column]

BROADCAST_SOURCES = 100_000
COPIES_PER_CHUNK = 64
# The Poisson tail mass beyond this many standard deviations is negligible at double precision.
POISSON_TAIL_STDDEVS = 9


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, then shuffle the documents globally.

    ``weights`` gives the relative weight of each source by name, or as a function of the source's total size:
    ``F.sqrt`` is sampling at temperature 2. ``size`` is the size of a document, by default its character count. The
    expected output size is ``epochs`` times the total size of the included sources.

    A source's repetition rate is its target size divided by its actual size. Each document's number of copies is drawn
    from a Poisson distribution with that mean, at a quantile given by the hash of ``seed``, ``doc_id`` and ``text``.
    The result is therefore deterministic across clusters and retries.

    Returns the columns of ``docs`` plus ``copy`` (zero-based), ``repetition_rate`` and ``shuffle_key``, ordered by
    that key. Input columns with these names are replaced. Null is treated as a separate source. Sources with zero or
    missing weight or size are dropped, and null sizes count as 0. Duplicate rows each get the same number of copies.
    """
    if not 0 <= epochs < inf:
        raise ValueError("epochs must be finite and not negative")
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    source_sizes = docs.groupBy(source_key).agg(
        F.sum(F.length("text") if size is None else size).cast("double").alias("size")
    )
    source_stats = materialize(
        _with_weights(source_sizes.filter("size > 0"), weights).filter("weight > 0"),
        "sources",
        weight=F.sum("weight"),
        size=F.sum("size"),
        steepest=F.max(F.col("weight") / F.col("size")),
    )
    size_per_weight = (
        epochs * source_stats.metrics["size"] / source_stats.metrics["weight"]
        if source_stats.rows
        else 0.0
    )
    rates = source_stats.read().select(
        "source", (F.col("weight") * size_per_weight / F.col("size")).alias("rate")
    )

    hashed_docs = docs.select(
        source_key,
        F.struct("*").alias("doc"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    if source_stats.rows <= BROADCAST_SOURCES:
        docs_with_rates = hashed_docs.join(F.broadcast(rates), "source")
    else:
        docs_with_rates = salted_join(
            hashed_docs, rates, ["source"], spread_by=["draw"]
        )
    docs_with_counts = docs_with_rates.withColumn(
        "copies", poisson_quantile(F.col("rate"), _hash_to_uniform(F.col("draw")))
    )
    max_rate = size_per_weight * (source_stats.metrics["steepest"] or 0)
    return _shuffle_globally(
        _replicate_rows(docs_with_counts, in_many_tasks=max_rate > COPIES_PER_CHUNK),
        docs.columns,
    )


def poisson_quantile(mean: Column, quantile: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``quantile`` (the inverse CDF).

    Probability masses are accumulated from the lower tail cutoff and normalized by their sum, so a large mean does
    not underflow and takes only O(sqrt(mean)) steps.
    """
    half_width = POISSON_TAIL_STDDEVS * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + half_width) + POISSON_TAIL_STDDEVS)

    def make_state(count: Column, mass: Column, cumulative: Column) -> Column:
        return F.struct(
            count.alias("count"), mass.alias("mass"), cumulative.alias("cumulative")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        return make_state(count, mass, acc["cumulative"] + mass)

    def find_count(target_mass: Column) -> Column:
        def accumulate_until_target(acc: Column, count: Column) -> Column:
            return F.when(acc["cumulative"] > target_mass, acc).otherwise(
                accumulate(acc, count)
            )

        return F.aggregate(counts, initial_state, accumulate_until_target)["count"]

    initial_state = make_state(min_count, F.lit(1.0), F.lit(1.0))
    return F.transform(
        F.array(
            quantile * F.aggregate(counts, initial_state, accumulate)["cumulative"]
        ),
        find_count,
    )[0]


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return source_sizes.withColumn("weight", weights(F.col("size")).cast("double"))
    if not all(0 <= weight < inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    target_weights = create_local_df(
        source_sizes.sparkSession, weights.items(), "name string, weight double"
    )
    return source_sizes.join(
        F.broadcast(target_weights), F.col("source.name").eqNullSafe(F.col("name"))
    ).drop("name")


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1), preserving order."""
    return (F.shiftright(hash_value, 11) + 2**52) / float(2**53)


def _replicate_rows(docs_with_counts: DataFrame, in_many_tasks: bool) -> DataFrame:
    """Explode each document into one row per ``copy``.

    With ``in_many_tasks``, chunks of copies are repartitioned first so that no single task generates every copy of a
    small, heavily upsampled source.
    """
    last_index = F.col("copies") - 1
    chunks = docs_with_counts.withColumn(
        "first",
        F.explode(
            F.when(
                last_index >= 0,
                F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK)),
            )
        ),
    )
    if in_many_tasks:
        chunks = chunks.repartition(
            get_shuffle_partitions(chunks.sparkSession), "draw", "first"
        )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                "first", F.least(F.col("first") + COPIES_PER_CHUNK - 1, last_index)
            )
        ),
    )


def _shuffle_globally(copies: DataFrame, columns: list[str]) -> DataFrame:
    """Sort the copies globally by a hash. Hashes are uniform, so range partitioning needs no sampling pass."""
    added_columns = {
        "copy": F.col("copy"),
        "repetition_rate": F.col("rate"),
        "shuffle_key": F.xxhash64("draw", "copy"),
    }
    mixed = copies.select(
        *(
            F.col("doc")[name].alias(name)
            for name in columns
            if name.lower() not in added_columns
        ),
        *(value.alias(name) for name, value in added_columns.items()),
    )
    n_partitions = get_shuffle_partitions(copies.sparkSession)
    partition_id = F.floor(_hash_to_uniform(F.col("shuffle_key")) * n_partitions).cast(
        "int"
    )
    return mixed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
