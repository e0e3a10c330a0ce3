"""Pack chunks of tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.packing_plan import PackingPlan, plan_sequences
from tidemark.llm.tokens import TOKEN_DTYPE
from tidemark.operators.ordered import Ordering
from tidemark.session import create_local_df
from tidemark.sources.scratch import materialize

# Most tokens are in full-window chunks, so each task salts those across several buckets to reduce skew.
FULL_WINDOW_BUCKETS = 32
SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offsets array<bigint>"


def pack_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Only the length histogram is collected to the driver, to plan how many sequences each combination of lengths gets.
    Chunks of each length are then ranked in parallel, and a chunk's rank determines its slot in the plan.

    Sequence ids are contiguous from 0, as are the offsets within a sequence. All other columns are passed through, so
    drop unneeded ones first; the two added columns replace any of the same name. Duplicate rows are treated as
    separate chunks. Raises ``ValueError`` if a ``length`` is null or outside the range 1 to ``window``.
    """
    spark = chunks.sparkSession
    df = chunks.select(
        F.col("length").cast("bigint").alias("length"), F.struct("*").alias("piece")
    )
    salt = F.when(
        F.col("length") == window, F.monotonically_increasing_id() % FULL_WINDOW_BUCKETS
    ).otherwise(0)
    df = materialize(
        df.withColumn("lot", F.spark_partition_id() * FULL_WINDOW_BUCKETS + salt),
        "pieces",
    ).read()
    counts = materialize(df.groupBy("length", "lot").count(), "piece-counts").read()
    histogram = dict(
        counts.groupBy("length").agg(F.sum("count")).limit(window + 1).collect()
    )
    if not all(length is not None and 0 < length <= window for length in histogram):
        raise ValueError(f"the length of every piece must lie from 1 to {window}")

    slots = F.broadcast(
        create_local_df(
            spark, _generate_slots(plan_sequences(histogram, window)), SLOT_SCHEMA
        )
    )
    assigned = (
        _rank_within_length(df, counts)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.select(
        *(
            F.col("piece")[name].alias(name)
            for name in chunks.columns
            if name.lower() not in ("sequence_id", "offset")
        ),
        F.expr("first_sequence + (rank - first_rank) DIV size(offsets)").alias(
            "sequence_id"
        ),
        F.expr("offsets[(rank - first_rank) % size(offsets)]").alias("offset"),
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids`` and ``piece_lengths`` (for attention masking).

    The ids are padded to ``window`` with ``pad_id``, unless the token count is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        ids,
        padded_length * TOKEN_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
    )
    return sequences.withColumns(
        {"ids": padded, "piece_lengths": F.col("pieces.length")}
    ).drop("pieces")


def _rank_within_length(chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """Assign each chunk a 0-based ``rank`` among the chunks of the same length.

    Each bucket (``lot``) comes from a single task, which bounds the window partition size however common a length is.
    Rows within a bucket are ordered by file position, which is deterministic across task retries.
    """
    counts_by_task = counts.withColumn(
        "task", F.floor(F.col("lot") / FULL_WINDOW_BUCKETS)
    )
    bucket_offsets = Ordering(["length"], ["lot"], "task").sum_before(
        counts_by_task, F.col("count"), "before"
    )
    with_metadata = chunks.select("*", "_metadata.file_name", "_metadata.row_index")
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lot").orderBy("file_name", "row_index")
        )
        - 1
    )
    with_offsets = with_metadata.join(
        bucket_offsets.select("length", "lot", "before"), ["length", "lot"]
    )
    return with_offsets.select(
        "length", "piece", (F.col("before") + rank_in_bucket).alias("rank")
    )


def _generate_slots(plan: PackingPlan) -> Iterator[tuple]:
    """Yield the chunk rank range, first sequence id and offsets for each distinct length in each combination."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        starts = list(accumulate(lengths[:-1], initial=0))
        for length in dict.fromkeys(lengths):
            offsets = [
                start
                for start, slot_length in zip(starts, lengths, strict=True)
                if slot_length == length
            ]
            yield length, next_rank[length], next_rank[length] + n_sequences * len(
                offsets
            ), first_sequence, offsets
            next_rank[length] += n_sequences * len(offsets)
        first_sequence += n_sequences
