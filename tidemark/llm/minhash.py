"""Cluster near-duplicate documents using MinHash LSH buckets and star graphs of candidate edges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.llm.arrays import (
    from_arrow_lists,
    compute_intersection_sizes,
    slices,
    to_arrow_lists,
)
from tidemark.llm.components import (
    find_connected_components,
    compute_component_labels,
    mark_representatives,
)
from tidemark.llm.shingles import OnePermutationHasher, compute_shingle_set
from tidemark.llm.steps import Materializer, written_steps
from tidemark.operators.frames import ensure_parallelism
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

DIGEST_COLUMNS = ["digest", "second_digest"]
# Documents with more shingles than this count proportionally more towards a block's size.
TYPICAL_SET_SIZE = 1000


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents of similarity s share no bucket with probability (1 - s ** rows_per_band) ** bands. With the
    defaults, this false-negative rate is 1 in 10,000 at the threshold and 1 in 3 million at 0.8.
    """

    words_per_shingle: int = 5
    threshold_percent: int = 75
    bands: int = 64
    rows_per_band: int = 7
    documents_per_block: int = 1000
    seed: int = 0

    def similar(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Check if two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.threshold_percent * (
            total_size - intersection_size
        )


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents whose shingle sets are connected by a Jaccard similarity at or above the threshold.

    1. Deduplicate documents with identical shingle sets, keeping the minimum id.
    2. Bucket documents by each signature band, and compare each only with its bucket's centre (the minimum id).
    3. Documents that share a bucket but end up in different components may still be similar. Compare them exactly,
       in blocks, so that no edge within a bucket is missed.

    Every edge is verified against the full shingle sets. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in the connected component) and ``kept`` (true for that id). Texts that are null
    or have no words never match. Rows with a null id never match either, and are kept with a null component. Rows with
    the same id form one node, which can match through any of their texts. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    with written_steps(docs.sparkSession) as hold:
        sketches = hold(_compute_sketches(ensure_parallelism(texts), settings)).read()
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = hold(
            valid_sketches.groupBy(*DIGEST_COLUMNS).agg(
                F.min("doc_id").alias("original"), F.first("buckets").alias("buckets")
            )
        ).read()
        exact_matches = salted_join(
            valid_sketches.select(*DIGEST_COLUMNS, "doc_id"),
            representatives.drop("buckets"),
            DIGEST_COLUMNS,
            "inner",
            ["doc_id"],
        )

        candidate_edges = hold(_build_candidate_edges(representatives)).read()
        candidate_ids = candidate_edges.select(
            F.explode(F.array("centre", "doc_id")).alias("doc_id")
        ).distinct()
        # A shuffle hash join on the ids avoids sorting the texts and gives the same plan at any data size.
        shingle_sets = hold(
            _compute_shingle_sets(
                texts.join(candidate_ids.hint("shuffle_hash"), "doc_id").distinct(),
                settings,
            )
        ).read()
        initial_components = find_connected_components(
            hold(_verify_candidate_edges(candidate_edges, shingle_sets, settings)), hold
        )

        missed_edges = _find_missed_edges(
            candidate_edges, initial_components, shingle_sets, settings, hold
        )
        edges = initial_components.union(missed_edges).union(
            exact_matches.select("doc_id", "original")
        )
        components = find_connected_components(
            hold(edges.toDF("a", "b").filter("a != b")), hold
        ).withColumnRenamed("node", "doc_id")
        labelled_docs = sketches.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        return materialize(
            mark_representatives(labelled_docs, "doc_id"), "near-duplicates"
        ).read()


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and LSH bucket in each band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(
            settings.bands, settings.rows_per_band, settings.seed
        )
        for batch in slices(batches):
            shingle_sets = [
                compute_shingle_set(text, settings.words_per_shingle)
                for text in batch["text"].to_pylist()
            ]
            digests = np.frombuffer(
                b"".join(map(xxh3_128_digest, shingle_sets)), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": digests[0::2],
                    "second_digest": digests[1::2],
                    "buckets": to_arrow_lists(
                        [hasher.buckets(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest bigint, second_digest bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_candidate_edges(representatives: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``centre`` of each of its buckets, giving at most one candidate edge per band."""
    entries = representatives.select(
        F.col("original").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    centres = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("documents")
    )
    candidate_edges = salted_join(
        entries, centres.filter("documents > 1"), ["bucket"], spread_by=["doc_id"]
    )
    return (
        candidate_edges.filter("doc_id != centre").select("centre", "doc_id").distinct()
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = [
                compute_shingle_set(text, settings.words_per_shingle)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [*map(len, shingle_sets)],
                    "shingles": to_arrow_lists(shingle_sets),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id bigint, size bigint, shingles array<bigint>"
    )


def _verify_candidate_edges(
    candidate_edges: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the candidate edges (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection_sizes, total_sizes = np.zeros((2, batch.num_rows), np.int64)
            for row, pair in enumerate(
                zip(
                    from_arrow_lists(batch["shingles"]),
                    from_arrow_lists(batch["theirs"]),
                    strict=True,
                )
            ):
                merged = np.sort(np.concatenate(pair).view(np.uint64), kind="stable")
                intersection_sizes[row], total_sizes[row] = np.count_nonzero(
                    merged[1:] == merged[:-1]
                ), len(merged)
            edges = pa.record_batch({"a": batch["centre"], "b": batch["doc_id"]})
            yield edges.filter(
                pa.array(settings.similar(intersection_sizes, total_sizes))
            )

    centres = shingle_sets.select(
        F.col("doc_id").alias("centre"), F.col("shingles").alias("theirs")
    )
    pairs = salted_join(
        candidate_edges, centres, ["centre"], spread_by=["doc_id"]
    ).join(shingle_sets.drop("size"), "doc_id")
    return pairs.mapInArrow(verify_batches, "a bigint, b bigint")


def _find_missed_edges(
    candidate_edges: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    hold: Materializer,
) -> DataFrame:
    """Find the edges within a bucket that were missed by comparing documents only with its centre.

    A star graph can only miss an edge if its leaves span multiple components. These stars are grouped by their most
    common component, so each document is processed once per group instead of once per bucket. ``family`` is the group
    key (that component's id), and ``stray`` flags the outliers: members that belong to a different component.
    """
    labelled_edges = candidate_edges.join(
        components.toDF("doc_id", "component_id"), "doc_id", "left"
    )
    labelled_edges = hold(
        labelled_edges.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    ).read()
    multi_component_stars = (
        labelled_edges.groupBy("centre", "component_id")
        .count()
        .groupBy("centre")
        .agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias("family"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    members = salted_join(
        labelled_edges, multi_component_stars, ["centre"], spread_by=["doc_id"]
    ).select("family", "doc_id", "component_id")
    members = members.distinct().join(shingle_sets.select("doc_id", "size"), "doc_id")
    members = hold(
        members.withColumn("stray", F.col("component_id") != F.col("family"))
    ).read()
    block_counts = hold(_count_blocks(members, settings), most=F.max("stray_blocks"))
    if (block_counts.metrics["most"] or 0) > 1:
        large_group_members = salted_join(
            members,
            block_counts.read().filter("stray_blocks > 1"),
            ["family"],
            spread_by=["doc_id"],
        )
        prunable_members = _find_prunable_members(
            hold(large_group_members.join(shingle_sets.drop("size"), "doc_id")).read(),
            settings,
        )
        members = hold(
            members.join(prunable_members, ["family", "doc_id"], "left_anti")
        ).read()
        block_counts = hold(_count_blocks(members, settings))
    return _compare_in_blocks(
        salted_join(members, block_counts.read(), ["family"], spread_by=["doc_id"]),
        shingle_sets,
        settings,
    )


def _count_blocks(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the outlier and core block counts and the minimum shingle set size of each group that has outliers."""
    block_fraction = (
        F.greatest(F.col("size") / TYPICAL_SET_SIZE, F.lit(1))
        / settings.documents_per_block
    )
    counts = members.groupBy("family").agg(
        F.ceil(F.sum(F.when(F.col("stray"), block_fraction))).alias("stray_blocks"),
        F.ceil(F.sum(F.when(~F.col("stray"), block_fraction).otherwise(0))).alias(
            "core_blocks"
        ),
        F.min("size").alias("smallest"),
    )
    return counts.filter("stray_blocks > 0")


def _find_prunable_members(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Find members that share too few shingles with the other components in their group to meet the threshold.

    This prunes large groups of documents that share only a template in linear time.
    """
    join_keys = ["family", "shingle"]
    shingles = members.withColumn("shingle", F.explode("shingles")).drop("shingles")
    flagged_shingles = shingles.groupBy(*join_keys).agg(
        (F.min("component_id") < F.max("component_id")).alias("shared")
    )
    counts = (
        salted_join(
            shingles, flagged_shingles.filter("shared"), join_keys, "left", ["doc_id"]
        )
        .groupBy("family", "doc_id")
        .agg(
            F.count("shared").alias("shared"),
            F.min("size").alias("size"),
            F.min("smallest").alias("smallest"),
        )
    )
    best_case_match_size = F.greatest("shared", "smallest")
    return counts.filter(
        ~settings.similar(F.col("shared"), F.col("size") + best_case_match_size)
    )


def _compare_in_blocks(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each outlier with every member of its group, with each task handling one pair of blocks at a time.

    Returns star graph edges that give the same connected components as the full set of matching pairs.
    """

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        ids = block_pair["doc_id"].to_numpy()
        shingles = from_arrow_lists(block_pair["shingles"])
        sizes = np.array([*map(len, shingles)])
        block_ids = block_pair["block"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == block_pair[side][0].as_py())
            for side in ("low", "high")
        )
        labels = np.arange(len(ids))
        if len(left) and len(right):
            intersection_sizes = compute_intersection_sizes(
                [shingles[row] for row in left], [shingles[row] for row in right]
            )
            rows, columns = np.nonzero(
                settings.similar(intersection_sizes, sizes[left, None] + sizes[right])
            )
            labels = compute_component_labels(len(ids), left[rows], right[columns])
        return pa.table({"a": ids, "b": ids[labels]})

    n_outlier_blocks = F.col("stray_blocks")
    n_blocks = F.col("stray_blocks") + F.col("core_blocks")
    core_block = n_outlier_blocks + F.pmod(F.xxhash64("doc_id"), F.col("core_blocks"))
    assignments = members.select(
        "family",
        "doc_id",
        F.when(F.col("stray"), F.pmod(F.xxhash64("doc_id"), n_outlier_blocks))
        .otherwise(core_block)
        .alias("block"),
        F.when(F.col("stray"), n_blocks).otherwise(n_outlier_blocks).alias("partners"),
    )
    block_pairs = assignments.join(shingle_sets, "doc_id").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    block_pairs = block_pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    block_pairs = block_pairs.select(
        "family", "low", "high", "block", "doc_id", "shingles"
    )
    return block_pairs.groupBy("family", "low", "high").applyInArrow(
        compare_block_pair, "a bigint, b bigint"
    )
