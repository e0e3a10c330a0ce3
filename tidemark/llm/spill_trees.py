"""A forest of random-projection trees with overlapping splits (Dasgupta and Freund, 2008; Liu et al., 2004).

To split a node of any size in Spark, its rows are hash-partitioned across tasks, and the same bounded sample (the
``guide`` rows) is replicated to each. Every task builds the same subtree from it and routes its own rows through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.steps import Materializer, written_steps
from tidemark.llm.vectors import normalize_embeddings
from tidemark.operators.frames import union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import WriteResult

NUM_CANDIDATE_SPLITS = 8
# If every split sends more than this fraction of a node to both children, it is a dense cluster and stays a leaf.
MAX_SPILL_FRACTION = 0.25


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a spill tree forest.

    A vector is assigned to both children if its distance to the split is within ``overlap`` times the typical
    projected distance of two vectors at the link threshold. With the defaults, 1 in 75 splits separates such a pair,
    so a forest 20 levels deep misses about 1 in 100,000.

    Every tree needs its own shuffled copy of the vectors, so the work runs in batches (waves) that each keep about
    ``trees_at_once`` copies on disk. Batching does not affect the results.
    """

    trees: int = 8
    leaf_size: int = 256
    overlap: float = 0.5
    rows_per_task: int = 16_384
    seed: int = 0
    trees_at_once: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.trees_at_once) < 1
            or self.leaf_size < 4
            or self.rows_per_task < 4 * self.leaf_size
        ):
            raise ValueError(
                "a forest needs a tree, leaves of at least 4 vectors, and tasks of at least 4 leaves"
            )

    def waves(self, node_col: str) -> list[Column]:
        """Return one filter on ``node_col`` per batch. Every node matches exactly one filter."""
        n_batches = ceil(self.trees / self.trees_at_once)
        return [
            F.pmod(node_col, F.lit(n_batches)) == batch for batch in range(n_batches)
        ]


def build_forest(
    points: DataFrame,
    link_distance: float,
    config: ForestConfig,
    write_step: Materializer,
) -> DataFrame:
    """Return one row per ``vec_id`` and ``leaf`` it is assigned to. Each ``group`` gets its own trees."""

    def build_level(pending: DataFrame, n_trees: int) -> WriteResult:
        return write_step(
            _build_subtrees(pending, n_trees, link_distance, config),
            open=F.count_if(~F.col("is_leaf")),
        )

    def expand_nodes(open_nodes: DataFrame) -> WriteResult:
        with written_steps(points.sparkSession) as write_batch_step:
            pending = write_batch_step(
                open_nodes.join(points, "vec_id").select("vec_id", "embedding", "node")
            )
            return build_level(pending.read(), n_trees=1)

    # All trees start from the same rows, so their top levels are built together in a single shuffle.
    roots = points.select(
        "vec_id", "embedding", F.xxhash64("group", F.lit(config.seed)).alias("node")
    )
    level, leaves = [build_level(roots, config.trees)], []
    while True:
        nodes = union_all(batch.read() for batch in level)
        leaves.append(
            nodes.filter("is_leaf").select("vec_id", F.col("node").alias("leaf"))
        )
        if not any(batch.metrics["open"] for batch in level):
            return union_all(leaves)
        level = [
            expand_nodes(nodes.filter(~F.col("is_leaf") & in_batch))
            for in_batch in config.waves("node")
        ]


def _build_subtrees(
    pending: DataFrame, n_trees: int, link_distance: float, config: ForestConfig
) -> DataFrame:
    def assign_nodes(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, is_owned, is_sample = (
            shard[name].to_numpy() for name in ("vec_id", "own", "guide")
        )
        is_single_task = shard["tasks"][0].as_py() == 1
        roots = (
            np.random.default_rng(shard["node"][0].as_py() % 2**64)
            .integers(2**63, size=n_trees)
            .tolist()
        )
        terminals = _split_nodes(
            normalize_embeddings(shard["embedding"]),
            is_sample,
            roots,
            link_distance,
            config,
        )
        nodes, rows, dense = zip(
            *((node, rows[is_owned[rows]], dense) for node, rows, dense in terminals),
            strict=True,
        )
        sizes = [*map(len, rows)]
        is_leaf = np.repeat(dense, sizes) | is_single_task
        return pa.table(
            {
                "vec_id": ids[np.concatenate(rows)],
                "node": np.repeat(nodes, sizes),
                "is_leaf": is_leaf,
            }
        )

    task_counts = pending.groupBy("node").agg(
        F.ceil(F.count("*") / config.rows_per_task).alias("tasks")
    )
    owner_task = F.pmod(F.xxhash64("vec_id", "node"), "tasks")
    task_ids = F.when(
        owner_task == 0, F.sequence(F.lit(0), F.col("tasks") - 1)
    ).otherwise(F.array(owner_task))
    shards = salted_join(
        pending, task_counts, ["node"], spread_by=["vec_id"]
    ).withColumn("task", F.explode(task_ids))
    shards = shards.withColumns(
        {"own": F.col("task") == owner_task, "guide": owner_task == 0}
    )
    return shards.groupBy("node", "task").applyInArrow(
        assign_nodes, "vec_id bigint, node bigint, is_leaf boolean"
    )


def _split_nodes(
    vectors: np.ndarray,
    is_sample: np.ndarray,
    roots: list[int],
    link_distance: float,
    config: ForestConfig,
) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Split nodes until each has at most ``leaf_size`` sampled vectors or is too dense to split.

    Yields each terminal node's id, its row indices, and whether it is too dense to split.
    """
    margin = config.overlap * link_distance
    stack = [(root, np.arange(len(vectors))) for root in roots]
    while stack:
        node, rows = stack.pop()
        sample = vectors[rows[is_sample[rows]]]
        if len(sample) <= config.leaf_size:
            yield node, rows, False
            continue
        rng = np.random.default_rng(node)
        directions = rng.standard_normal((NUM_CANDIDATE_SPLITS, vectors.shape[1]))
        projections = np.sort(directions @ sample.T, axis=1)
        third = len(sample) // 3
        thresholds = projections[
            np.arange(NUM_CANDIDATE_SPLITS),
            rng.integers(third, len(sample) - third, NUM_CANDIDATE_SPLITS),
        ]
        spill_fractions = (np.abs(projections - thresholds[:, None]) <= margin).mean(
            axis=1
        )
        best = spill_fractions.argmin()
        if spill_fractions[best] > MAX_SPILL_FRACTION:
            yield node, rows, True
            continue
        offsets = vectors[rows] @ directions[best] - thresholds[best]
        children = rng.integers(2**63, size=2).tolist()
        stack += zip(
            children, (rows[offsets <= margin], rows[offsets >= -margin]), strict=True
        )
