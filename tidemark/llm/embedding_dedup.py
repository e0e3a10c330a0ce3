"""Near-duplicate detection for embeddings using a random projection forest."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import from_arrow_lists, compute_intersection_sizes
from tidemark.llm.components import (
    find_connected_components,
    compute_component_labels,
    mark_representatives,
)
from tidemark.llm.spill_trees import ForestConfig, build_forest
from tidemark.llm.steps import written_steps
from tidemark.llm.vectors import normalize_embeddings, filter_valid_vectors
from tidemark.operators.frames import union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

VECTORS_PER_BLOCK = 1024


def near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    forest_config: ForestConfig = ForestConfig(),
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster vectors that have the same ``label`` and a double-precision cosine similarity of at least ``min_cosine``.

    Exact duplicates are collapsed first. The remaining vectors are compared block by block within each leaf of the
    forest. Tasks emit counts and star edges instead of all pairs, so shuffles stay small even for dense clusters.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other vectors matched directly),
    ``component_id`` (the smallest reachable id) and ``kept`` (true for that id). A vector never matches if its label
    is null, or if it is null, empty, all zeros or contains a null or non-finite element. Vectors with different
    dimensions are not compared. Rows with a null id are kept with a null ``component_id``; rows that share an id
    count as one vector. Other columns are ignored.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must lie from -1 to below 1")
    valid_df = filter_valid_vectors(
        vectors_df.filter(F.col("label").isNotNull()), "label"
    )
    with written_steps(vectors_df.sparkSession) as materializer:
        valid_df = materializer(
            valid_df.withColumn("group", F.xxhash64("label", F.size("embedding"))).drop(
                "label"
            )
        ).read()
        dedup_keys = ["group", "embedding"]
        distinct_df = materializer(
            valid_df.groupBy(*dedup_keys).agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        ).read()

        leaves_df = build_forest(
            distinct_df, sqrt(2 - 2 * min_cosine), forest_config, materializer
        )
        tiles_df = _build_tiles(
            materializer(
                _assign_leaf_blocks(distinct_df, leaves_df, vectors_per_block)
            ).read()
        )
        matches_df = union_all(
            materializer(
                _compare_tiles(tiles_df.filter(batch_filter), min_cosine)
            ).read()
            for batch_filter in forest_config.waves("leaf")
        )
        components_df = find_connected_components(
            materializer(
                matches_df.selectExpr("vec_id AS a", "least AS b").filter("a != b")
            ),
            materializer,
        )
        assignments_df = (
            distinct_df.join(
                matches_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
                "vec_id",
                "left",
            )
            .join(components_df.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                *dedup_keys,
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"),
            )
        )
        duplicates_df = salted_join(
            valid_df,
            assignments_df.filter("n_links > 0"),
            dedup_keys,
            spread_by=["vec_id"],
        ).drop(*dedup_keys)
        result_df = vectors_df.select(
            F.col("vec_id").cast("bigint").alias("vec_id")
        ).join(duplicates_df, "vec_id", "left")
        result_df = mark_representatives(
            result_df.withColumn("n_links", F.zeroifnull("n_links")), "vec_id"
        )
        return materialize(result_df, "near-duplicate-vectors").read()


def _assign_leaf_blocks(
    vectors_df: DataFrame, leaves_df: DataFrame, vectors_per_block: int
) -> DataFrame:
    """Add a ``homes`` array listing each ``leaf`` a vector belongs to and the number of ``blocks`` in that leaf."""
    block_counts_df = leaves_df.groupBy("leaf").agg(
        F.ceil(F.count("*") / vectors_per_block).alias("blocks")
    )
    leaf_blocks_df = salted_join(
        leaves_df, block_counts_df, ["leaf"], spread_by=["vec_id"]
    )
    memberships_df = leaf_blocks_df.groupBy("vec_id").agg(
        F.collect_list(F.struct("leaf", "blocks")).alias("homes")
    )
    return vectors_df.join(memberships_df, "vec_id").select(
        "vec_id", "embedding", "copies", "homes"
    )


def _build_tiles(assigned_df: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (leaf and block pair) it belongs to.

    ``lesser_leaves`` lists the vector's leaves that have a smaller id than the tile's leaf.
    """
    exploded_df = assigned_df.select("*", F.inline("homes"))
    exploded_df = exploded_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block = F.pmod(F.xxhash64("vec_id"), "blocks")
    return exploded_df.select(
        "leaf",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        block.alias("block"),
        "vec_id",
        "embedding",
        "copies",
        F.filter("homes.leaf", lambda other_leaf: other_leaf < F.col("leaf")).alias(
            "lesser_leaves"
        ),
    )


def _compare_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the vectors in each tile and return one row per tile and matched ``vec_id``.

    ``links`` is the vector's match count in the tile, including exact copies of its matches, and ``least`` is the
    smallest id reachable within the tile. A pair can share multiple leaves, so it is counted only in the one with
    the smallest id. Counts can therefore be summed across tiles without double counting.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, copy_counts, block_ids = (
            tile[name].to_numpy() for name in ("vec_id", "copies", "block")
        )
        low_block = tile["low"][0].as_py()
        high_block = tile["high"][0].as_py()
        left_idx = np.flatnonzero(block_ids == low_block)
        right_idx = np.flatnonzero(block_ids == high_block)
        unit_vectors = normalize_embeddings(tile["embedding"])
        is_match = unit_vectors[left_idx] @ unit_vectors[right_idx].T >= min_cosine
        if low_block == high_block:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            prior_leaves = from_arrow_lists(tile["lesser_leaves"])
            is_match &= (
                compute_intersection_sizes(
                    [prior_leaves[row] for row in left_idx],
                    [prior_leaves[row] for row in right_idx],
                )
                == 0
            )
        rows, columns = np.nonzero(is_match)
        src, dst = left_idx[rows], right_idx[columns]
        match_counts = np.bincount(src, copy_counts[dst], len(ids)) + np.bincount(
            dst, copy_counts[src], len(ids)
        )
        component_ids = ids[compute_component_labels(len(ids), src, dst)]
        return pa.table(
            {
                "vec_id": ids,
                "links": match_counts.astype(np.int64),
                "least": component_ids,
            }
        ).filter(pa.array(match_counts > 0))

    return tiles_df.groupBy("leaf", "low", "high").applyInArrow(
        compare_tile, "vec_id bigint, links bigint, least bigint"
    )
