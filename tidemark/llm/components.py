"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.steps import Materializer
from tidemark.operators.graph import clusters
from tidemark.sources.scratch import WriteResult

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: WriteResult, materializer: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a ``component_id``, the smallest reachable node id.

    Each task contracts a bounded partition of the edges into star graphs, leaving one edge per node per task.
    Components that span multiple partitions are then merged by graph contraction in Spark.
    """
    num_partitions = ceil(edges.rows / edges_per_task)
    edges_df = edges.read().select("a", "b")
    partitioned_df = (
        edges_df.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    star_edges_df = materializer(
        partitioned_df.mapInArrow(
            _contract_to_stars, "node bigint, component_id bigint"
        )
    ).read()
    if num_partitions <= 1:
        return star_edges_df
    merged_df = clusters(
        star_edges_df.select("node").distinct(), "node", star_edges_df.toDF("a", "b")
    )
    return materializer(
        merged_df.select("node", F.col("cluster_id").alias("component_id"))
    ).read()


def mark_representatives(df: DataFrame, id_column: str) -> DataFrame:
    """Default a null ``component_id`` to the row's own id and flag the smallest id in each component as ``kept``."""
    df = df.withColumn("component_id", F.coalesce("component_id", id_column))
    return df.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def compute_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, given edges (``src``, ``dst``)."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_idx = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
        labels = compute_component_labels(len(nodes), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component_id": nodes[labels]})
