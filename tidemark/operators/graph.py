"""Root ancestors and connected components of linked records, computed in a logarithmic number of iterations.

Each iteration is materialized to shared storage while the job runs. This keeps query plans short and limits
recomputation after an executor loss to one iteration. High-degree nodes are salted across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import TidemarkError
from tidemark.operators.frames import union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize, temporary_tables


def clusters(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the minimum node ID in the connected component) and ``cluster_size`` to ``nodes``.

    ``edges`` is undirected, with columns ``a`` and ``b``. An isolated node forms a cluster of size 1.
    """
    labels = _compute_component_labels(edges)
    summary = labels.groupBy("label").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members = (
        salted_join(labels, summary, ["label"], spread_by=["node"])
        .drop("label")
        .withColumnRenamed("node", node_col)
    )
    return nodes.join(members, node_col, "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", node_col),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def find_root_ancestors(edges: DataFrame) -> DataFrame:
    """Return the ``root`` ancestor of each ``node`` and the number of ``steps`` to it.

    Each input node must have exactly one ``parent``. Uses pointer jumping: in each iteration, an unresolved node
    advances to its ancestor's ancestor, doubling the distance covered.
    """
    with temporary_tables(edges.sparkSession) as write_temp:
        initial = write_temp(
            edges.selectExpr("node", "parent AS root", "1L AS steps", "false AS done")
        )
        pending_df, pending_count, resolved_dfs = initial.read(), initial.rows, []
        while pending_count:
            if len(resolved_dfs) > initial.rows.bit_length():
                raise TidemarkError("the links form a cycle")
            result = write_temp(
                _jump_pointers(pending_df, union_all([pending_df, *resolved_dfs])),
                remaining=F.count_if(~F.col("done")),
            )
            resolved_dfs.append(result.read().filter("done"))
            pending_df, pending_count = (
                result.read().filter("NOT done"),
                result.metrics["remaining"],
            )
        return materialize(
            union_all(resolved_dfs or [pending_df]).drop("done"), "chains"
        ).read()


def _jump_pointers(pending_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    ancestors = pointers_df.select(
        F.col("node").alias("root"), F.struct("root", "steps", "done").alias("further")
    )
    return salted_join(pending_df, ancestors, ["root"], "left").select(
        "node",
        F.coalesce("further.root", "root").alias("root"),
        (F.col("steps") + F.zeroifnull("further.steps")).alias("steps"),
        F.coalesce("further.done", F.lit(True)).alias("done"),
    )


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has an edge.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): nodes are ranked randomly and each merges into the
    first-ranked node among itself and its neighbours, removing a constant fraction of the nodes per iteration.
    """
    with temporary_tables(edges.sparkSession) as write_temp:
        graph, leader_mappings = write_temp(_simplify_edges(edges)), []
        while graph.rows or not leader_mappings:
            leader_mappings.append(
                write_temp(_select_leaders(graph.read(), len(leader_mappings))).read()
            )
            graph = write_temp(
                _simplify_edges(_contract_edges(graph.read(), leader_mappings[-1]))
            )

        labels = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            joined_df = salted_join(
                leaders, labels.toDF("label", "final"), ["label"], "left", ["node"]
            )
            labels = joined_df.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return materialize(labels, "labels").read()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``label`` of the leader it merges into.

    Seed 0 ranks nodes by ID. Edges usually point to their component's minimum ID, so most components then converge
    in one iteration.
    """

    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("label"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined_df = salted_join(
            edges,
            leaders.toDF(endpoint, "label"),
            [endpoint],
            spread_by=[other_endpoint],
        )
        edges = joined_df.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
