"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index with calibrated recall."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.multi_index import MultiIndex, build_index, sample_by_id
from tidemark.llm.steps import written_steps
from tidemark.llm.vectors import normalize_embeddings, filter_valid_vectors
from tidemark.operators.frames import ensure_parallelism, union_all
from tidemark.session import get_shuffle_partitions, create_local_df
from tidemark.sources.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Well above the floating-point error caused by summing the same dot product in a different order.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count, target recall and memory limits for a search.

    The codebooks are fitted on at most ``fitting_sample`` vectors. At most ``calibration_queries`` queries are also
    answered by brute force, to measure how many entries must be reranked to reach ``target_recall``.
    """

    neighbours: int = 5
    target_recall: float = 0.97
    fitting_sample: int = 16_384
    calibration_queries: int = 200
    rows_per_task: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if self.neighbours < 1 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "neighbours must be positive, and target_recall above 0 and at most 1"
            )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the top-k vectors by cosine similarity for each query, excluding the query's own ``vec_id``.

    Every vector is indexed. Each query probes cells in order of distance until it has enough candidates, which are
    reranked by exact cosine similarity in double precision. The search depth is calibrated on the data: clustered
    embeddings need few candidates, while unstructured vectors need about half of the index.

    Returns ``query_id``, ``rank`` (1-based, ties broken by lowest id), ``vec_id`` and ``score``. A query with fewer
    than k candidates gets all of them. Rows are skipped if their id is null or their ``embedding`` is null, empty,
    zero or has a null or non-finite component. Rows are deduplicated by id. A query is compared only with vectors of
    the same dimension. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with written_steps(spark) as write_step:
        vectors, queries = (
            write_step(filter_valid_vectors(df)).read() for df in (vectors, queries)
        )
        n_vectors, n_queries = (
            dict(df.groupBy(F.size("embedding")).count().collect())
            for df in (vectors, queries)
        )
        results = [create_local_df(spark, [], NEIGHBOURS_SCHEMA)]
        for dim in sorted(n_vectors.keys() & n_queries.keys()):
            dim_vectors, dim_queries = (
                df.filter(F.size("embedding") == dim) for df in (vectors, queries)
            )
            index, entries = build_index(
                dim_vectors,
                n_vectors[dim],
                settings.fitting_sample,
                settings.seed,
                write_step,
            )
            query_sample = sample_by_id(
                dim_queries, n_queries[dim], settings.calibration_queries, settings.seed
            )
            depth = _calibrate_search_depth(
                index, entries, query_sample.toArrow(), settings
            )
            probes = write_step(
                _visits(ensure_parallelism(dim_queries), index, depth)
            ).read()
            results.append(_rerank_candidates(probes, entries, index, settings))
        return materialize(
            _select_top_k(union_all(results), settings.neighbours), "neighbours"
        ).read()


class _TopKCandidates:
    """Running top-k candidates for each query in a batch."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._query_ids = queries["vec_id"].to_numpy()
        self._units = normalize_embeddings(queries["embedding"])
        self._scores = np.full((queries.num_rows, k), -np.inf)
        self._ids = np.zeros(self._scores.shape, np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, unit_vectors: np.ndarray
    ) -> None:
        """Score ``unit_vectors`` against the queries at ``query_indices`` and update their top-k candidates."""
        k = self._scores.shape[1]
        chunk_size = ceil(2**20 / len(query_indices))
        for start in range(0, len(ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            max_scores = (self._units[query_indices] @ unit_vectors[chunk].T).max(
                axis=1
            )
            rows = query_indices[
                max_scores >= self._scores[query_indices, -1] - SCORE_TOLERANCE
            ]
            # Unlike the faster matrix product, this sums every pair in the same order, so equal vectors tie exactly.
            scores = np.einsum("qd,vd->qv", self._units[rows], unit_vectors[chunk])
            scores[self._query_ids[rows, None] == ids[chunk]] = -np.inf
            merged_ids = np.hstack(
                [self._ids[rows], np.broadcast_to(ids[chunk], scores.shape)]
            )
            merged = np.hstack([self._scores[rows], scores])
            order = np.lexsort((merged_ids, -merged))[:, :k]
            self._scores[rows], self._ids[rows] = (
                np.take_along_axis(arr, order, 1) for arr in (merged, merged_ids)
            )

    def found(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self._scores > -np.inf)
        return pa.record_batch(
            {
                "query_id": self._query_ids[rows],
                "vec_id": self._ids[rows, ranks],
                "score": self._scores[rows, ranks],
            }
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query across all tasks. Spark also applies the limit before the shuffle."""
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _calibrate_search_depth(
    index: MultiIndex, entries: DataFrame, sample: pa.Table, settings: SearchSettings
) -> int:
    """Return the number of entries to rerank per query for the sampled queries to reach the target recall."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(sample, settings.neighbours)
        for batch in slices(batches):
            top_k.offer(
                np.arange(sample.num_rows),
                batch["vec_id"].to_numpy(),
                normalize_embeddings(batch["embedding"]),
            )
        yield top_k.found()

    ground_truth = _select_top_k(
        entries.mapInArrow(search_brute_force, NEIGHBOURS_SCHEMA), settings.neighbours
    )
    cells = (
        entries.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "row", "column")
        .collect()
    )
    vectors = dict(
        zip(
            sample["vec_id"].to_pylist(),
            normalize_embeddings(sample["embedding"]),
            strict=True,
        )
    )
    depths = np.array(
        [
            index.entries_to_reach(vectors[query_id], row, col)
            for query_id, row, col in cells
        ]
        or [0]
    )
    depth = max(
        int(np.quantile(depths, settings.target_recall, method="higher")),
        settings.neighbours + 1,
    )
    log.info(
        "reranking %d of %d entries: recall %.3f",
        depth,
        index.cell_sizes.sum(),
        np.mean(depths <= depth),
    )
    return depth


def _visits(queries: DataFrame, index: MultiIndex, depth: int) -> DataFrame:
    """Emit each query once per index ``row`` that it probes, with the ``columns`` of the probed cells in that row."""
    broadcast_index = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.cell_sizes)
    )

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for position, query in enumerate(normalize_embeddings(batch["embedding"])):
                cells = MultiIndex(*broadcast_index.value).nearest_cells(query, depth)
                repeated = batch.take([position] * len(cells)).append_column(
                    "row", pa.array(cells.keys())
                )
                yield repeated.append_column("columns", pa.array(cells.values()))

    return queries.mapInArrow(
        probe_cells, f"{queries.schema.toDDL()}, row bigint, columns array<bigint>"
    )


def _rerank_candidates(
    probes: DataFrame, entries: DataFrame, index: MultiIndex, settings: SearchSettings
) -> DataFrame:
    """Return each query's top-k entries per tile, where a tile is an (index row, entry block, query block) group."""

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({})
        top_k = _TopKCandidates(queries, settings.neighbours)
        vectors = normalize_embeddings(candidates["embedding"])
        ids = candidates["vec_id"].to_numpy()
        columns = candidates["column"].to_numpy()
        probed_columns = pc.list_flatten(queries["columns"]).to_numpy()
        query_indices = pc.list_parent_indices(queries["columns"]).to_numpy()
        for column in np.intersect1d(columns, probed_columns):
            top_k.offer(
                query_indices[probed_columns == column],
                ids[columns == column],
                vectors[columns == column],
            )
        return pa.table(top_k.found())

    def count_blocks_per_row(sizes: list[int]) -> Column:
        return F.lit([max(1, ceil(size / settings.rows_per_task)) for size in sizes])[
            F.col("row").cast("int")
        ]

    queries_per_row = dict(probes.groupBy("row").count().collect())
    query_blocks = count_blocks_per_row(
        [queries_per_row.get(row, 0) for row in range(len(index.cell_sizes))]
    )
    entry_blocks = count_blocks_per_row(index.cell_sizes.sum(axis=1).tolist())

    def group_by_tile(
        df: DataFrame, salt_col: str, salts: Column, replica_col: str, replicas: Column
    ) -> GroupedData:
        df = df.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salts).cast("int"))
        df = df.withColumn(replica_col, F.explode(F.sequence(F.lit(0), replicas - 1)))
        tile_keys = ["row", "entry_block", "query_block"]
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    grouped_queries = group_by_tile(
        probes, "query_block", query_blocks, "entry_block", entry_blocks
    )
    grouped_entries = group_by_tile(
        entries, "entry_block", entry_blocks, "query_block", query_blocks
    )
    return grouped_queries.cogroup(grouped_entries).applyInArrow(
        rerank, NEIGHBOURS_SCHEMA
    )
