"""An inverted multi-index over unit-normalized vectors (Babenko and Lempitsky, 2012).

Each vector is split into two subspaces, each quantized with its own codebook. The two codes give the row and column of
the vector's cell. The distance from a query to a cell is the sum of the two subspace distances.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.steps import Materializer
from tidemark.llm.vectors import normalize_embeddings

VECTORS_PER_CELL = 32
MAX_CENTROIDS = 1024
K_MEANS_ITERATIONS = 10


@dataclass(frozen=True)
class MultiIndex:
    """The two codebooks and the vector count of each cell. The index size is bounded by ``MAX_CENTROIDS``."""

    codebooks: tuple[np.ndarray, np.ndarray]
    cell_sizes: np.ndarray

    def nearest_cells(
        self, query: np.ndarray, entries_needed: int
    ) -> dict[int, list[int]]:
        """Return the nearest cells that together hold at least ``entries_needed`` entries, as columns keyed by row.

        Both codebooks are sorted by distance to the query. A min-heap holds the search frontier of the grid, so only
        cells adjacent to a visited cell are evaluated.
        """
        distances = [
            subspace[0]
            for subspace in compute_subspace_distances(self.codebooks, query[None])
        ]
        rows, columns = (np.argsort(subspace).tolist() for subspace in distances)
        row_distances, column_distances = (
            np.sort(subspace).tolist() for subspace in distances
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        columns_by_row = {}
        while frontier and entries_needed > 0:
            _, row, column = heapq.heappop(frontier)
            if size := self.cell_sizes.item(rows[row], columns[column]):
                columns_by_row.setdefault(rows[row], []).append(columns[column])
                entries_needed -= size
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
        return columns_by_row

    def entries_to_reach(self, query: np.ndarray, row: int, column: int) -> int:
        """Return the minimum number of entries for which ``nearest_cells`` is guaranteed to include this cell."""
        row_distances, column_distances = compute_subspace_distances(
            self.codebooks, query[None]
        )
        distances = row_distances.T + column_distances
        return (
            int(
                self.cell_sizes[distances <= distances[row, column]].sum()
                - self.cell_sizes[row, column]
            )
            + 1
        )


def build_index(
    vectors: DataFrame, n_vectors: int, sample_size: int, seed: int, hold: Materializer
) -> tuple[MultiIndex, DataFrame]:
    """Fit the codebooks on at most ``sample_size`` vectors, then assign every vector a ``row`` and a ``column``."""
    sample = np.unique(
        normalize_embeddings(
            sample_by_id(vectors, n_vectors, sample_size, seed).toArrow()["embedding"]
        ),
        axis=0,
    )
    n_centroids = min(
        ceil(sqrt(n_vectors / VECTORS_PER_CELL)), MAX_CENTROIDS, len(sample)
    )
    rng = np.random.default_rng(seed)
    codebooks = tuple(
        _fit_k_means(subvectors, n_centroids, rng)
        for subvectors in np.array_split(sample, 2, axis=1)
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, column = (
                distances.argmin(axis=1)
                for distances in compute_subspace_distances(
                    codebooks, normalize_embeddings(batch["embedding"])
                )
            )
            yield batch.append_column("row", pa.array(row)).append_column(
                "column", pa.array(column)
            )

    schema = f"{vectors.schema.toDDL()}, row bigint, column bigint"
    entries = hold(vectors.mapInArrow(quantize_batches, schema)).read()
    cells = entries.groupBy("row", "column").count().toArrow()
    cell_sizes = np.zeros((n_centroids, n_centroids), np.int64)
    cell_sizes[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
        "count"
    ].to_numpy()
    return MultiIndex(codebooks, cell_sizes), entries


def sample_by_id(
    vectors: DataFrame, n_vectors: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` vectors by a hash of the id. Filtering before the sort keeps the shuffle small."""
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n_vectors))
    return (
        vectors.filter(sample_key < 2 * sample_size + 32)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )


def compute_subspace_distances(
    codebooks: tuple[np.ndarray, ...], unit_vectors: np.ndarray
) -> list[np.ndarray]:
    """Return a distance matrix of shape (vectors, centroids) for each of the two subspaces."""
    return [
        _centroid_distances(subvectors, codebook)
        for subvectors, codebook in zip(
            np.array_split(unit_vectors, 2, axis=1), codebooks, strict=True
        )
    ]


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus each point's squared norm, which does not affect the ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    for _ in range(K_MEANS_ITERATIONS):
        chunks = np.array_split(points, ceil(len(points) / 2048))
        labels = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / sizes.clip(min=1), centroids)
    return centroids
