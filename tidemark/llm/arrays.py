"""Conversions between Arrow columns and NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

ROWS_PER_SLICE = 1024


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into small slices to limit memory use when converting them to Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def to_arrow_lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert one or more arrays of 64-bit hashes to an Arrow column of Spark type ``array<bigint>``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def from_arrow_lists(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row. The column must not contain nulls."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.values.to_numpy()
    return [values[start:end] for start, end in pairwise(list_array.offsets.to_numpy())]


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], block_size: int = 4096
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets in ``left`` and ``right`` by multiplying indicator matrices."""
    values = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(*values)
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return counts

    def get_coordinates(
        sets: Sequence[np.ndarray], flat_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        columns = np.searchsorted(common, flat_values).clip(max=len(common) - 1)
        is_common = common[columns] == flat_values
        return (
            np.repeat(np.arange(len(sets)), [*map(len, sets)])[is_common],
            columns[is_common],
        )

    def build_matrix(
        num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        in_block = (start <= columns) & (columns < start + block_size)
        indicators = np.zeros(
            (num_rows, min(block_size, len(common) - start)), np.float32
        )
        indicators[rows[in_block], columns[in_block] - start] = 1
        return indicators

    left_coords = get_coordinates(left, values[0])
    right_coords = get_coordinates(right, values[1])
    for start in range(0, len(common), block_size):
        counts += (
            build_matrix(len(left), *left_coords, start)
            @ build_matrix(len(right), *right_coords, start).T
        ).astype(np.int64)
    return counts
