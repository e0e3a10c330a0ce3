"""Tests for embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tidemark.llm import jobs
from tidemark.llm.embedding_dedup import near_duplicate_vectors
from tidemark.llm.multi_index import MultiIndex, compute_subspace_distances
from tidemark.llm.neighbours import SearchSettings, nearest_neighbours
from tidemark.llm.spill_trees import ForestConfig

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def cosine_similarity_matrix(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -2)
    return similarity


def compute_recall(results, points):
    similarity = cosine_similarity_matrix(points)
    assert [row.score for row in results] == pytest.approx(
        [similarity[row.query_id, row.vec_id] for row in results], 1e-12
    )
    return np.mean(
        [row.score >= np.sort(similarity[row.query_id])[-5] - 1e-12 for row in results]
    )


@pytest.mark.parametrize(
    ("forest", "vectors_per_block"),
    [
        (ForestConfig(leaf_size=32, trees_at_once=8), 1024),
        (ForestConfig(leaf_size=32, rows_per_task=200), 64),
    ],
)
def test_near_duplicate_counts_and_clusters_match_brute_force(
    frame, forest, vectors_per_block
):
    rng = np.random.default_rng(1)
    base_points = rng.standard_normal((500, 32))
    near_threshold = base_points[:200] + 0.2 * rng.standard_normal((200, 32))
    cluster = base_points[0] + 0.13 * rng.standard_normal((250, 32))
    points = rng.permutation(
        np.vstack(
            [
                base_points,
                near_threshold,
                cluster,
                cluster[:20],
                cluster[:20],
                3 * cluster[:10],
            ]
        )
    )
    labels = (rng.random(len(points)) < 0.15).astype(int)

    adjacency = (cosine_similarity_matrix(points) >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(points))
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        *zip(range(len(points)), points.tolist(), labels.tolist(), strict=True),
    )
    assert (
        collect_sorted_rows(
            near_duplicate_vectors(vectors_df, 0.98, forest, vectors_per_block)
        )
        == expected
    )


def test_dedup_leaves_invalid_and_incomparable_vectors_unmatched(frame):
    duplicates = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
    ]
    unmatched = [
        (4, [1.0, 1.0], 1),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 0),
    ]
    unmatched += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2, 8)
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            frame(VECTORS_SCHEMA, (None, [1.0, 1.0], 0), *duplicates, *unmatched)
        )
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched),
    ]
    assert near_duplicate_vectors(frame(VECTORS_SCHEMA)).isEmpty()


def test_cells_are_probed_in_order_of_summed_subspace_distance():
    rng = np.random.default_rng(2)
    index = MultiIndex(
        (rng.standard_normal((9, 3)), rng.standard_normal((9, 2))),
        rng.integers(0, 4, (9, 9)),
    )
    query = rng.standard_normal(5)
    row_distances, column_distances = compute_subspace_distances(
        index.codebooks, query[None]
    )
    sorted_cells = [
        divmod(cell, 9)
        for cell in np.argsort(row_distances.T + column_distances, axis=None).tolist()
    ]
    non_empty_cells = [cell for cell in sorted_cells if index.cell_sizes[cell]]
    for rank, cell in enumerate(non_empty_cells, 1):
        probed = index.nearest_cells(query, index.entries_to_reach(query, *cell))
        assert {
            (row, column) for row, columns in probed.items() for column in columns
        } == set(non_empty_cells[:rank])


@pytest.mark.parametrize(("spread", "most_reranked"), [(0.3, 0.1), (100.0, 0.8)])
def test_queries_outside_calibration_set_meet_target_recall(
    frame, caplog, spread, most_reranked
):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((40, 16)).repeat(
        75, axis=0
    ) + spread * rng.standard_normal((3000, 16))
    vectors_df = frame(
        "vec_id bigint, embedding array<double>", *enumerate(points.tolist())
    )
    settings = SearchSettings(
        fitting_sample=1000, calibration_queries=60, rows_per_task=150
    )
    with caplog.at_level("INFO", "tidemark.llm.neighbours"):
        results = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), settings
        ).collect()
    assert len(results) == 3000
    assert compute_recall(results, points) >= 0.9
    assert caplog.records[-1].args[0] <= most_reranked * 3000


def test_sample_embeddings_meet_target_recall(spark, sample_folder):
    points = np.array(
        pq.read_table(f"{sample_folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = jobs.neighbour_search(spark, sample_folder).collect()
    expected = [
        (query_id, rank)
        for query_id in range(0, len(points), 50)
        for rank in range(1, 6)
    ]
    assert sorted((row.query_id, row["rank"]) for row in results) == expected
    assert compute_recall(results, points) >= 0.9


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_rows(frame):
    duplicates = [(vec_id, [0.3, 0.7], 0) for vec_id in range(40, 20, -1)]
    edge_cases = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_EMBEDDINGS)
    ] + [(None, [0.3, 0.7], 0), duplicates[-1]]
    vectors_df = with_conflicting_columns(
        frame(
            VECTORS_SCHEMA,
            *duplicates,
            *edge_cases,
            (50, [2.0], 0),
            (51, [-1.0], 0),
            (52, [1.0] * 3, 0),
        )
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 9 OR vec_id IN (22, 50, 52)")
    )
    assert collect_sorted_rows(result_df) == [
        *(
            (22, rank, vec_id, pytest.approx(1))
            for rank, vec_id in enumerate([21, 23, 24, 25, 26], 1)
        ),
        (50, 1, 51, -1.0),
    ]
    assert nearest_neighbours(frame(VECTORS_SCHEMA), vectors_df).isEmpty()
