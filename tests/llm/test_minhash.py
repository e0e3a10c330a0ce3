"""Tests that near-duplicate clusters match brute force and MinHash signatures estimate Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
    words,
)
from tidemark.llm.components import find_connected_components
from tidemark.llm.minhash import MinHashSettings, near_duplicates
from tidemark.llm.shingles import OnePermutationHasher, compute_shingle_set
from tidemark.llm.steps import written_steps


def brute_force_dedup(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    component_ids = brute_force_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in enumerate(shingles)
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited_tokens = list(tokens)
    for position in rng.sample(range(len(edited_tokens)), num_edits):
        edited_tokens[position] = words(rng, 1)[0]
    return " ".join(edited_tokens)


@pytest.mark.parametrize("documents_per_block", [1000, 8])
def test_clusters_near_threshold_match_brute_force(frame, documents_per_block):
    rng = random.Random(3)
    originals = [words(rng, size) for size in (60, 150, 150)]
    template = generate_text(rng, 80)
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 5))
        for _ in range(200)
    ]
    texts += [
        f"{template} {generate_text(rng, rng.randint(8, 25))}" for _ in range(100)
    ]
    tokens = words(rng, 400)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    expected = brute_force_dedup(texts)
    assert 30 < sum(row[-1] for row in expected) < 200
    result_df = near_duplicates(
        frame(DOCS_SCHEMA, *enumerate(texts)),
        MinHashSettings(documents_per_block=documents_per_block),
    )
    assert collect_sorted_rows(result_df) == expected


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    frame,
):
    texts = [
        "a b c d e f g",
        "A\tb\x0bc\r\nd  e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
        "é\xa0x",
        "é X",
    ]
    results = collect_sorted_rows(
        near_duplicates(frame(DOCS_SCHEMA, *enumerate(texts)))
    )
    assert [row[2] for row in results] == [0, 0, 2, 3, 4, 5, 6, 5]
    assert results == brute_force_dedup(texts)


def test_handles_edge_case_rows(frame):
    long_text = generate_text(random.Random(1), 100_000)
    rows = [
        (None, "one two"),
        (1, "one two"),
        (1, "one two"),
        (-5, "ONE two"),
        (2, None),
        (3, ""),
        (4, " "),
        (5, " "),
    ]
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, *rows, (6, long_text), (7, f"{long_text} more"))
    )
    assert collect_sorted_rows(near_duplicates(docs)) == [
        (None, 1, None, True),
        (-5, 1, -5, True),
        *[(1, 1, -5, False)] * 2,
        *((doc_id, 0, doc_id, True) for doc_id in (2, 3, 4, 5)),
        (6, 99_996, 6, True),
        (7, 99_997, 6, False),
    ]
    assert near_duplicates(frame(DOCS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("size", [8, 80, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    hasher = OnePermutationHasher(64, 7, seed=0)
    rng = random.Random(size)
    estimates = []
    for _ in range(40):
        tokens = [str(rng.random()) for _ in range(size)]
        overlapping_texts = (
            " ".join(part).encode()
            for part in (tokens[: 3 * size // 4], tokens[size // 4 :])
        )
        signature_a, signature_b = (
            hasher.signature(compute_shingle_set(text, 1)) for text in overlapping_texts
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, frame, links_per_task
):
    nodes = random.Random(2).sample(range(1000), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[61], leaf) for leaf in nodes[62:]),
    ]
    with written_steps(spark) as checkpoint:
        components_df = find_connected_components(
            checkpoint(frame("a bigint, b bigint", *edges)), checkpoint, links_per_task
        )
        assert dict(components_df.collect()) == brute_force_components(nodes, edges)
