"""Packing assigns every token to exactly one sequence, adds little padding, and round-trips the token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tidemark.llm import jobs
from tidemark.llm.packing import assemble_sequences, pack_chunks
from tidemark.llm.packing_plan import (
    enumerate_combinations,
    plan_sequences,
    solve_repeat_counts,
)
from tidemark.llm.tokens import TOKEN_DTYPE, Encoder, tokenize_and_chunk

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}'sdZ1²é語😀.",
    "<|endoftext|>",
    "word",
    " " * 600,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)


@pytest.fixture(scope="module")
def tokenize(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file.read_text(encoding="utf-8"))


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that sequence ids and offsets are contiguous."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_encoder_matches_tokenizers_library(encoder, tokenize, fragments):
    assert encoder.ids("".join(fragments)).tolist() == tokenize("".join(fragments))


def test_encoder_supports_other_tokenizer_types(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Some  Words.", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).ids("Some  Words.").tolist() == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_least_squares_optimality_conditions(seed):
    combinations = enumerate_combinations(48)
    demand = np.random.default_rng(seed).integers(0, 1000, 49).astype(float)
    demand[0] = 0
    matrix = np.stack(
        [np.bincount(combination, minlength=49) for combination in combinations], axis=1
    )[1:]
    weights = np.linspace(0, 1, 49)
    repeat_counts = solve_repeat_counts(combinations, demand, weights)
    negative_gradient = matrix.T @ (weights[1:] * (demand[1:] - matrix @ repeat_counts))
    assert repeat_counts.min() >= 0 and np.count_nonzero(repeat_counts) <= 48
    assert (
        negative_gradient.max() < 1e-3
        and np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-3
    )


def test_least_squares_plan_packs_tighter_than_greedy():
    # Greedy longest-first packing would pair the length-4 chunks and need seven sequences for every six used here.
    assert plan_sequences({4: 6 * 10**12, 3: 12 * 10**12}, 10) == {
        (4, 3, 3): 6 * 10**12
    }


@settings(deadline=None, database=None, max_examples=60)
@given(st.data(), st.sampled_from([1, 7, 100, 1024, 1025, 8192]))
def test_plan_uses_every_chunk_exactly_once(data, max_length):
    histogram = data.draw(
        st.dictionaries(st.integers(1, max_length), st.integers(1, 10**9), max_size=30)
    )
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(histogram, max_length).items():
        assert 0 < sum(lengths) <= max_length and num_sequences > 0
        for length in lengths:
            planned_counts[length] += num_sequences
    assert planned_counts == histogram


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_folder, tokenize):
    chunks = jobs.sequence_packing(spark, sample_folder).collect()
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array([*tokenize(doc["text"]), 0], TOKEN_DTYPE)
        for doc in docs
    }
    packed_token_counts = Counter()
    for chunk in sorted(chunks):
        ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_token_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024 and np.mean(lengths) >= 0.99 * 1024


def test_edge_case_rows_round_trip_through_packing(frame, tokenizer_file, tokenize):
    long_text = generate_text(random.Random(1), 20_000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice over")] * 2,
        (4, long_text),
        (5, "x" * 50_000),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows)),
        str(tokenizer_file),
        100,
        end_id=7,
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 100)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df, 100, 9).collect()
    }

    tokens_by_doc = defaultdict(list)
    packed_chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.start)
    for chunk in packed_chunks:
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenize(text), 7] * (2 if doc_id == 3 else 1)
        for doc_id, text in rows
    }
    assert max(sequence_lengths(packed_chunks)) == 100 and {
        chunk["rank"] for chunk in packed_chunks
    } == {"extra"}
    assert pack_chunks(
        tokenize_and_chunk(frame(DOCS_SCHEMA), str(tokenizer_file), 100, 0), 100
    ).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    chunks_df = frame(
        "length int, ids binary",
        *((length, b"\1\0\0\0" * length) for length in (4, 5, 6)),
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pack_chunks(chunks_df, 6), 6, pad_id=300), "n_tokens", "ids"
    )
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for _, ids in sequences] == [
        [1] * 4,
        [1] * 5 + [300],
        [1] * 6,
    ]
    for invalid_length in (0, 7, None):
        with pytest.raises(ValueError, match="length"):
            pack_chunks(frame("length int", invalid_length), 6)
