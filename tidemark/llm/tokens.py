"""Tokenize documents and split them into chunks that fit the training context window."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import slices
from tidemark.operators.frames import ensure_parallelism

TOKEN_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Pre-tokenization regex for byte-level BPE. Grouping the alternatives that have no lookahead avoids backtracking.
BYTE_LEVEL_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to their own code point in a byte-level BPE vocabulary.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
LONG_WORD_THRESHOLD = 512


class Encoder:
    """Encodes text to the same token ids as the ``tokenizers`` library, without adding special tokens.

    Plain byte-level BPE runs on ``tiktoken`` with the same vocabulary, which produces identical ids four times as
    fast. Texts that contain a special token or a very long word fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _to_tiktoken_encoding(config["model"]["vocab"], self._special)
            if _is_plain_byte_level_bpe(config)
            else None
        )

    def ids(self, text: str) -> np.ndarray:
        if (
            self._fast is None
            or _may_contain_long_word(text)
            or any(token in text for token in self._special)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            )
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(
            TOKEN_DTYPE, copy=False
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, context_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into chunks of ``context_length`` plus a remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, encoded as little-endian uint32. A null or empty text yields one chunk containing only ``end_id``. Each
    input row is chunked independently, even if its id is null or duplicated. The tokenizer is broadcast, so executors
    do not need access to ``tokenizer_file``.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], TOKEN_DTYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            chunks = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = np.concatenate([encoder.ids(text or ""), end_token])
                for start in range(0, len(ids), context_length):
                    chunk = ids[start : start + context_length]
                    chunks.append(
                        (row_index, start, len(chunk), len(ids), chunk.tobytes())
                    )
            row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return ensure_parallelism(texts).mapInArrow(tokenize_batches, CHUNK_SCHEMA)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra processing and with merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merge_ids == sorted(merge_ids) and len(regular_tokens) == 256 + len(
        merge_ids
    )


def _to_tiktoken_encoding(
    vocabulary: dict[str, int], special_tokens: list[str]
) -> tiktoken.Encoding:
    unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, start=256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in vocabulary.keys() - special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _may_contain_long_word(text: str) -> bool:
    segments = (
        text[end - LONG_WORD_THRESHOLD : end]
        for end in range(LONG_WORD_THRESHOLD, len(text) + 1, LONG_WORD_THRESHOLD)
    )
    return any(" " not in segment or segment.isspace() for segment in segments)
