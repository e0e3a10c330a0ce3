"""Synthetic words and documents for testing the training-data operators."""

from __future__ import annotations

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket centre component_id copies copy count digest doc draw first group host keys kept length line "
    "lines lot n_chars n_lines name near node offset paths piece place position rank rate row score sequence_id size "
    "shuffle_key start weight odd.name"
).split()


def words(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
