"""Tests for source mixing: Poisson resampling to target weights and a shuffle order independent of the cluster."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm import mixing
from tidemark.llm.mixing import mix_sources, poisson_quantile

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', if(id % 10 < 7, 10, 5)) AS text", source_expr
    )


def test_poisson_quantile_matches_reference_inverse_cdf(frame):
    def compute_inverse_cdf(mean, quantile):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > quantile)

    cases = [
        (mean, quantile)
        for mean in (1e-9, 0.3, 1.0, 7.5, 900.0, 1e5)
        for quantile in (1e-6, 0.37, 0.5, 0.99999)
    ]
    count_expr = poisson_quantile(F.col("mean"), F.col("quantile"))
    result_df = frame("mean double, quantile double", *cases, (0.0, 0.9)).withColumn(
        "count", count_expr
    )
    assert collect_sorted_rows(result_df) == [
        (0.0, 0.9, 0),
        *((*case, compute_inverse_cdf(*case)) for case in cases),
    ]


def test_source_sizes_match_weights_and_copy_counts_are_poisson(corpus):
    mixed_rows = mix_sources(
        corpus, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    ).collect()
    chars_by_source = Counter()
    for row in mixed_rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 170_000, "books": 85_000, None: 85_000}, rel=0.03
    )

    rate = 170_000 / 140_000
    copy_count_histogram = Counter(
        Counter(row.doc_id for row in mixed_rows if row.source == "web").values()
    )
    expected = {
        k: 14_000 * math.exp(-rate) * rate**k / math.factorial(k) for k in (1, 2, 3)
    }
    assert {k: copy_count_histogram[k] for k in expected} == pytest.approx(
        expected, rel=0.07
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_shuffle_order_is_global_and_depends_only_on_seed(corpus, monkeypatch):
    baseline = mix_sources(corpus, F.sqrt).collect()
    assert [row.shuffle_key for row in baseline] == sorted(
        row.shuffle_key for row in baseline
    )
    assert len({row.source for row in baseline[:50]}) == 3
    assert mix_sources(corpus, F.sqrt, seed=1).take(9) != baseline[:9]
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert mix_sources(corpus.repartition(3), F.sqrt).collect() == baseline


def test_small_source_with_large_weight_is_upsampled_to_target(corpus, frame):
    mixed_df = mix_sources(
        corpus.union(frame(SOURCE_DOCS_SCHEMA, (-1, "rare text", "tiny"))),
        {"tiny": 1, "web": 1},
    )
    copy_indices = collect_sorted_rows(mixed_df.filter("doc_id = -1"), "copy")
    assert copy_indices == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(140_009 / 2 / 9, rel=0.03)


def test_handles_edge_case_rows(frame):
    rows = [
        (1, "x" * 200_000, "long"),
        (None, "a", None),
        (2, None, None),
        (2, None, None),
        (3, "", "sizeless"),
    ]
    docs = with_conflicting_columns(frame(SOURCE_DOCS_SCHEMA, *rows))
    mixed_df = mix_sources(docs, lambda size: size, epochs=30)
    counts = Counter(collect_sorted_rows(mixed_df, "doc_id"))
    assert set(counts) == {None, 1, 2} and counts[2] % 2 == 0
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "repetition_rate"])
    assert set(
        collect_sorted_rows(mixed_df, "rate", "`odd.name`", "repetition_rate")
    ) == {("extra", "extra", 30.0)}
    assert (
        mix_sources(frame(SOURCE_DOCS_SCHEMA), F.sqrt).isEmpty()
        and mix_sources(docs, {"long": 0}).isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"long": -1})
