"""Tests for the byte-level classifiers: supervised training, full-text coverage and edge-case rows."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tidemark.llm import jobs
from tidemark.llm.bytenet import (
    REPEAT_TOKEN,
    ByteNet,
    ByteNetConfig,
    TextBatch,
    mean_per_text,
    softmax,
)
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.quality import fit_quality_model, score_quality

TINY_CONFIG = ByteNetConfig(
    window=8,
    stride=6,
    widths=(1, 3),
    filters_per_width=4,
    windows_per_example=2,
    examples_per_step=2,
    steps=1,
)
ALPHABETS = {"aa": "abcdefgh", "el": "αβγδεζηθ", "zz": "stuvwxyz"}


def test_gradients_match_finite_differences():
    net = ByteNet(TINY_CONFIG, 3)
    rng = np.random.default_rng(0)
    net.head[:] = rng.standard_normal(net.head.shape)
    batch = TextBatch([b"abcdefghijklmn", b"opqrstuvwxyz01"])
    labels = np.array([2, 0])

    def compute_loss():
        return -np.log(
            softmax(mean_per_text(*net.window_logits(batch)))[[0, 1], labels]
        ).mean()

    gradients = net.gradients(
        batch.windows(np.array([0, 6, 14, 20]), np.full(4, 8), TINY_CONFIG), labels
    )
    for weight, gradient in zip(
        [*net.filters, net.head, net.bias], gradients, strict=True
    ):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weight.flat[index] += 1e-3
            assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
                gradient.flat[index], abs=5e-3
            )
            weight.flat[index] -= 1e-3


def test_windows_cover_every_byte_ngram_up_to_filter_width():
    net = ByteNet(TINY_CONFIG, 1)
    for filter_bank in net.filters:
        filter_bank[:] = 0
    net.filters[1][:, ord("x"), 0], net.head[4] = 1, 1
    trigram_texts = [
        b"." * prefix_len + b"xxx" + b"." * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(9)
    ]
    logits, window_counts = net.window_logits(
        TextBatch([*trigram_texts, None, b"xx", b"x"])
    )
    max_logits = np.maximum.reduceat(
        logits[:, 0], np.cumsum(window_counts) - window_counts
    )
    assert max_logits.tolist() == [3] * len(trigram_texts) + [0, 2, 1]


def test_repeat_token_marks_only_last_byte_of_ngrams_repeated_within_lookback():
    batch = TextBatch([b"abcde abcde", b"abcd" + b"0123456789" + b"abcd"])
    tokens = batch.windows(
        batch.starts, batch.lengths, replace(TINY_CONFIG, window=20, echo_reach=6)
    )
    assert np.argwhere(tokens == REPEAT_TOKEN).tolist() == [[9, 0], [10, 0]]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_folder):
    result_df = jobs.language_id(spark, sample_folder).join(
        jobs.read_table(spark, sample_folder, "documents"), "doc_id"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_quality_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    labels_df = jobs.read_table(spark, sample_folder, "labels")
    scores_df = jobs.quality_classifier(spark, sample_folder)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    accuracy = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert accuracy[1] >= 0.98 and accuracy[0] >= 0.9

    jobs.read_table(spark, sample_folder, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_df = scores_df.join(labels_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        jobs.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_language_id_handles_edge_case_rows(frame):
    rng = random.Random(1)
    train_rows = [
        (doc_id, generate_text(rng, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 9)
    ]
    train_rows += [
        (None, "abc", "aa"),
        (90, None, "aa"),
        (91, "abc", None),
        train_rows[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(frame(f"{DOCS_SCHEMA}, lang string", *train_rows)),
        max_examples=15,
    )

    mostly_greek = f"{generate_text(rng, 10_000, ALPHABETS['aa'])} {generate_text(rng, 30_000, ALPHABETS['el'])}"
    rows = [
        (None, "wuz txy"),
        (1, mostly_greek),
        (2, None),
        (3, ""),
        (4, "12 + 3 …😀"),
        *[(5, "face bed")] * 2,
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    predictions = collect_sorted_rows(identify_languages(docs, model))
    assert [row[1] for row in predictions] == [
        "zz",
        "el",
        "und",
        "und",
        "und",
        "aa",
        "aa",
    ]
    assert predictions[1][2] == pytest.approx(0.85, abs=0.03) and predictions[2][2] == 0

    untrained_model = fit_language_model(frame(f"{DOCS_SCHEMA}, lang string"))
    assert set(
        collect_sorted_rows(
            identify_languages(docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert identify_languages(frame(DOCS_SCHEMA), model).isEmpty()


def test_quality_scoring_handles_edge_case_rows(frame):
    # The low-quality texts are synthetic.
    rng = random.Random(2)
    clean_texts, junk_texts = [generate_text(rng, 60) for _ in range(20)], [
        generate_text(rng, 60, "#$%&") for _ in range(20)
    ]
    train_df = frame(DOCS_SCHEMA, *enumerate(clean_texts + junk_texts))
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (99, 0),
    ]
    model = fit_quality_model(
        train_df, with_conflicting_columns(frame("doc_id bigint, quality int", *labels))
    )

    rows = [
        (None, clean_texts[0]),
        (1, " ".join(clean_texts + junk_texts * 200)),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    scored_df = score_quality(docs, model)
    clean_score, mostly_junk_score, *empty_scores = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )
    assert scored_df.columns == docs.columns
    assert clean_score > 0.9 and mostly_junk_score < 0.1
    assert len(set(empty_scores)) == 1 and 0 <= empty_scores[0] <= 1
    assert score_quality(frame(DOCS_SCHEMA), model).isEmpty()
    for labels, expected_score in (([], 0.5), ([(0, 1)], 1.0), ([(0, 0)], 0.0)):
        constant_model = fit_quality_model(
            train_df, frame("doc_id bigint, quality int", *labels)
        )
        assert set(
            collect_sorted_rows(score_quality(docs, constant_model), "score")
        ) == {expected_score}
