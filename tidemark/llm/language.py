"""Identify the language of documents with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.bytenet import ByteNetConfig, TextBatch, mean_per_text, softmax
from tidemark.llm.training import Classifier, fit_classifier
from tidemark.operators.frames import ensure_parallelism

UNDETERMINED = "und"
LANGUAGE_MODEL_CONFIG = ByteNetConfig(
    window=128,
    stride=128,
    widths=(1, 2, 4),
    filters_per_width=32,
    windows_per_example=1,
    examples_per_step=48,
    steps=400,
)


def fit_language_model(
    docs_df: DataFrame,
    max_examples: int = 4000,
    config: ByteNetConfig = LANGUAGE_MODEL_CONFIG,
) -> Classifier:
    """Train a model to predict ``lang`` from ``text``, sampling up to ``max_examples`` rows with non-null ``lang``."""
    labels_df = docs_df.select("doc_id", F.col("lang").cast("string").alias("label"))
    return fit_classifier(docs_df, labels_df, config, max_examples)


def identify_languages(docs_df: DataFrame, model: Classifier) -> DataFrame:
    """Return one row per input row with ``doc_id``, the predicted language ``lang_pred`` and a ``score`` from 0 to 1.

    The full text is split into fixed-length windows, and the score is the language's mean probability across them.
    A bilingual text therefore scores roughly the fraction written in its dominant language. ``text`` is the only
    feature. If it is null or has no letters, or if the model has no labels, the result is ``und`` with score 0. Ties
    go to the first label.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(
                False
            )
            if model.labels and has_letter.true_count:
                texts = TextBatch(
                    batch["text"].filter(has_letter).cast(pa.large_binary()).to_pylist()
                )
                logits, window_counts = model.net.window_logits(texts)
                probabilities = mean_per_text(softmax(logits), window_counts)
                row_mask = has_letter.to_numpy(zero_copy_only=False)
                languages[row_mask] = np.array(model.labels, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[row_mask] = probabilities.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(languages),
                    "score": scores,
                }
            )

    texts_df = ensure_parallelism(
        docs_df.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
        )
    )
    return texts_df.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )
