"""Score the quality of documents with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import ROWS_PER_SLICE
from tidemark.llm.bytenet import ByteNetConfig, TextBatch, mean_per_text, softmax
from tidemark.llm.training import Classifier, fit_classifier
from tidemark.operators.frames import ensure_parallelism

QUALITY_MODEL_CONFIG = ByteNetConfig(
    window=192,
    stride=160,
    widths=(1, 3, 8),
    filters_per_width=16,
    windows_per_example=2,
    examples_per_step=16,
    steps=500,
    echo_reach=20,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    config: ByteNetConfig = QUALITY_MODEL_CONFIG,
) -> Classifier:
    """Train a binary quality classifier on at most ``max_examples`` documents.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1. Other values, and ids missing from ``docs``, are ignored.
    """
    targets = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    return fit_classifier(
        docs,
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"),
        config,
        max_examples,
    )


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add or replace a ``score`` column with the predicted probability that a document's quality is 1.

    Overlapping chunks cover the whole text. Each filter's response is max-pooled per chunk, and the chunks' mean
    logits give the probability. ``text`` is the only input; null is scored as an empty string. A model trained on a
    single class returns that label for every text, and one trained on no labels returns 0.5.
    """
    if len(model.labels) < 2:
        return docs.withColumn(
            "score", F.lit(float(model.labels[0]) if model.labels else 0.5)
        )

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start in range(0, len(texts), ROWS_PER_SLICE):
            logits, counts = model.net.window_logits(
                TextBatch(texts.slice(start, ROWS_PER_SLICE).to_pylist())
            )
            scores[start : start + ROWS_PER_SLICE] = softmax(
                mean_per_text(logits, counts)
            )[:, 1]
        return pa.array(scores)

    # Mark the UDF nondeterministic, or the optimizer copies it into filters on the score and scores every text twice.
    score = predict_probability.asNondeterministic()(F.col("text").cast("binary"))
    return ensure_parallelism(docs).withColumn("score", score)
