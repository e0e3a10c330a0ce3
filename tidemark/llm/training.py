"""Train a ByteNet classifier on a bounded, deterministic sample of labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bytenet import ByteNet, ByteNetConfig, TextBatch
from tidemark.session import create_local_df

# Maximum characters per training example, taken from a random offset in the document.
EXAMPLE_LENGTH = 4096


@dataclass(frozen=True)
class Classifier:
    """A trained network and its class labels, in output order."""

    net: ByteNet
    labels: tuple


def held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, or null if its id is null."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds == 0


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: ByteNetConfig, max_examples: int
) -> Classifier:
    """Train on the ``text`` of up to ``max_examples`` documents, joined to their ``label`` on ``doc_id``.

    The sample is stratified with an equal quota per label, filled in order of the hashed id. Label frequencies are
    computed over all of ``labels``. Only ids are shuffled, and only the sample is collected. Rows with a null id or
    label are ignored, and null text is treated as empty. Training is skipped if there are fewer than two labels.
    """
    labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "label"
    ).dropna()
    label_counts = labels.groupBy("label").count()
    frequencies = dict(label_counts.orderBy("label").limit(max_examples + 1).collect())
    if len(frequencies) > max_examples:
        raise ValueError("there are more labels than max_examples")
    classifier = Classifier(ByteNet(config, len(frequencies)), tuple(frequencies))
    if len(frequencies) < 2:
        return classifier

    sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
    quota = max_examples // len(frequencies)
    labels_with_counts = labels.join(
        F.broadcast(
            create_local_df(docs.sparkSession, frequencies.items(), label_counts.schema)
        ),
        "label",
    )
    # Pre-filter to about twice the quota before the shuffle, so a dominant label does not overload one task.
    candidates = labels_with_counts.filter(
        F.pmod(sample_hash, "count") < 2 * quota + 32
    )
    ranked_df = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy(sample_hash))
    )
    sampled_labels = ranked_df.filter(F.col("rank") <= quota).select("doc_id", "label")
    start = (
        F.pmod(
            sample_hash, F.greatest(F.length("text") - EXAMPLE_LENGTH + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    sample = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            F.substr("text", start, F.lit(EXAMPLE_LENGTH)).cast("binary").alias("text"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    if sample.num_rows:
        class_indices = np.array(
            [classifier.labels.index(label) for label in sample["label"].to_pylist()]
        )
        classifier.net.fit(
            TextBatch(sample["text"].to_pylist()),
            class_indices,
            np.array([*frequencies.values()]),
        )
    return classifier
