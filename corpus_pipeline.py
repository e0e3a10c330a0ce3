"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is written to
shared storage and read back, so executor loss never forces an earlier stage to be recomputed. All stages but the last
return only the ``documents`` columns. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jobs
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_chunks
from tidemark.llm.quality import score_quality
from tidemark.llm.steps import written_steps
from tidemark.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the corpus's quality model scores too low. Null text is scored as an empty string."""
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), jobs.train_quality_model(spark, sf_dir)
    )
    filtered_df = scored_df.filter(F.col("score") >= jobs.MIN_QUALITY).select(
        DOCUMENT_COLUMNS
    )
    with written_steps(spark):
        return materialize(filtered_df, "good-documents").read()


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that become blank. Documents that were already null or blank are kept."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_repeats_removed") + F.col("n_near_removed") == 0
    filtered_df = deduped_df.filter(
        is_unchanged | (F.btrim("text", F.lit(" \t\r\n")) != "")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. If rows share that ID, keep the one that sorts first.

    Documents with no words or a null ID are not clustered and are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    duplicate_ids_df = near_duplicates(docs).filter("NOT kept").select("doc_id")
    unique_df = (
        docs.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(DOCUMENT_COLUMNS)).alias("doc"))
    )
    return (
        unique_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .select("doc.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle. Copies keep the original ``doc_id``."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), jobs.SOURCE_WEIGHTS).select(
        DOCUMENT_COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token IDs and its position in a packed sequence."""
    with written_steps(spark):
        return pack_chunks(jobs.tokenize_with_checksums(docs), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with written_steps(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir)).read()
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus").read()
