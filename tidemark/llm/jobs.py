"""Jobs that run each operator with its production settings on a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet files or directories.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.embedding_dedup import near_duplicate_vectors
from tidemark.llm.html_extraction import extract_main_text
from tidemark.llm.language import fit_language_model, identify_languages
from tidemark.llm.licences import scan_licences
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.mixing import mix_sources
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import pack_chunks
from tidemark.llm.quality import fit_quality_model, score_quality
from tidemark.llm.tokens import tokenize_and_chunk
from tidemark.llm.training import Classifier, held_out

MIN_QUALITY = 0.3
# Sampling at temperature 2: a source's target weight is the square root of its size.
SOURCE_WEIGHTS = F.sqrt
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 0
QUERY_STRIDE = 50


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, downsampling large sources and upsampling small ones."""
    return mix_sources(read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS)


def html_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def embedding_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's match count and cluster, matching within a label at cosine similarity >= 0.98."""
    return near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def minhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles and a 0.75 similarity threshold."""
    return near_duplicates(read_table(spark, corpus_dir, "documents"))


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs_df = read_table(spark, corpus_dir, "documents")
    model = fit_language_model(docs_df.filter(~_is_held_out()))
    return identify_languages(docs_df, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    scored_df = score_quality(
        read_table(spark, corpus_dir, "documents"),
        train_quality_model(spark, corpus_dir),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines from each document that are within two edits of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, corpus_dir, "documents")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tag each document with the known licences that it matches or mentions."""
    return scan_licences(read_table(spark, corpus_dir, "documents"))


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return their positions, with checksums in place of ids."""
    return pack_chunks(
        tokenize_with_checksums(read_table(spark, corpus_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def neighbour_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings, using every 50th embedding as a query."""
    vectors_df = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def train_quality_model(spark: SparkSession, corpus_dir: str) -> Classifier:
    """Train the quality model on a corpus, excluding the 20% holdout set."""
    labels_df = read_table(spark, corpus_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), labels_df)


def tokenize_with_checksums(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with a CRC-32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    return held_out(F.col("doc_id"))
