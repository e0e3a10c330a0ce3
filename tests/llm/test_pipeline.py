"""Each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.test_task_retries import inject_task_failures
from tidemark.llm import jobs
from tidemark.llm.packing import pack_chunks
from tidemark.sources.scratch import materialize


def stage_results(spark, docs_df, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(
            stage(spark, docs_df, folder), "test"
        ).read()
    return results


@pytest.fixture(scope="module")
def documents(spark, sample_folder):
    return jobs.read_table(spark, sample_folder, "documents")


def test_stages_drop_injected_bad_documents_and_keep_clean_ones(
    spark, frame, documents, sample_folder
):
    high_quality_df = documents.join(
        jobs.read_table(spark, sample_folder, "labels").filter("quality = 1"), "doc_id"
    )
    words = " ".join(
        collect_sorted_rows(high_quality_df.orderBy("doc_id").limit(5), "text")
    ).split()[::-1]
    clean_text = " ".join(words[:300])
    near_duplicate = " ".join([*words[:150], "another", "word", *words[152:300]])
    # The spam text is synthetic test data.
    texts = {
        -9: clean_text,
        -8: "Buy### now$$$ and&&& win*** " * 40,
        -7: clean_text,
        -6: f"{clean_text}!",
        -5: near_duplicate,
    }
    texts[-4] = f"{clean_text}\n{' '.join(words[300:400])}"
    injected_df = frame(
        documents.schema,
        *((doc_id, text, "en", "src0", len(text)) for doc_id, text in texts.items()),
    )
    *cleaned_dfs, mixed_df, packed_df = stage_results(
        spark, documents.union(injected_df), sample_folder
    ).values()

    assert [
        collect_sorted_rows(docs_df.filter("doc_id < 0"), "doc_id")
        for docs_df in cleaned_dfs
    ] == [
        [-9, -7, -6, -5, -4],
        [-9, -5, -4],
        [-9, -4],
    ]
    assert collect_sorted_rows(cleaned_dfs[-1].filter("doc_id = -4"), "text") == [
        " ".join(words[300:400])
    ]
    assert (
        high_quality_df.join(cleaned_dfs[0], "doc_id", "left_anti").count()
        <= 0.01 * high_quality_df.count()
    )
    for docs_df in (*cleaned_dfs, mixed_df):
        assert (
            docs_df.dtypes == documents.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
    assert mixed_df.subtract(cleaned_dfs[-1]).isEmpty()
    assert Counter(
        collect_sorted_rows(packed_df.filter("start = 0"), "doc_id")
    ) == Counter(collect_sorted_rows(mixed_df, "doc_id"))


def test_end_to_end_run_produces_full_sequences_with_valid_token_ids(
    spark, sample_folder
):
    chunks_df = corpus_pipeline.run(spark, sample_folder)
    assert chunks_df.filter(
        "length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()
    num_tokens, num_sequences = chunks_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert 0.99 * 1024 <= num_tokens / num_sequences <= 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, documents, sample_folder, name, stage
):
    text = "The and of that is with, to the was for and it."
    rows = [
        (None,) * 5,
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        *[(3, text, "en", "a", len(text))] * 2,
    ]
    result_df = stage(
        spark, with_conflicting_columns(frame(documents.schema, *rows)), sample_folder
    )
    ids = collect_sorted_rows(result_df, "doc_id")
    if name in ("quality_classifier", "source_mix"):
        assert set(ids) <= {None, 1, 2, 3} and ids.count(3) % 2 == 0
    else:
        assert ids == [None, 1, 2, 3, 3][: 4 if name == "minhash_near_dedup" else 5]
    empty_df = stage(spark, frame(documents.schema), sample_folder)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_chunks_are_packed_exactly_once_despite_task_failures(spark):
    chunks_df = inject_task_failures(
        spark.range(0, 40_000, numPartitions=4)
    ).withColumn("length", F.col("id") % 7 + 1)
    packed_df = pack_chunks(chunks_df, 8)
    assert collect_sorted_rows(packed_df, "id") == list(range(40_000))
    assert packed_df.select("sequence_id", "offset").distinct().count() == 40_000
