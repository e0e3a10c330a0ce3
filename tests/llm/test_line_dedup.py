"""Tests that line deduplication matches a brute-force reference and runs no Python on the executors."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns
from tidemark.llm import line_dedup
from tidemark.llm.edit_distance import within_edit_distance
from tidemark.llm.line_dedup import dedup_lines
from tidemark.sources import scratch

LETTERS = "abé😀"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_repeats_removed", "n_near_removed")


def edited(rng, text, num_edits, alphabet=LETTERS):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and max_edits):
        return max(len(left), len(right)) <= max_edits
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_dedup(texts, max_edits, min_length):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        output_lines = []
        num_duplicates = 0
        num_near_duplicates = 0
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(stripped), len(seen_line)) >= min_length
            )
            if stripped and stripped in seen:
                num_duplicates += 1
            elif any(
                is_within_edit_distance(stripped, candidate, max_edits)
                for candidate in candidates
            ):
                num_near_duplicates += 1
            else:
                output_lines.append(line)
            seen.add(stripped)
        results.append(
            (
                doc_id,
                "\n".join(output_lines),
                text.count("\n") + 1,
                num_duplicates,
                num_near_duplicates,
            )
        )
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_levenshtein(frame, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 70))) for _ in range(1500)]
    pairs_df = frame(
        "a string, b string",
        (None, ""),
        *((text, edited(rng, text, rng.randint(0, 8))) for text in texts),
    )
    expected = (F.levenshtein("a", "b") <= max_edits).eqNullSafe(True)
    result_df = pairs_df.select(
        within_edit_distance(F.col("a"), F.col("b"), max_edits).alias("found"), expected
    ).distinct()
    assert collect_sorted_rows(result_df) == [(False, False), (True, True)]


@pytest.mark.parametrize(("max_edits", "lines_per_block"), [(1, 256), (2, 2), (3, 256)])
def test_results_match_brute_force(frame, max_edits, lines_per_block):
    rng = random.Random(max_edits)
    originals = [
        "",
        " ",
        "ab",
        *(
            "".join(rng.choices(LETTERS, k=length))
            for length in (9, 10, 11, 25, 40, 41)
        ),
    ]
    lines = [
        edited(rng, rng.choice(originals), rng.randint(0, 4)) + rng.choice(["", " \r"])
        for _ in range(600)
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, 600, 4)]
    expected = brute_force_dedup(texts, max_edits, 10)
    assert sum(row[-1] for row in expected) > 50
    assert (
        collect_sorted_rows(
            dedup_lines(
                frame(DOCS_SCHEMA, *enumerate(texts)), max_edits, 10, lines_per_block
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_distinguishes_lines_sharing_a_long_template(frame):
    rng = random.Random(4)
    codes = [
        "".join(rng.choices("0123456789abcdef", k=rng.randint(0, 9)))
        for _ in range(300)
    ]
    codes += [edited(rng, code, rng.randint(1, 3), "0x") for code in codes[:100]]
    texts = [
        f"Your parcel was handed to the carrier under the number {code} today"
        for code in codes
    ]
    result_df = dedup_lines(frame(DOCS_SCHEMA, *enumerate(texts)), lines_per_block=4)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        texts, 2, 30
    )


def test_bucket_skew_from_shared_template_is_resolved_in_few_passes(spark, monkeypatch):
    # 50,000 distinct codes, plus near duplicates of the first 100.
    template = "Your parcel was handed to the carrier under the number "
    code_expr = "left(md5(string(id % 50000)), 16) || if(id < 50000, '', '.')"
    docs = spark.range(50_100).selectExpr(
        "id AS doc_id", f"'{template}' || {code_expr} AS text"
    )
    max_blocks_per_pass = []
    original_blocks = line_dedup._blocks

    def spy_blocks(*args):
        materialized = original_blocks(*args)
        max_blocks_per_pass.append(materialized.metrics["most"])
        return materialized

    monkeypatch.setattr(line_dedup, "_blocks", spy_blocks)
    assert collect_sorted_rows(dedup_lines(docs).where("text = ''"), "doc_id") == list(
        range(50_000, 50_100)
    )
    assert max_blocks_per_pass == [196, 1]


def test_handles_edge_case_rows(frame):
    long_line = generate_text(random.Random(1), 30_000)
    rows = [
        (None, "first of all"),
        (1, f"first of all\n\n{long_line}"),
        (1, f"first of all\n\n{long_line}"),
        (2, f"x{long_line}x"),
        (3, None),
        (4, ""),
        (5, "same\nsame\n \nsame "),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    deduped_df = dedup_lines(docs)
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == [
        (None, "first of all", 1, 0, 0),
        *[(1, f"\n{long_line}", 3, 1, 0)] * 2,
        (2, "", 1, 0, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
        (5, "same\n ", 4, 2, 0),
    ]
    assert deduped_df.columns == [*docs.columns, "n_repeats_removed", "n_near_removed"]
    assert set(collect_sorted_rows(deduped_df, "kept", "lines", "row")) == {
        ("extra",) * 3
    }
    assert dedup_lines(frame(DOCS_SCHEMA)).isEmpty()


def test_query_plans_have_no_python_udfs_or_cross_joins(frame, monkeypatch):
    step_dfs = []
    original_write_folder = scratch.write_folder

    def spy_write_folder(df, *args, **metrics):
        step_dfs.append(df)
        return original_write_folder(df, *args, **metrics)

    monkeypatch.setattr(scratch, "write_folder", spy_write_folder)
    step_dfs.append(dedup_lines(frame(DOCS_SCHEMA, (1, "a line"))))
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 3 and not re.search("Python|Pandas|Arrow|Cross", plans)
