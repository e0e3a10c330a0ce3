"""Tests that splitting a hot key's rows into slices gives the same results as a plain window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, collect_sorted_rows
from tidemark.operators.alerts import failure_streaks, volume_anomalies
from tidemark.operators.frames import replicate_rows
from tidemark.operators.ordered import Ordering, compute_exact_quantiles
from tidemark.operators.versions import build_scd2_history
from tidemark.rentals import WORK_ORDER
from tidemark.rentals.raw import RawTables


def test_sliced_window_matches_plain_window_for_any_slice_size(frame):
    rng = random.Random(3)
    df = frame(
        "key string, step int, value int",
        *[
            (key, step, rng.choice([None, *range(9)]))
            for key in ("a", None)
            for step in (None, *range(200))
        ],
        ("alone", 1, 1),
    ).withColumn("part", F.floor(F.sqrt("step")))

    def build_neighbour_columns(window):
        return {"near": F.collect_list("step").over(window.rowsBetween(-3, 3))}

    def compute_results(ordering):
        summed_df = ordering.sum_before(
            ordering.neighbours(df, 3, build_neighbour_columns), F.col("value"), "sum"
        )
        return collect_sorted_rows(
            ordering.max_before(summed_df, F.col("value"), "max")
        )

    plain, sliced = (
        Ordering(["key"], ["step"], slice_column) for slice_column in (None, "part")
    )
    assert compute_results(sliced) == compute_results(plain)


@pytest.mark.parametrize(
    "job",
    [
        lambda raw, threshold: failure_streaks(raw.audit_log(), hot_key_rows=threshold),
        lambda raw, threshold: volume_anomalies(
            raw.audit_log(), history=4, hot_key_rows=threshold
        ),
        lambda raw, threshold: build_scd2_history(
            raw.of(WORK_ORDER), WORK_ORDER, ["work_order_type"], hot_key_rows=threshold
        ),
    ],
    ids=["streaks", "volumes", "periods"],
)
def test_results_do_not_depend_on_hot_key_threshold(spark, odd_folder, job):
    raw = RawTables(spark, odd_folder)
    sliced_df = job(raw, 45)
    plain_df = job(raw, 10**6)
    assert sliced_df.dtypes == plain_df.dtypes
    assert_tables_equal(sliced_df.toArrow(), plain_df.toArrow())


def test_quantiles_are_exact_across_slices(frame):
    rng = random.Random(5)
    values = sorted(rng.choice([0, rng.randint(-50_000, 50_000)]) for _ in range(999))
    counts_df = frame(
        "key int, value bigint, count bigint",
        *((None, value, n) for value, n in Counter(values).items()),
    )
    positions = {
        "first": lambda n: F.lit(1),
        "tenth": lambda n: F.ceil(n / 10),
        "last": lambda n: n,
    }
    assert collect_sorted_rows(
        compute_exact_quantiles(counts_df, ["key"], "value", positions)
    ) == [(None, values[0], values[99], values[-1])]


def test_rows_are_replicated_across_chunks(frame):
    counts_df = frame(
        "name string, copies bigint",
        ("many", 20_001),
        (None, 1),
        ("none", 0),
        ("less", -2),
    )
    replicated_df = replicate_rows(counts_df, "copies")
    assert collect_sorted_rows(replicated_df.groupBy("name").count()) == [
        (None, 1),
        ("many", 20_001),
    ]
