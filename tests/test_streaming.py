"""Streams recover from restarts and replays, and their results do not depend on micro-batch boundaries."""

from __future__ import annotations

import random
from contextlib import contextmanager
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import sort_rows, collect_sorted_rows
from tests.homes import RAW_HOME_SCHEMA, VISIT, day, home
from tidemark.sources.audit_log import AuditLog, LoadRecord
from tidemark.sources.scratch import create_scratch_path
from tidemark.specs.batch import Batch
from tidemark.streaming import (
    DailyRuleCounts,
    HealthBoard,
    LateParents,
    RepeatedKeys,
    append_distinct_lines,
    append_stream,
    read_deliveries,
    run_available,
    upsert_stream,
)


def replay_micro_batches(spark, job, *inputs):
    """Write the next delivery of every input and rerun the job each time. The job takes one stream per input."""
    input_dirs = [create_scratch_path(spark, "inbox") for _ in inputs]
    for deliveries in zip(*inputs, strict=True):
        dfs_by_path = dict(zip(input_dirs, deliveries, strict=True))
        for path, df in dfs_by_path.items():
            df.write.parquet(path, mode="append")
        run_available(
            spark,
            job(
                *(
                    read_deliveries(spark, path, df.schema)
                    for path, df in dfs_by_path.items()
                )
            ),
        )


@contextmanager
def crashing_after_each_micro_batch():
    """Make streams built in this context fail after writing a micro-batch, before the checkpoint is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("crashed after the micro-batch was stored")

        return original_foreach_batch(writer, write_and_crash)

    with patch.object(DataStreamWriter, "foreachBatch", crashing_foreach_batch):
        yield


def test_micro_batch_replayed_after_crash_is_written_once(
    spark, zones, frame, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    frame(
        RAW_HOME_SCHEMA, home("a", 5), home("a", 5), home("late", 1), home(None, None)
    ).write.parquet(input_dir)

    def run_stream():
        run_available(
            spark,
            append_stream(
                zones, "HOME", read_deliveries(spark, input_dir, RAW_HOME_SCHEMA)
            ),
        )

    def crash(*args):
        raise OSError("crashed after the rows were published")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(AuditLog, "record", crash)
        run_stream()
    assert zones.cleaned("HOME").read().count() == 4
    run_stream()
    assert collect_sorted_rows(zones.cleaned("HOME").read(), "home_id") == [
        None,
        "a",
        "a",
        "late",
    ]
    assert collect_sorted_rows(
        zones.audit_log.read(), "rows_loaded", "pipeline_status"
    ) == [(4, "SUCCESS")]


@pytest.mark.parametrize("job", [append_stream, upsert_stream])
def test_replayed_micro_batch_is_logged_once(spark, zones, frame, tmp_path, job):
    input_dir = str(tmp_path / "inbox")
    frame(RAW_HOME_SCHEMA, home("a", 1), home("b", 1)).write.parquet(input_dir)
    with crashing_after_each_micro_batch(), pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        run_available(
            spark,
            job(zones, "HOME", read_deliveries(spark, input_dir, RAW_HOME_SCHEMA)),
        )
    run_available(
        spark, job(zones, "HOME", read_deliveries(spark, input_dir, RAW_HOME_SCHEMA))
    )
    assert collect_sorted_rows(
        zones.audit_log.summary(), "rows_loaded", "health_status"
    ) == [(2, "HEALTHY")]


@pytest.mark.parametrize("watched", ["days", "repeats", "parents", "health"])
def test_monitor_does_not_double_count_replayed_micro_batches(
    spark, zones, frame, tmp_path, watched
):
    homes_df = frame(RAW_HOME_SCHEMA, home("a", 1, landed=9), home(None, 1))
    visits_df = frame("id int, home string, landed timestamp_ntz", (1, "a", day(1)))
    zones.audit_log.record(Batch(), [LoadRecord("T", "incremental", 1)])
    monitor, inputs, count_col, expected = {
        "days": (DailyRuleCounts(zones, "HOME"), [homes_df], "row_count", [4, 4]),
        "repeats": (RepeatedKeys(zones, "HOME"), [homes_df], "row_count", [2, 2]),
        "parents": (
            LateParents(zones, "VISIT", VISIT.checks[0]),
            [visits_df, homes_df],
            "violating_rows",
            [2],
        ),
        "health": (HealthBoard(zones), [zones.audit_log.read()], "loads", [2]),
    }[watched]
    dfs_by_path = {
        str(tmp_path / f"inbox-{index}"): df for index, df in enumerate(inputs)
    }

    def run_monitor():
        streams = [
            read_deliveries(spark, path, df.schema) for path, df in dfs_by_path.items()
        ]
        run_available(spark, monitor.watch(*streams))

    for _ in range(2):
        for path, df in dfs_by_path.items():
            df.write.parquet(path, mode="append")
        with crashing_after_each_micro_batch(), pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            run_monitor()
        run_monitor()
    assert collect_sorted_rows(monitor.read(), count_col) == expected


def test_cast_error_fails_stream(spark, zones, frame):
    deliveries = [
        frame(RAW_HOME_SCHEMA, home("a", 1)),
        frame(RAW_HOME_SCHEMA, home("b", 1), home("c", 1, rooms="many")),
    ]
    with pytest.raises(StreamingQueryException, match="rooms does not fit"):
        replay_micro_batches(spark, partial(append_stream, zones, "HOME"), deliveries)
    assert collect_sorted_rows(zones.cleaned("HOME").read(), "home_id") == ["a"]


def test_deduplicates_valid_lines_and_quarantines_all_malformed_lines(
    spark, zones, frame
):
    # The truncated lines are synthetic test data.
    first_batch = [
        (1, '{"id":"a","rooms":2}'),
        (2, '{"id":'),
        (3, '{"id":"a","changed":"2024-01-01 00:00:00.000001"}'),
    ]
    second_batch = [
        (4, '{"rooms":"2.0","id":"a","x":1}'),
        (5, '{"id":'),
        (6, '{"id":"a","changed":"2024-01-01 00:00:00.000002"}'),
    ]
    deliveries = [
        frame("line bigint, payload string", *lines)
        for lines in (first_batch, second_batch)
    ]
    replay_micro_batches(
        spark, partial(append_distinct_lines, zones, "HOME"), deliveries
    )
    assert collect_sorted_rows(zones.cleaned("HOME").read(), "line") == [1, 3, 6]
    assert collect_sorted_rows(
        zones.quarantine("HOME", "LINES").read(), "line", "payload"
    ) == [(2, '{"id":'), (5, '{"id":')]


def test_detects_duplicate_keys_in_out_of_order_rows(spark, zones, frame):
    rng = random.Random(1)
    ids = [None, *map(str, range(60))]
    days = [None, *range(1, 6)]
    rows = [home(rng.choice(ids), 1, landed=rng.choice(days)) for _ in range(200)]
    monitor = RepeatedKeys(zones, "HOME")
    replay_micro_batches(
        spark,
        monitor.watch,
        [frame(RAW_HOME_SCHEMA, *rows[offset::3]) for offset in range(3)],
    )

    expected = []
    for key in {row[0] for row in rows}:
        arrival_times = [row[-1] for row in rows if row[0] == key]
        if len(arrival_times) > 1:
            expected.append(
                (
                    key,
                    len(arrival_times),
                    *[*sorted(filter(None, arrival_times)), None, None][:2],
                )
            )
    assert collect_sorted_rows(monitor.read()) == sort_rows(expected)
    state_df = spark.read.format("statestore").load(zones.stream_progress(monitor.name))
    assert state_df.count() == len({row[0] for row in rows})


def test_late_parents_uses_arrival_time_not_processing_order(spark, zones, frame):
    def create_visits(*rows):
        return frame(
            "id int, home string, landed timestamp_ntz",
            *((0, key, day(landed)) for key, landed in rows),
        )

    child_batches = [
        create_visits(("a", 1), ("a", 2), ("b", 1), ("never", 3), (None, 1)),
        create_visits(("never", 3), ("a", 1), ("c", 9)),
    ]
    parent_batches = [
        frame(RAW_HOME_SCHEMA, home("a", 1, landed=9), home("c", 1, landed=1)),
        frame(
            RAW_HOME_SCHEMA,
            home("a", 1, landed=3),
            home("b", 1, landed=2),
            home("c", 1, landed=20),
        ),
    ]
    monitor = LateParents(zones, "VISIT", VISIT.checks[0])
    replay_micro_batches(spark, monitor.watch, child_batches, parent_batches)
    assert collect_sorted_rows(monitor.read()) == [
        ("a", 2, day(1), day(3)),
        ("never", 2, day(3), None),
    ]


def test_single_row_micro_batch_appends_one_violation_without_rewriting_table(
    spark, zones, frame
):
    schema = "id int, home string, landed timestamp_ntz"
    orphans = [
        frame(schema, *((0, f"h{n}", day(1)) for n in range(200))),
        frame(schema, (0, "h7", day(2))),
    ]
    monitor = LateParents(zones, "VISIT", VISIT.checks[0])
    replay_micro_batches(
        spark,
        monitor.watch,
        orphans,
        [frame(RAW_HOME_SCHEMA, home("other", 1)), frame(RAW_HOME_SCHEMA)],
    )
    first_snapshot, second_snapshot = (
        monitor.unmet.snapshot(version) for version in (1, 2)
    )
    assert second_snapshot.folders[:-1] == first_snapshot.folders
    assert [
        monitor.unmet.read(snapshot).count()
        for snapshot in (first_snapshot, second_snapshot)
    ] == [200, 201]
    assert collect_sorted_rows(monitor.read().filter("violating_rows > 1")) == [
        ("h7", 2, day(1), None)
    ]
