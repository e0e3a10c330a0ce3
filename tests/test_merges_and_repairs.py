"""Tests for the correctness and idempotency of merge, quarantine and repair operations."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.homes import HOME, RAW_HOME_SCHEMA, home
from tidemark import Batch, Domain, LoadError, SpecError, TableSpec, load_tables
from tidemark.operators.versions import get_current_records
from tidemark.plans import merging, routing, upkeep
from tidemark.plans.loader import append_delivery
from tidemark.specs import Mapped, Range, References


@pytest.fixture
def raw(frame):
    return lambda *rows: frame(RAW_HOME_SCHEMA, *rows)


def stored(zones, *columns):
    return collect_sorted_rows(zones.cleaned("HOME").read(), *columns)


def test_upsert_keeps_latest_version_regardless_of_arrival_order(zones, raw):
    first_df = raw(
        home("a", 5, "1"),
        home("b", 1, "1"),
        home("c", 1, "1"),
        home(None, 1, owner="Secret"),
    )
    second_df = raw(
        home("a", 4, "2"),
        home("b", 2, None),
        home("c", 1, "2", landed=2),
        home("d", None, owner="Secret"),
    )
    deliveries = {"b1": first_df, "b2": second_df, "again": second_df}
    assert [
        merging.upsert_delivery(zones, "HOME", df, Batch(batch_id))
        for batch_id, df in deliveries.items()
    ] == [3, 3, 0]
    assert stored(zones, "home_id", "rooms", "batch_id", "first_batch_id") == [
        ("a", 1, "b1", "b1"),
        ("b", None, "b2", "b1"),
        ("c", 2, "b2", "b1"),
        ("d", 3, "b2", "b2"),
    ]
    unkeyed_df = zones.quarantine("HOME", "UNKEYED").read()
    assert collect_sorted_rows(unkeyed_df, "reason", "batch_id") == [
        ("missing key", "b1")
    ]
    assert (
        "Secret"
        not in f"{unkeyed_df.collect()} {zones.cleaned('HOME').read().collect()}"
    )


@pytest.mark.parametrize("split", [[[0, 1, 2]], [[0], [1], [2]], [[2, 1], [0]]])
def test_upsert_breaks_ties_on_raw_values_regardless_of_batching(zones, raw, split):
    # All three room counts round to the same value. The owner hash breaks the tie between the two largest.
    versions = [
        home("a", 1, "3.1", "Zed"),
        home("a", 1, "3.2", "Ann"),
        home("a", 1, "3.2", "Bob"),
    ]
    for indices in split:
        merging.upsert_delivery(
            zones, "HOME", raw(*(versions[index] for index in indices)), Batch()
        )
    assert stored(zones, "owner") == [
        max(sha256(name).hexdigest() for name in (b"Ann", b"Bob"))
    ]


def test_string_change_timestamps_are_ordered_chronologically(zones, frame):
    string_time_schema = RAW_HOME_SCHEMA.replace(
        "changed timestamp_ntz", "changed string"
    )
    versions_df = frame(
        string_time_schema,
        ("a", "1", "Ann", "12/31/2023", None),
        ("a", "2", "Ann", "01/01/2024", None),
    )
    merging.upsert_delivery(zones, "HOME", versions_df, Batch())
    assert (
        stored(zones, "rooms"),
        collect_sorted_rows(get_current_records(versions_df, HOME), "rooms"),
    ) == ([2], [2])


def test_merged_batch_cannot_be_rolled_back(zones, raw):
    for batch_id, changed in (("b1", 1), ("b2", 2)):
        merging.upsert_delivery(zones, "HOME", raw(home("a", changed)), Batch(batch_id))
    with pytest.raises(SpecError, match="merged"):
        upkeep.roll_back(zones, "HOME", "b2")
    assert stored(zones, "home_id") == ["a"]


def test_batch_replay_does_not_duplicate_quarantined_rows(zones, raw):
    delivery_df = raw(home("a", 1), home(None, 1), home(None, 1))
    for _ in range(2):
        merging.upsert_delivery(zones, "HOME", delivery_df, Batch("b1"))
    assert zones.quarantine("HOME", "UNKEYED").read().count() == 2


def test_failed_merge_leaves_table_and_quarantine_unchanged(zones, raw):
    merging.upsert_delivery(zones, "HOME", raw(home("a", 1)), Batch("b1"))
    with pytest.raises(LoadError):
        merging.upsert_delivery(
            zones,
            "HOME",
            raw(home("a", 2, "5"), home("b", 2, "many"), home(None, 1)),
            Batch("b2"),
        )
    assert stored(zones, "home_id", "rooms") == [("a", 3)]
    assert zones.quarantine("HOME", "UNKEYED").read().count() == 0
    assert collect_sorted_rows(
        zones.audit_log.read(), "batch_id", "pipeline_status"
    ) == [("b1", "SUCCESS"), ("b2", "FAILED")]


def test_import_quarantines_invalid_rows_with_reasons(zones, raw):
    merging.overwrite_with_latest(
        zones, "HOME", raw(home("a", 2), home("b", None), home("c", 2)), Batch("start")
    )
    import_df = raw(
        home("a", 2, "8"),
        home("b", 1, "9"),
        home("b", 1, "10"),
        home("toolong", 1, "x"),
        home(None, 1),
    )
    assert [
        merging.merge_text_import(zones, "HOME", import_df, Batch("import"))
        for _ in range(2)
    ] == [1, 0]
    assert stored(zones, "home_id", "rooms") == [("a", 3), ("b", 10), ("c", 3)]
    assert collect_sorted_rows(
        zones.quarantine("HOME", "IMPORT").read(), "rooms", "reason"
    ) == [
        ("3", "missing key"),
        ("x", "id: too_long, rooms: malformed"),
    ]


def test_every_row_is_loaded_or_quarantined(zones, raw):
    routing.load_with_quarantine(
        zones, "HOME", raw(home("a", 1), home("b", 1, "0"), home(None, 1, "0")), Batch()
    )
    assert stored(zones, "home_id") == ["a", "b"]
    quarantined_df = zones.quarantine("HOME", "RULES").read()
    assert collect_sorted_rows(quarantined_df, "failed_rules") == [
        "HOME:not_null:HOME_ID, HOME:range:ROOMS"
    ]


def test_held_delivery_is_quarantined_and_does_not_affect_later_loads(zones, raw):
    deliveries = [
        raw(home("a", 1, "0")),
        raw(home("a", 2), home("b", 2)),
        raw(home("b", 3)),
    ]
    outcomes = [
        routing.publish_if_valid(zones, "HOME", df, Batch(f"d{n}"))
        for n, df in enumerate(deliveries)
    ]
    assert [outcome.failures for outcome in outcomes] == [
        [],
        ["HOME:unique:HOME_ID"],
        [],
    ]
    assert stored(zones, "home_id", "batch_id") == [("a", "d0"), ("b", "d2")]
    assert collect_sorted_rows(
        zones.quarantine("HOME", "HELD").read(), "home_id", "batch_id"
    ) == [("a", "d1"), ("b", "d1")]
    assert collect_sorted_rows(zones.audit_log.read(), "batch_id", "pipeline_status")[
        1
    ] == ("d1", "FAILED")


def test_rejections_cascade_through_foreign_key_chains_and_cycles(zones, frame):
    columns = [Mapped(name, name) for name in ("id", "boss", "age")]
    spec = TableSpec(
        "STAFF",
        columns,
        [Range("age", low=0), References("boss", "STAFF", "id")],
        key="id",
    )
    cycle_with_invalid_row = [(1, 4, -1), (2, 1, 30), (3, 2, 30), (4, 3, 30)]
    valid_cycle = [(6, 7, 30), (7, 6, 30)]
    staff_df = frame(
        "id int, boss int, age int",
        *cycle_with_invalid_row,
        (5, 99, 30),
        *valid_cycle,
        (8, None, 30),
    )
    zones = zones.with_domain(Domain("TEST", [spec]))
    routing.quarantine_with_dependents(zones, {"STAFF": staff_df})
    assert collect_sorted_rows(zones.cleaned("STAFF").read(), "id") == [6, 7, 8]
    rejected = collect_sorted_rows(
        zones.quarantine("STAFF", "CASCADE").read(), "id", "reason"
    )
    assert rejected == [
        (1, "own"),
        (2, "parent"),
        (3, "parent"),
        (4, "parent"),
        (5, "orphan"),
    ]


def test_backfill_adds_missing_duplicates_once_even_on_different_run_date(zones, raw):
    load_tables(
        zones,
        Batch("b1", date(2024, 1, 6)),
        ["HOME"],
        source=lambda spec: raw(home("a", 5), home(None, None)),
    )
    source_df = raw(*[home("a", 5)] * 3, home(None, None), home("late", 1))
    assert [
        upkeep.backfill(zones, "HOME", source_df, Batch("fill", date(2024, 6, 1)))
        for _ in range(2)
    ] == [3, 0]
    assert stored(zones, "home_id") == [None, "a", "a", "a", "late"]


def test_backfill_adds_only_missing_rows_within_lookback_window(zones, raw):
    loaded_rows = [home("old", 1), home("a", 8), home("mark", 9)]
    load_tables(zones, tables=["HOME"], source=lambda spec: raw(*loaded_rows))
    source_df = raw(
        *loaded_rows,
        home("a", 8),
        home("tied", 9),
        home("new", 10),
        home("edge", 7),
        home("never", None),
    )
    assert [
        upkeep.backfill(zones, "HOME", source_df, Batch(), timedelta(days=2))
        for _ in range(2)
    ] == [3, 0]
    assert stored(zones, "home_id") == ["a", "a", "mark", "new", "old", "tied"]


def test_refresh_derived_column_leaves_other_columns_unchanged(zones, raw):
    append_delivery(
        zones,
        "HOME",
        raw(home("a", 1), home("b", 20), home("c", None)),
        Batch("b1", date(2024, 1, 2)),
    )
    original_df = zones.cleaned("HOME").read()
    assert collect_sorted_rows(
        upkeep.refresh_derived_column(zones, "HOME", "is_recent", date(2024, 1, 21)),
        "home_id",
    ) == ["a"]
    assert upkeep.refresh_derived_column(
        zones, "HOME", "is_recent", date(2024, 1, 21)
    ).isEmpty()
    assert stored(zones, "home_id", "is_recent") == [
        ("a", False),
        ("b", True),
        ("c", None),
    ]
    assert collect_sorted_rows(
        zones.cleaned("HOME").read().drop("is_recent")
    ) == collect_sorted_rows(original_df.drop("is_recent"))
    with pytest.raises(SpecError, match="run date"):
        upkeep.refresh_derived_column(zones, "HOME", "rooms", date(2024, 1, 21))


def test_recluster_writes_balanced_ordered_files_and_allows_rollback(zones, raw):
    for batch_id in ("b1", "b2", "b3"):
        distinct_rows = [
            home(f"h{number}", 1, str(number % 9)) for number in range(100)
        ]
        append_delivery(
            zones,
            "HOME",
            raw(*distinct_rows, *[home("same", 1)] * 100),
            Batch(batch_id),
        )
    original_rows = stored(zones)
    upkeep.recluster(zones.cleaned("HOME"), rows_per_file=100)
    assert stored(zones) == original_rows

    grouped_by_file = zones.cleaned("HOME").read().groupBy("_metadata.file_name")
    file_stats = collect_sorted_rows(
        grouped_by_file.agg(F.min("rooms"), F.max("rooms"), F.count("*")).drop(
            "file_name"
        )
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert len(file_stats) == 6
    assert max(count for _, _, count in file_stats) <= 150

    assert upkeep.roll_back(zones, "HOME", "b2") == 200
    assert stored(zones) == [row for row in original_rows if "b2" not in row]
    assert zones.audit_log.read().count() == 3
