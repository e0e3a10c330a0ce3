"""End-to-end tests for nested fields, expressions and spec changes, from spec file to stored table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.homes import HOME, HOMES_DOMAIN, RAW_HOME_SCHEMA, home
from tidemark import (
    Batch,
    Domain,
    LoadError,
    SpecError,
    TableSpec,
    enforce_checks,
    load_tables,
    run_batch,
)
from tidemark.functions.casts import Integer, Text
from tidemark.operators.trend import find_regressions
from tidemark.plans.erasure import erase_records
from tidemark.plans.loader import append_delivery
from tidemark.plans.merging import upsert_delivery
from tidemark.plans.migration import migrate
from tidemark.plans.routing import load_and_release
from tidemark.plans.upkeep import backfill, refresh_derived_column
from tidemark.specs import Derived, Mapped, Matches
from tidemark.specs.config import parse_domain

NESTED_SPEC_YAML = """
source_system: TEST
tables:
  - table_name: READING
    enabled: true
    load_strategy: incremental
    watermark_col: meta.taken
    primary_keys: [code]
    cluster_by: YEAR(taken_at), coalesce(level, 0)
    transforms:
      - {source_col: Meta.Code, target_col: code, cast: CHAR(2)}
      - {source_col: meta.taken, target_col: taken_at, cast: TIMESTAMP_NTZ(6)}
      - {source_col: sent, target_col: sent_at, cast: TIMESTAMP_LTZ(3)}
      - {source_col: "tags.owner", target_col: owner, cast: VARCHAR(9), pii_mask: SHA256}
      - {source_col: "levels[1]", target_col: level, cast: SMALLINT}
      - {source_col: "body:device.parts[0]", target_col: part, cast: INTEGER}
      - {source_col: "body:device", target_col: device, cast: VARIANT}
    quality_checks:
      - {type: range, column: taken_at, max: CURRENT_DATE()}
      - {type: range, column: level, min: 0, max: part + 1}
      - {type: regex, column: code, pattern: "[[:upper:]]+"}
"""
RAW_READING_SCHEMA = (
    "meta struct<code: string, taken: timestamp_ntz>, sent string, tags map<string, string>, levels array<double>, "
    "body string"
)


def make_reading(code, day_of_month, body='{"device": {"parts": ["1.5"], "a": true}}'):
    """Build a raw reading row with a fictitious owner."""
    meta = {"code": code, "taken": datetime(2024, 1, day_of_month)}
    return (meta, "2024-06-01 12:00:00.123999", {"owner": "Secret"}, [0.0, 3.5], body)


@pytest.fixture
def readings(zones):
    return zones.with_domain(parse_domain(yaml.safe_load(NESTED_SPEC_YAML)))


def test_nested_fields_are_cast_masked_and_validated(readings, frame):
    empty_row = (
        {"code": None, "taken": None},
        None,
        {},
        [],
        '{"device": null, "Device": 1}',
    )
    raw_df = frame(
        RAW_READING_SCHEMA, make_reading("A", 1), make_reading("b", 3), empty_row
    )
    run = run_batch(
        readings, Batch(run_date=date(2024, 1, 2)), source=lambda spec: raw_df
    )
    stored_df = run.loads[0].target.withColumns(
        {"device": F.to_json("device"), "sent_at": F.unix_micros("sent_at")}
    )
    expected_values = (
        1717268400123000,
        sha256(b"Secret").hexdigest(),
        4,
        2,
        '{"a":true,"parts":["1.5"]}',
    )
    assert collect_sorted_rows(
        stored_df, "code", "sent_at", "owner", "level", "part", "device"
    ) == [
        (None,) * 6,
        ("A", *expected_values),
        ("b", *expected_values),
    ]
    assert [(row.detail, row.fail_count) for row in run.report] == [
        ("TAKEN_AT [None,CURRENT_DATE()]", 1),
        ("LEVEL [0,part + 1]", 2),
        ("CODE", 1),
    ]
    next_batch_df = frame(
        RAW_READING_SCHEMA, make_reading("C", 3), make_reading("D", 4)
    )
    assert load_tables(readings, source=lambda spec: next_batch_df)[0].rows_loaded == 1
    with pytest.raises(LoadError, match=r"parts\[0\] does not fit"):
        load_tables(
            readings,
            source=lambda spec: frame(
                RAW_READING_SCHEMA, make_reading("E", 5, '{"device": {"parts": ["x"]}}')
            ),
        )


def test_upsert_of_nested_fields_does_not_store_unmasked_pii(readings, frame):
    for days in ([2, 3], [1]):
        raw_df = frame(
            RAW_READING_SCHEMA,
            *(make_reading(code, day) for day in days for code in ("A", None)),
        )
        upsert_delivery(readings, "READING", raw_df, Batch())
    stored_df = readings.cleaned("READING").read()
    assert collect_sorted_rows(stored_df, "code", "taken_at") == [
        ("A", datetime(2024, 1, 3))
    ]
    assert (
        "Secret"
        not in f"{stored_df.collect()} {readings.quarantine('READING', 'UNKEYED').read().collect()}"
    )


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("YEAR(taken_at)", "YEAR(nowhere)"),
        ("part + 1", "nowhere + 1"),
        ("Meta.Code", "meta.nowhere"),
        ("TIMESTAMP_NTZ(6)", "TIMESTAMP_NTZ(3)"),
        ("[[:upper:]]", "[:upper:]"),
        ("[[:upper:]]", "[[:capital:]]"),
    ],
)
def test_invalid_expression_or_path_is_rejected_before_any_write(
    zones, frame, right, wrong
):
    with pytest.raises(SpecError):
        domain = parse_domain(yaml.safe_load(NESTED_SPEC_YAML.replace(right, wrong)))
        run_batch(
            zones.with_domain(domain),
            source=lambda spec: frame(RAW_READING_SCHEMA, make_reading("A", 1)),
        )
    assert not any(Path(zones.root).iterdir())


def test_current_date_in_derived_column_resolves_to_run_date(zones, frame):
    columns = [
        Mapped("due", "due"),
        Derived("is_late", "due < CURRENT_DATE() AND 'current_date' LIKE 'cur%'"),
        Derived("seen_at", "current_timestamp()"),
    ]
    zones = zones.with_domain(Domain("TEST", [TableSpec("BILL", columns)]))
    append_delivery(
        zones,
        "BILL",
        frame("due date", date(2024, 2, 1)),
        Batch(run_date=date(2024, 1, 1)),
    )
    assert collect_sorted_rows(zones.cleaned("BILL").read(), "is_late") == [False]
    assert collect_sorted_rows(
        refresh_derived_column(zones, "BILL", "is_late", date(2024, 2, 2)), "is_late"
    ) == [True]
    with pytest.raises(SpecError, match="pipeline_load_date"):
        refresh_derived_column(zones, "BILL", "seen_at", date(2024, 2, 2))


def test_regex_checks_on_same_column_are_tracked_separately(zones, frame):
    zones = zones.with_domain(
        HOMES_DOMAIN.edited(
            "HOME", checks=[Matches("home_id", "[a-z]"), Matches("home_id", "[0-9]")]
        )
    )
    regressions = []
    for ids in ("ab", "ab", "ab7"):
        enforce_checks(
            zones, tables=["HOME"], cleaned=lambda name: frame("home_id string", *ids)
        )
        regressions.append(
            collect_sorted_rows(
                find_regressions(zones.check_results.read()),
                "failures_before",
                "failures_now",
            )
        )
    assert regressions == [[], [], [(0, 1)]]


def test_migration_masks_once_and_rejects_unsupported_changes(zones, frame):
    def override_columns(**overrides):
        columns = [overrides.pop(column.target, column) for column in HOME.columns]
        return zones.with_domain(
            Domain(
                "TEST",
                [replace(HOME, columns=[*columns, *overrides.values()], checks=())],
            )
        )

    append_delivery(
        zones,
        "HOME",
        frame(RAW_HOME_SCHEMA, home("abc", 1), home(None, 2)),
        Batch("b1"),
    )
    table = zones.cleaned("HOME")
    version = zones.cleaned("HOME").snapshot().version
    unsupported_targets = [
        override_columns(owner=Mapped("owner", "owner_name", Text(12))),
        override_columns(landed=Mapped("landed", "landed")),
        override_columns(year=Derived("year", "year(landed)")),
    ]
    for target_zones in unsupported_targets:
        with pytest.raises(SpecError):
            migrate(target_zones, HOME)
    with pytest.raises(Exception, match="home_id does not fit"):
        migrate(override_columns(home_id=Mapped("id", "home_id", Integer())), HOME)
    assert table.snapshot().version == version

    masked_zones = override_columns(
        home_id=Mapped("id", "home_id", Text(5), "SHA256"),
        doors=Derived("doors", "rooms + 1"),
    )
    assert [migrate(masked_zones, HOME), migrate(masked_zones, HOME)] == [2, 0]
    owner_hash, id_hash = (sha256(text).hexdigest() for text in (b"Ann", b"abc"))
    assert collect_sorted_rows(
        table.read(), "home_id", "owner", "doors", "batch_id"
    ) == [(None, owner_hash, 4, "b1"), (id_hash, owner_hash, 4, "b1")]


def test_orphan_row_is_released_from_quarantine_once_parent_is_loaded(zones, frame):
    visits = {"b1": [(1, "a"), (2, "b"), (2, "b"), (3, None)], "b2": [(4, "c")]}
    for batch_id, parent_id in (("b1", "a"), ("b2", "b")):
        append_delivery(
            zones, "HOME", frame(RAW_HOME_SCHEMA, home(parent_id, 1)), Batch(batch_id)
        )
        delivery_df = frame("id int, home string", *visits[batch_id])
        assert [
            load_and_release(zones, "VISIT", delivery_df, Batch(batch_id))
            for _ in range(2)
        ] == [2, 0]
    loaded_rows = collect_sorted_rows(
        zones.cleaned("VISIT").read(), "visit_id", "arrived_batch_id", "batch_id"
    )
    assert loaded_rows == [
        (1, "b1", "b1"),
        (2, "b1", "b2"),
        (2, "b1", "b2"),
        (3, "b1", "b1"),
    ]
    waiting_df = zones.quarantine("VISIT", "WAITING").read()
    assert collect_sorted_rows(waiting_df, "visit_id", "failed_rules") == [
        (4, "VISIT:referential:HOME_ID")
    ]


def test_erased_record_is_purged_from_files_and_never_reloaded(zones, frame):
    raw_tables = {
        "HOME": frame(
            RAW_HOME_SCHEMA, home("gone", 1), home("stays", 1), home(None, 1)
        ),
        "VISIT": frame("id int, home string", (1, "gone"), (2, "stays")),
    }
    load_tables(zones, source=lambda spec: raw_tables[spec.name])
    for _ in range(2):
        assert (
            erase_records(zones, "home", frame("id string", "gone", "gone", None)) == []
        )
    load_tables(zones, source=lambda spec: raw_tables[spec.name])
    backfill(zones, "HOME", raw_tables["HOME"], Batch())
    append_delivery(zones, "HOME", frame(RAW_HOME_SCHEMA, home("gone", 9)), Batch())

    assert collect_sorted_rows(zones.cleaned("HOME").read(), "home_id") == [
        None,
        "stays",
    ]
    assert collect_sorted_rows(
        zones.cleaned("VISIT").read(), "visit_id", "home_id"
    ) == [(1, None), (2, "stays")]
    files = [
        file
        for name in raw_tables
        for file in Path(zones.cleaned(name).path).rglob("*.parquet")
    ]
    assert files and not any(
        "gone" in pq.read_table(file)["home_id"].to_pylist() for file in files
    )
