"""Integration tests for loads, quality checks and the audit log across multiple batches."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.homes import HOME, HOMES_DOMAIN, RAW_HOME_SCHEMA, VISIT, day, home
from tidemark import (
    Batch,
    Domain,
    LoadError,
    QualityGateError,
    SpecError,
    enforce_checks,
    load_tables,
    retry_failed,
    run_batch,
)
from tidemark.errors import MissingTableError
from tidemark.functions.casts import Date
from tidemark.operators.incremental import filter_after_watermark
from tidemark.plans.loader import append_delivery, get_stored_watermark
from tidemark.plans.run import failed_tables
from tidemark.plans.upkeep import roll_back
from tidemark.session import try_run_concurrently
from tidemark.sources.audit_log import LoadRecord
from tidemark.sources.zones import create_catalog_source, create_file_source
from tidemark.specs import INCREMENTAL, Derived, Mapped, Matches, TableSpec


@pytest.fixture
def homes(frame):
    """Return a factory for loader sources that supply the same raw home rows for every table."""
    return lambda *rows: lambda spec: frame(RAW_HOME_SCHEMA, *rows)


def test_incremental_batches_are_audited_and_rebuild_recovers_failed_table(
    zones, homes
):
    initial_rows = [home("h1", 2), home("h2", 3), home("h3", None)]
    watermark_cases = [home("h4", 3), home("h5", 1), home("h6", None), home("h7", 4)]
    updated_rows = [home("h1", 5), *initial_rows[1:], *watermark_cases]
    for batch_id, rows in {
        "b1": initial_rows,
        "b2": initial_rows,
        "b3": initial_rows + watermark_cases,
    }.items():
        run_batch(zones, Batch(batch_id), ["home"], source=homes(*rows))
    for batch_id in ("b4", "b5"):
        with pytest.raises(QualityGateError, match="HOME:unique:HOME_ID"):
            run_batch(zones, Batch(batch_id), ["home"], source=homes(*updated_rows))

    summary_df = zones.audit_log.summary()
    assert collect_sorted_rows(
        summary_df,
        "batch_id",
        "rows_loaded",
        "health_status",
        "recency_rank",
        "error_message",
    ) == [
        ("b1", 3, "HEALTHY", 5, None),
        ("b2", 0, "EMPTY_LOAD", 4, None),
        ("b3", 1, "HEALTHY", 3, None),
        ("b4", 1, "FAILED", 2, "QC: HOME:unique:HOME_ID"),
        ("b5", 0, "FAILED", 1, "QC: HOME:unique:HOME_ID"),
    ]
    assert collect_sorted_rows(zones.manifests.read(), "batch_id", "env_prefix") == [
        (f"b{n}", "DEV") for n in range(1, 6)
    ]
    assert failed_tables(zones) == ["HOME"]

    (rebuild_load,) = retry_failed(
        zones, Batch("b5"), source=homes(*initial_rows, *updated_rows), rebuild=True
    ).loads
    assert (rebuild_load.mode, rebuild_load.rows_loaded) == ("full", 7)
    assert collect_sorted_rows(
        zones.audit_log.read().filter("batch_id = 'b5'"), "pipeline_status"
    ) == ["FAILED", "SUCCESS"]
    assert not retry_failed(zones).loads


def test_interrupted_run_keeps_committed_tables_and_can_be_retried(zones, frame):
    zones = zones.with_domain(
        Domain("TEST", [replace(HOME, name=name) for name in "ABC"])
    )
    old_rows = [home("h1", 1)]
    new_rows = [home("h1", 1), home("h2", 2), home("h3", 3)]
    load_tables(
        zones, Batch("b1"), source=lambda spec: frame(RAW_HOME_SCHEMA, *old_rows)
    )

    def read_faulty_source(spec):
        return frame(
            RAW_HOME_SCHEMA,
            *new_rows,
            *([home("h4", 4, owner="A Very Secret Name")] if spec.name == "B" else []),
        )

    with pytest.raises(LoadError) as exc_info:
        load_tables(zones, Batch("b2"), source=read_faulty_source)
    assert "Secret" not in f"{exc_info.value} {exc_info.value.__cause__}"
    assert [zones.cleaned(name).read().count() for name in "ABC"] == [3, 1, 1]
    assert collect_sorted_rows(
        zones.audit_log.read().filter("batch_id = 'b2'"),
        "table_name",
        "rows_loaded",
        "error_message",
    ) == [
        ("A", 2, None),
        ("B", 0, "a value of owner does not fit string(12)"),
    ]
    retried_loads = load_tables(
        zones, Batch("b2"), source=lambda spec: frame(RAW_HOME_SCHEMA, *new_rows)
    )
    assert [(load.rows_loaded, load.target.count()) for load in retried_loads] == [
        (0, 3),
        (2, 3),
        (2, 3),
    ]


def test_invalid_change_timestamp_fails_append_instead_of_being_skipped(zones, frame):
    string_time_schema = RAW_HOME_SCHEMA.replace(
        "changed timestamp_ntz", "changed string"
    )
    load_tables(
        zones,
        tables=["HOME"],
        source=lambda spec: frame(
            string_time_schema, ("h1", "1", "Ann", "01/02/2024", None)
        ),
    )
    with pytest.raises(LoadError, match="changed does not fit"):
        load_tables(
            zones,
            tables=["HOME"],
            source=lambda spec: frame(
                string_time_schema, ("h2", "1", "Ann", "soon", None)
            ),
        )


def test_spark_errors_are_logged_by_error_class_without_message(zones, homes):
    invalid_cast_domain = HOMES_DOMAIN.edited(
        "HOME", columns=[*HOME.columns, Derived("number", "CAST(owner AS INT)")]
    )
    with pytest.raises(LoadError):
        load_tables(
            zones.with_domain(invalid_cast_domain),
            tables=["HOME"],
            source=homes(home("h1", 1, owner="Secret")),
        )
    with pytest.raises(LoadError):
        load_tables(zones, tables=["VISIT"])
    assert collect_sorted_rows(zones.audit_log.read(), "error_message") == [
        "the load stopped with CAST_INVALID_INPUT",
        "the load stopped with PATH_NOT_FOUND",
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"columns": [*HOME.columns, Mapped("nowhere", "extra")]},
        {"columns": [*HOME.columns, Derived("extra", "nowhere + 1")]},
        {"columns": [*HOME.columns, Derived("extra", "1 +")]},
        {"columns": [*HOME.columns, Mapped("changed", "changed_on", Date())]},
        {
            "columns": [*HOME.columns, Mapped("rooms", "raw_rooms")],
            "watermark": "rooms",
        },
        {"checks": [Matches("home_id", "(")]},
    ],
)
def test_spec_incompatible_with_source_fails_before_any_write(zones, homes, changes):
    domain = Domain("TEST", [HOME, replace(HOME, name="BROKEN", **changes)])
    with pytest.raises(SpecError, match="BROKEN"):
        run_batch(zones.with_domain(domain), source=homes(home("h1", 1)))
    assert os.listdir(zones.root) == []


def test_quality_gate_runs_all_checks_and_raises_once_with_empty_audit_log(
    zones, frame
):
    tables = {
        "HOME": frame("home_id string, rooms bigint", (None, 0), (None, 3)),
        "VISIT": frame("visit_id int, home_id string", (1, "h9")),
    }
    with pytest.raises(QualityGateError) as exc_info:
        enforce_checks(zones, cleaned=tables.get)
    assert exc_info.value.failures == ("HOME:not_null:HOME_ID", "HOME:unique:HOME_ID")
    assert exc_info.value.tables == ("HOME",)
    assert [row.status for row in exc_info.value.report] == [
        "FAIL",
        "FAIL",
        "WARN",
        "WARN",
    ]
    assert zones.audit_log.read().count() == 0


def test_reference_to_unloaded_table_raises_missing_table_error(zones, frame):
    with pytest.raises(MissingTableError, match="HOME"):
        run_batch(
            zones,
            tables=["VISIT"],
            source=lambda spec: frame("id int, home string", (1, "h1")),
        )


def test_mark_failed_affects_only_earlier_batch_records_and_updates_view(spark, zones):
    audit_log = zones.with_views().audit_log
    reader_session = spark.newSession()
    assert reader_session.table("DEV_AUDIT_TEST.LOAD_SUMMARY").count() == 0
    audit_log.record(
        Batch("b"),
        [LoadRecord("T", "incremental", None, ""), LoadRecord("U", "incremental", 1)],
    )
    audit_log.record(Batch("b"), [LoadRecord("T", "incremental", 2)])
    failures = ["it's long"] * 1000
    assert [
        audit_log.mark_failed("b", ["T"], failures),
        audit_log.mark_failed("b", ["T"], failures),
    ] == [2, 0]
    audit_log.record(Batch("b"), [LoadRecord("T", "incremental", 3)])
    summary_df = reader_session.sql(
        "SELECT rows_loaded, health_status, length(error_message) FROM DEV_AUDIT_TEST.LOAD_SUMMARY"
    )
    assert collect_sorted_rows(summary_df) == [
        (0, "FAILED", 4000),
        (1, "HEALTHY", None),
        (2, "FAILED", 4000),
        (3, "HEALTHY", None),
    ]
    rows = audit_log.read().collect()
    assert len({row.audit_id for row in rows}) == 4
    assert all(
        row.loaded_by
        and row.started_at <= row.completed_at
        and row.duration_seconds >= 0
        for row in rows
    )


def test_other_sessions_read_published_rows_through_sql(spark, zones, homes):
    reader_session = spark.newSession()
    load_tables(zones, Batch("b1"), ["HOME"], source=homes(home("h1", 1)))
    zones = zones.with_views()
    assert collect_sorted_rows(
        reader_session.table("DEV_RCZ_TEST.HOME"), "home_id"
    ) == ["h1"]
    run_batch(zones, Batch("b2"), ["HOME"], source=homes(home("h2", 2, rooms="0")))
    with pytest.raises(LoadError):
        load_tables(
            zones,
            Batch("b3"),
            ["HOME"],
            source=homes(home("h3", 3), home("too long", 3)),
        )
    assert collect_sorted_rows(
        reader_session.table("DEV_RCZ_TEST.HOME")
    ) == collect_sorted_rows(zones.cleaned("HOME").read())
    assert collect_sorted_rows(
        reader_session.table("DEV_RCZ_TEST.HOME"), "home_id"
    ) == ["h1", "h2"]
    results_df = reader_session.table("DEV_AUDIT_TEST.CHECK_RESULTS")
    assert collect_sorted_rows(results_df, "batch_id", "status") == [
        ("b2", "OK"),
        ("b2", "OK"),
        ("b2", "WARN"),
    ]


def test_concurrent_runs_for_different_tables_share_audit_log(spark, zones, homes):
    zones = zones.with_domain(
        Domain("TEST", [replace(HOME, name=name) for name in "ABCD"])
    )
    source = homes(home("h1", 1), home("h1", 2))
    futures = try_run_concurrently(
        spark,
        [partial(run_batch, zones, tables=[name], source=source) for name in "ABCD"],
    )
    assert [type(future.exception()) for future in futures] == [QualityGateError] * 4
    assert collect_sorted_rows(zones.audit_log.read(), "error_message") == [
        f"QC: {name}:unique:HOME_ID" for name in "ABCD"
    ]


def test_watermark_is_read_from_latest_append_and_stays_correct_after_repairs(
    zones, homes, frame
):
    table = zones.cleaned("HOME")

    def get_watermark_and_scanned_folder_count():
        snapshot = table.snapshot()
        return get_stored_watermark(table, snapshot, HOME), len(
            snapshot.holding_greatest("changed_at").folders
        )

    for batch_id, changed in (("b1", 2), ("b2", 4), ("b3", 6), ("nothing new", 6)):
        load_tables(zones, Batch(batch_id), ["HOME"], source=homes(home("h1", changed)))
    assert get_watermark_and_scanned_folder_count() == (str(day(6)), 1)
    append_delivery(
        zones, "HOME", frame(RAW_HOME_SCHEMA, home("late", 1)), Batch("late")
    )
    assert get_watermark_and_scanned_folder_count() == (str(day(6)), 2)
    roll_back(zones, "HOME", "b3")
    assert get_watermark_and_scanned_folder_count() == (str(day(4)), 3)


def test_watermark_in_ambiguous_dst_hour_does_not_reload_rows(spark, zones):
    spec = TableSpec("T", [Mapped("at", "at")], strategy=INCREMENTAL, watermark="at")
    zones = zones.with_domain(Domain("TEST", [spec]))
    dst_overlap_df = spark.sql("SELECT TIMESTAMP '2025-11-02 01:30:00-08:00' AS at")
    assert [
        load_tables(zones, source=lambda spec: dst_overlap_df)[0].rows_loaded
        for _ in range(2)
    ] == [1, 0]


def test_loads_from_file_and_catalog_sources(spark, zones, frame):
    visits_df = frame("id string, home string", ("v1", "h,1"))
    visits_df.write.csv(zones.raw_path(VISIT), header=True)
    visits_df.createOrReplaceGlobalTempView("VISIT")
    for source in (
        create_file_source(zones, "csv", {"header": "true"}),
        create_catalog_source(spark, "global_temp"),
    ):
        (load,) = load_tables(zones, Batch("b'1"), ["VISIT"], source=source)
        assert collect_sorted_rows(
            load.target, "home_id", "source_system", "batch_id"
        ) == [("h,1", "TEST", "b'1")]


def test_watermark_filter_prunes_partitions_before_watermark_date(spark, zones, frame):
    raw_df = frame(
        RAW_HOME_SCHEMA, home("h1", 1), home("h2", 2), home("h3", 3)
    ).withColumn("changed_on", F.to_date("changed"))
    raw_df.write.partitionBy("changed_on").parquet(zones.raw_path(HOME))
    incremental_df = filter_after_watermark(
        zones.raw(HOME),
        replace(HOME, watermark_date="changed_on"),
        "2024-01-02 06:00:00",
    )
    assert collect_sorted_rows(incremental_df, "changed_on") == [
        date(2024, 1, 2),
        date(2024, 1, 3),
    ]
    assert (
        ">= 2024-01-02"
        in incremental_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PartitionFilters")[2]
    )
