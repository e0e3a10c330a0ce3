"""Tests that retrying a run after a crash at any commit stores each row and logs each load exactly once."""

from __future__ import annotations

from dataclasses import replace
from itertools import count
from threading import Lock

import pytest

from tests.compare import collect_sorted_rows
from tests.homes import HOME, HOMES_DOMAIN, RAW_HOME_SCHEMA, home
from tidemark import Batch, Domain, Zones, load_tables
from tidemark.plans.feeds import load_json_lines
from tidemark.plans.merging import upsert_delivery
from tidemark.plans.routing import load_and_release, load_with_quarantine
from tidemark.sources.files import HadoopFileSystem

RAW_BATCH = (home("a", 1), home("b", 2), home(None, 1))


class RunKilled(BaseException):
    """Simulated crash that aborts a run without allowing further commits."""


@pytest.fixture
def after_each_fault(spark, tmp_path, monkeypatch):
    """Return a helper that crashes a job before each commit in turn, reruns it and yields that attempt's own zones."""
    create_text = HadoopFileSystem.create_text
    commit_lock = Lock()

    def crash_and_retry(job, domain=HOMES_DOMAIN):
        for max_commits in count():
            zones, commit_counter = (
                Zones(spark, str(tmp_path / str(max_commits)), domain),
                count(),
            )

            def create_text_or_crash(fs, path, text):
                with commit_lock:
                    if next(commit_counter) >= max_commits:
                        raise RunKilled
                create_text(fs, path, text)

            with monkeypatch.context() as patch:
                patch.setattr(HadoopFileSystem, "create_text", create_text_or_crash)
                try:
                    job(zones)
                except RunKilled:
                    pass
                else:
                    assert max_commits > 1
                    return
            job(zones)
            yield zones

    return crash_and_retry


def get_logged_row_counts(zones):
    return collect_sorted_rows(
        zones.audit_log.read().filter("rows_loaded > 0"), "table_name", "rows_loaded"
    )


def test_multi_table_run_recovers_from_crash(after_each_fault, frame):
    def job(zones):
        load_tables(
            zones, Batch("b1"), source=lambda spec: frame(RAW_HOME_SCHEMA, *RAW_BATCH)
        )

    for zones in after_each_fault(
        job, Domain("TEST", [replace(HOME, name=name) for name in "AB"])
    ):
        assert [zones.cleaned(name).read().count() for name in "AB"] == [3, 3]
        assert get_logged_row_counts(zones) == [("A", 3), ("B", 3)]


@pytest.mark.parametrize(
    ("load", "quarantine"),
    [
        (load_with_quarantine, "RULES"),
        (load_and_release, "WAITING"),
        (upsert_delivery, "UNKEYED"),
    ],
)
def test_load_into_table_and_quarantine_recovers_from_crash(
    after_each_fault, frame, load, quarantine
):
    for zones in after_each_fault(
        lambda zones: load(
            zones, "HOME", frame(RAW_HOME_SCHEMA, *RAW_BATCH), Batch("b1")
        )
    ):
        assert collect_sorted_rows(zones.cleaned("HOME").read(), "home_id") == [
            "a",
            "b",
        ]
        assert zones.quarantine("HOME", quarantine).read().count() == 1
        assert get_logged_row_counts(zones) == [("HOME", 2)]


def test_json_lines_load_recovers_from_crash(after_each_fault, frame):
    # The truncated JSON line is synthetic test data.
    lines_df = frame("line int, payload string", (1, '{"id":"a"}'), (2, '{"id":'))
    for zones in after_each_fault(
        lambda zones: load_json_lines(zones, "HOME", lines_df, Batch("b1"))
    ):
        assert collect_sorted_rows(zones.cleaned("HOME").read(), "line") == [1]
        assert collect_sorted_rows(
            zones.quarantine("HOME", "LINES").read(), "line"
        ) == [2]
        assert get_logged_row_counts(zones) == [("HOME", 1)]


def test_deliveries_are_deduplicated_by_content_and_batch_id(zones, frame):
    def load(batch_id, home_id):
        return load_with_quarantine(
            zones, "HOME", frame(RAW_HOME_SCHEMA, home(home_id, 1)), Batch(batch_id)
        )

    assert [
        load("manual", "a"),
        load("manual", "b"),
        load("manual", "a"),
        load("other", "a"),
    ] == [1, 1, 0, 1]
    assert zones.audit_log.read().count() == 3
