"""Tests for the CLI commands that a scheduler calls, and their exit codes."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.homes import HOME, RAW_HOME_SCHEMA, home
from tidemark import Zones, read_domain
from tidemark.cli import EXIT_CHECKS_FAILED, EXIT_INVALID, EXIT_LOAD_FAILED, main

SPEC_YAML = """
source_system: CLI
tables:
  - table_name: HOME
    enabled: true
    load_strategy: incremental
    watermark_col: changed
    primary_keys: [id]
    transforms:
      - {source_col: ID, target_col: ID}
      - {source_col: CHANGED, target_col: CHANGED_AT, cast: TIMESTAMP_NTZ}
      - {derived: true, target_col: AGE, function: month_boundaries, inputs: [changed_at, pipeline_load_date]}
    quality_checks: [{type: unique, columns: [ID], severity: error}]
"""


@pytest.fixture
def spec_file(tmp_path):
    path = tmp_path / "spec.yaml"
    path.write_text(SPEC_YAML)
    return path


@pytest.fixture
def zones(spark, tmp_path, spec_file):
    return Zones(spark, str(tmp_path), read_domain(spec_file), "QA")


@pytest.fixture
def command(spark, zones, spec_file):
    return lambda line: main(
        [*line.split(), "--root", zones.root, "--spec", str(spec_file), "--env", "QA"],
        spark,
    )


def test_load_check_and_recovery_commands(zones, command, frame, capsys):
    def append_raw_rows(*rows):
        frame(RAW_HOME_SCHEMA, *rows).write.parquet(zones.raw_path(HOME), mode="append")

    def get_loaded_ids():
        return collect_sorted_rows(zones.cleaned("HOME").read(), "id")

    assert [command("run"), command("run --tables NOPE")] == [
        EXIT_LOAD_FAILED,
        EXIT_INVALID,
    ]
    append_raw_rows(home("h1", 2))
    assert (command("retry"), get_loaded_ids()) == (0, ["h1"])
    append_raw_rows(home("h1", 3), home("late", 1))
    assert [command("load --batch-id b2"), command("check --batch-id b2")] == [
        0,
        EXIT_CHECKS_FAILED,
    ]
    assert (command("health"), "FAILED" in capsys.readouterr().out) == (0, True)
    assert (command("rollback --batch-id b2"), get_loaded_ids()) == (0, ["h1"])
    assert (command("backfill --lookback-days 0.5"), get_loaded_ids()) == (
        0,
        ["h1", "h1"],
    )
    assert (command("backfill"), command("recluster"), get_loaded_ids()) == (
        0,
        0,
        ["h1", "h1", "late"],
    )
    assert len(zones.audit_log.read().inputFiles()) == 1
    assert command("check") == EXIT_CHECKS_FAILED
    assert (command("retry --rebuild"), get_loaded_ids()) == (0, ["h1", "late"])


@pytest.mark.parametrize(
    ("line", "expected"),
    [("ingest", ["h1", "h1", "late"]), ("ingest --merge", ["h1", "late"])],
)
def test_ingest_processes_each_file_exactly_once(zones, command, frame, line, expected):
    for batch_rows in ([home("h1", 2)], [home("h1", 3), home("late", 1)]):
        frame(RAW_HOME_SCHEMA, *batch_rows).write.parquet(
            zones.raw_path(HOME), mode="append"
        )
        assert [command(line), command(line)] == [0, 0]
    assert collect_sorted_rows(zones.cleaned("HOME").read(), "id") == expected


def test_ingest_rejects_already_loaded_table(zones, command, frame):
    frame(RAW_HOME_SCHEMA, home("h1", 2)).write.parquet(zones.raw_path(HOME))
    assert [command("load"), command("ingest")] == [0, EXIT_INVALID]


def test_run_loads_csv_files_and_creates_views(spark, zones, command, frame):
    frame("id string, changed string", ("h;1", "01/31/2024")).write.csv(
        zones.raw_path(HOME), header=True, sep=";"
    )
    csv_options = "--raw-format csv --raw-option header true --raw-option sep ;"
    assert command(f"run --views --run-date 2024-02-01 {csv_options}") == 0
    assert collect_sorted_rows(
        spark.table("QA_RCZ_CLI.HOME"), "id", "age", "pipeline_load_date"
    ) == [("h;1", 1, date(2024, 2, 1))]


def test_draft_generates_spec_that_loads_table(
    spark, zones, spec_file, command, frame, capsys
):
    raw_folder = zones.raw_path(HOME)
    frame(RAW_HOME_SCHEMA, *(home(f"h{i}", i) for i in range(10, 30))).write.parquet(
        raw_folder
    )
    arguments = [
        "--folder",
        raw_folder.rpartition("/")[0],
        "--tables",
        "HOME",
        "--arrival-col",
        "landed",
    ]
    assert main(["draft", "--source-system", "CLI", *arguments], spark) == 0
    spec_file.write_text(capsys.readouterr().out)
    draft_spec = read_domain(spec_file).table("HOME")
    assert (draft_spec.key, draft_spec.watermark, draft_spec.arrival) == (
        ("id",),
        "changed",
        "landed",
    )
    assert (command("run"), zones.cleaned("HOME").read().count()) == (0, 20)


@pytest.mark.parametrize(
    "slip",
    [
        ("month_boundaries", "months"),
        (", pipeline_load_date]", "]"),
        ("tables:", "tables: ["),
    ],
)
def test_invalid_spec_file_returns_exit_invalid(spec_file, command, slip):
    spec_file.write_text(SPEC_YAML.replace(*slip))
    assert command("run") == EXIT_INVALID


def test_migrate_applies_spec_change_and_erase_deletes_record(
    zones, command, frame, spec_file, tmp_path
):
    frame(RAW_HOME_SCHEMA, home("h1", 1), home("h2", 2)).write.parquet(
        zones.raw_path(HOME)
    )
    frame("id string", "h2").write.parquet(f"{tmp_path}/ids")
    assert command("run") == 0
    (tmp_path / "old.yaml").write_text(SPEC_YAML)
    spec_file.write_text(SPEC_YAML.replace("target_col: AGE", "target_col: MONTHS"))
    steps = (
        "run",
        f"migrate --old-spec {tmp_path}/old.yaml",
        f"erase --from HOME --ids {tmp_path}/ids",
        "run",
    )
    assert [command(step) for step in steps] == [EXIT_LOAD_FAILED, 0, 0, 0]
    assert collect_sorted_rows(
        zones.cleaned("HOME").read().filter("months > 0"), "id"
    ) == ["h1"]
