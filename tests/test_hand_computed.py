"""Test reports on small inputs against hand-computed results, covering nulls, ties and boundary values."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tidemark.rentals.audit import health, incidents
from tidemark.rentals.loading import marks
from tidemark.rentals.quality import checks, findings
from tidemark.rentals.reports import homes, leasing, maintenance

TABLES = (
    "raw_property",
    "raw_resident",
    "raw_work_order",
    "raw_lease",
    "raw_inspection",
    "load_audit_log",
)

at = datetime.fromisoformat
on = date.fromisoformat


@pytest.fixture
def folder_with(tmp_path, sample_folder):
    """Return a function that writes Parquet tables from whitespace-delimited text.

    The first line is the header and ``-`` means null. Omitted columns are null and omitted tables are empty.
    """

    def write_tables(**tables):
        for name in TABLES:
            schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
            header, *lines = [
                line.split() for line in tables.get(name, "none").strip().splitlines()
            ]
            rows = [
                {
                    key: cell
                    for key, cell in zip(header, line, strict=True)
                    if cell != "-"
                }
                for line in lines
            ]
            string_table = pa.Table.from_pylist(
                rows, pa.schema([(column, pa.string()) for column in schema.names])
            )
            pq.write_table(string_table.cast(schema), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_monthly_rent_roll(spark, folder_with):
    folder = folder_with(
        raw_property="""
            prop_id  mkt_cd  updated_dt
            P        EAST    2024-01-01
            P        WEST    2024-02-01
        """,
        raw_lease="""
            lease_id  prop_id  lease_stat  start_dt    end_dt      mth_rent_amt  modified_ts
            ends_on   P        ACTIVE      2024-02-01  2024-03-01  100.005       2024-01-01
            stopped   P        ACTIVE      2024-01-01  2024-12-31  10            2024-01-01
            stopped   P        EXPIRED     2024-01-01  2024-12-31  10            2024-02-29T23:59:59
            homeless  -        ACTIVE      2024-03-02  2024-04-01  -             2024-01-01
            open      P        ACTIVE      2024-01-01  -           1             2024-01-01
            untimed   P        ACTIVE      2024-01-01  2024-12-31  1             -
            lower     P        active      2024-01-01  2024-12-31  1             2024-01-01
            -         P        ACTIVE      2024-01-01  2024-12-31  1             2024-01-01
        """,
    )
    assert collect_sorted_rows(leasing.monthly_rent_roll(spark, folder)) == [
        (on("2024-02-01"), "EAST", 2, 1, Decimal("110.01")),
        (on("2024-03-01"), "WEST", 1, 1, Decimal("100.01")),
        (on("2024-04-01"), None, 1, 0, None),
    ]


def test_category_drift(spark, folder_with):
    folder = folder_with(raw_work_order="""
            wo_type  landed_at
            OLD      2023-12-31T23:59:59
            A        2024-01-01
            A        2024-12-31T23:59:59
            A        2025-01-01
            -        2025-01-31
            NEVER    -
        """)
    # The proportions of A and null are 3/4 and 1/4 in the baseline, and both 1/2 in January.
    psi = (0.5 - 0.75) * math.log(0.5 / 0.75) + (0.5 - 0.25) * math.log(0.5 / 0.25)
    assert collect_sorted_rows(findings.category_drift(spark, folder)) == [
        ("priority_code", on("2025-01-01"), 2, 0, 0.0),
        ("work_order_status", on("2025-01-01"), 2, 0, 0.0),
        ("work_order_type", on("2025-01-01"), 2, 1, pytest.approx(psi)),
    ]


def test_quality_trend(spark, folder_with):
    folder = folder_with(
        raw_property="""
            prop_id  landed_at
            P        2024-03-01
            P        2024-04-30
            P        2024-05-31
            P        -
        """,
        raw_resident="""
            prop_id  landed_at
            P        2024-01-31T23:59:59
            P        2024-02-01
        """,
    )
    trend_df = checks.quality_trend(spark, folder)

    def get_feb_to_june_results(table, check_type):
        check_df = trend_df.filter(
            f"table_name = '{table}' AND check_type = '{check_type}'"
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                check_df, "as_of", "row_count", "fail_count", "status"
            )[:5]
        ]

    assert trend_df.count() == 840
    expected_unique_results = [
        (0, 0, "OK"),
        (0, 0, "OK"),
        (1, 0, "OK"),
        (2, 1, "FAIL"),
        (3, 1, "FAIL"),
    ]
    assert get_feb_to_june_results("PROPERTY", "unique") == expected_unique_results
    assert get_feb_to_june_results("RESIDENT", "referential") == [
        (1, 1, "WARN"),
        (2, 2, "WARN"),
        *[(2, 0, "OK")] * 3,
    ]


def test_vendor_scorecard(spark, folder_with):
    folder = folder_with(raw_work_order="""
            wo_id  vendor_id  wo_status  created_dt        completed_dt  estimated_cost  actual_cost  updated_at
            1      V          COMPLETED  2024-01-01T23:59  2024-01-02    100             100.004      -
            2      V          COMPLETED  2024-01-01        2024-01-05    100             100.005      -
            3      V          COMPLETED  2024-01-09        2024-01-01    -               -50          -
            4      V          COMPLETED  2024-01-01        2024-03-01    1               9            2024-03-01
            4      V          OPEN       2024-01-01        -             1               -            2024-03-02
            5      -          COMPLETED  -                 -             -               -            -
        """)
    assert collect_sorted_rows(maintenance.vendor_scorecard(spark, folder)) == [
        (None, 1, None, None, None, None, 0),
        ("V", 3, 2.5, 2.5, Decimal("150.01"), Decimal("0.01"), 1),
    ]


def test_audit_failure_causes(spark, folder_with):
    folder = folder_with(load_audit_log="""
            audit_id  table_name  pipeline_status  started_at
            1         A           FAILED           2025-01-01
            2         A           FAILED           2025-01-03
            3         A           FAILED           -
            4         B           FAILED           2025-01-02
            5         A           failed           2025-01-09
        """)
    messages = [
        "QC: stray, A:unique:X, Y, B:range:Z, A:unique:X, Y",
        "QC: A:unique:X, Y",
        None,
        "QC: A:range:Z",
        "no",
    ]
    audit_log = pq.read_table(f"{folder}/load_audit_log.parquet").drop_columns(
        "error_message"
    )
    pq.write_table(
        audit_log.append_column("error_message", [messages]),
        f"{folder}/load_audit_log.parquet",
    )
    assert collect_sorted_rows(incidents.audit_failure_causes(spark, folder)) == [
        ("A", "other", None, 1, None, None),
        ("A", "unique", "X, Y", 2, at("2025-01-01"), at("2025-01-03")),
        ("B", "other", None, 1, at("2025-01-02"), at("2025-01-02")),
    ]


def test_audit_freshness_alerts(spark, folder_with):
    folder = folder_with(load_audit_log="""
            table_name  pipeline_status  rows_loaded  completed_at
            just_fresh  SUCCESS          1            2025-12-30
            just_stale  SUCCESS          1            2025-12-29T23:59:59.999999
            no_rows     SUCCESS          -            2026-01-01
            too_new     SUCCESS          1            2026-01-01T00:00:01
            too_new     FAILED           1            2025-12-31
        """)
    stale_ts = at("2025-12-29T23:59:59.999999")
    assert collect_sorted_rows(incidents.audit_freshness_alerts(spark, folder)) == [
        ("just_fresh", at("2025-12-30"), at("2025-12-30"), "OK"),
        ("just_stale", stale_ts, stale_ts, "STALE"),
        ("no_rows", at("2026-01-01"), None, "NO_DATA"),
        ("too_new", None, None, "NEVER"),
    ]


def test_audit_batch_outcomes(spark, folder_with):
    folder = folder_with(load_audit_log="""
            audit_id  batch_id   table_name  pipeline_status  started_at  invocation_id
            1         tied       A           FAILED           2025-01-01  x
            2         tied       A           SUCCESS          2025-01-01  y
            3         tied       a           failed           2025-01-01  y
            4         unstarted  A           FAILED           -           -
            5         unstarted  A           SUCCESS          2025-01-02  -
            6         plain      A           -                2025-01-01  z
        """)
    assert collect_sorted_rows(health.audit_batch_outcomes(spark, folder)) == [
        ("plain", 1, 1, 1, 0, 0, "SUCCESS"),
        ("tied", 3, 2, 2, 0, 1, "RECOVERED"),
        ("unstarted", 2, 0, 1, 1, 0, "FAILED"),
    ]


def test_audit_health_dashboard(spark, folder_with):
    assert collect_sorted_rows(health.audit_health_dashboard(spark, folder_with())) == [
        ("total", None, None, 0, 0, 0, 0, 0, None)
    ]
    folder = folder_with(load_audit_log="""
            table_name  pipeline_status  rows_loaded  started_at           duration_seconds
            A           FAILED           0            2025-01-01T23:59:59  1
            A           SUCCESS          0            2025-01-01           2
            A           -                -            -                    -
            B           SUCCESS          7            2025-01-01           6
        """)
    day = on("2025-01-01")
    assert collect_sorted_rows(health.audit_health_dashboard(spark, folder)) == [
        ("day", None, None, 1, 0, 0, 1, 0, None),
        ("day", None, day, 3, 1, 1, 1, 7, 3.0),
        ("table", "A", None, 3, 1, 1, 1, 0, 1.5),
        ("table", "B", None, 1, 0, 0, 1, 7, 6.0),
        ("table_day", "A", None, 1, 0, 0, 1, 0, None),
        ("table_day", "A", day, 2, 1, 1, 0, 0, 1.5),
        ("table_day", "B", day, 1, 0, 0, 1, 7, 6.0),
        ("total", None, None, 4, 1, 1, 2, 7, 3.0),
    ]


def test_arrival_delay_profile(spark, folder_with):
    folder = folder_with(raw_lease="""
            modified_ts            landed_at
            2024-01-31T00:00:00    2024-01-31T00:00:10
            2024-01-31T00:00:10.5  2024-01-31T00:00:10
            2024-01-31T00:00:10.5  2024-02-01T00:00:10
            -                      2024-02-01
            -                      2024-03-01
            2030-01-01             -
        """)
    assert collect_sorted_rows(marks.arrival_delay_profile(spark, folder)) == [
        ("LEASE", on("2024-01-01"), 2, 0, 0, -1, 10),
        ("LEASE", on("2024-02-01"), 2, 1, 1, 86_399, 86_399),
        ("LEASE", on("2024-03-01"), 1, 1, 0, None, None),
    ]


def test_reconcile_source_target(spark, folder_with):
    folder = folder_with(raw_property="""
            prop_id  updated_dt                  landed_at
            first    2024-12-15                  2024-12-31
            first    2024-11-01                  2025-01-01
            tied     2024-12-15                  2025-01-01
            tied     -                           2025-01-01
            -        -                           2025-01-01
            newer    2024-12-15T00:00:00.000001  -
        """)
    assert collect_sorted_rows(marks.reconcile_source_target(spark, folder)) == [
        ("PROPERTY", None, 2, 0, 2, 1),
        ("PROPERTY", on("2024-11-01"), 1, 0, 1, 0),
        ("PROPERTY", on("2024-12-01"), 3, 2, 1, 1),
    ]


def test_property_snapshot_diff(spark, folder_with):
    folder = folder_with(raw_property="""
            prop_id  mkt_cd  sqft   bed_cnt  updated_dt  landed_at
            same     -       100.1  3        2024-01-01  2024-01-01
            same     -       100.4  3        2025-02-01  2025-02-01
            edited   A       100    3        2024-01-01  2024-12-31
            edited   a       100    -        2024-01-01  2025-01-01
            new      A       100    3        -           -
        """)
    assert collect_sorted_rows(homes.property_snapshot_diff(spark, folder)) == [
        (
            "edited",
            "changed",
            "market_code,bedroom_count",
            at("2024-01-01"),
            at("2024-01-01"),
        ),
        ("new", "added", None, None, None),
    ]


def test_orphan_keys(spark, folder_with):
    folder = folder_with(
        raw_property="prop_id \n P \n P \n É",
        raw_lease="""
            prop_id  primary_res_id
            p        P
            p        -
            é        -
            P        -
        """,
    )
    assert collect_sorted_rows(findings.orphan_keys(spark, folder)) == [
        ("LEASE", "PRIMARY_RESIDENT_ID", "P", 1, None),
        ("LEASE", "PROPERTY_ID", "p", 2, "P"),
        ("LEASE", "PROPERTY_ID", "é", 1, None),
    ]


def test_column_profile(spark, folder_with):
    # The resident records are synthetic.
    folder = folder_with(raw_resident="""
            res_id  first_nm  monthly_rent
            a       Ann       1.001
            a       -         1.004
            😀😀    -         -
        """)
    profile = {
        (row[0], row[1]): row[2:]
        for row in collect_sorted_rows(findings.column_profile(spark, folder))
    }
    assert len(profile) == 50
    assert profile["RESIDENT", "resident_id"] == (3, 0, 2, 2, 2)
    assert profile["RESIDENT", "first_name"] == (3, 2, 1, 1, 64)
    assert profile["RESIDENT", "last_name"] == (3, 3, 0, 0, None)
    assert profile["RESIDENT", "monthly_rent_usd"] == (3, 1, 1, 2, None)
    assert profile["LEASE", "lease_id"] == (0, 0, 0, 0, None)
