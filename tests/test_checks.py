"""Tests for the failure counts reported by each type of data quality check."""

from __future__ import annotations

from datetime import date

from tests.compare import collect_sorted_rows
from tidemark.operators.checks import build_quality_report
from tidemark.specs import (
    ERROR,
    AcceptedValues,
    Matches,
    NotNull,
    Range,
    References,
    Rule,
    Unique,
)

# Each case is (schema, rows, check, expected failure count).
CASES = [
    ("v string", ["a", None, None], NotNull("v"), 2),
    ("v string", ["a", "a", "a", "b", None, None], Unique("v"), 2),
    (
        "v string, w string",
        [("a", None), ("a", None), ("a", ""), ("A", None)],
        Unique("v, w"),
        1,
    ),
    ("v int", [-1, 0, 100, 101, None], Range("v", 0, 100), 2),
    ("v int", [-1, 0, 100, 101, None], Range("v", low=0), 1),
    ("v int", [-1, 0, 1], Range("v", high=0), 1),
    ("v double", [1e19, 1e21], Range("v", high=10**20), 1),
    (
        "v date",
        [date(2023, 12, 31), date(2024, 1, 1)],
        Range("v", low=date(2024, 1, 1)),
        1,
    ),
    (
        "v int, w int",
        [(1, 2), (2, 2), (5, 2), (4, 2), (-1, None), (9, None)],
        Range("v", "w", "2 * w"),
        2,
    ),
    ("v int, w int", [(-1, None), (9, None)], Range("v", 0, "w"), 1),
    (
        "v date",
        [date(2024, 1, 1), date(2024, 1, 2)],
        Range("v", high="current_date").as_of(date(2024, 1, 1)),
        1,
    ),
    ("v string", ["12", "1a", "٣", ":", "12\n"], Matches("v", "[[:digit:]]+"), 4),
    (
        "v string",
        ["a_B", "a b", "[:x:]"],
        Matches("v", r"[^[:space:][:digit:]]+|\[:x:]"),
        1,
    ),
    ("v string", ["K1", "xK1y", "K1\n", "X", "", None], Matches("v", "K[0-9]|X"), 3),
    (
        "v string",
        ["OPEN", "open", "", "it's", None],
        AcceptedValues("v", ["OPEN", "it's"]),
        2,
    ),
    ("v bigint", [12, 13], AcceptedValues("v", [12]), 1),
    ("v int", [1, 9, 9, None], References("v", "PARENT", "id"), 2),
    ("v int", [1], References("v", "NOBODY", "id"), 1),
]


def test_failure_counts(spark, frame):
    tables = {
        f"T{n}": frame(schema, *rows) for n, (schema, rows, _, _) in enumerate(CASES, 1)
    }
    tables |= {"PARENT": frame("id bigint", 1, 1, None), "NOBODY": frame("id int")}
    rules = [Rule(n, f"T{n}", check) for n, (_, _, check, _) in enumerate(CASES, 1)]
    report_df = build_quality_report(spark, tables.get, rules)
    assert collect_sorted_rows(report_df, "ordinal", "fail_count") == [
        (n, case[-1]) for n, case in enumerate(CASES, 1)
    ]


def test_supports_self_referencing_foreign_key(spark, frame):
    staff_df = frame("id int, boss int", (1, None), (2, 1), (2, 1), (3, 7))
    rules = [
        Rule(1, "STAFF", Unique("id", severity=ERROR)),
        Rule(2, "STAFF", References("boss", "staff", "ID")),
    ]
    report_df = build_quality_report(spark, lambda name: staff_df, rules)
    assert collect_sorted_rows(report_df, "fail_count", "status") == [
        (1, "FAIL"),
        (1, "WARN"),
    ]


def test_empty_table_passes_and_empty_rule_list_returns_empty_report(spark, frame):
    checks = [NotNull("v"), Unique("v"), Range("v", 0), References("v", "T", "v")]
    report_df = build_quality_report(
        spark,
        lambda name: frame("v int"),
        [Rule(n, "T", c) for n, c in enumerate(checks, 1)],
    )
    assert collect_sorted_rows(report_df, "fail_count", "status") == [(0, "OK")] * 4
    empty_report_df = build_quality_report(spark, lambda name: frame("v int"), [])
    assert (empty_report_df.count(), empty_report_df.dtypes) == (0, report_df.dtypes)
