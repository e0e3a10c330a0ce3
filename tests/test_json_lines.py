"""Test the JSON Lines parser against Python's strict JSON parser. The malformed lines are synthetic."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_tables import MALFORMED_JSON_LINES
from tidemark.sources.json_lines import parse_lines
from tidemark.specs import Mapped, TableSpec

SPEC = TableSpec("LINES", [Mapped("a", "a"), Mapped("b", "b")])

EDGE_CASE_LINES = [
    '{"a":1.50,"b":2E+3}',
    '{"a":89.99999999999999999999,"b":-0}',
    '{"a":null,":1":2,"b":"x\\":5"}',
    '{"\\u0061" : \t"\\u005b1]" }\r\n',
    '{"x":["k:1",{"a":2}],"b":false}',
    '{"a":"1","_line_end":"end"} {}',
    '{"_broken_line":"x","_line_end":null}',
    '{"a":" ","b":"\u0085"}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":NaN}',
    '{"a":truex}',
    '{"a":1,}',
    '{"a":1}}',
    "{1:2}",
    '{"a":"raw\ttab"}',
    '{"x":"raw\ttab"}',
    '{"x":"\\q"}',
    '{"a":1 /* no */}',
    '﻿{"a":1}',
    json.dumps({"a": 'x"\\' * 100_000, "x": [None] * 50_000, "b": 1}),
]


def expected(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return ("malformed", None)
    if not isinstance(parsed, dict):
        return ("malformed", None)
    values = {name: parsed.get(name) for name in "ab"}
    if nested_fields := [
        name for name, value in values.items() if isinstance(value, list | dict)
    ]:
        return ("unfit", nested_fields[0])
    return (
        "loaded",
        tuple(
            json.dumps(value) if isinstance(value, bool) else value
            for value in values.values()
        ),
    )


def assert_matches_reference(frame, lines):
    for row in parse_lines(frame("payload string", *lines), SPEC).collect():
        actual = (
            row.outcome,
            tuple(row.record) if row.outcome == "loaded" else row.bad_column,
        )
        assert actual == expected(row.payload), row.payload


def test_edge_case_lines_match_reference(frame):
    assert_matches_reference(frame, [None, *EDGE_CASE_LINES, *MALFORMED_JSON_LINES])


def test_fuzzed_lines_match_reference(frame):
    rng = random.Random(7)

    def mutate_line(line):
        pos = rng.randrange(len(line))
        return (
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ 1-.e'])
            + line[pos + rng.randrange(3) :]
        )

    assert_matches_reference(
        frame, [mutate_line(line) for line in EDGE_CASE_LINES[:7] * 1500]
    )


TEXTS = st.text('ab:"\\{}[], 1=é\n🔧', max_size=4)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS
)
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(TEXTS, inner), max_leaves=4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    objects=st.lists(
        st.dictionaries(st.sampled_from("ab") | TEXTS, VALUES, max_size=4),
        min_size=10,
        max_size=30,
    )
)
def test_arbitrary_objects_match_reference(frame, objects):
    assert_matches_reference(
        frame,
        [json.dumps(value, indent=indent) for value in objects for indent in (None, 1)],
    )
