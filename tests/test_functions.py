"""Edge-case tests for casts, masking, date arithmetic and derived columns."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.errors import SpecError
from tidemark.functions import calendar, casts
from tidemark.functions.casts import (
    MALFORMED,
    OVERFLOW,
    TOO_LONG,
    Boolean,
    Date,
    Float,
    Integer,
    Number,
    Text,
    Timestamp,
)
from tidemark.functions.derived import active_in_period, amount_variance, score_bands
from tidemark.functions.masking import sha256_mask
from tidemark.session import session_settings


def evaluate(df, function):
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


CAST_CASES = [
    (
        Text(4),
        "string",
        {"PASS": "PASS", "😀😀😀😀": "😀😀😀😀", " a ": " a ", "": ""},
        {"PASS ": TOO_LONG},
    ),
    (Text(2), "int", {12: "12"}, {123: TOO_LONG}),
    (
        Integer(),
        "string",
        {"2.5": 3, "-2.5": -3, " +007 ": 7, "9223372036854775807.4": 2**63 - 1},
        {
            "9223372036854775807.5": OVERFLOW,
            "": MALFORMED,
            "1e3": MALFORMED,
            "1.": MALFORMED,
            "2\n": MALFORMED,
        },
    ),
    (Integer(), "double", {2.5: 3, -0.5: -1, 2.4: 2}, {1e19: OVERFLOW}),
    (Float(), "string", {"2.5": 2.5}, {"NaN": MALFORMED, "9" * 400: OVERFLOW}),
    (
        Number(5, 2),
        "string",
        {"1.005": Decimal("1.01"), "-999.994": Decimal("-999.99")},
        {"999.995": OVERFLOW},
    ),
    (Number(5, 2), "int", {999: Decimal(999)}, {1000: OVERFLOW}),
    (
        Date(),
        "string",
        {"2024-03-01 10:11:12": date(2024, 3, 1), "02/29/2024": date(2024, 2, 29)},
        dict.fromkeys(["", "2024", "02/29/2023", "0000-01-01", "2024-3-1"], MALFORMED),
    ),
    (
        Date("dd.MM.yyyy"),
        "string",
        {"01.03.2024": date(2024, 3, 1)},
        {"2024-03-01": MALFORMED},
    ),
    (Date(), "timestamp_ntz", {datetime(2024, 3, 1, 23, 59): date(2024, 3, 1)}, {}),
    (
        Timestamp(),
        "string",
        {
            "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
            "03/01/2024": datetime(2024, 3, 1),
        },
        dict.fromkeys(
            [
                "2024-03-01 24:00:00",
                "2024-03-01 10:00:00Z",
                "2024-03-01 10:00:00.1234567",
            ],
            MALFORMED,
        ),
    ),
    (
        Timestamp("yyyyMMddHHmm"),
        "string",
        {"202403100230": datetime(2024, 3, 10, 2, 30)},
        {"x": MALFORMED},
    ),
    (Boolean(), "string", {"true": True, "N": False}, {"maybe": MALFORMED}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "source", "fit", "unfit"), CAST_CASES, ids=lambda value: str(value)[:14]
)
def test_casts_handle_valid_and_invalid_values(
    spark, frame, ansi, cast, source, fit, unfit
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_df = frame(f"v {source}", *fit, None)
        invalid_df = frame(f"v {source}", *unfit)
        raw_type = valid_df.schema["v"].dataType
        assert evaluate(valid_df, lambda v: cast.convert(v, raw_type)) == [
            *fit.values(),
            None,
        ]
        assert evaluate(valid_df, lambda v: cast.strict(v, raw_type, "v")) == [
            *fit.values(),
            None,
        ]
        assert set(evaluate(valid_df, lambda v: cast.fault(v, raw_type))) == {None}
        assert evaluate(invalid_df, lambda v: cast.fault(v, raw_type)) == list(
            unfit.values()
        )
        expected_lenient = [
            str(value) if reason == TOO_LONG else None
            for value, reason in unfit.items()
        ]
        assert (
            evaluate(invalid_df, lambda v: cast.convert(v, raw_type))
            == expected_lenient
        )
        for value in unfit:
            with pytest.raises(PySparkException) as exc_info:
                evaluate(
                    frame(f"v {source}", value), lambda v: cast.strict(v, raw_type, "v")
                )
            assert (
                casts.extract_cast_error_message(exc_info.value)
                == f"a value of v does not fit {cast}"
            )


def test_parses_column_type_names():
    type_names = [
        "VARCHAR(20)",
        "varchar",
        "NUMBER(12, 2)",
        "NUMBER",
        "INTEGER",
        "FLOAT",
        "DATE",
        "TIMESTAMP_NTZ",
    ]
    expected = [
        Text(20),
        Text(),
        Number(12, 2),
        Number(38, 0),
        Integer(),
        Float(),
        Date(),
        Timestamp(),
    ]
    assert [casts.parse_column_type(name) for name in type_names] == expected


@pytest.mark.parametrize(
    "name", ["VARCHAR(0)", "NUMBER(2,3)", "NUMBER(39)", "DATE(1)", "money", "int; drop"]
)
def test_unknown_types_are_rejected(name):
    with pytest.raises(SpecError):
        casts.parse_column_type(name)


def test_mask_hashes_text_without_normalizing(frame):
    texts = ["abc", "Abc ", "", "Émile"]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert evaluate(frame("v string", *texts, None), sha256_mask) == [*digests, None]
    assert evaluate(frame("v bigint", -7), sha256_mask) == [
        hashlib.sha256(b"-7").hexdigest()
    ]


def test_day_and_month_differences_are_signed_boundary_counts(frame):
    intervals_df = frame(
        "a date, b date",
        (date(2024, 2, 28), date(2024, 3, 1)),
        (date(2024, 2, 1), date(2024, 1, 31)),
        (date(2024, 1, 1), date(2024, 12, 31)),
        (date(2024, 1, 1), None),
    )
    assert evaluate(intervals_df, calendar.days_between) == [2, -1, 365, None]
    assert evaluate(intervals_df, calendar.month_boundaries) == [1, -1, 11, None]


def test_wall_clock_arithmetic_ignores_daylight_saving(frame):
    before_gap = datetime(2024, 3, 10, 1, 30)
    in_gap = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert evaluate(frame("t timestamp_ntz", in_gap, None), calendar.hour_of) == [
        datetime(2024, 3, 10, 2),
        None,
    ]
    intervals_df = frame(
        "a timestamp_ntz, b timestamp_ntz", (before_gap, in_gap), (in_gap, before_gap)
    )
    assert evaluate(intervals_df, calendar.whole_seconds_between) == [3600, -3601]


def test_timestamp_maps_to_index_of_next_month_start(frame):
    months = calendar.MonthStarts(date(2024, 2, 1), 2)
    timestamps = [
        datetime(1999, 1, 1),
        datetime(2024, 1, 31, 23),
        datetime(2024, 2, 1),
        datetime(2024, 3, 1),
        None,
    ]
    assert evaluate(frame("t timestamp_ntz", *timestamps), months.first_after) == [
        0,
        0,
        1,
        None,
        None,
    ]


def test_active_flag_is_never_null(frame):
    start, end = date(2024, 1, 1), date(2024, 1, 31)
    leases_df = frame(
        "status string, a date, b date, today date",
        ("ACTIVE", start, end, end),
        ("ACTIVE", start, end, date(2024, 2, 1)),
        ("ACTIVE", start, None, end),
        ("active", start, end, end),
    )
    assert evaluate(leases_df, active_in_period) == [True, False, False, False]


def test_score_bands(frame):
    scores_df = frame("score double", 90.0, 89.99, 60.0, 59.99, 150.0, None)
    assert evaluate(scores_df, score_bands) == ["A", "B", "D", "F", "A", "F"]
    custom_bands = [(60, "ok"), (100, "top")]
    assert evaluate(scores_df, lambda s: score_bands(s, custom_bands, "low"))[2:] == [
        "ok",
        "low",
        "top",
        "low",
    ]


def test_amount_variance_preserves_decimal_precision(frame):
    costs_df = frame(
        "a decimal(10,2), b decimal(10,2)",
        (Decimal("99999999.99"), Decimal("-0.02")),
        (None, Decimal(1)),
    )
    assert evaluate(costs_df, amount_variance) == [Decimal("100000000.01"), None]
