"""Specs for the five rental tables: column names and types, load strategies and data quality rules."""

from __future__ import annotations

from pyspark.sql import Column

from tidemark.functions.calendar import days_between, month_boundaries
from tidemark.functions.casts import Date, Float, Integer, Number, Text, Timestamp
from tidemark.functions.derived import active_in_period, amount_variance, score_bands
from tidemark.functions.masking import SHA256
from tidemark.specs import (
    ERROR,
    INCREMENTAL,
    AcceptedValues,
    Check,
    Derived,
    Domain,
    Mapped,
    NotNull,
    Range,
    References,
    TableSpec,
    Unique,
)
from tidemark.specs.tables import RUN_DATE_COLUMN

LANDED_AT = "landed_at"


def _build_key_checks(key: str, *required: str) -> list[Check]:
    """Build the checks that fail a run: the key and required columns must be non-null, and the key must be unique."""
    return [
        *(NotNull(column, severity=ERROR) for column in (key, *required)),
        Unique([key], severity=ERROR),
    ]


def _score_to_grade(raw_score: Column) -> Column:
    """Grade the unrounded score, so 89.996 is stored as 90.00 but graded B. Devices send scores as strings."""
    return score_bands(raw_score.try_cast("decimal(38,28)"))


PROPERTY_FK_CHECK = References("property_id", "PROPERTY", "property_id")

PROPERTY = TableSpec(
    "PROPERTY",
    columns=[
        Mapped("prop_id", "property_id", Text(20)),
        Mapped("mkt_cd", "market_code", Text(10)),
        Mapped("sqft", "square_footage", Integer()),
        Mapped("bed_cnt", "bedroom_count", Integer()),
        Mapped("bath_cnt", "bathroom_count", Float()),
        Mapped("list_price", "list_price_usd", Number(12, 2)),
        Mapped("prop_status", "property_status", Text(50)),
        Mapped("created_dt", "created_at", Timestamp()),
        Mapped("updated_dt", "updated_at", Timestamp()),
    ],
    checks=[
        *_build_key_checks("property_id", "market_code", "property_status"),
        Range("square_footage", 100, 20000),
        Range("list_price_usd", 0, 5000000),
    ],
    strategy=INCREMENTAL,
    watermark="updated_dt",
    key=["property_id"],
    cluster_by=["market_code"],
    arrival=LANDED_AT,
)

RESIDENT = TableSpec(
    "RESIDENT",
    columns=[
        Mapped("res_id", "resident_id", Text(20)),
        Mapped("prop_id", "property_id", Text(20)),
        Mapped("first_nm", "first_name", Text(100), SHA256),
        Mapped("last_nm", "last_name", Text(100), SHA256),
        Mapped("email_addr", "email_address", Text(255), SHA256),
        Mapped("phone_num", "phone_number", Text(20), SHA256),
        Mapped("lease_start_dt", "lease_start_date", Date()),
        Mapped("lease_end_dt", "lease_end_date", Date()),
        Mapped("monthly_rent", "monthly_rent_usd", Number(10, 2)),
    ],
    checks=[
        *_build_key_checks("resident_id", "property_id", "lease_start_date"),
        PROPERTY_FK_CHECK,
        Range("monthly_rent_usd", 0, 50000),
    ],
    key=["resident_id"],
    cluster_by=["lease_start_date"],
    arrival=LANDED_AT,
)

WORK_ORDER = TableSpec(
    "WORK_ORDER",
    columns=[
        Mapped("wo_id", "work_order_id", Text(30)),
        Mapped("prop_id", "property_id", Text(20)),
        Mapped("wo_type", "work_order_type", Text(50)),
        Mapped("wo_status", "work_order_status", Text(30)),
        Mapped("priority_cd", "priority_code", Text(10)),
        Mapped("created_dt", "created_date", Date()),
        Mapped("completed_dt", "completed_date", Date()),
        Mapped("estimated_cost", "estimated_cost_usd", Number(10, 2)),
        Mapped("actual_cost", "actual_cost_usd", Number(10, 2)),
        Mapped("vendor_id", "vendor_id", Text(20)),
        Mapped("updated_at", "last_updated_at", Timestamp()),
        Derived("days_to_complete", days_between, ["created_date", "completed_date"]),
        Derived(
            "cost_variance_usd",
            amount_variance,
            ["actual_cost_usd", "estimated_cost_usd"],
        ),
    ],
    checks=[
        *_build_key_checks("work_order_id", "property_id", "work_order_status"),
        AcceptedValues(
            "work_order_status",
            ["OPEN", "IN_PROGRESS", "COMPLETED", "CANCELLED", "ON_HOLD"],
        ),
        AcceptedValues("priority_code", ["P1", "P2", "P3", "P4"]),
        Range("actual_cost_usd", 0, 500000),
    ],
    strategy=INCREMENTAL,
    watermark="updated_at",
    key=["work_order_id"],
    cluster_by=["created_date"],
    arrival=LANDED_AT,
)

LEASE = TableSpec(
    "LEASE",
    columns=[
        Mapped("lease_id", "lease_id", Text(30)),
        Mapped("prop_id", "property_id", Text(20)),
        Mapped("primary_res_id", "primary_resident_id", Text(20)),
        Mapped("lease_type", "lease_type", Text(30)),
        Mapped("lease_stat", "lease_status", Text(20)),
        Mapped("start_dt", "lease_start_date", Date()),
        Mapped("end_dt", "lease_end_date", Date()),
        Mapped("mth_rent_amt", "monthly_rent_usd", Number(10, 2)),
        Mapped("security_dep", "security_deposit_usd", Number(10, 2)),
        Mapped("modified_ts", "modified_timestamp", Timestamp()),
        Derived(
            "lease_term_months",
            month_boundaries,
            ["lease_start_date", "lease_end_date"],
        ),
        Derived(
            "is_active_lease",
            active_in_period,
            ["lease_status", "lease_start_date", "lease_end_date", RUN_DATE_COLUMN],
        ),
    ],
    checks=[
        *_build_key_checks(
            "lease_id", "property_id", "lease_start_date", "lease_end_date"
        ),
        AcceptedValues(
            "lease_status", ["ACTIVE", "EXPIRED", "TERMINATED", "PENDING", "RENEWED"]
        ),
        PROPERTY_FK_CHECK,
        References("primary_resident_id", "RESIDENT", "resident_id"),
        Range("monthly_rent_usd", 500, 50000),
    ],
    strategy=INCREMENTAL,
    watermark="modified_ts",
    key=["lease_id"],
    cluster_by=["lease_start_date"],
    arrival=LANDED_AT,
)

INSPECTION = TableSpec(
    "INSPECTION",
    columns=[
        Mapped("insp_id", "inspection_id", Text(30)),
        Mapped("prop_id", "property_id", Text(20)),
        Mapped("insp_type", "inspection_type", Text(50)),
        Mapped("insp_dt", "inspection_date", Date()),
        Mapped("insp_ts", "inspection_timestamp", Timestamp()),
        Mapped("inspector_id", "inspector_id", Text(20)),
        Mapped("overall_score", "overall_score", Number(5, 2)),
        Mapped("interior_score", "interior_score", Number(5, 2)),
        Mapped("exterior_score", "exterior_score", Number(5, 2)),
        Mapped("pass_fail_ind", "pass_fail_indicator", Text(4)),
        Mapped("notes_txt", "inspection_notes", Text(4000)),
        Derived("inspection_grade", _score_to_grade, ["overall_score"]),
    ],
    checks=[
        *_build_key_checks("inspection_id", "property_id", "inspection_date"),
        AcceptedValues("pass_fail_indicator", ["PASS", "FAIL", "N/A"]),
        Range("overall_score", 0, 100),
        PROPERTY_FK_CHECK,
    ],
    strategy=INCREMENTAL,
    watermark="insp_ts",
    key=["inspection_id"],
    cluster_by=["inspection_date"],
    arrival=LANDED_AT,
)

RENTALS = Domain("RENTALS", [PROPERTY, RESIDENT, WORK_ORDER, LEASE, INSPECTION])

INCREMENTAL_TABLES = tuple(
    spec for spec in RENTALS.tables if spec.strategy == INCREMENTAL
)
