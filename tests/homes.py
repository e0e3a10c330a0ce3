"""A minimal domain for end-to-end job tests. All personal data is fictional."""

from __future__ import annotations

from datetime import datetime

from tidemark.functions.casts import Integer, Text, Timestamp
from tidemark.specs import (
    ERROR,
    INCREMENTAL,
    Derived,
    Domain,
    Mapped,
    NotNull,
    Range,
    References,
    TableSpec,
    Unique,
)

RAW_HOME_SCHEMA = (
    "id string, rooms string, owner string, changed timestamp_ntz, landed timestamp_ntz"
)

HOME = TableSpec(
    "HOME",
    [
        Mapped("id", "home_id", Text(5)),
        Mapped("rooms", "rooms", Integer()),
        Mapped("owner", "owner", Text(12), "SHA256"),
        Mapped("changed", "changed_at", Timestamp()),
        Derived("is_recent", "changed_at >= pipeline_load_date - INTERVAL 7 DAYS"),
    ],
    [
        NotNull("home_id", severity=ERROR),
        Unique("home_id", severity=ERROR),
        Range("rooms", 1, 9),
    ],
    strategy=INCREMENTAL,
    watermark="changed",
    key="home_id",
    cluster_by="rooms",
    arrival="landed",
)
VISIT = TableSpec(
    "VISIT",
    [Mapped("id", "visit_id"), Mapped("home", "home_id", Text(5))],
    [References("home_id", "HOME", "home_id")],
    key="visit_id",
    arrival="landed",
)
HOMES_DOMAIN = Domain("TEST", [HOME, VISIT])


def day(day_of_month: int | None) -> datetime | None:
    """Return noon on a day in January 2024, plus one microsecond to expose precision loss in watermarks."""
    return day_of_month and datetime(2024, 1, day_of_month, 12, 0, 0, 1)


def home(
    home_id: str | None,
    changed: int | None,
    rooms: str | None = "3",
    owner: str = "Ann",
    landed: int = 1,
) -> tuple:
    """Build a raw ``HOME`` row."""
    return (home_id, rooms, owner, day(changed), day(landed))
