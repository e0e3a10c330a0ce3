"""Run metadata written to loaded rows and audit records."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from tidemark.errors import SpecError

DEFAULT_BATCH_ID = "manual"
MAX_BATCH_ID_LENGTH = 50


def utc_now() -> datetime:
    """Return the current UTC time. All lineage and audit timestamps use UTC."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Batch:
    """Metadata for a single job run.

    Attributes:
        batch_id: Caller-supplied identifier. Retries reuse it, so it need not be unique.
        run_date: Business date used by derived columns. Set it to backfill a past day.
        invocation_id: Unique identifier that distinguishes runs with the same batch id.
        started_at: Timestamp written to the loaded rows.
    """

    batch_id: str = DEFAULT_BATCH_ID
    run_date: date = field(default_factory=lambda: utc_now().date())
    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if (
            not isinstance(self.batch_id, str)
            or not 1 <= len(self.batch_id) <= MAX_BATCH_ID_LENGTH
        ):
            raise SpecError(
                f"a batch id is text of 1 to {MAX_BATCH_ID_LENGTH} characters"
            )
