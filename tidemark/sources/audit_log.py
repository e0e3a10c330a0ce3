"""Persistent audit log with one row per table load."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidemark.errors import ConcurrentWriteError
from tidemark.functions.columns import all_of
from tidemark.operators.audit import (
    CHECK_FAILURE_PREFIX,
    FAILED,
    SUCCESS,
    summarize_loads,
)
from tidemark.session import create_local_df
from tidemark.sources.table import Epoch, StoredTable
from tidemark.specs.batch import Batch, utc_now

MAX_MESSAGE_LENGTH = 4000
# Retry limit for a status update that conflicts with another run appending to the log.
MAX_STATUS_UPDATE_RETRIES = 10

AUDIT_SCHEMA = (
    StructType()
    .add("audit_id", StringType())
    .add("batch_id", StringType())
    .add("table_name", StringType())
    .add("load_strategy", StringType())
    .add("rows_loaded", LongType())
    .add("pipeline_status", StringType())
    .add("error_message", StringType())
    .add("started_at", TimestampNTZType())
    .add("completed_at", TimestampNTZType())
    .add("duration_seconds", DecimalType(10, 2))
    .add("loaded_by", StringType())
    .add("invocation_id", StringType())
)


@dataclass(frozen=True)
class LoadRecord:
    """The result of one table load. The load failed if ``error`` is set."""

    table: str
    strategy: str
    rows: int | None = 0
    error: str | None = None
    started_at: datetime = field(default_factory=utc_now)
    completed_at: datetime = field(default_factory=utc_now)


def build_load_commit_metadata(
    batch: Batch, table: str, strategy: str, started_at: datetime
) -> dict[str, str]:
    """Build the metadata stored in a load's commit for use by ``AuditLog.catch_up``."""
    metadata = {
        "batch_id": batch.batch_id,
        "invocation_id": batch.invocation_id,
        "table": table,
        "strategy": strategy,
    }
    return metadata | {"started_at": started_at.isoformat()}


class AuditLog:
    """A table-backed audit log that concurrent runs and streams can share. Timestamps are in UTC."""

    def __init__(self, table: StoredTable) -> None:
        self.table = table

    def read(self) -> DataFrame:
        """Return the current log rows, or an empty DataFrame if the log does not exist yet."""
        return self.table.read(if_missing=AUDIT_SCHEMA)

    def summary(self) -> DataFrame:
        """Return the current log with each load's health, day, hour and recency rank."""
        return summarize_loads(self.read())

    def record(
        self, batch: Batch, loads: Sequence[LoadRecord], epoch: Epoch | None = None
    ) -> None:
        """Append one row per load, creating the log if it is missing."""
        spark = self.table.spark
        rows = [
            _build_audit_row(batch, load, spark.sparkContext.sparkUser())
            for load in loads
        ]
        self.table.append(create_local_df(spark, rows, AUDIT_SCHEMA).coalesce(1), epoch)

    def catch_up(self, target: StoredTable) -> None:
        """Backfill missing audit rows from the target table's commit metadata.

        This logs each load exactly once, even if its run crashed right after the commit or is replayed.
        """
        if not (latest_snapshot := target.snapshot()).exists:
            return
        table_id = target.identity()
        for version in range(
            self.table.snapshot().progress.get(table_id, 0) + 1,
            latest_snapshot.version + 1,
        ):
            if metadata := target.snapshot(version).receipt:
                timestamps = (
                    datetime.fromisoformat(metadata[name])
                    for name in ("started_at", "completed_at")
                )
                load = LoadRecord(
                    metadata["table"],
                    metadata["strategy"],
                    metadata["rows"],
                    None,
                    *timestamps,
                )
                batch = Batch(
                    metadata["batch_id"], invocation_id=metadata["invocation_id"]
                )
                self.record(batch, [load], Epoch(table_id, version))

    def mark_failed(
        self, batch_id: str, tables: Sequence[str], failures: Sequence[str]
    ) -> int:
        """Mark a batch's audit rows for the given tables as having failed checks, and return the updated row count.

        Rows logged later under the same batch id are not affected, so a successful retry keeps its status.
        """
        message = (CHECK_FAILURE_PREFIX + ", ".join(failures))[:MAX_MESSAGE_LENGTH]
        updates = {"pipeline_status": F.lit(FAILED), "error_message": F.lit(message)}
        already_marked = all_of(
            F.col(name).eqNullSafe(value) for name, value in updates.items()
        )
        needs_update = (
            (F.col("batch_id") == batch_id)
            & F.col("table_name").isin(*tables)
            & ~already_marked
        )
        if not self.table.exists():
            return 0
        for _ in range(MAX_STATUS_UPDATE_RETRIES):
            with suppress(ConcurrentWriteError):
                return self.table.update(needs_update, updates)
        return self.table.update(needs_update, updates)


def _build_audit_row(batch: Batch, load: LoadRecord, user: str) -> tuple:
    started_at, completed_at = (
        ts.astimezone(UTC).replace(tzinfo=None)
        for ts in (load.started_at, load.completed_at)
    )
    return (
        str(uuid.uuid4()),
        batch.batch_id,
        load.table,
        load.strategy,
        load.rows or 0,
        FAILED if load.error else SUCCESS,
        load.error[:MAX_MESSAGE_LENGTH] if load.error else None,
        started_at,
        completed_at,
        round(Decimal((completed_at - started_at).total_seconds()), 2),
        user,
        batch.invocation_id,
    )
