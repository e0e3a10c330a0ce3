"""Streaming loads. They track files instead of a high-water mark, so late and null-timestamp rows are kept."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemark.plans.feeds import load_json_lines
from tidemark.plans.loader import append_delivery
from tidemark.plans.merging import upsert_delivery
from tidemark.sources.table import Epoch
from tidemark.sources.zones import Zones
from tidemark.specs import TableSpec
from tidemark.specs.batch import Batch, utc_now
from tidemark.streaming.runner import for_each_batch


def append_stream(
    zones: Zones, table: str, raw: DataFrame, run_date: date | None = None
) -> DataStreamWriter:
    """Clean each incoming row and append it exactly once. An invalid value fails the stream."""

    def write_batch(batch_df: DataFrame, epoch: Epoch) -> None:
        append_delivery(zones, table, batch_df, _create_batch(epoch, run_date), epoch)

    return for_each_batch(
        raw, zones, get_append_job_name(zones.domain.table(table)), write_batch
    )


def get_append_job_name(spec: TableSpec) -> str:
    """Return the job name that identifies the table's ``append_stream`` checkpoint."""
    return f"{spec.name}_append"


def upsert_stream(
    zones: Zones, table: str, raw: DataFrame, run_date: date | None = None
) -> DataStreamWriter:
    """Upsert each micro-batch by key, keeping the latest version of each record."""

    def write_batch(batch_df: DataFrame, epoch: Epoch) -> None:
        upsert_delivery(zones, table, batch_df, _create_batch(epoch, run_date), epoch)

    return for_each_batch(
        raw, zones, f"{zones.domain.table(table).name}_upsert", write_batch
    )


def append_distinct_lines(
    zones: Zones, table: str, lines: DataFrame, run_date: date | None = None
) -> DataStreamWriter:
    """Load a stream of JSON lines, deduplicating cleaned rows regardless of how late a duplicate arrives.

    Rows are deduplicated against the target table. A streaming ``dropDuplicates`` would keep the same information
    in unbounded state and shuffle all copies of a row to a single task.
    """

    def write_batch(batch_df: DataFrame, epoch: Epoch) -> None:
        load_json_lines(
            zones,
            table,
            batch_df,
            _create_batch(epoch, run_date),
            distinct=True,
            epoch=epoch,
        )

    return for_each_batch(
        lines, zones, f"{zones.domain.table(table).name}_lines", write_batch
    )


def _create_batch(epoch: Epoch, run_date: date | None) -> Batch:
    return Batch(f"stream-{epoch.number}", run_date or utc_now().date())
