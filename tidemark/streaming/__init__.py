"""Structured Streaming loads and data quality checks.

Each job returns a configured ``DataStreamWriter``. Pass it to ``run_available`` from a scheduler, or to
``start`` to keep it running. Checkpoints are stored in the audit zone, so a restarted job resumes where it stopped.
"""

from tidemark.streaming.loading import (
    append_distinct_lines,
    append_stream,
    upsert_stream,
)
from tidemark.streaming.monitors import (
    DailyRuleCounts,
    HealthBoard,
    LateParents,
    RepeatedKeys,
)
from tidemark.streaming.runner import read_deliveries, run_available, start

__all__ = [
    "DailyRuleCounts",
    "HealthBoard",
    "LateParents",
    "RepeatedKeys",
    "append_distinct_lines",
    "append_stream",
    "read_deliveries",
    "run_available",
    "start",
    "upsert_stream",
]
