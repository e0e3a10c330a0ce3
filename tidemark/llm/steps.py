"""Materialize the intermediate steps of an operator as temporary tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tidemark.session import session_settings
from tidemark.sources.scratch import WriteResult, temporary_tables

Materializer = Callable[..., WriteResult]

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Python workers are reused across tasks and retain the memory allocated for their largest batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield ``write_step(df, **metrics)``, which materializes a step in shared storage until the context exits.

    Losing an executor then requires recomputing at most the current step. Shuffle files are cleaned up as soon as a
    step is written, so peak shuffle disk usage is that of the largest step rather than the sum of all steps.
    """
    with session_settings(
        spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ), temporary_tables(spark) as write_step:
        yield write_step
