"""Scratch space in the cluster's shared checkpoint directory, for results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import TidemarkError
from tidemark.sources.files import HadoopFileSystem

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class WriteResult:
    """A fully written Parquet folder, with the row count and metrics collected during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    rows: int
    metrics: dict[str, Any]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def write_folder(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Write rows to a new Parquet folder, collecting the row count and aggregate ``metrics`` in the same pass.

    Metrics are collected in the write tasks, so retried tasks are not double-counted.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    observed_df = rows.observe(observation, *metric_exprs)
    observed_df.write.parquet(path)
    metric_values = observation.get
    return WriteResult(
        rows.sparkSession,
        path,
        observed_df.schema.toNullable(),
        metric_values.pop("rows"),
        metric_values,
    )


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, **metrics: Column) -> WriteResult:
    """Truncate a DataFrame's lineage by writing it to the scratch directory. The files are kept for later reads.

    Unlike a cached or checkpointed DataFrame, the written table supports column pruning and gives the optimizer
    accurate size statistics.
    """
    return write_folder(
        rows, create_scratch_path(rows.sparkSession, purpose), **metrics
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., WriteResult]]:
    """Yield ``write_temp(rows, **metrics)``, which works like ``materialize`` but whose tables are deleted on exit."""
    with HadoopFileSystem(spark, _get_scratch_root(spark)).temporary_folder() as folder:
        yield lambda rows, **metrics: write_folder(
            rows, f"{folder}/{uuid.uuid4().hex}", **metrics
        )


def _get_scratch_root(spark: SparkSession) -> str:
    """The library's part of the folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise TidemarkError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tidemark"
