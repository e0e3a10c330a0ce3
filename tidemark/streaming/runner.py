"""Read incoming files as a stream and run streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.session import session_settings
from tidemark.sources.table import Epoch
from tidemark.sources.zones import Zones

MAX_BYTES_PER_BATCH = 64 * 1024**3

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_deliveries(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog into size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(path)
    )


def for_each_batch(
    stream_df: DataFrame,
    zones: Zones,
    name: str,
    write_batch: Callable[[DataFrame, Epoch], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with each micro-batch and its epoch for exactly-once writes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Resetting the checkpoint restarts the batch ids and also changes the query id.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Streaming disables adaptive query execution (AQE), but these batch jobs rely on it to handle skewed keys.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, Epoch(f"{name}:{query_id}", batch_id))

    checkpoint = zones.stream_progress(name)
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query. State grows with key count, so use RocksDB unless the session overrides it."""
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKS_DB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        return writer.start()


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop. Raises if a micro-batch fails."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
