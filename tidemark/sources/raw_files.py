"""File-based raw sources, with file pruning for incremental appends.

Spark cannot skip Parquet data when filtering on a timestamp without time zone, or on a string that is cast first.
So each raw file's maximum change time is stored in an index table, and an append reads only the files above its
high-water mark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import mapped_column_expr
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.table import StoredTable
from tidemark.specs import TableSpec

# Maximum number of files to select by path. Beyond this, filter by modification time, which may read extra files.
NAMED_FILES = 1000

_TIME_ZONE_CONF_KEY = "spark.sql.session.timeZone"
_FILE_KEY_COLUMNS = ["file_path", "file_size", "modified_at"]


@dataclass(frozen=True)
class FileSource:
    """A loader source that reads each table from its ``path`` and applies the optional ``visible`` row filter."""

    spark: SparkSession
    path: Callable[[TableSpec], str]
    reader: Callable[[TableSpec], DataFrameReader]
    visible: Column | None = None

    def __call__(self, spec: TableSpec) -> DataFrame:
        raw_df = self.all_rows(spec)
        return raw_df if self.visible is None else raw_df.filter(self.visible)

    def all_rows(self, spec: TableSpec) -> DataFrame:
        return self.reader(spec).load(self.path(spec))

    def change_times(
        self, spec: TableSpec, get_table: Callable[[str], StoredTable]
    ) -> FileChangeTimes | None:
        """Return the table's change time index, or None for a single file, which every delivery overwrites."""
        if not HadoopFileSystem(self.spark, self.path(spec)).is_folder(self.path(spec)):
            return None
        raw_df = self.all_rows(spec)
        times_df = raw_df.select(
            *_file_metadata_columns(),
            mapped_column_expr(spec.change_time, raw_df.schema, strict=True).alias(
                "time"
            ),
        )
        # Hash everything that affects the change times into the table name, so any change starts a new index.
        index_config = (
            spec.change_time.source,
            spec.change_time.cast,
            times_df.dtypes,
            self.spark.conf.get(_TIME_ZONE_CONF_KEY),
        )
        index_name = f"{spec.name}__RAW_FILES_{sha256(repr(index_config).encode()).hexdigest()[:8]}"
        return FileChangeTimes(self.path(spec), times_df, get_table(index_name))


@dataclass(frozen=True)
class FileChangeTimes:
    """An index of the maximum change time per file in ``folder``, built from ``times`` and persisted in ``known``."""

    folder: str
    times: DataFrame
    known: StoredTable

    def update(self) -> None:
        """Index the maximum change time of each new or modified file."""
        times_df = self.times
        if self.known.exists():
            listing_df = self.known.spark.read.load(
                self.folder, "binaryFile", recursiveFileLookup=True
            )
            times_df = times_df.filter(
                _build_file_filter(
                    listing_df.select(*_file_metadata_columns()).join(
                        self.known.read(), _FILE_KEY_COLUMNS, "left_anti"
                    )
                )
            )
        self.known.append(
            times_df.groupBy(*_FILE_KEY_COLUMNS).agg(F.max("time").alias("greatest"))
        )

    def above(self, high_water_mark: str | Column) -> Column:
        """Build a filter on raw rows that lets Spark prune files with no changes after the high-water mark."""
        return _build_file_filter(
            self.known.read().filter(F.col("greatest") > high_water_mark)
        )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size"),
        _modified_at().alias("modified_at"),
    ]


def _modified_at() -> Column:
    return F.unix_millis(F.col("_metadata.file_modification_time"))


def _build_file_filter(files: DataFrame) -> Column:
    oldest_files = (
        files.select("modified_at", "file_path")
        .orderBy("modified_at")
        .limit(NAMED_FILES + 1)
        .collect()
    )
    if len(oldest_files) > NAMED_FILES:
        return _modified_at() >= oldest_files[0].modified_at
    return F.col("_metadata.file_path").isin([file.file_path for file in oldest_files])
