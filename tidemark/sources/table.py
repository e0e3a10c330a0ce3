"""Parquet tables with atomic commits.

Spark's ``overwrite`` deletes the old rows before the new ones exist, and a crashed ``append`` can leave partial output
that advances the high-water mark, permanently skipping the remaining rows. To avoid this, a table is tracked as a list
of folders. Each write goes to its own folder and becomes visible when a small commit file lists it::

    <table>/data/<write id>/part-*.parquet
    <table>/commits/0000000001.json      {"schema": ..., "folders": [...], ...}

Folders are immutable and are added or removed as a unit, which gives readers snapshot isolation.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import cached_property
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConcurrentWriteError, MissingTableError, SchemaDriftError
from tidemark.operators.frames import range_partition_and_sort
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.scratch import WriteResult, write_folder
from tidemark.sources.views import create_view, build_parquet_query
from tidemark.specs.batch import utc_now


@dataclass(frozen=True)
class Epoch:
    """One step of a replayable job, such as a micro-batch. Tables track the last epoch to make replays idempotent."""

    stream: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one commit. Version 0 means the table does not exist yet.

    Attributes:
        folders: The data folders, oldest first.
        progress: The last committed epoch for each stream.
        exceeded: For each column, the number of oldest folders known not to contain its maximum value.
        receipt: Commit metadata for the audit log, if the commit was a load.
    """

    version: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    exceeded: Mapping[str, int] = field(default_factory=dict)
    receipt: Mapping[str, Any] | None = None

    @property
    def exists(self) -> bool:
        return self.version > 0

    def includes(self, epoch: Epoch | None) -> bool:
        """Return whether the epoch has already been committed."""
        return epoch is not None and self.progress.get(epoch.stream, -1) >= epoch.number

    def holding_greatest(self, column: str) -> Snapshot:
        """Prune to the folders that may contain a column's maximum. After an incremental load, only it remains."""
        return replace(
            self, folders=self.folders[self.exceeded.get(column, 0) :], exceeded={}
        )

    def require_columns(self, schema: StructType) -> None:
        """Raise ``SchemaDriftError`` if column names or types differ from the table's, ignoring column order."""
        if not self.exists:
            return
        expected = _get_column_signatures(self.schema)
        actual = _get_column_signatures(schema)
        if expected != actual:
            raise SchemaDriftError(
                f"columns differ from the stored table: missing {sorted(expected - actual)}, new {sorted(actual - expected)}"
            )


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path``. Concurrent appends are supported; other writes require exclusive access.

    Attributes:
        cluster_by: The columns or SQL expressions used to range-partition each write into files.
        view: The name of the table's SQL view, which is refreshed on every commit.
        screen: A transformation applied to all rows before they are written.
        receipt: Load metadata stored in each commit, along with the row count and completion time.
    """

    spark: SparkSession
    path: str
    cluster_by: Sequence[str] = ()
    view: str | None = None
    _: KW_ONLY
    screen: Callable[[DataFrame], DataFrame] | None = None
    receipt: Mapping[str, Any] | None = None

    def exists(self) -> bool:
        return not self._is_unused(1)

    def identity(self) -> str:
        """Return a unique id for this table, distinct even from earlier tables at this path. The table must exist."""
        name = self.path.rpartition("/")[2]
        first_commit = self._files.read_text(self._commit_path(1))
        return f"{name} {sha256(first_commit.encode()).hexdigest()[:16]}"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a snapshot, by default the latest. Versions are contiguous, so exponential search finds the latest."""
        if version is None:
            upper_bound = 1
            while not self._is_unused(upper_bound):
                upper_bound *= 2
            version = bisect_left(
                range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_unused
            )
        if version == 0:
            return Snapshot()
        commit = json.loads(self._files.read_text(self._commit_path(version)))
        return Snapshot(**commit | {"schema": StructType.fromJson(commit["schema"])})

    def read(
        self,
        snapshot: Snapshot | None = None,
        *,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        """Read the rows of a snapshot, by default the latest. Later writes do not affect the returned DataFrame.

        A missing table reads as empty if ``if_missing`` provides a schema, and raises ``MissingTableError`` otherwise.
        """
        snapshot = snapshot or self.snapshot()
        schema = snapshot.schema if snapshot.exists else if_missing
        if schema is None:
            raise MissingTableError(
                f"there is no table at {self.path}; it has not been loaded yet"
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self._data}/{folder}" for folder in snapshot.folders)
        )

    def append(self, rows: DataFrame, epoch: Epoch | None = None) -> int:
        """Append rows, creating the table if needed, and return the number of rows written."""
        return self.publish(self.stage(rows), epoch=epoch)

    def replace(self, rows: DataFrame, epoch: Epoch | None = None) -> int:
        """Overwrite the table's rows and schema, and return the number of rows written."""
        base = self.snapshot()
        return (
            0
            if base.includes(epoch)
            else self.publish_instead(self.stage(rows), base, epoch=epoch)
        )

    def rewrite(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite only the folders that contain affected rows, and return the number of affected rows.

        ``filter_fn`` selects the affected rows, and only the columns it reads are scanned. ``transform_fn`` receives
        all rows in the affected folders and returns their replacement.
        """
        base = self.snapshot()
        with_folder_df = self.read(base).withColumn(
            "_folder", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )
        matches_by_folder = dict(
            filter_fn(with_folder_df).groupBy("_folder").count().collect()
        )
        if matches_by_folder:
            staged = self.stage(
                transform_fn(
                    self.read(replace(base, folders=sorted(matches_by_folder)))
                )
            )
            self.publish_instead(
                staged,
                base,
                keep=[
                    folder for folder in base.folders if folder not in matches_by_folder
                ],
            )
        return sum(matches_by_folder.values())

    def update(self, condition: Column, values: Mapping[str, Column]) -> int:
        """Set column values on the rows that match a condition, and return the number of rows updated."""
        update_exprs = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        return self.rewrite(
            lambda rows: rows.filter(condition),
            lambda rows: rows.withColumns(update_exprs),
        )

    def delete(self, condition: Column) -> int:
        """Delete the rows that match a condition, and return the number of rows deleted."""
        # This form allows predicate pushdown, so Parquet skips files in which every row is being deleted.
        keep_condition = ~condition | condition.isNull()
        return self.rewrite(
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(keep_condition),
        )

    def stage(self, rows: DataFrame, files: int | None = None) -> WriteResult:
        """Write rows to an uncommitted folder. Adaptive execution sizes the files unless ``files`` sets their count."""
        rows = self.screen(rows) if self.screen else rows
        sort_columns = self._order(rows)
        output_df = (
            range_partition_and_sort(rows, sort_columns, files)
            if sort_columns or files
            else rows
        )
        return write_folder(output_df, self._files.new_folder(self._data))

    def publish(
        self,
        staged: WriteResult,
        base: Snapshot | None = None,
        *,
        epoch: Epoch | None = None,
        above: str | None = None,
    ) -> int:
        """Commit staged rows as an append and return the row count, or 0 if the epoch is already committed.

        Args:
            base: The snapshot the write is based on, which must still be the latest. If omitted, the commit is
                retried on top of any concurrent writes.
            above: A column in which every staged value is greater than all stored values.
        """
        while not (snapshot := base or self.snapshot()).includes(epoch):
            if above and staged.rows:
                snapshot = replace(snapshot, exceeded={above: len(snapshot.folders)})
            try:
                return self._commit(snapshot, staged, epoch)
            except ConcurrentWriteError:
                if base:
                    raise
        return 0

    def publish_instead(
        self,
        staged: WriteResult,
        base: Snapshot,
        *,
        keep: Sequence[str] = (),
        epoch: Epoch | None = None,
    ) -> int:
        """Commit staged rows, replacing all folders in ``base`` except ``keep``, and return the staged row count."""
        return self._commit(
            Snapshot(base.version, base.schema if keep else None, keep, base.progress),
            staged,
            epoch,
        )

    def point_view(self, if_missing: StructType | None = None) -> None:
        """Refresh the view to the latest snapshot. A missing table gets an empty view only if ``if_missing`` is set."""
        snapshot = self.snapshot()
        if schema := snapshot.schema or if_missing:
            create_view(self.spark, self.view, self._query(schema, snapshot.folders))

    def unused_folders(self) -> list[str]:
        """List folders from replaced or uncommitted writes, for a retention job to delete once no run is active."""
        referenced = set(self.snapshot().folders)
        return [
            f"{self._data}/{name}"
            for name in self._files.names(f"{self._data}/*")
            if name not in referenced
        ]

    def remove_own_unused_folders(self) -> list[str]:
        """Delete the unused folders written by this process, and return the remaining unused folders."""
        return [
            folder
            for folder in self.unused_folders()
            if not self._files.remove_if_own(folder)
        ]

    def _commit(self, base: Snapshot, staged: WriteResult, epoch: Epoch | None) -> int:
        """Commit ``base`` plus the staged rows as the next version. Raises ``ConcurrentWriteError`` on conflict."""
        if base.schema:
            base.require_columns(staged.schema)
        commit = {
            "version": base.version + 1,
            "schema": (base.schema or staged.schema).jsonValue(),
            "folders": (
                [*base.folders, staged.path.rpartition("/")[2]]
                if staged.rows
                else base.folders
            ),
            "progress": (
                {**base.progress, epoch.stream: epoch.number}
                if epoch
                else base.progress
            ),
            "exceeded": base.exceeded,
            "receipt": self.receipt
            and {
                **self.receipt,
                "rows": staged.rows,
                "completed_at": utc_now().isoformat(),
            },
        }
        try:
            self._files.create_text(
                self._commit_path(commit["version"]), json.dumps(commit)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer changed {self.path}; run the job again"
            ) from error
        if self.view:
            self.point_view()
        return staged.rows

    def _order(self, rows: DataFrame) -> list[Column]:
        return [F.expr(expression) for expression in self.cluster_by]

    def _query(self, schema: StructType, folders: Sequence[str]) -> str:
        return build_parquet_query(schema, self._data, folders)

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    def _is_unused(self, version: int) -> bool:
        return not self._files.exists(self._commit_path(version))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _get_column_signatures(schema: StructType) -> set[str]:
    return {
        f"{column.name.lower()} {column.dataType.simpleString()}" for column in schema
    }
