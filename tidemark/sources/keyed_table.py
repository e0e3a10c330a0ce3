"""Merge-on-read tables that support upserts by key, at a cost proportional to the changes.

A merge appends only new and updated row versions. Each stores its own ``merge_number`` and, in ``replaced_merge``,
that of the version it supersedes, so an anti join yields the current rows. Compaction removes superseded versions
once they make up a significant fraction of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructType

from tidemark.functions.columns import quoted
from tidemark.operators.ordered import get_top_row_per_key
from tidemark.sources.scratch import WriteResult, temporary_tables
from tidemark.sources.table import Epoch, Snapshot, StoredTable

MERGE_NUMBER = "merge_number"
REPLACED_MERGE = "replaced_merge"

MAX_BROADCAST_KEYS = 1_000_000
# At this merge interval, compact the table if the fraction of superseded rows exceeds the threshold.
MERGES_BETWEEN_FOLDS = 8
COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A table whose records have a non-null ``key``. It behaves like a ``StoredTable`` until the first merge."""

    key: Sequence[str] = field(kw_only=True)

    @classmethod
    def at(cls, table: StoredTable, key: Sequence[str]) -> KeyedTable:
        """Create a ``KeyedTable`` from a stored table and a merge key."""
        return cls(table.spark, table.path, table.cluster_by, table.view, key=key)

    def upsert(
        self,
        changes_df: DataFrame,
        ranking: Sequence[str],
        preserved_columns: Sequence[str] = (),
        epoch: Epoch | None = None,
    ) -> int:
        """Upsert ``changes_df`` (one row per key) in one commit and return the number of rows inserted or updated.

        A change replaces the stored row if it is strictly greater by ``ranking``, with nulls ranked lowest. All columns
        except ``preserved_columns`` are replaced. Only the incoming key range is read, and only inserted or updated
        rows are written.
        """
        base = self.snapshot()
        first_key = F.col(self.key[0])
        versions_df = changes_df.withColumn(MERGE_NUMBER, F.lit(base.version + 1))
        if not base.folders:
            return self.publish(self.stage(versions_df), base, epoch=epoch)
        base.require_columns(_with_replaced_merge(versions_df).schema)

        with temporary_tables(self.spark) as write_temp:
            key_bounds = {"low": F.min(first_key), "high": F.max(first_key)}
            incoming = write_temp(
                versions_df,
                **{
                    name: bound.cast("string").cast("binary")
                    for name, bound in key_bounds.items()
                },
            )
            candidates_df = (
                super().read(base).filter(_is_in_key_range(incoming, first_key))
            )
            merged_count = self.publish(
                self.stage(
                    self._winners(incoming, candidates_df, ranking, preserved_columns)
                ),
                base,
                epoch=epoch,
            )
        if merged_count and len(base.folders) % MERGES_BETWEEN_FOLDS == 0:
            self.fold(COMPACTION_THRESHOLD)
        return merged_count

    def start_merging(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` (one row per key), adding the metadata columns that later merges need."""
        return self.replace(df.withColumn(MERGE_NUMBER, F.lit(0)))

    def fold(self, threshold: float = 0.0) -> None:
        """Compact the table by removing superseded versions if their fraction of all rows exceeds ``threshold``."""
        base = self.snapshot()
        if _may_contain_superseded_rows(base.schema, base.folders):
            total_count, superseded_count = (
                super()
                .read(base)
                .agg(F.count("*"), F.count(REPLACED_MERGE))
                .collect()[0]
            )
            if superseded_count > threshold * total_count:
                replace(self, receipt=None).publish_instead(
                    self.stage(self.read(base)), base
                )

    def read(
        self,
        snapshot: Snapshot | None = None,
        *,
        if_missing: StructType | str | None = None,
    ) -> DataFrame:
        snapshot = snapshot or self.snapshot()
        versions_df = super().read(snapshot, if_missing=if_missing)
        records_df = versions_df.drop(REPLACED_MERGE)
        if not _may_contain_superseded_rows(snapshot.schema, snapshot.folders):
            return records_df
        superseded_df = versions_df.select(
            *self.key, F.col(REPLACED_MERGE).alias(MERGE_NUMBER)
        )
        superseded_df = superseded_df.filter(F.isnotnull(MERGE_NUMBER))
        if not (superseded_count := superseded_df.count()):
            return records_df
        superseded_df = _broadcast_if_small(superseded_df, superseded_count)
        return records_df.join(
            superseded_df, [*self.key, MERGE_NUMBER], "left_anti"
        ).select(records_df.columns)

    def rewrite(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> int:
        # Compact first, or deleting a row version would restore the version it superseded.
        self.fold()
        return super().rewrite(filter_fn, transform_fn)

    def stage(self, rows: DataFrame, files: int | None = None) -> WriteResult:
        return super().stage(_with_replaced_merge(rows), files)

    def _winners(
        self,
        incoming: WriteResult,
        stored: DataFrame,
        ranking: Sequence[str],
        preserved_columns: Sequence[str],
    ) -> DataFrame:
        key, rank = list(self.key), F.struct(*ranking)
        matched_df = stored.join(
            _broadcast_if_small(incoming.read().select(key), incoming.rows),
            key,
            "left_semi",
        )
        current_df = get_top_row_per_key(matched_df, key, [MERGE_NUMBER]).select(
            *key,
            F.col(MERGE_NUMBER).alias(REPLACED_MERGE),
            F.struct(rank.alias("_rank"), *preserved_columns).alias("_rival"),
        )
        upserts_df = (
            incoming.read()
            .join(current_df, key, "left")
            .filter(F.isnull("_rival") | (rank > F.col("_rival._rank")))
        )
        return upserts_df.withColumns(
            {
                name: F.coalesce(F.col("_rival")[name], name)
                for name in preserved_columns
            }
        ).drop("_rival")

    def _order(self, rows: DataFrame) -> list[Column]:
        """Return the clustering columns. Merged tables are clustered by key because later merges filter on it."""
        return (
            [F.col(name) for name in self.key]
            if MERGE_NUMBER in rows.columns
            else super()._order(rows)
        )

    def _query(self, schema: StructType, folders: Sequence[str]) -> str:
        versions_query = super()._query(schema, folders)
        if MERGE_NUMBER not in schema.names:
            return versions_query
        key_condition = " AND ".join(
            f"own.{quoted(name)} = later.{quoted(name)}" for name in self.key
        )
        return f"""
            WITH versions AS ({versions_query})
            SELECT * EXCEPT ({REPLACED_MERGE})
            FROM versions own ANTI JOIN versions later ON {key_condition} AND own.{MERGE_NUMBER} = later.{REPLACED_MERGE}
        """


def _is_in_key_range(incoming: WriteResult, key: Column) -> Column:
    """Build a filter for keys between the incoming ``low`` and ``high`` bounds.

    The filter is always true for types that may not round-trip through a string.
    """
    key_type = incoming.read().select(key).schema[0].dataType
    if not isinstance(key_type, StringType | NumericType | DateType):
        return F.lit(True)
    return key.between(
        *(
            F.lit(incoming.metrics[bound]).cast("string").cast(key_type)
            for bound in ("low", "high")
        )
    )


def _may_contain_superseded_rows(
    schema: StructType | None, folders: Sequence[str]
) -> bool:
    return len(folders) > 1 and MERGE_NUMBER in schema.names


def _with_replaced_merge(rows: DataFrame) -> DataFrame:
    needs_column = MERGE_NUMBER in rows.columns and REPLACED_MERGE not in rows.columns
    return (
        rows.withColumn(REPLACED_MERGE, F.lit(None).cast("int"))
        if needs_column
        else rows
    )


def _broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df
