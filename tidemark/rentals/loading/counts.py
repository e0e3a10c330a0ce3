"""Row counts of stored tables, for reporting table state after a sequence of loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import labelled, union_all
from tidemark.session import create_local_df


def count_snapshot_rows(
    snapshots: Mapping[tuple, DataFrame], key_schema: str
) -> DataFrame:
    """Return each snapshot's key columns and row count (``target_rows``), computed in a single aggregation."""
    keys_df = create_local_df(
        next(iter(snapshots.values())).sparkSession, snapshots, key_schema
    )
    labelled_dfs = [
        labelled(
            df.select(F.lit(1).alias("row")),
            **dict(zip(keys_df.columns, key, strict=True)),
        )
        for key, df in snapshots.items()
    ]
    return (
        union_all([*labelled_dfs, keys_df])
        .groupBy(*keys_df.columns)
        .agg(F.count("row").alias("target_rows"))
    )
