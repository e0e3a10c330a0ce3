"""Remove erased records, and references to them, from cleaned data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import any_of
from tidemark.operators.skew import add_membership_flag
from tidemark.specs import Domain, References, TableSpec

ErasedIdsProvider = Callable[[str], DataFrame | None]
"""Returns a single-column DataFrame of distinct erased IDs for a table name, or None if it has never had any."""


def without_erased(
    rows: DataFrame, spec: TableSpec, domain: Domain, erased: ErasedIdsProvider
) -> DataFrame:
    """Drop the rows of erased records and set foreign keys that reference erased records to null."""
    columns = rows.columns
    for column, table, is_primary_key in _iter_id_columns(spec, domain):
        if (erased_ids_df := erased(table)) is None:
            continue
        flagged_df = add_membership_flag(rows, column, erased_ids_df, "_erased")
        if is_primary_key:
            rows = flagged_df.filter("NOT _erased").select(columns)
        else:
            rows = flagged_df.withColumn(
                column, F.when(~F.col("_erased"), F.col(column))
            ).select(columns)
    return rows


def naming_erased(
    rows: DataFrame, spec: TableSpec, domain: Domain, erased: ErasedIdsProvider
) -> DataFrame:
    """Return the rows containing an erased ID, which ``without_erased`` would drop or modify."""
    flag_columns = []
    for column, table, _ in _iter_id_columns(spec, domain):
        if (erased_ids_df := erased(table)) is not None:
            flag_columns.append(f"_erased_{len(flag_columns)}")
            rows = add_membership_flag(rows, column, erased_ids_df, flag_columns[-1])
    return rows.filter(any_of(map(F.col, flag_columns))).drop(*flag_columns)


def find_tables_with_record_ids(table: str, domain: Domain) -> list[TableSpec]:
    """Return the tables that contain a table's record IDs: the table itself and those that reference its key."""
    return [
        spec
        for spec in domain.tables
        if any(id_table == table for _, id_table, _ in _iter_id_columns(spec, domain))
    ]


def _iter_id_columns(
    spec: TableSpec, domain: Domain
) -> Iterator[tuple[str, str, bool]]:
    """Yield each ID column, the table whose records it identifies, and whether it is the row's primary key."""
    if len(spec.key) == 1:
        yield spec.record_id, spec.name, True
    for check in spec.checks:
        parent = (
            domain.find(check.parent_table) if isinstance(check, References) else None
        )
        if parent and [name.lower() for name in parent.key] == [
            check.parent_column.lower()
        ]:
            yield check.column, parent.name, False
