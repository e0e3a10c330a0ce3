"""Profile new raw tables and infer draft specs for manual review."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidemark.functions.masking import SHA256
from tidemark.operators.checks import build_quality_report
from tidemark.operators.evidence import (
    MAJORITY_THRESHOLD,
    HIGH_MATCH_THRESHOLD,
    ColumnStats,
    collect_column_stats,
)
from tidemark.specs import ERROR, FULL_REFRESH, INCREMENTAL, WARN, References, Rule

# A column with more rows per distinct value than this is likely a foreign key rather than a primary key.
MAX_VERSIONS_PER_KEY = 10

# Maps (table name, column name) to the primary key that the column references.
ForeignKeyMap = Mapping[tuple[str, str], ColumnStats]


def infer_config(
    tables: Mapping[str, DataFrame],
    source_system: str,
    arrival_column: str | None = None,
) -> dict:
    """Infer the contents of a spec file for raw tables: types, masks, primary key, watermark and checks.

    ``arrival_column`` holds each row's ingestion time and is excluded from cleaning. Foreign keys are inferred
    only among the given tables. Values from PII columns never appear in the draft.
    """
    stats_by_table = collect_column_stats(
        {
            name: df.drop(arrival_column) if arrival_column else df
            for name, df in tables.items()
        }
    )
    foreign_keys = _infer_foreign_keys(tables, stats_by_table)
    entries = [
        _build_table_entry(
            name,
            columns,
            foreign_keys,
            arrival_column if arrival_column in tables[name].columns else None,
        )
        for name, columns in stats_by_table.items()
    ]
    return {"source_system": source_system, "tables": entries}


def _build_table_entry(
    name: str,
    columns: Sequence[ColumnStats],
    foreign_keys: ForeignKeyMap,
    arrival_column: str | None,
) -> dict:
    key = _infer_primary_key(columns)
    watermark = _infer_watermark(columns)
    entry = {
        "table_name": name,
        "enabled": True,
        "load_strategy": INCREMENTAL if watermark else FULL_REFRESH,
        "watermark_col": watermark.name if watermark else None,
        "arrival_col": arrival_column,
        "primary_keys": [_get_target_name(key)] if key else None,
        "transforms": [_build_transform_entry(column) for column in columns],
        "quality_checks": [
            check
            for column in columns
            for check in _infer_checks(column, column is key, foreign_keys)
        ],
    }
    return _drop_none_values(entry)


def _infer_primary_key(columns: Sequence[ColumnStats]) -> ColumnStats | None:
    """Return the ID-like column with the highest cardinality."""

    def is_key_candidate(column: ColumnStats) -> bool:
        if column.pattern:
            return column.distinct * MAX_VERSIONS_PER_KEY >= column.filled
        return (
            column.cast == "INTEGER"
            and column.distinct >= HIGH_MATCH_THRESHOLD * column.filled
        )

    return _get_highest_cardinality_column(
        [column for column in columns if is_key_candidate(column)]
    )


def _infer_watermark(columns: Sequence[ColumnStats]) -> ColumnStats | None:
    """Return the highest-cardinality timestamp column, since change times differ between a record's versions."""
    return _get_highest_cardinality_column(
        [
            column
            for column in columns
            if column.cast == "TIMESTAMP_NTZ" and not column.is_personal
        ]
    )


def _get_highest_cardinality_column(
    columns: Sequence[ColumnStats],
) -> ColumnStats | None:
    populated_columns = [
        column for column in columns if column.is_filled(MAJORITY_THRESHOLD)
    ]
    return max(populated_columns, key=lambda column: column.distinct, default=None)


def _infer_foreign_keys(
    tables: Mapping[str, DataFrame], stats_by_table: Mapping[str, Sequence[ColumnStats]]
) -> ForeignKeyMap:
    """Map columns to the primary key that most of their values match. Candidates are verified with an exact check."""

    def is_foreign_key_candidate(column: ColumnStats, key: ColumnStats) -> bool:
        if key.pattern:
            return column.pattern == key.pattern
        # Small counts match sequential keys by coincidence, so integers must also cover a quarter of the keys.
        return (
            column.cast == "INTEGER"
            and column.raw_type == key.raw_type
            and column.distinct >= key.distinct / 4
        )

    primary_keys = [
        key for key in map(_infer_primary_key, stats_by_table.values()) if key
    ]
    non_key_columns = [
        column
        for columns in stats_by_table.values()
        for column in columns
        if column not in primary_keys
    ]
    candidates = [
        (column, key)
        for column in non_key_columns
        for key in primary_keys
        if is_foreign_key_candidate(column, key)
    ]
    rules = [
        Rule(ordinal, column.table, References(column.name, key.table, key.name))
        for ordinal, (column, key) in enumerate(candidates, 1)
    ]
    report = build_quality_report(
        next(iter(tables.values())).sparkSession, tables.get, rules
    ).collect()
    foreign_keys = {}
    for result in sorted(report, key=lambda row: (row.fail_count, row.ordinal)):
        column, key = candidates[result.ordinal - 1]
        if result.fail_count <= (1 - MAJORITY_THRESHOLD) * column.filled:
            foreign_keys.setdefault((column.table, column.name), key)
    return foreign_keys


def _build_transform_entry(column: ColumnStats) -> dict:
    mask = SHA256 if column.is_personal else None
    return _drop_none_values(
        {
            "source_col": column.name,
            "target_col": _get_target_name(column),
            "cast": column.cast,
            "pii_mask": mask,
        }
    )


def _infer_checks(
    column: ColumnStats, is_key: bool, foreign_keys: ForeignKeyMap
) -> list[dict]:
    target, checks = _get_target_name(column), []
    if is_key or column.is_filled(HIGH_MATCH_THRESHOLD):
        is_required = is_key or column.is_filled(1)
        checks.append(
            {
                "type": "not_null",
                "columns": [target],
                "severity": ERROR if is_required else WARN,
            }
        )
    if is_key:
        # Widespread duplicate keys indicate a versioned table, which should not fail every run.
        is_mostly_unique = column.distinct >= HIGH_MATCH_THRESHOLD * column.filled
        checks.append(
            {
                "type": "unique",
                "columns": [target],
                "severity": ERROR if is_mostly_unique else WARN,
            }
        )
    if column.is_personal:
        return checks

    base_check = {"column": target, "severity": WARN}
    if parent_key := foreign_keys.get((column.table, column.name)):
        checks.append(
            {
                "type": "referential",
                **base_check,
                "ref_table": parent_key.table,
                "ref_column": _get_target_name(parent_key),
            }
        )
    elif column.numbers >= MAJORITY_THRESHOLD and column.usual and not is_key:
        low, high = column.usual
        checks.append(
            {
                "type": "range",
                **base_check,
                "min": -_compute_padded_bound(-low),
                "max": _compute_padded_bound(high),
            }
        )
    elif column.codes:
        checks.append({"type": "accepted_values", **base_check, "values": column.codes})
    elif column.pattern:
        checks.append({"type": "regex", **base_check, "pattern": column.pattern})
    return checks


def _compute_padded_bound(value: float) -> int:
    """Return ten times ``value``, rounded up to one significant digit, or 0 if it is not positive."""
    if value <= 0:
        return 0
    step = 10 ** max(0, math.floor(math.log10(value * 10)))
    return math.ceil(value * 10 / step) * step


def _get_target_name(column: ColumnStats) -> str:
    return re.sub(r"[^a-z0-9_]+|^(?=[0-9])", "_", column.name.lower())


def _drop_none_values(entry: dict) -> dict:
    return {key: value for key, value in entry.items() if value is not None}
