"""Find the records to reject so that the rest pass all row-level rules and referential integrity checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import SpecError
from tidemark.operators.checks import violates_any_rule
from tidemark.operators.frames import union_all
from tidemark.operators.skew import add_membership_flag
from tidemark.session import run_concurrently
from tidemark.sources.scratch import WriteResult
from tidemark.specs import References, TableSpec

REASON_RULE_VIOLATION = "own"
REASON_ORPHAN = "orphan"
PARENT = "parent"


def find_rejected_records(
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    materialize: Callable[[DataFrame], WriteResult],
) -> dict[str, DataFrame]:
    """Return the key and ``reason`` of each rejected record, by table. Each input table must have one row per key.

    The reason is the first that applies: ``own`` for a row-level rule violation, ``orphan`` for a foreign key with no
    matching record, ``parent`` for a foreign key to a rejected record. Rejections cascade one level per iteration,
    starting only from the previous iteration's rejections, so the loop terminates even with cyclic references.
    ``materialize`` writes each iteration's output, and the returned DataFrames read from those tables.
    """
    parent_refs = {spec.name: _get_parent_references(spec, specs) for spec in specs}
    frontier = _materialize_all(
        {
            spec.name: _find_direct_rejections(spec, parent_refs[spec.name], tables)
            for spec in specs
        },
        materialize,
    )
    rejected = {name: result.read() for name, result in frontier.items()}
    while frontier:
        newly_rejected = {
            name: result.read() for name, result in frontier.items() if result.rows
        }
        dependents = {}
        for spec in specs:
            child_key_dfs = [
                _filter_by_foreign_key(
                    tables[spec.name],
                    foreign_key,
                    newly_rejected[parent.name],
                    parent,
                    found=True,
                ).select(spec.record_id)
                for foreign_key, parent in parent_refs[spec.name]
                if parent.name in newly_rejected
            ]
            if child_key_dfs:
                new_keys_df = (
                    union_all(child_key_dfs)
                    .distinct()
                    .join(rejected[spec.name], spec.record_id, "left_anti")
                )
                dependents[spec.name] = new_keys_df.withColumn("reason", F.lit(PARENT))
        frontier = _materialize_all(dependents, materialize)
        rejected.update(
            {
                name: rejected[name].union(result.read())
                for name, result in frontier.items()
            }
        )
    return rejected


def _get_parent_references(
    spec: TableSpec, specs: Sequence[TableSpec]
) -> list[tuple[str, TableSpec]]:
    """Return each foreign key column of a table, paired with the spec of its parent table."""
    specs_by_key = {
        (other.name.upper(), other.record_id.upper()): other for other in specs
    }
    parent_refs = []
    for check in spec.checks:
        if isinstance(check, References):
            parent = specs_by_key.get(
                (check.parent_table.upper(), check.parent_column.upper())
            )
            if parent is None:
                raise SpecError(
                    f"table {spec.name}: {check.detail} must refer to the key of one of the given tables"
                )
            parent_refs.append((check.column, parent))
    return parent_refs


def _find_direct_rejections(
    spec: TableSpec,
    parent_refs: Sequence[tuple[str, TableSpec]],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    df = tables[spec.name]
    has_violation = violates_any_rule(spec)
    violations_df = df.filter(has_violation).select(
        spec.record_id, F.lit(REASON_RULE_VIOLATION).alias("reason")
    )
    orphan_dfs = [
        _filter_by_foreign_key(
            df.filter(~has_violation),
            foreign_key,
            tables[parent.name],
            parent,
            found=False,
        ).select(spec.record_id)
        for foreign_key, parent in parent_refs
    ]
    return (
        violations_df.union(
            union_all(orphan_dfs).distinct().withColumn("reason", F.lit(REASON_ORPHAN))
        )
        if orphan_dfs
        else violations_df
    )


def _filter_by_foreign_key(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent: TableSpec,
    found: bool,
) -> DataFrame:
    """Return child rows whose non-null foreign key has a match in ``parent_df``, or has none if ``found`` is false."""
    flagged_df = add_membership_flag(
        child_df.filter(F.isnotnull(foreign_key)),
        foreign_key,
        parent_df.select(parent.record_id),
        "_found",
    )
    return flagged_df.filter(F.col("_found") == found)


def _materialize_all(
    dfs: Mapping[str, DataFrame], materialize: Callable[[DataFrame], WriteResult]
) -> dict[str, WriteResult]:
    if not dfs:
        return {}
    spark = next(iter(dfs.values())).sparkSession
    results = run_concurrently(spark, [partial(materialize, df) for df in dfs.values()])
    return dict(zip(dfs, results, strict=True))
