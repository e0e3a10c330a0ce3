"""End-to-end batch pipeline: load tables, log each load, run quality checks, and raise on failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql import functions as F

from tidemark.operators.audit import retry_candidates
from tidemark.operators.versions import get_latest_rows
from tidemark.plans.gate import enforce_checks, require_valid_patterns
from tidemark.plans.loader import LoadResult, load_tables
from tidemark.session import run_concurrently, create_local_df
from tidemark.sources.zones import RawSource, Zones
from tidemark.specs import rules_of
from tidemark.specs.batch import Batch, utc_now

MANIFEST_SCHEMA = "batch_id string, env_prefix string, loader_completed_at timestamp_ntz, invocation_id string"


@dataclass(frozen=True)
class RunResult:
    """The load results and quality report of a successful run."""

    loads: Sequence[LoadResult] = ()
    report: Sequence[Row] = ()


def run_batch(
    zones: Zones,
    batch: Batch | None = None,
    tables: Sequence[str] | None = None,
    *,
    source: RawSource | None = None,
    full_refresh: bool = False,
) -> RunResult:
    """Load the selected tables, then run their quality checks and write the run manifest concurrently.

    Raises:
        SpecError: A spec or table name is invalid. Nothing was written.
        LoadError: A table could not be loaded. No checks ran.
        QualityGateError: Checks of severity ``error`` failed. The loaded rows are not rolled back.
    """
    batch = batch or Batch()
    require_valid_patterns(zones.spark, rules_of(zones.domain.select(tables)))
    loads = load_tables(zones, batch, tables, source=source, full_refresh=full_refresh)
    manifest = (
        batch.batch_id,
        zones.environment,
        utc_now().replace(tzinfo=None),
        batch.invocation_id,
    )
    report, _ = run_concurrently(
        zones.spark,
        [
            lambda: enforce_checks(
                zones, batch.batch_id, tables, run_date=batch.run_date
            ),
            lambda: zones.manifests.append(
                create_local_df(zones.spark, [manifest], MANIFEST_SCHEMA)
            ),
        ],
    )
    return RunResult(loads, report)


def failed_tables(zones: Zones, tables: Sequence[str] | None = None) -> list[str]:
    """Return the selected tables whose latest logged load failed, in load order."""
    table_names = [spec.name for spec in zones.domain.select(tables)]
    loads_df = zones.audit_log.read().filter(F.col("table_name").isin(table_names))
    failed_names = {row.table_name for row in retry_candidates(loads_df).collect()}
    return [name for name in table_names if name in failed_names]


def retry_failed(
    zones: Zones,
    batch: Batch | None = None,
    tables: Sequence[str] | None = None,
    *,
    source: RawSource | None = None,
    rebuild: bool = False,
) -> RunResult:
    """Rerun only the selected tables whose latest load failed. Do nothing if there are none.

    An incremental table that has loaded a second version of a record fails its uniqueness check on every later run.
    ``rebuild`` fixes this by fully refreshing each failed table from the latest raw row per key.
    """
    tables = failed_tables(zones, tables)
    if not tables:
        return RunResult()
    read_raw = source or zones.raw
    if not rebuild:
        return run_batch(zones, batch, tables, source=read_raw)
    return run_batch(
        zones,
        batch,
        tables,
        source=lambda spec: (
            get_latest_rows(read_raw(spec), spec) if spec.key else read_raw(spec)
        ),
        full_refresh=True,
    )
