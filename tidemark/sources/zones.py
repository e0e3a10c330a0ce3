"""The raw, cleaned and audit zones of one environment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.audit import build_latest_loads_query, build_summary_query
from tidemark.operators.erasure import without_erased
from tidemark.sources.audit_log import AUDIT_SCHEMA, AuditLog
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.raw_files import FileSource
from tidemark.sources.table import StoredTable
from tidemark.sources.views import create_view
from tidemark.specs.tables import Domain, TableSpec, validate_identifier

DEFAULT_ENVIRONMENT = "DEV"

RawSource = Callable[[TableSpec], DataFrame]
"""A callable that returns a table's raw rows, as an alternative to the raw zone's Parquet folders."""


@dataclass(frozen=True)
class Zones:
    """The storage layout of one domain's tables in one environment: ``<root>/<zone>/<schema>/<table>``."""

    spark: SparkSession
    root: str
    domain: Domain
    environment: str = DEFAULT_ENVIRONMENT
    has_views: bool = field(default=False, kw_only=True)

    def __post_init__(self) -> None:
        validate_identifier(self.environment, "environment")

    @property
    def raw_zone(self) -> str:
        return f"{self.environment}_RZ"

    @property
    def cleaned_zone(self) -> str:
        return f"{self.environment}_RCZ"

    @property
    def audit_zone(self) -> str:
        return f"{self.environment}_AUDIT"

    @property
    def audit_log(self) -> AuditLog:
        """The audit log, with one row per table load."""
        return AuditLog(self.audit_table("LOAD_LOG"))

    @property
    def manifests(self) -> StoredTable:
        """The run manifest table, with one row per run that completed all its loads."""
        return self.audit_table("RUN_MANIFEST")

    @property
    def check_results(self) -> StoredTable:
        """The check results table, with one row per rule evaluation, including warnings and passes."""
        return self.audit_table("CHECK_RESULTS")

    def with_domain(self, domain: Domain) -> Zones:
        """Return a copy of these zones that uses the given domain's specs."""
        return replace(self, domain=domain)

    def with_views(self) -> Zones:
        """Register the tables as SQL views, and return zones whose writes keep those views up to date.

        The views are named like ``DEV_RCZ_SHOP.ITEM``, ``DEV_AUDIT_SHOP.LOAD_SUMMARY`` and
        ``DEV_AUDIT_SHOP.NEWEST_LOADS``. Every session that shares the catalog can read them without this library.
        """
        zones = replace(self, has_views=True)
        audit_database = f"{self.audit_zone}_{self.domain.audit_schema}"
        for database in (
            f"{self.cleaned_zone}_{self.domain.target_schema}",
            audit_database,
        ):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for spec in self.domain.tables:
            zones.cleaned(spec.name).point_view()
        log_table = zones.audit_log.table
        log_table.point_view(if_missing=AUDIT_SCHEMA)
        create_view(
            self.spark,
            f"{audit_database}.LOAD_SUMMARY",
            build_summary_query(log_table.view),
        )
        create_view(
            self.spark,
            f"{audit_database}.NEWEST_LOADS",
            build_latest_loads_query(log_table.view),
        )
        return zones

    def raw_path(self, spec: TableSpec) -> str:
        return self._path(self.raw_zone, self.domain.source_schema, spec.name)

    @property
    def raw(self) -> FileSource:
        """The source for the raw zone, which is plain Parquet and read-only."""
        return create_file_source(self, "parquet")

    def cleaned(self, name: str) -> KeyedTable:
        """Return a table in the cleaned zone. A spec is optional, since checks may refer to tables loaded elsewhere."""
        spec = self.domain.find(name)
        if spec is None:
            return KeyedTable.at(self.side_table(name), key=())
        erasure_filter = partial(
            without_erased, spec=spec, domain=self.domain, erased=self.erased_ids
        )
        return replace(
            KeyedTable.at(self.side_table(spec.name, spec.cluster_by), spec.key),
            screen=erasure_filter,
        )

    def erasures(self, name: str) -> StoredTable:
        """Return the table of ids erased from a cleaned table. Every write to the cleaned zone filters them out."""
        return self.side_table(f"{name}__ERASED")

    def erased_ids(self, name: str) -> DataFrame | None:
        """Return a table's erased ids, or None if no erasures have been recorded."""
        erasure_table = self.erasures(name)
        return erasure_table.read() if erasure_table.exists() else None

    def quarantine(self, name: str, purpose: str) -> StoredTable:
        """Return a cleaned table's quarantine table. Each purpose has its own table, since their schemas differ."""
        return self.side_table(f"{name}__{purpose}")

    def side_table(self, name: str, cluster_by: Sequence[str] = ()) -> StoredTable:
        """Return the named table in the domain's cleaned zone schema."""
        return self._table(
            self.cleaned_zone, self.domain.target_schema, name, cluster_by
        )

    def audit_table(self, name: str, cluster_by: Sequence[str] = ()) -> StoredTable:
        """Return the named table in the domain's audit zone schema."""
        return self._table(self.audit_zone, self.domain.audit_schema, name, cluster_by)

    def stream_progress(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self._path(self.audit_zone, self.domain.audit_schema, 'STREAMS')}/{job_name}"

    def _table(
        self, zone: str, schema: str, name: str, cluster_by: Sequence[str]
    ) -> StoredTable:
        view = f"{zone}_{schema}.{name}" if self.has_views else None
        return StoredTable(self.spark, self._path(zone, schema, name), cluster_by, view)

    def _path(self, zone: str, schema: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{schema}/{validate_identifier(name, 'table')}"


def create_file_source(
    zones: Zones, format: str, options: Mapping[str, str] | None = None
) -> FileSource:
    """Create a source for a raw zone stored as CSV, JSON, ORC or any other file format that Spark supports."""
    reader_options = dict(options or {})
    return FileSource(
        zones.spark,
        zones.raw_path,
        lambda spec: zones.spark.read.format(format).options(**reader_options),
    )


def create_catalog_source(spark: SparkSession, namespace: str) -> RawSource:
    """Create a source that reads raw tables from a Spark catalog namespace."""
    return lambda spec: spark.table(f"{namespace}.{spec.name}")
