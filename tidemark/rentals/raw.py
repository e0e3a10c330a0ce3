"""Readers for the raw rental tables, in their current state or as of an earlier date.

Raw rows carry a landing timestamp, so a job can replay historical loads from the current tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import MonthStarts, timestamp_ntz_literal
from tidemark.operators.cleaning import clean
from tidemark.operators.versions import get_current_records
from tidemark.rentals.tables import LANDED_AT, PROPERTY, RENTALS
from tidemark.sources.audit_log import AUDIT_SCHEMA
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.raw_files import FileSource
from tidemark.sources.scratch import create_scratch_path
from tidemark.sources.zones import DEFAULT_ENVIRONMENT, Zones
from tidemark.specs import Domain, TableSpec

# Cutoff dates for load replays and reports.
START_2024 = date(2024, 1, 1)
MID_2024 = date(2024, 7, 1)
START_2025 = date(2025, 1, 1)
MID_2025 = date(2025, 7, 1)
END_2025 = date(2025, 12, 31)
START_2026 = date(2026, 1, 1)
REPORTING_MONTHS = MonthStarts(date(2024, 2, 1), 24)

# Raw columns, excluding the landing timestamp. Explicit schemas save an inference job per read; streaming needs them.
_RAW_COLUMN_DDL = {
    "PROPERTY": "prop_id string, mkt_cd string, sqft decimal(8,1), bed_cnt int, bath_cnt decimal(3,1), "
    "list_price decimal(14,4), prop_status string, created_dt timestamp_ntz, updated_dt timestamp_ntz",
    "RESIDENT": "res_id string, prop_id string, first_nm string, last_nm string, email_addr string, "
    "phone_num string, lease_start_dt date, lease_end_dt date, monthly_rent decimal(12,4)",
    "WORK_ORDER": "wo_id string, prop_id string, wo_type string, wo_status string, priority_cd string, "
    "created_dt timestamp_ntz, completed_dt timestamp_ntz, estimated_cost decimal(12,4), "
    "actual_cost decimal(12,4), vendor_id string, updated_at timestamp_ntz",
    "LEASE": "lease_id string, prop_id string, primary_res_id string, lease_type string, lease_stat string, "
    "start_dt date, end_dt date, mth_rent_amt decimal(12,4), security_dep decimal(12,4), modified_ts timestamp_ntz",
    "INSPECTION": "insp_id string, prop_id string, insp_type string, insp_dt date, insp_ts timestamp_ntz, "
    "inspector_id string, overall_score decimal(6,3), interior_score decimal(6,3), exterior_score decimal(6,3), "
    "pass_fail_ind string, notes_txt string",
    "PROPERTY_IMPORT": "prop_id string, mkt_cd string, sqft string, bed_cnt string, bath_cnt string, "
    "list_price string, prop_status string, created_dt string, updated_dt string",
    "INSPECTION_FEED": "line_id bigint, payload string",
}
RAW_SCHEMAS = {
    name: f"{columns}, {LANDED_AT} timestamp_ntz"
    for name, columns in _RAW_COLUMN_DDL.items()
}


class RawTables:
    """The tables ``raw_<name>.parquet`` and ``load_audit_log.parquet`` in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self._reader(name).load(self._path(name))

    @property
    def of(self) -> FileSource:
        """A loader source that returns all raw rows for a table spec."""
        return FileSource(
            self.spark,
            lambda spec: self._path(spec.name),
            lambda spec: self._reader(spec.name),
        )

    def before(self, cutoff: date) -> FileSource:
        """Return a loader source limited to rows that landed before ``cutoff``."""
        return replace(self.of, visible=landed_before(cutoff))

    def place(self, name: str) -> Column:
        """Return a struct that locates a raw row: its file path relative to the table, and its row index."""
        relative_path = F.substring_index(
            "_metadata.file_path", self._path(name).rpartition("/")[2], -1
        )
        return F.struct(relative_path, "_metadata.row_index")

    def cleaned(self, name: str, keep: Sequence[str | Column] = ()) -> DataFrame:
        """Read and clean all rows of a table without failing on invalid values."""
        return clean(self.read(name), RENTALS.table(name), keep=keep)

    def current(
        self, spec: TableSpec, *columns: str, run_date: date | None = None
    ) -> DataFrame:
        """Return the key and ``columns`` (all by default) of each record's latest version, cleaned."""
        return get_current_records(self.of(spec), spec, columns or None, run_date)

    def markets(self) -> DataFrame:
        """Return the current ``market_code`` for each ``property_id``."""
        return self.current(PROPERTY, "market_code")

    def audit_log(self) -> DataFrame:
        """Read the load audit log, or return an empty DataFrame if it does not exist."""
        paths = (
            [self.audit_log_path]
            if HadoopFileSystem(self.spark, self.folder).exists(self.audit_log_path)
            else []
        )
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(*paths)

    @property
    def audit_log_path(self) -> str:
        return f"{self.folder}/load_audit_log.parquet"

    def _path(self, name: str) -> str:
        return f"{self.folder}/raw_{name.lower()}.parquet"

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.schema(RAW_SCHEMAS[name]).format("parquet")


def landed_before(cutoff: date, by: str = LANDED_AT) -> Column:
    """Return a predicate for rows that landed before ``cutoff``. A null landing timestamp evaluates to false."""
    return F.coalesce(F.col(by) < timestamp_ntz_literal(cutoff), F.lit(False))


def split_into_deliveries(
    raw_df: DataFrame, *cutoffs: date, by: str = LANDED_AT
) -> list[DataFrame]:
    """Split raw rows into disjoint batches by landing time: one before each cutoff, plus one for the remaining rows."""
    batches = []
    for cutoff in cutoffs:
        batches.append(raw_df.filter(landed_before(cutoff, by)))
        raw_df = raw_df.filter(~landed_before(cutoff, by))
    return [*batches, raw_df]


def create_empty_zones(
    spark: SparkSession,
    domain: Domain = RENTALS,
    environment: str = DEFAULT_ENVIRONMENT,
) -> Zones:
    """Create zones in the shared scratch folder, so each replay starts empty and is isolated from other replays."""
    return Zones(spark, create_scratch_path(spark, "zones"), domain, environment)
