"""Load the sales tables from their spec file, with no custom loader code."""

from __future__ import annotations

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.run import run_batch
from tidemark.sources.scratch import create_scratch_path
from tidemark.sources.zones import Zones
from tidemark.specs.config import read_domain


def onboard_new_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load and validate customers and orders according to their specs, and return the stored orders.

    Demonstrates that a new domain needs only a spec file, even with masked keys and derived columns that depend on
    other derived columns.
    """
    with as_file(files(__package__) / "tables.yaml") as spec_file:
        domain = read_domain(spec_file)
    zones = Zones(spark, create_scratch_path(spark, "zones"), domain)
    run_batch(
        zones,
        source=lambda spec: spark.read.parquet(f"{folder}/{spec.name.lower()}.parquet"),
    )
    return (
        zones.cleaned("ORDERS")
        .read()
        .select(*domain.table("ORDERS").targets, "source_table_name", "batch_id")
    )
