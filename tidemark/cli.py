"""The command line that a scheduler calls. Each command is one function, and its docstring is the help text."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

import yaml
from pyspark.sql import SparkSession

from tidemark.errors import QualityGateError, SpecError, TidemarkError
from tidemark.operators.alerts import freshness_alerts
from tidemark.operators.audit import table_health
from tidemark.operators.drafting import infer_config
from tidemark.plans import migration, upkeep
from tidemark.plans.erasure import erase_records
from tidemark.plans.gate import enforce_checks
from tidemark.plans.loader import load_tables
from tidemark.plans.run import retry_failed, run_batch
from tidemark.rentals import RENTALS
from tidemark.session import build_session
from tidemark.sources.zones import (
    DEFAULT_ENVIRONMENT,
    RawSource,
    Zones,
    create_catalog_source,
    create_file_source,
)
from tidemark.specs import INCREMENTAL, TableSpec
from tidemark.specs.batch import DEFAULT_BATCH_ID, Batch, utc_now
from tidemark.specs.config import read_domain
from tidemark.streaming import (
    append_stream,
    read_deliveries,
    run_available,
    upsert_stream,
)
from tidemark.streaming.loading import get_append_job_name

logger = logging.getLogger(__name__)

EXIT_LOAD_FAILED = 1
EXIT_INVALID = 2
EXIT_CHECKS_FAILED = 3


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except TidemarkError as error:
        logger.error("%s", error)
        return {SpecError: EXIT_INVALID, QualityGateError: EXIT_CHECKS_FAILED}.get(
            type(error), EXIT_LOAD_FAILED
        )
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Load the tables, then check them."""
    zones = _build_zones(spark, options)
    run_batch(
        zones,
        _build_batch(options),
        options.tables,
        source=_build_source(zones, options),
        full_refresh=options.refresh,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Only load the tables."""
    zones = _build_zones(spark, options)
    load_tables(
        zones,
        _build_batch(options),
        options.tables,
        source=_build_source(zones, options),
        full_refresh=options.refresh,
    )


def check(spark: SparkSession, options: Namespace) -> None:
    """Only check the stored tables."""
    enforce_checks(
        _build_zones(spark, options),
        options.batch_id,
        options.tables,
        run_date=options.run_date,
    )


def retry(spark: SparkSession, options: Namespace) -> None:
    """Run again for the tables whose newest load failed."""
    zones = _build_zones(spark, options)
    retry_failed(
        zones,
        _build_batch(options),
        options.tables,
        source=_build_source(zones, options),
        rebuild=options.rebuild,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the raw Parquet files that are new since the last ingest, whatever their change times."""
    zones = _build_zones(spark, options)
    specs = zones.domain.select(options.tables)
    job = upsert_stream if options.merge else append_stream
    for spec in specs:
        stored = zones.cleaned(spec.name).snapshot()
        was_ingested = any(
            stream.startswith(get_append_job_name(spec)) for stream in stored.progress
        )
        if stored.folders and not was_ingested and not options.merge:
            raise SpecError(
                f"table {spec.name} was loaded by other means; a first ingest would double its rows"
            )
    for spec in specs:
        deliveries = read_deliveries(
            spark, zones.raw_path(spec), zones.raw(spec).schema
        )
        run_available(spark, job(zones, spec.name, deliveries))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append the rows that incremental loads skipped."""
    zones = _build_zones(spark, options)
    batch = _build_batch(options)
    lookback = (
        None if options.lookback_days is None else timedelta(days=options.lookback_days)
    )
    for spec in _select_incremental_tables(zones, options):
        rows = upkeep.backfill(
            zones, spec.name, _build_source(zones, options), batch, lookback
        )
        logger.info("%s: %d rows backfilled", spec.name, rows)


def rollback(spark: SparkSession, options: Namespace) -> None:
    """Take the rows that a batch appended out again."""
    zones = _build_zones(spark, options)
    for spec in _select_incremental_tables(zones, options):
        logger.info(
            "%s: %d rows taken out",
            spec.name,
            upkeep.roll_back(zones, spec.name, options.batch_id),
        )


def recluster(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables, restoring their clustering, and the audit zone."""
    zones = _build_zones(spark, options)
    cleaned = [zones.cleaned(spec.name) for spec in zones.domain.select(options.tables)]
    for table in (
        *cleaned,
        zones.audit_log.table,
        zones.manifests,
        zones.check_results,
    ):
        if table.exists():
            upkeep.recluster(table)


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Carry the stored tables over from an older spec file, without reading the raw zone."""
    zones = _build_zones(spark, options)
    old = read_domain(options.old_spec)
    for spec in zones.domain.select(options.tables):
        if old.find(spec.name) and zones.cleaned(spec.name).exists():
            logger.info(
                "%s: %d rows migrated",
                spec.name,
                migration.migrate(zones, old.table(spec.name)),
            )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase records and the references to them, and print the replaced folders that must still be removed."""
    for folder in erase_records(
        _build_zones(spark, options), options.table, spark.read.parquet(options.ids)
    ):
        print(folder)


def health(spark: SparkSession, options: Namespace) -> None:
    """Show each table's newest load and whether its data is fresh."""
    zones = _build_zones(spark, options)
    names = [spec.name for spec in zones.domain.select(options.tables)]
    log = zones.audit_log.read()
    loads = log.filter(log.table_name.isin(names))
    board = table_health(loads).join(
        freshness_alerts(loads, utc_now().replace(tzinfo=None)), "table_name"
    )
    board.sort("table_name").show(len(names), truncate=False)


def draft(spark: SparkSession, options: Namespace) -> None:
    """Print a spec file drafted from the values of new Parquet tables."""
    tables = {
        name.removesuffix(".parquet"): spark.read.parquet(f"{options.folder}/{name}")
        for name in options.tables
    }
    config = infer_config(tables, options.source_system, options.arrival_col)
    print(
        yaml.safe_dump(
            config,
            sort_keys=False,
            default_flow_style=None,
            allow_unicode=True,
            width=120,
        )
    )


def _build_zones(spark: SparkSession, options: Namespace) -> Zones:
    zones = Zones(
        spark,
        options.root,
        read_domain(options.spec) if options.spec else RENTALS,
        options.env,
    )
    return zones.with_views() if options.views else zones


def _build_batch(options: Namespace) -> Batch:
    return Batch(options.batch_id, options.run_date)


def _build_source(zones: Zones, options: Namespace) -> RawSource:
    if options.raw_namespace:
        return create_catalog_source(zones.spark, options.raw_namespace)
    return create_file_source(zones, options.raw_format, dict(options.raw_option))


def _select_incremental_tables(zones: Zones, options: Namespace) -> list[TableSpec]:
    return [
        spec
        for spec in zones.domain.select(options.tables)
        if spec.strategy == INCREMENTAL
    ]


def _build_parser() -> ArgumentParser:
    in_zones = ArgumentParser(add_help=False)
    option = in_zones.add_argument
    option("--root", required=True, help="the folder that holds the zones")
    option("--spec", help="a YAML or JSON spec file (default: the rental tables)")
    option(
        "--env",
        default=DEFAULT_ENVIRONMENT,
        help="the environment (default: %(default)s)",
    )
    option("--tables", nargs="*", help="only these tables (default: all enabled ones)")
    option(
        "--views",
        action="store_true",
        help="keep a view of each table in the Spark catalog",
    )

    batched = ArgumentParser(add_help=False, parents=[in_zones])
    option = batched.add_argument
    option(
        "--batch-id",
        default=DEFAULT_BATCH_ID,
        help="the name of the batch (default: %(default)s)",
    )
    option(
        "--run-date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )

    loading = ArgumentParser(add_help=False, parents=[batched])
    option = loading.add_argument
    option(
        "--raw-format",
        default="parquet",
        help="the file format of the raw zone (default: %(default)s)",
    )
    option(
        "--raw-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a reader option",
    )
    option(
        "--raw-namespace",
        help="read the raw tables from this catalog namespace instead of the raw zone",
    )

    parser = ArgumentParser(
        prog="tidemark", description="Load, check and audit the tables of a domain."
    )
    commands = parser.add_subparsers(title="commands", required=True)

    def options_of(command: Callable, *shared: ArgumentParser) -> Callable:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared,
        )
        added.set_defaults(command=command)
        return added.add_argument

    for command in (run, load):
        options_of(command, loading)(
            "--full-refresh",
            dest="refresh",
            action="store_true",
            help="rebuild every table",
        )
    options_of(check, batched)
    options_of(retry, loading)(
        "--rebuild",
        action="store_true",
        help="replace each table by its records' latest rows",
    )
    options_of(ingest, in_zones)(
        "--merge", action="store_true", help="keep one row per key instead of appending"
    )
    options_of(backfill, loading)(
        "--lookback-days",
        type=float,
        help="look only this far behind the high-water mark",
    )
    options_of(rollback, in_zones)(
        "--batch-id", required=True, help="the batch to undo"
    )
    options_of(recluster, in_zones)
    options_of(migrate, in_zones)(
        "--old-spec",
        required=True,
        help="the spec file by which the tables were loaded",
    )
    option = options_of(erase, in_zones)
    option(
        "--from", dest="table", required=True, help="the table that holds the records"
    )
    option(
        "--ids",
        required=True,
        help="a Parquet file or folder whose only column holds their ids",
    )
    options_of(health, in_zones)
    option = options_of(draft)
    option("--folder", required=True, help="the folder that holds the raw tables")
    option("--tables", nargs="+", required=True, help="the names of their subfolders")
    option("--source-system", required=True, help="the name to stamp on their rows")
    option("--arrival-col", help="the raw column that says when a row landed")
    return parser
