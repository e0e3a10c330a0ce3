"""Table specs and range rules inferred from the data."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import build_quality_report
from tidemark.operators.cleaning import clean
from tidemark.operators.diagnostics import build_conversion_report
from tidemark.operators.drafting import infer_config
from tidemark.operators.frames import union_all
from tidemark.operators.outliers import compute_sigma_clipped_bounds
from tidemark.rentals.raw import RawTables
from tidemark.rentals.tables import LANDED_AT, RENTALS, WORK_ORDER
from tidemark.session import create_local_df
from tidemark.specs import rules_of
from tidemark.specs.config import parse_domain

SUGGESTION_SCHEMA = "table_name string, column_name string, setting string, suggestion string, ordinal int"


def clipped_cost_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost bounds per work order type using up to ten iterations of sigma clipping.

    A single fixed range must allow for a roof replacement, so it cannot catch an overpriced lock change. Outliers are
    more than three standard deviations from the mean; removing the most extreme ones can reveal others.
    """
    orders_df = RawTables(spark, folder).current(
        WORK_ORDER, "work_order_type", "actual_cost_usd"
    )
    bounds_df = compute_sigma_clipped_bounds(
        orders_df, "work_order_type", "actual_cost_usd"
    )
    return bounds_df.toDF(
        "work_order_type",
        "rounds",
        "kept_orders",
        "removed_orders",
        "min_cost",
        "max_cost",
        "mean_cost",
    )


def suggest_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Infer specs for four raw tables, evaluate them on those tables, and return one row per suggested setting.

    ``setting`` is ``load_strategy``, ``watermark``, ``primary_key``, ``cast``, ``pii_mask`` or a check type.
    ``failures`` is the number of cast or check failures on the current data.
    """
    raw_tables = RawTables(spark, folder)
    tables = {
        name: raw_tables.read(name)
        for name in ("PROPERTY", "PROPERTY_IMPORT", "RESIDENT", "WORK_ORDER")
    }
    config = infer_config(tables, RENTALS.source_system, LANDED_AT)
    inferred_domain = parse_domain(config)

    report_df = build_quality_report(
        spark,
        lambda name: clean(tables[name], inferred_domain.table(name)),
        rules_of(inferred_domain.tables),
    )
    cast_failures_df = union_all(
        build_conversion_report(tables[spec.name], spec).select(
            F.lit(spec.name).alias("table_name"),
            F.col("source_column").alias("column_name"),
            F.lit("cast").alias("setting"),
            F.expr("too_long_count + malformed_count + overflow_count AS unfit_count"),
        )
        for spec in inferred_domain.tables
    )
    suggestions_df = create_local_df(
        spark, _config_to_suggestion_rows(config), SUGGESTION_SCHEMA
    )
    evaluated_df = suggestions_df.join(
        report_df.select("ordinal", "fail_count"), "ordinal", "left"
    )
    return evaluated_df.join(
        cast_failures_df, ["table_name", "column_name", "setting"], "left"
    ).select(
        "table_name",
        "column_name",
        "setting",
        "suggestion",
        F.coalesce("fail_count", "unfit_count").alias("failures"),
    )


def _config_to_suggestion_rows(config: dict) -> list[tuple]:
    """Flatten an inferred config into suggestion rows. Check rows include their ordinal in the quality report."""
    rows, ordinal = [], 0
    for table_config in config["tables"]:
        table = table_config["table_name"]
        rows.append((table, None, "load_strategy", table_config["load_strategy"], None))
        if watermark := table_config.get("watermark_col"):
            rows.append((table, watermark, "watermark", watermark, None))
        rows += [
            (table, key, "primary_key", key, None)
            for key in table_config.get("primary_keys", ())
        ]
        for column in table_config["transforms"]:
            settings = [
                setting for setting in ("cast", "pii_mask") if setting in column
            ]
            rows += [
                (table, column["source_col"], setting, column[setting], None)
                for setting in settings
            ]
        for check in table_config["quality_checks"]:
            ordinal += 1
            rows.append(
                (
                    table,
                    check.get("column") or check["columns"][0],
                    check["type"],
                    json.dumps(check),
                    ordinal,
                )
            )
    return rows
