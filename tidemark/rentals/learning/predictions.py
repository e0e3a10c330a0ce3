"""Predictions for recent rows from models trained on historical data.

Each job trains on rows dated before ``since``, saves the model, then reloads it to score the remaining rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import timestamp_ntz_literal
from tidemark.models import CategoryEffects, LinearModel, LogisticModel
from tidemark.operators.frames import lookup, union_all
from tidemark.operators.skew import salted_join
from tidemark.rentals.raw import MID_2025, START_2025, RawTables
from tidemark.rentals.tables import INSPECTION, LEASE, PROPERTY, WORK_ORDER
from tidemark.sources.scratch import materialize, create_scratch_path
from tidemark.specs import Range, rules_of

DECEMBER_2025 = date(2025, 12, 1)

HOME_SIZE_COLUMNS = ("square_footage", "bedroom_count", "bathroom_count")


def predict_work_order_cost(
    spark: SparkSession, folder: str, since: date = MID_2025
) -> DataFrame:
    """Predict the cost of each recent work order, as a better basis for budgeting than its estimate.

    The model learns the ratio of actual to estimated cost for each type, priority and vendor.
    """
    categorical_features = ["work_order_type", "priority_code", "vendor_id"]
    estimated_cost = F.col("estimated_cost_usd")
    actual_cost = F.col("actual_cost_usd")
    columns = (
        *categorical_features,
        "work_order_status",
        "created_date",
        "estimated_cost_usd",
        "actual_cost_usd",
    )
    valid_df = (
        RawTables(spark, folder)
        .current(WORK_ORDER, *columns)
        .filter(F.isnotnull("created_date") & (estimated_cost > 0))
    )
    orders_df = materialize(valid_df, "orders").read()

    is_historical = F.col("created_date") < since
    invoiced_df = orders_df.filter(
        is_historical & (F.col("work_order_status") == "COMPLETED") & (actual_cost > 0)
    )
    model_path = create_scratch_path(spark, "cost-model")
    training_df = invoiced_df.withColumn(
        "overrun", F.log(actual_cost) - F.log(estimated_cost)
    )
    CategoryEffects.fit(
        training_df,
        "overrun",
        [[feature] for feature in categorical_features],
        model_path,
    )

    scored_df = CategoryEffects.load(spark, model_path).predict(
        orders_df.filter(~is_historical), "overrun"
    )
    return scored_df.select(
        "work_order_id",
        estimated_cost,
        actual_cost,
        (estimated_cost * F.exp("overrun")).alias("predicted_cost_usd"),
    )


def forecast_load_volume(
    spark: SparkSession, folder: str, since: date = DECEMBER_2025
) -> DataFrame:
    """Forecast each recent load's row count as its table's baseline times a day-of-week seasonality factor.

    Alerting against this forecast avoids false positives on low-volume weekends.
    """
    loads_df = (
        RawTables(spark, folder)
        .audit_log()
        .filter("pipeline_status = 'SUCCESS' AND rows_loaded > 0")
        .withColumn("weekday", F.weekday(F.col("started_at").cast("date")))
    )
    is_historical = F.col("started_at") < timestamp_ntz_literal(since)
    model_path = create_scratch_path(spark, "volume-model")
    # Appends have weekly seasonality and full refreshes do not. Refit the baseline after estimating seasonality.
    feature_groups = [
        ["table_name"],
        ["load_strategy", "weekday"],
        ["table_name", "load_strategy"],
    ]
    training_df = loads_df.filter(is_historical).withColumn(
        "size", F.log("rows_loaded")
    )
    CategoryEffects.fit(training_df, "size", feature_groups, model_path, shrinkage=0)

    model = CategoryEffects.load(spark, model_path)
    scored_df = model.predict(
        loads_df.filter(~is_historical).join(
            model.stages[0], "table_name", "left_semi"
        ),
        "size",
    )
    return scored_df.select(
        "audit_id", "table_name", "rows_loaded", F.exp("size").alias("expected_rows")
    )


def rent_anomaly_scores(
    spark: SparkSession, folder: str, since: date = START_2025
) -> DataFrame:
    """Return each recent lease's expected rent and an anomaly score for how far the actual rent deviates from it.

    A weekly or doubled rent can still pass the fixed range check. The model uses market, property size, lease type and
    a time trend; a score of 0.7 means about half or twice the expected rent.
    """
    raw_tables = RawTables(spark, folder)
    rent = F.col("monthly_rent_usd")
    leases_df = raw_tables.current(
        LEASE, "property_id", "lease_type", "lease_start_date", "monthly_rent_usd"
    )
    valid_df = materialize(
        leases_df.filter(F.isnotnull("lease_start_date") & (rent > 0)), "leases"
    ).read()
    numeric_features = {f"log_{name}": F.log1p(name) for name in HOME_SIZE_COLUMNS} | {
        "day": F.unix_date("lease_start_date")
    }
    enriched_df = salted_join(
        valid_df,
        raw_tables.current(PROPERTY, "market_code", *HOME_SIZE_COLUMNS),
        ["property_id"],
    )
    features_df = materialize(enriched_df.withColumns(numeric_features), "rents").read()

    is_historical = F.col("lease_start_date") < since
    model_path = create_scratch_path(spark, "rent-model")
    training_df = features_df.filter(is_historical).withColumn("log_rent", F.log(rent))
    LinearModel.fit(
        training_df,
        "log_rent",
        [["market_code"], ["lease_type"]],
        list(numeric_features),
        model_path,
    )

    scored_df = LinearModel.load(spark, model_path).predict(
        features_df.filter(~is_historical), "log_rent"
    )
    expected_rent = F.exp("log_rent")
    anomaly_score = F.abs(F.log(rent / expected_rent))
    return scored_df.select(
        "lease_id",
        rent,
        expected_rent.alias("expected_rent_usd"),
        anomaly_score.alias("anomaly_score"),
    )


def predict_inspection_failure(
    spark: SparkSession, folder: str, since: date = MID_2025
) -> DataFrame:
    """Predict each recent inspection's failure probability from its type, inspector and property history.

    This identifies which properties need preparation. To avoid data leakage, the history excludes events on or after
    the inspection date.
    """
    raw_tables = RawTables(spark, folder)
    inspection_result = F.col("pass_fail_indicator")
    join_keys = ["property_id", "inspection_date"]
    categorical_features = ["inspection_type", "inspector_id"]
    current_df = raw_tables.current(
        INSPECTION,
        *join_keys,
        *categorical_features,
        "overall_score",
        "pass_fail_indicator",
    )
    is_failed = F.when(
        inspection_result.isin("PASS", "FAIL"), inspection_result == "FAIL"
    )
    is_historical = F.col("inspection_date") < since
    visits = materialize(
        current_df.dropna(subset="inspection_date").withColumn("failed", is_failed),
        "visits",
        usual_score=F.zeroifnull(F.avg(F.when(is_historical, _valid_score()))),
        usual_failure_rate=F.zeroifnull(
            F.avg(F.when(is_historical, F.col("failed").cast("double")))
        ),
    )

    history_df = build_history_features(
        visits.read(),
        raw_tables.current(WORK_ORDER, "property_id", "created_date"),
        **visits.metrics,
    )
    features_df = materialize(
        lookup(visits.read().dropna(subset="failed"), history_df, join_keys),
        "visit-inputs",
    ).read()

    model_path = create_scratch_path(spark, "inspection-model")
    training_df = features_df.filter(is_historical).withColumn(
        "outcome", F.col("failed").cast("double")
    )
    LogisticModel.fit(
        training_df,
        "outcome",
        [[feature] for feature in categorical_features],
        history_df.drop(*join_keys).columns,
        model_path,
    )

    scored_df = LogisticModel.load(spark, model_path).predict(
        features_df.filter(~is_historical), "fail_probability"
    )
    return scored_df.select("inspection_id", "failed", "fail_probability")


def build_history_features(
    visits: DataFrame, orders: DataFrame, usual_score: float, usual_failure_rate: float
) -> DataFrame:
    """Build score, failure and repair features per property and inspection date, using only earlier dates.

    Scores and failures are centered on ``usual_score`` and ``usual_failure_rate``.
    """
    events_df = union_all(
        [visits, orders.withColumnRenamed("created_date", "inspection_date")]
    )
    grouped_events = events_df.dropna(
        subset=["property_id", "inspection_date"]
    ).groupBy("property_id", "inspection_date")
    daily_df = grouped_events.agg(
        F.count("inspection_id").alias("visits"),
        F.sum(_valid_score() - usual_score).alias("score_surplus"),
        F.sum(F.col("failed").cast("double") - usual_failure_rate).alias(
            "failure_surplus"
        ),
        F.count("work_order_id").alias("repairs"),
    )
    # Pre-aggregating by day keeps window partitions small, even for properties with many units.
    history_window = (
        Window.partitionBy("property_id")
        .orderBy("inspection_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior_days(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(history_window))

    features = {
        "past_score": sum_prior_days("score_surplus") / (sum_prior_days("visits") + 1),
        "past_failures": sum_prior_days("failure_surplus")
        / (sum_prior_days("visits") + 2),
        "repairs_per_visit": F.log(
            (sum_prior_days("repairs") + 1) / (sum_prior_days("visits") + 1)
        ),
    }
    return (
        daily_df.withColumns(features)
        .filter("visits > 0")
        .select("property_id", "inspection_date", *features)
    )


def _valid_score() -> Column:
    """Return the overall score, or null if it violates the table's range rule."""
    (rule,) = rules_of([INSPECTION], Range)
    return F.when(~rule.check.broken(), F.col(rule.check.column).cast("double"))
