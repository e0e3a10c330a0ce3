"""Test models against baselines on held-out data, and config inference and entity resolution against known results."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal
from importlib.resources import files
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import create_duckdb_connection, collect_sorted_rows
from tidemark.functions.people import normalize_email, normalize_phone
from tidemark.models import CategoryEffects, LinearModel, LogisticModel
from tidemark.operators.drafting import infer_config
from tidemark.operators.identity import match_people
from tidemark.rentals.learning import predictions, rules
from tidemark.rentals.reports.leasing import match_residents_fuzzy
from tidemark.session import create_local_df
from tidemark.sources import scratch


def absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted.astype(float) / actual.astype(float)))


def query_rows(folder, query):
    """Run a query against the reference SQL's cleaned views and return its rows."""
    views_sql = (files("tidemark.rentals") / "cleaned_tables.sql").read_text(
        encoding="utf-8"
    )
    return create_duckdb_connection(folder).sql(f"{views_sql}\n{query}").fetchall()


def query_ids(folder, query):
    return sorted(row[0] for row in query_rows(folder, query))


def test_predicted_costs_outperform_estimates(spark, sample_folder):
    orders = predictions.predict_work_order_cost(spark, sample_folder).toPandas()
    query = "SELECT work_order_id FROM current_work_order WHERE created_date > '2025-06-30' AND estimated_cost_usd > 0"
    assert sorted(orders.work_order_id) == query_ids(sample_folder, query)
    invoiced_ids = query_ids(
        sample_folder,
        f"{query} AND work_order_status = 'COMPLETED' AND actual_cost_usd > 0",
    )
    orders = orders[orders.work_order_id.isin(invoiced_ids)]
    baseline_error = absolute_log_error(
        orders.estimated_cost_usd, orders.actual_cost_usd
    ).mean()
    assert (
        absolute_log_error(orders.predicted_cost_usd, orders.actual_cost_usd).mean()
        <= 0.65 * baseline_error
    )


def test_volume_forecasts_outperform_per_table_median(spark, sample_folder):
    loads = predictions.forecast_load_volume(spark, sample_folder).toPandas()
    medians = create_duckdb_connection(sample_folder).sql(
        "SELECT table_name, median(rows_loaded) FROM load_audit_log "
        "WHERE pipeline_status = 'SUCCESS' AND rows_loaded > 0 AND started_at < '2025-12-01' GROUP BY 1"
    )
    baseline_error = absolute_log_error(
        loads.table_name.map(dict(medians.fetchall())), loads.rows_loaded
    ).mean()
    assert (
        absolute_log_error(loads.expected_rows, loads.rows_loaded).mean()
        <= 0.65 * baseline_error
    )
    assert sorted(loads.audit_id) == query_ids(
        sample_folder,
        "SELECT audit_id FROM load_audit_log WHERE pipeline_status = 'SUCCESS' AND rows_loaded > 0 "
        "QUALIFY started_at >= '2025-12-01' AND min(started_at) OVER (PARTITION BY table_name) < '2025-12-01'",
    )


def test_expected_rents_outperform_median_baseline(spark, sample_folder):
    leases = predictions.rent_anomaly_scores(spark, sample_folder).toPandas()
    from_sql = "FROM current_lease SEMI JOIN current_property USING (property_id) WHERE monthly_rent_usd > 0"
    query = f"SELECT lease_id {from_sql} AND lease_start_date >= '2025-01-01'"
    assert sorted(leases.lease_id) == query_ids(sample_folder, query)
    [[median]] = query_rows(
        sample_folder,
        f"SELECT median(monthly_rent_usd) {from_sql} AND lease_start_date < '2025-01-01'",
    )
    assert (
        leases.anomaly_score.median()
        <= 0.3 * absolute_log_error(np.array(median), leases.monthly_rent_usd).median()
    )
    assert np.allclose(
        leases.anomaly_score,
        absolute_log_error(leases.expected_rent_usd, leases.monthly_rent_usd),
    )


def test_failing_inspections_get_higher_probabilities(spark, sample_folder):
    inspections = predictions.predict_inspection_failure(
        spark, sample_folder
    ).toPandas()
    num_failed = inspections.failed.sum()
    num_passed = (~inspections.failed).sum()
    rank_sum = inspections.fail_probability.rank()[inspections.failed].sum()
    roc_auc = (rank_sum - num_failed * (num_failed + 1) / 2) / (num_failed * num_passed)
    assert roc_auc >= 0.8
    assert sorted(inspections.inspection_id) == query_ids(
        sample_folder,
        "SELECT inspection_id FROM current_inspection "
        "WHERE inspection_date >= '2025-07-01' AND pass_fail_indicator IN ('PASS', 'FAIL')",
    )


@pytest.mark.parametrize(
    ("rows", "rate"), [(0, 0.5), (1, 1.0), (45, 0.1), (1000, 0.1), (1000, 0.0)]
)
def test_probabilities_stay_between_0_and_1_for_any_training_set(
    frame, tmp_path, rows, rate
):
    rng = random.Random(rows)
    examples = [
        (rng.choice("abcdef"), rng.gauss(0, 1), float(rng.random() < rate))
        for _ in range(rows)
    ]
    train_df = frame("kind string, x double, y double", *examples)
    model = LogisticModel.fit(train_df, "y", [["kind"]], ["x"], str(tmp_path))
    inputs = [
        (kind, x)
        for kind in ("a", "b", "new", None)
        for x in (-1e300, 0.0, 1e300, math.nan, None)
    ]
    probabilities = collect_sorted_rows(
        model.predict(frame("kind string, x double", *inputs), "p"), "p"
    )
    assert all(0 < probability < 1 for probability in probabilities)
    assert np.median(probabilities) == pytest.approx(rate, abs=0.15)


def test_inspection_history_features_have_no_target_leakage(frame):
    date_col = F.expr("date_add(DATE '2024-01-01', n)").alias("inspection_date")
    orders_df = frame("work_order_id string, property_id string, created_date date")

    def get_last_day_features(score, failed):
        schema = "inspection_id int, property_id string, n int, overall_score double, failed boolean"
        df = frame(
            schema,
            (1, "h", 0, 70.0, True),
            (2, "h", 5, score, failed),
            (3, "h", 5, score, failed),
        )
        return collect_sorted_rows(
            predictions.build_history_features(
                df.select("*", date_col), orders_df, 80.0, 0.15
            )
        )[-1]

    assert get_last_day_features(10.0, True) == get_last_day_features(99.0, False)


@pytest.mark.parametrize(
    ("job", "column", "most"),
    [
        (predictions.predict_work_order_cost, "predicted_cost_usd", math.inf),
        (predictions.forecast_load_volume, "expected_rows", math.inf),
        (predictions.rent_anomaly_scores, "expected_rent_usd", math.inf),
        (predictions.predict_inspection_failure, "fail_probability", 1),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, odd_folder, job, column, most
):
    values = collect_sorted_rows(job(spark, odd_folder), column)
    assert values
    assert all(0 < value < most for value in values)


def test_saved_effects_are_robust_to_outliers_and_ignore_unseen_categories(
    spark, frame, tmp_path
):
    train_df = frame(
        "kind string, y double", *[("a", 1.0)] * 9, ("a", 1e9), *[(None, 5.0)] * 3
    )
    CategoryEffects.fit(train_df, "y", [["kind"]], str(tmp_path), shrinkage=3)
    scored_df = CategoryEffects.load(spark, str(tmp_path)).predict(
        frame("kind string", None, "a", "new"), "y"
    )
    assert collect_sorted_rows(scored_df) == [(None, 3.0), ("a", 1.0), ("new", 1.0)]


def test_linear_model_fits_slope_and_handles_empty_training_set(spark, frame, tmp_path):
    rng = random.Random(2)
    inputs = [(rng.choice("ab"), rng.uniform(-1, 1)) for _ in range(400)]
    inliers = [(kind, x, (kind == "a") + x / 2) for kind, x in inputs]
    train_df = frame("kind string, x double, y double", *inliers, ("a", 0.0, 99.0))
    y_at_median_x = np.median([x for _, x in inputs]) / 2
    for name, df, expected in (
        ("full", train_df, [1.5, y_at_median_x]),
        ("empty", train_df.limit(0), [0.0, 0.0]),
    ):
        LinearModel.fit(df, "y", [["kind"]], ["x"], str(tmp_path / name))
        model = LinearModel.load(spark, str(tmp_path / name))
        scored_df = model.predict(
            frame("kind string, x double", ("a", 1.0), ("b", None)), "y"
        )
        assert [row[-1] for row in collect_sorted_rows(scored_df)] == pytest.approx(
            expected, abs=0.01
        )


def test_matching_requires_both_name_and_contact(frame):
    # Synthetic records. IDs with the same first letter belong to the same person.
    records_df = frame(
        "id string, first string, last string, email string, phone string, home string",
        ("a1", "Émile", "Großmann", "emile@example.test", "555-010-0001", "h1"),
        ("a2", "EMILE ", "Grossman", "Emile at example.test\n", "555-010-0002", "h2"),
        ("a3", "Emlie", "Grossman", "moved@example.test", "(555) 010 0002 x7", "h3"),
        ("a4", "E.", "Großmann-Li", "emile@example.test", None, None),
        ("a5", "Grossmann", "Emile", None, None, "h1"),
        ("a6", "Emile", "", "emile@example.test", None, None),
        ("b1", "Berta", "Großmann", "berta@example.test", "555-010-0001", "h1"),
        ("b2", None, "Grossmann", "berta@example.test", None, None),
        ("c1", "Émile", "Großmann", "namesake@example.test", "000-000-0000", "h9"),
        ("d1", "Émile", "Großmann", "", "000-000-0000", None),
        ("e1", "Jo", "Park", "family@example.test", None, None),
        ("f1", "Jun", "Park", "family@example.test", None, None),
        ("g1", "J.", "Park", "family@example.test", None, None),
        ("h1", None, None, "emile@example.test", None, None),
        ("i1", "Sam", "Same", "none@example.test", None, None),
        ("j1", "Sam", "Same", "none@example.test", None, None),
        ("k1", None, "Park", "family@example.test", None, "h5"),
        ("l1", None, "Park", None, None, "h5"),
        *(
            (
                f"{chr(0x4E00 + n)}1",
                "Kim",
                chr(0x4E00 + n) * 2,
                "none@example.test",
                None,
                None,
            )
            for n in range(25)
        ),
    )
    contacts = {
        "email": normalize_email(F.col("email")),
        "phone": normalize_phone(F.col("phone")),
        "home": F.col("home"),
    }
    matches = match_people(
        records_df, "id", "first", "last", contacts, weak_contacts=["home"]
    ).collect()
    assert {row.id: row.person_id for row in matches} == {
        key: key[0] + "1" for key in collect_sorted_rows(records_df, "id")
    }
    assert {
        row.id: (row.records, row.matched_on)
        for row in matches
        if row.id in ("a2", "b1", "c1")
    } == {
        "a2": (6, "email,phone"),
        "b1": (2, "email"),
        "c1": (1, None),
    }


def test_matching_tolerates_typos_without_merging_distinct_people(frame):
    # Synthetic names. Pairs of people share a surname and phone, and each full name also belongs to another person.
    rng = random.Random(7)

    def generate_name():
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9)))

    def add_typo(name):
        pos = rng.randrange(1, len(name) - 1)
        replacements = ["", "x", name[pos] * 2]
        transposed = name[:pos] + name[pos + 1] + name[pos] + name[pos + 2 :]
        return rng.choice(
            [
                transposed,
                *(
                    name[:pos] + replacement + name[pos + 1 :]
                    for replacement in replacements
                ),
            ]
        )

    names = [
        (generate_name(), surname)
        for surname in [generate_name() for _ in range(100)]
        for _ in range(2)
    ] * 2
    rows = []
    for person, (first, last) in enumerate(names):
        old_email = f"old{person}"
        new_email = f"new{person}"
        phone = f"phone{person // 2}"
        rows.append((person * 10, first, last, old_email, phone))
        rows.append((person * 10 + 1, add_typo(first), last.upper(), new_email, phone))
        rows.append((person * 10 + 2, first, add_typo(last), old_email, None))
    records_df = frame(
        "id int, first string, last string, email string, phone string", *rows
    )
    matches_df = match_people(
        records_df,
        "id",
        "first",
        "last",
        {name: F.col(name) for name in ("email", "phone")},
    )
    assert collect_sorted_rows(matches_df, "id", "person_id") == [
        (row[0], row[0] // 10 * 10) for row in rows
    ]


def test_widely_shared_contact_still_matches_but_common_name_lowers_score(spark):
    # Synthetic people, each with two records in a home shared by many others.
    # Only the name Kim Lee also appears in other homes.
    def generate_residents(home, size):
        surname_expr = "translate(string(id), '0123456789', 'abcdefghij')"
        return spark.range(size).selectExpr(
            f"'{home}' || id", f"'{home}'", surname_expr, f"'{home}'"
        )

    people = {
        "ann": ("Miller", "small"),
        "bo": ("Stone", "large"),
        "kim": ("Lee", "large"),
    }
    duplicates = [
        (f"{first}{copy}", first, last, home)
        for first, (last, home) in people.items()
        for copy in (1, 2)
    ]
    same_name_rows = [
        (f"namesake{number}", "kim", "Lee", f"home{number}") for number in range(9)
    ]
    records_df = create_local_df(
        spark,
        duplicates + same_name_rows,
        "id string, first string, last string, home string",
    )
    records_df = records_df.union(generate_residents("small", 20)).union(
        generate_residents("large", 30_000)
    )

    def get_match_scores(**options):
        matches_df = match_people(
            records_df,
            "id",
            "first",
            "last",
            {"home": F.col("home")},
            ["home"],
            **options,
        )
        return dict(matches_df.where("id != person_id").select("id", "score").collect())

    assert sorted(get_match_scores()) == ["ann2", "bo2"]
    scores = get_match_scores(min_score=0)
    assert 1 > scores["ann2"] > scores["bo2"] > 0.5 > scores["kim2"] > 0


def test_matching_writes_no_names_or_contacts_to_scratch_folder(frame, monkeypatch):
    written_data = []
    original_write_folder = scratch.write_folder

    def spy_write_folder(*args, **metrics):
        folder = original_write_folder(*args, **metrics)
        written_data.append(str(folder.read().collect()))
        return folder

    monkeypatch.setattr(scratch, "write_folder", spy_write_folder)
    # Synthetic records for one person.
    records_df = frame(
        "id int, first string, last string",
        (1, "Secretia", "Secret"),
        (2, "Secretya", "Secret"),
    )
    matches_df = match_people(
        records_df, "id", "first", "last", {"email": F.lit("secret@example.test")}
    )
    assert collect_sorted_rows(matches_df, "person_id") == [1, 1]
    assert written_data and "secret" not in "".join(written_data).lower()


def test_returning_residents_are_matched(spark, sample_folder):
    people = match_residents_fuzzy(spark, sample_folder).toPandas()
    # In the sample data, a returning resident's email address always contains the same number.
    email_numbers = create_duckdb_connection(sample_folder).sql(
        "SELECT res_id AS resident_id, regexp_extract(email_addr, '[0-9]+') AS number "
        "FROM raw_resident WHERE number <> ''"
    )
    labeled_residents = people.merge(email_numbers.df())
    returning_residents = labeled_residents[
        labeled_residents.duplicated("number", keep=False)
    ]
    assert (
        returning_residents.groupby("number").person_id.nunique() == 1
    ).mean() >= 0.99
    # Members of a household share a phone but not a name, and must not be merged.
    false_matches = create_duckdb_connection(sample_folder).sql("""
        WITH named AS (
            SELECT person_id, lower(strip_accents(trim(split_part(last_nm, '-', 1)))) AS surname
            FROM people JOIN raw_resident ON resident_id = res_id
        )
        SELECT * FROM named a JOIN named b USING (person_id) WHERE levenshtein(a.surname, b.surname) > 2
        """)
    assert false_matches.fetchall() == []


def test_inferred_specs_resemble_handwritten_specs(spark, sample_folder):
    rows = rules.suggest_quality_checks(spark, sample_folder).collect()
    suggestions = {
        (row.table_name, row.column_name, row.setting): row.suggestion for row in rows
    }

    def get_columns(setting):
        return {
            (table, column)
            for table, column, suggested_setting in suggestions
            if suggested_setting == setting
        }

    assert get_columns("primary_key") == {
        ("PROPERTY", "prop_id"),
        ("PROPERTY_IMPORT", "prop_id"),
        ("RESIDENT", "res_id"),
        ("WORK_ORDER", "wo_id"),
    }
    assert get_columns("watermark") == {
        ("PROPERTY", "updated_dt"),
        ("PROPERTY_IMPORT", "updated_dt"),
        ("WORK_ORDER", "updated_at"),
    }
    assert get_columns("pii_mask") == {
        ("RESIDENT", name)
        for name in ("first_nm", "last_nm", "email_addr", "phone_num")
    }
    assert get_columns("referential") == {
        ("RESIDENT", "prop_id"),
        ("WORK_ORDER", "prop_id"),
    }
    assert suggestions["PROPERTY_IMPORT", "created_dt", "cast"] == "TIMESTAMP_NTZ"
    assert suggestions["PROPERTY_IMPORT", "list_price", "cast"] == "NUMBER(12,2)"
    assert (
        json.loads(suggestions["WORK_ORDER", "wo_id", "regex"])["pattern"]
        == "WO-[0-9]{9}"
    )
    # Two newer codes are frequent enough to be suggested; the rare values "p2", "P1 " and "P5" are not.
    priorities = json.loads(
        suggestions["WORK_ORDER", "priority_cd", "accepted_values"]
    )["values"]
    assert priorities == ["P1", "P2", "P3", "P4", "ROUTINE", "URGENT"]
    assert "@" not in "".join(suggestions.values())


def test_inferred_casts_are_lossless_and_include_headroom(frame):
    rents = [Decimal(1500)] * 199 + [Decimal("1500.125")]
    rows = [
        (row_id, rent, "x" * 9, None, [1], float("nan"))
        for row_id, rent in enumerate(rents)
    ]
    df = frame(
        "id int, rent decimal(9,3), note string, unused string, tags array<int>, ratio double",
        *rows,
    )
    table_config, empty_table_config = infer_config(
        {"T": df, "EMPTY": df.limit(0)}, "TEST"
    )["tables"]
    casts = [column.get("cast") for column in table_config["transforms"]]
    assert casts == ["INTEGER", "NUMBER(9,3)", "VARCHAR(20)", None, None, "FLOAT"]
    assert (table_config["primary_keys"], empty_table_config["quality_checks"]) == (
        ["id"],
        [],
    )


@pytest.mark.parametrize("codes", [35, 40, 200])
def test_inferred_accepted_values_include_all_frequent_codes(spark, codes):
    df = spark.range(codes * 20).selectExpr(f"'CODE' || id % {codes} AS state")
    (table_config,) = infer_config({"T": df}, "TEST")["tables"]
    (values,) = [
        check["values"]
        for check in table_config["quality_checks"]
        if check["type"] == "accepted_values"
    ]
    assert values == sorted(f"CODE{number}" for number in range(codes))
