"""Tests for parsing and validating specs and spec files."""

from __future__ import annotations

import pytest
import yaml

from tidemark.errors import SpecError
from tidemark.functions.casts import Number, Text, Timestamp
from tidemark.rentals import LEASE, RENTALS
from tidemark.specs import Derived, Domain, Mapped, TableSpec, rules_of
from tidemark.specs.batch import Batch
from tidemark.specs.config import parse_domain

SPEC_YAML = """
version: "1.0"
source_schema: SHOP
tables:
  - table_name: ITEM
    enabled: true
    load_strategy: incremental
    watermark_col: CHANGED
    primary_keys: [ITEM_ID]
    cluster_by: PRICE, ITEM_ID
    transforms:
      - {source_col: ID, target_col: ITEM_ID, cast: "VARCHAR(20)"}
      - {source_col: OWNER, target_col: OWNER, pii_mask: SHA256}
      - {source_col: AMOUNT, target_col: PRICE, cast: "NUMBER(10,2)"}
      - {source_col: CHANGED, target_col: CHANGED_AT, cast: TIMESTAMP_NTZ}
      - {derived: true, target_col: IS_FREE, expression: "PRICE = 0"}
    quality_checks:
      - {type: not_null, columns: [ITEM_ID, PRICE], severity: error}
      - {type: unique, columns: [ITEM_ID, CHANGED_AT]}
      - {type: range, column: PRICE, min: 0}
      - {type: regex, column: ITEM_ID, pattern: "I[0-9]+"}
      - {type: accepted_values, column: IS_FREE, values: [false]}
      - {type: referential, column: OWNER, ref_table: PERSON, ref_column: ID}
  - table_name: DRAFT
    transforms: [{source_col: A, target_col: A}]
"""


def test_parses_domain_from_spec_file():
    domain = parse_domain(yaml.safe_load(SPEC_YAML))
    (item_spec,) = domain.select()
    assert (domain.source_system, domain.audit_schema) == ("SHOP", "SHOP")
    assert (item_spec.cluster_by, item_spec.record_id, item_spec.change_column) == (
        ("PRICE", "ITEM_ID"),
        "ITEM_ID",
        "CHANGED_AT",
    )
    assert [column.cast for column in item_spec.mapped] == [
        Text(20),
        None,
        Number(10, 2),
        Timestamp(),
    ]
    assert [
        (rule.token, rule.check.detail, rule.check.severity)
        for rule in rules_of([item_spec])
    ] == [
        ("ITEM:not_null:ITEM_ID", "ITEM_ID", "error"),
        ("ITEM:not_null:PRICE", "PRICE", "error"),
        ("ITEM:unique:ITEM_ID, CHANGED_AT", "ITEM_ID, CHANGED_AT", "warn"),
        ("ITEM:range:PRICE", "PRICE [0,None]", "warn"),
        ("ITEM:regex:ITEM_ID", "ITEM_ID", "warn"),
        ("ITEM:accepted_values:IS_FREE", "IS_FREE", "warn"),
        ("ITEM:referential:OWNER", "OWNER -> PERSON.ID", "warn"),
    ]
    assert item_spec.checks[5].values == ("false",)


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("pii_mask: SHA256", "pii_mask: sha256"),
        ("pii_mask: SHA256", "pii_maks: SHA256"),
        ("load_strategy: incremental", "load_strategy: Incremental"),
        ("type: regex", "type: pattern"),
        ("severity: error", "severity: fatal"),
        ("PRICE, min: 0", "PRICE"),
        ("min: 0", "min: 2, max: 1"),
        ("min: 0", "min: low"),
        ("values: [false]", "values: []"),
        ("column: IS_FREE", "column: NOWHERE"),
        ("ref_table: PERSON", "ref_table: DRAFT"),
        ("target_col: OWNER", "target_col: item_id"),
        ("target_col: A}", "target_col: BATCH_ID}"),
        ('"PRICE = 0"', '"PRICE = 0", pii_mask: SHA256'),
        ("cast: TIMESTAMP_NTZ", "cast: TIMESTAMP_NTZ, pii_mask: SHA256"),
        ("cast: TIMESTAMP_NTZ", "cast: VARCHAR"),
        ("primary_keys: [ITEM_ID]", "primary_keys: [IS_FREE]"),
        ("table_name: DRAFT", "table_name: item"),
        ("table_name: DRAFT", "table_name: ../DRAFT"),
    ],
)
def test_invalid_spec_file_is_rejected(right, wrong):
    assert right in SPEC_YAML
    with pytest.raises(SpecError):
        parse_domain(yaml.safe_load(SPEC_YAML.replace(right, wrong)))


def test_select_respects_domain_order_and_enabled_flags():
    domain = RENTALS.edited("INSPECTION", enabled=False)
    assert [
        spec.name for spec in domain.select(["lease", "Property", "inspection"])
    ] == ["PROPERTY", "LEASE"]
    assert len(domain.select([])) == len(domain.select()) == 4
    assert domain.select(["INSPECTION"]) == []
    with pytest.raises(SpecError, match="unknown table"):
        domain.select(["LEASES"])


def test_detects_columns_that_depend_on_run_date():
    spec = TableSpec(
        "T",
        [
            Mapped("d", "d"),
            Derived("age", "datediff(CURRENT_DATE(), d)"),
            Derived("old", "age > 9"),
            Derived("y", "year(d)"),
        ],
    )
    assert spec.run_dependent == ["age", "old"]
    assert LEASE.run_dependent == ["is_active_lease"]


def test_run_parameters_are_validated():
    assert Batch().batch_id == "manual"
    assert Batch().invocation_id != Batch().invocation_id
    for build_invalid in (
        lambda: Batch(""),
        lambda: Batch("x" * 51),
        lambda: Domain("a/b", []),
    ):
        with pytest.raises(SpecError):
            build_invalid()


def test_spec_projection_keeps_dependencies_of_derived_columns():
    assert LEASE.only(["LEASE_TERM_MONTHS"]).targets == [
        "lease_start_date",
        "lease_end_date",
        "lease_term_months",
    ]
    item_spec = parse_domain(yaml.safe_load(SPEC_YAML)).table("ITEM")
    assert (item_spec.only(["is_free"]).targets, item_spec.only(["is_free"]).key) == (
        ["PRICE", "IS_FREE"],
        (),
    )
    assert item_spec.only(["item_id"]).key == ("ITEM_ID",)
