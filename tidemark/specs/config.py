"""Read a domain from a YAML or JSON spec file. See the README for the format.

Unknown keys and values are rejected so that a typo in ``pii_mask`` cannot leave PII unmasked.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import yaml

from tidemark.errors import SpecError
from tidemark.functions.calendar import days_between, month_boundaries
from tidemark.functions.casts import parse_column_type
from tidemark.functions.derived import active_in_period, amount_variance, score_bands
from tidemark.specs.checks import (
    WARN,
    AcceptedValues,
    Check,
    Matches,
    NotNull,
    Range,
    References,
    Unique,
    names_of,
)
from tidemark.specs.tables import FULL_REFRESH, Derived, Domain, Mapped, TableSpec

# The (required, optional) config keys for each check type, in addition to "type" and "severity".
_CHECK_KEYS = {
    NotNull.kind: ("columns", ""),
    Unique.kind: ("columns", ""),
    Range.kind: ("column", "min max"),
    Matches.kind: ("column pattern", ""),
    AcceptedValues.kind: ("column values", ""),
    References.kind: ("column ref_table ref_column", ""),
}

# Functions that a derived column can reference by name instead of using a SQL expression.
_DERIVATION_FUNCTIONS = {
    function.__name__: function
    for function in (
        days_between,
        month_boundaries,
        amount_variance,
        active_in_period,
        score_bands,
    )
}


def read_domain(path: str | Path) -> Domain:
    """Read a spec file and parse it into a ``Domain``."""
    try:
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise SpecError(f"cannot read the spec file: {error}") from error
    return parse_domain(config)


def parse_domain(config: Mapping) -> Domain:
    """Build a ``Domain`` from the parsed contents of a spec file."""
    _validate_keys(
        config,
        "the spec file",
        "tables",
        "version source_system source_schema target_schema audit_schema",
    )
    source_system = config.get("source_system") or config.get("source_schema")
    if not source_system:
        raise SpecError("the spec file needs a source_system or a source_schema")
    return Domain(
        source_system,
        [_table(entry) for entry in config["tables"]],
        source_schema=config.get("source_schema"),
        target_schema=config.get("target_schema"),
        audit_schema=config.get("audit_schema"),
    )


def _table(entry: Mapping) -> TableSpec:
    _validate_keys(
        entry,
        "a table",
        "table_name transforms",
        "enabled load_strategy watermark_col watermark_date_col arrival_col primary_keys cluster_by rcz_cluster_by "
        "quality_checks business_domain pii_flag",
    )
    if not isinstance(enabled := entry.get("enabled", False), bool):
        raise SpecError(f"table {entry['table_name']}: enabled must be true or false")
    return TableSpec(
        entry["table_name"],
        [_parse_column(column_entry) for column_entry in entry["transforms"]],
        [
            check
            for check_entry in entry.get("quality_checks") or ()
            for check in _parse_checks(check_entry)
        ],
        strategy=entry.get("load_strategy", FULL_REFRESH),
        watermark=entry.get("watermark_col"),
        key=entry.get("primary_keys") or (),
        cluster_by=entry.get("cluster_by") or entry.get("rcz_cluster_by") or (),
        arrival=entry.get("arrival_col"),
        watermark_date=entry.get("watermark_date_col"),
        enabled=enabled,
    )


def _parse_column(entry: Mapping) -> Mapped | Derived:
    if isinstance(entry, Mapping) and entry.get("derived"):
        return _parse_derived_column(entry)
    _validate_keys(
        entry,
        "a mapped column",
        "source_col target_col",
        "cast format pii_mask derived",
    )
    if entry.get("format") and not entry.get("cast"):
        raise SpecError(f"column {entry['target_col']} has a format but no cast")
    cast = (
        parse_column_type(entry["cast"], entry.get("format"))
        if entry.get("cast")
        else None
    )
    return Mapped(
        entry["source_col"], entry["target_col"], cast, entry.get("pii_mask") or None
    )


def _parse_derived_column(entry: Mapping) -> Derived:
    if "function" not in entry:
        _validate_keys(entry, "a derived column", "derived target_col expression")
        return Derived(entry["target_col"], entry["expression"])
    _validate_keys(entry, "a derived column", "derived target_col function inputs")
    if entry["function"] not in _DERIVATION_FUNCTIONS:
        raise SpecError(
            f"unknown function {entry['function']!r}; use one of {sorted(_DERIVATION_FUNCTIONS)}"
        )
    return Derived(
        entry["target_col"], _DERIVATION_FUNCTIONS[entry["function"]], entry["inputs"]
    )


def _parse_checks(entry: Mapping) -> list[Check]:
    check_type = entry.get("type") if isinstance(entry, Mapping) else None
    if check_type not in _CHECK_KEYS:
        raise SpecError(
            f"unknown check type {check_type!r}; use one of {sorted(_CHECK_KEYS)}"
        )
    required, optional = _CHECK_KEYS[check_type]
    _validate_keys(
        entry, f"a {check_type} check", f"type {required}", f"severity {optional}"
    )
    severity = entry.get("severity", WARN)
    match check_type:
        case NotNull.kind:
            return [
                NotNull(column, severity=severity)
                for column in names_of(entry["columns"])
            ]
        case Unique.kind:
            return [Unique(entry["columns"], severity=severity)]
        case Range.kind:
            return [
                Range(
                    entry["column"],
                    entry.get("min"),
                    entry.get("max"),
                    severity=severity,
                )
            ]
        case Matches.kind:
            return [Matches(entry["column"], entry["pattern"], severity=severity)]
        case AcceptedValues.kind:
            return [AcceptedValues(entry["column"], entry["values"], severity=severity)]
        case _:
            return [
                References(
                    entry["column"],
                    entry["ref_table"],
                    entry["ref_column"],
                    severity=severity,
                )
            ]


def _validate_keys(
    entry: Mapping, context: str, required: str, optional: str = ""
) -> None:
    if not isinstance(entry, Mapping):
        raise SpecError(f"{context} must be a mapping of keys to values")
    if missing := [key for key in required.split() if entry.get(key) is None]:
        raise SpecError(f"{context} lacks {', '.join(missing)}")
    if unknown := [
        str(key) for key in entry if key not in f"{required} {optional}".split()
    ]:
        raise SpecError(f"{context} does not take {', '.join(unknown)}")
