"""Strict JSON Lines parsing against a table spec, entirely within the JVM.

``from_json`` alone is too permissive for ingestion: it ignores anything after the first object, parses numbers
as doubles (89.99999999999999999 becomes 90.0), and cannot distinguish the array ``[1]`` from the string
``"[1]"``. Each line is therefore preprocessed:

* every scalar field value is tagged by converting it to a string prefixed with ``=``, which preserves numeric
  precision and distinguishes scalars from arrays and objects;
* an untagged sentinel field is inserted before the line's last brace. It is parsed as a top-level field only if that
  brace closes the first object. The input cannot spoof the sentinel, since all input values are tagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tidemark.functions.columns import prevent_inlining, named
from tidemark.functions.nested import parse_field_path
from tidemark.operators.cleaning import build_cast_error_exprs
from tidemark.specs import TableSpec

LOADED = "loaded"
UNFIT = "unfit"
MALFORMED = "malformed"

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches from the end of the previous match to the next colon followed by a scalar, skipping string literals.
_TO_NEXT_VALUE = (
    rf'\G((?:"{_STRING_BODY}"|[^":]++|:(?!{_WHITESPACE}["0-9tf-]))*+:{_WHITESPACE})'
)
_MEMBER_VALUE = rf'{_TO_NEXT_VALUE}(?:"({_STRING_BODY})"|({_NUMBER}|true|false))'

_LINE_END_FIELD = "_line_end"
_CORRUPT_RECORD_FIELD = "_broken_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each line's JSON ``payload``, adding ``record``, ``outcome`` and ``bad_column``. Supports streaming input.

    ``record`` is a struct of the spec's source columns as strings, matched to top-level keys by exact name.
    The outcome is ``malformed`` unless the line is exactly one JSON object, ``unfit`` if a value is an array,
    an object or invalid for its type, and ``loaded`` otherwise. ``bad_column`` names the first invalid column.
    """
    source_columns = list(dict.fromkeys(column.source for column in spec.mapped))
    parsed_df = lines.select(
        F.struct("*").alias("_line"),
        prevent_inlining(_parse(F.col("payload"), source_columns)).alias("_json"),
    )
    tagged_values = {name: F.col("_json")[name] for name in source_columns}
    fields_df = parsed_df.select(
        "*",
        *(
            F.substr(value, F.lit(2)).alias(name)
            for name, value in tagged_values.items()
        ),
    )

    error_conditions = {
        name: ~value.startswith("=") for name, value in tagged_values.items()
    }
    for name, cast_error in build_cast_error_exprs(spec, fields_df.schema).items():
        error_conditions[name] |= cast_error.isNotNull()
    well_formed = _is_well_formed(F.col("_json"))
    bad_column = F.when(
        well_formed,
        F.coalesce(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        ),
    )
    validated_df = fields_df.withColumn("bad_column", bad_column)
    outcome = (
        F.when(~well_formed, MALFORMED)
        .when(F.isnotnull("bad_column"), UNFIT)
        .otherwise(LOADED)
    )
    record = F.struct(*map(named, source_columns))
    return validated_df.select(
        "_line.*", record.alias("record"), outcome.alias("outcome"), "bad_column"
    )


def as_documents(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the lines that are exactly one JSON object, with ``payload`` parsed as a nested document.

    The document contains only the top-level keys referenced by the spec. For duplicate keys, the last value is kept.
    """
    paths = (parse_field_path(column.source) for column in spec.mapped)
    keys = dict.fromkeys(
        segments[1]
        for segments in paths
        if len(segments) > 1 and segments[0].lower() == "payload"
    )
    document = F.from_json(
        "payload", StructType([StructField(key, VariantType()) for key in keys])
    )
    parsed_df = lines.withColumn(
        "_json", prevent_inlining(_parse(F.col("payload"), []))
    )
    return (
        parsed_df.filter(_is_well_formed(F.col("_json")))
        .withColumn("payload", prevent_inlining(document))
        .drop("_json")
    )


def _is_well_formed(parsed: Column) -> Column:
    return parsed[_CORRUPT_RECORD_FIELD].isNull() & parsed[_LINE_END_FIELD].eqNullSafe(
        "end"
    )


def _parse(payload: Column, field_names: Sequence[str]) -> Column:
    tagged_json = F.regexp_replace(payload, _MEMBER_VALUE, '$1"=$2$3"')
    is_empty = payload.rlike(rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z")
    sentinel = f'"{_LINE_END_FIELD}":"end"}}'
    prepared_json = F.when(is_empty, "{" + sentinel).otherwise(
        F.regexp_replace(tagged_json, rf"\}}{_WHITESPACE}\z", "," + sentinel)
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _LINE_END_FIELD, _CORRUPT_RECORD_FIELD)
        ]
    )
    return F.from_json(prepared_json, schema, _STRICT_JSON_OPTIONS)
