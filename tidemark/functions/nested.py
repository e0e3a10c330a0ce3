"""Helpers for accessing nested values in structs, maps, arrays, variants and JSON strings."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tidemark.errors import SpecError
from tidemark.functions.columns import named


def parse_field_path(path: str) -> list[str | int]:
    """Split a path such as ``payload.rooms[0].name`` into keys and indices. A colon can be used instead of a dot."""
    return [
        int(index) if index else key
        for index, key in re.findall(r"\[(\d+)\]|([^.:\[\]]+)", path)
    ]


def resolve_source_column(schema: StructType, path: str) -> tuple[Column, DataType]:
    """Resolve a path to a source column and its data type, preferring a top-level column over a nested field.

    Column and struct field names are case-insensitive; map, variant and JSON keys are case-sensitive. A missing key
    or index yields null. Values extracted from a variant or JSON string are returned as variants.
    """
    if root_field := _find_field(schema, path):
        return named(path), root_field.dataType
    root, *segments = parse_field_path(path) or [path]
    if not (root_field := _find_field(schema, root)):
        raise SpecError(f"the raw table has no column {path}")
    column = named(root)
    data_type = root_field.dataType
    for i, segment in enumerate(segments):
        if isinstance(data_type, VariantType | StringType):
            variant = (
                column if isinstance(data_type, VariantType) else F.parse_json(column)
            )
            json_path = "".join(
                f"[{json.dumps(key, ensure_ascii=False)}]" for key in segments[i:]
            )
            return F.variant_get(variant, f"${json_path}", "variant"), VariantType()
        if isinstance(data_type, StructType) and (
            field := _find_field(data_type, segment)
        ):
            column = column[field.name]
            data_type = field.dataType
        elif isinstance(data_type, MapType):
            column = F.try_element_at(column, F.lit(segment))
            data_type = data_type.valueType
        elif isinstance(data_type, ArrayType) and isinstance(segment, int):
            column = F.get(column, segment)
            data_type = data_type.elementType
        else:
            raise SpecError(f"the raw table has no field {path}")
    return column, data_type


def resolve_source_type(schema: StructType, path: str) -> DataType:
    """Return the data type of a source column or nested field."""
    field = _find_field(schema, path)
    return field.dataType if field else resolve_source_column(schema, path)[1]


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can sort, group and hash this type, i.e. it contains no map or variant."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def to_comparable(column: Column, data_type: DataType) -> Column:
    """Return the column unchanged if its type is comparable, otherwise serialize it to JSON."""
    return column if is_comparable(data_type) else F.to_json(column)


def _find_field(schema: StructType, name: str | int) -> StructField | None:
    return next(
        (field for field in schema if field.name.lower() == str(name).lower()), None
    )
