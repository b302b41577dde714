"""Strict parsing of JSON stored in a string column.

``from_json`` does not distinguish the number 7 from the string '7', and ignores trailing content
after a document. To preserve types, every JSON string is first prefixed with a marker. In this
module, a *value* is either the JSON text of a number, object or array, or a marker-prefixed string,
so its first character identifies its type.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stockwright.functions.columns import ColumnOrName, as_column, is_true, let
from stockwright.functions.dates import parse_timestamp

TIME_FORMAT = "yyyy-MM-ddTHH:mm:ssZ"

_STRING_MARKER = "'"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(document: ColumnOrName) -> Column:
    """Parse a JSON array into values. Return null unless the entire text is one valid array."""
    # All strings in the document get the marker, so none can match the unmarked "end" sentinel.
    marked = F.regexp_replace(document, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(',["end"]]'))
    parsed = F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return let(
        parsed, lambda pair: F.when(F.get(pair, 1) == F.lit(["end"]), F.get(pair, 0))
    )


def extract_object_fields(value: ColumnOrName, names: Iterable[str]) -> Column:
    """Extract the named fields as a struct, or null for non-objects.

    If a key is duplicated, its last value is used.
    """
    names, value = list(names), as_column(value)
    marked_ddl, plain_ddl = (
        ", ".join(f"`{prefix}{name}` string" for name in names)
        for prefix in (_STRING_MARKER, "")
    )
    return F.when(
        value.startswith("{"),
        F.from_json(value, marked_ddl).cast(f"struct<{plain_ddl}>"),
    )


def scalar(value: Column, data_type: str) -> Column:
    """Cast a value to string, bigint, double or timestamp_ntz; null on a JSON type mismatch."""
    if data_type == "string":
        return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
    if data_type == "timestamp_ntz":
        return parse_timestamp(value, [_STRING_MARKER + TIME_FORMAT])
    return value.try_cast(data_type)


def validate_and_cast(value: Column, data_type: DataType) -> Column:
    """Recursively validate a value against ``data_type`` and cast it.

    Return a struct of the cast ``value`` and a ``fits`` validity flag. Nulls are valid.
    """
    if isinstance(data_type, StructType):
        return _validate_object(value, data_type)
    if isinstance(data_type, ArrayType):
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return let(
            F.transform(
                elements,
                lambda element: validate_and_cast(element, data_type.elementType),
            ),
            lambda results: _validation_result(
                value, results["value"], ~F.array_contains(results["fits"], False)
            ),
        )
    typed_value = scalar(value, data_type.simpleString())
    return _validation_result(value, typed_value, typed_value.isNotNull())


def _validate_object(value: Column, schema: StructType) -> Column:
    def validate_fields(fields: Column) -> Column:
        return F.struct(
            *(
                validate_and_cast(fields[field.name], field.dataType).alias(field.name)
                for field in schema
            )
        )

    def combine_results(results: Column) -> Column:
        is_object = value.startswith("{")
        typed_value = F.struct(
            *(results[name]["value"].alias(name) for name in schema.names)
        )
        is_valid = reduce(
            and_, (results[name]["fits"] for name in schema.names), is_object
        )
        return _validation_result(value, F.when(is_object, typed_value), is_valid)

    return let(
        let(extract_object_fields(value, schema.names), validate_fields),
        combine_results,
    )


def _validation_result(value: Column, typed_value: Column, is_valid: Column) -> Column:
    return F.struct(
        typed_value.alias("value"), (value.isNull() | is_true(is_valid)).alias("fits")
    )
