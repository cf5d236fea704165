"""Strict JSON parsing and type-checked extraction of variant values.

Spark's casts coerce "12" to a number and 12 to a string. These extractors take a variant and
return null on a type mismatch instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    forall,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    schema_of_variant,
    transform,
    when,
)

_NUMBER_TYPES = "(BIGINT|DECIMAL|DOUBLE)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row however often ``func`` uses it."""
    return transform(array(expr), func)[0]


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one valid JSON value of ``data_type``, or return null.

    Spark ignores trailing content after the first value. To detect it, the text must parse both
    as an object field's value and as the only element of an array.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = concat(lit('{"value":'), when(is_single_value, text), lit("}"))
    parsed = from_json(
        wrapped, f"value {data_type}, unparsed string", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda record: when(record["unparsed"].isNull(), record["value"])
    )


def _cast_if_json_type(value: Column, json_type: str, data_type: str) -> Column:
    return when(
        schema_of_variant(value).rlike(f"^{json_type}"), value.try_cast(data_type)
    )


def number(value: Column) -> Column:
    """Extract a JSON number, with or without a fraction or exponent, as a double."""
    return _cast_if_json_type(value, _NUMBER_TYPES, "double")


def integer(value: Column) -> Column:
    """Extract a JSON integer literal as a bigint."""
    return _cast_if_json_type(value, "BIGINT", "bigint")


def string(value: Column) -> Column:
    """Extract a JSON string with its escape sequences decoded."""
    return _cast_if_json_type(value, "STRING", "string")


def boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _cast_if_json_type(value, "BOOLEAN", "boolean")


def array_length(value: Column) -> Column:
    """Return the length of a JSON array of any element type."""
    return array_size(value.try_cast("array<variant>"))


def strings(value: Column) -> Column:
    """Extract a JSON array that contains only strings. The array may be empty."""
    no_nulls = forall(value.try_cast("array<string>"), isnotnull)
    return when(
        no_nulls, _cast_if_json_type(value, "ARRAY<(STRING|VOID)>", "array<string>")
    )
