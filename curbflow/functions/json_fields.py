"""Parse the top-level fields of inconsistently typed JSON objects.

A typed `from_json` would reject quoted numbers and `7.0` as an id without reporting which field
failed. Instead, each object is parsed once into string fields, which are then cast individually.
When the string form is ambiguous (a quoted vs. unquoted `true`, or a missing vs. null key), a
second parse resolves it for the affected rows only.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

from curbflow.functions.amounts import is_finite

FIELDS = "_fields"

# Randomized so that producers cannot include this field name in a payload.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Spark returns an unquoted NaN or Infinity wrapped in quotes.
_NON_FINITE_PATTERN = r'(?i)\A"?[+-]?(nan|inf|infinity)"?\z'
# Matches text that may be a reformatted decimal, or may not have been a JSON string or number.
_AMBIGUOUS_TEXT_PATTERN = r'\A(-?[0-9]+\.|["{\[]|true\z|false\z)'
_BARE_NUMBER_PATTERN = r"(-?[0-9][0-9.eE+-]*|NaN|-?Infinity)"


def with_variant_fields(df: DataFrame, source: str) -> DataFrame:
    """Add column `FIELDS` with `source` parsed as a variant; null unless it is a single JSON value."""
    sentinel = try_variant_get(get("_pair", 1), f"$.{_END_SENTINEL}", "string")
    return _with_parsed_json(df, source, "variant", sentinel)


def with_text_fields(df: DataFrame, source: str, names: Sequence[str]) -> DataFrame:
    """Add column `FIELDS` with the named fields as strings; null unless `source` is one JSON object.

    All other fields are skipped.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in [*names, _END_SENTINEL])
    return _with_parsed_json(
        df, source, f"struct<{fields_ddl}>", get("_pair", 1)[_END_SENTINEL]
    )


def _with_parsed_json(
    df: DataFrame, source: str, object_type: str, sentinel: Column
) -> DataFrame:
    """Parse `source` into `FIELDS`. `from_json` ignores trailing content, so the text is wrapped in
    a two-element array ending in a sentinel that only a complete parse reaches. `explode` prevents
    the optimizer from inlining the parse into every filter on the parsed fields.
    """
    wrapped_json = concat(lit("["), col(source), lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed_value = when((size("_pair") == 2) & sentinel.isNotNull(), get("_pair", 0))
    return (
        df.withColumn(
            "_pair",
            from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(FIELDS, explode(array(parsed_value)))
        .drop("_pair")
    )


def field(name: str) -> Column:
    """Return a field as a string, or null if it is missing or null."""
    return col(FIELDS)[name]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.isNotNull(), "number")
    )


def _parse_variant_field(text: Column, name: str) -> Column:
    return from_json(text, f"{name} variant", _STRICT_JSON_OPTIONS)[name]


def has_key(source: str, name: str) -> Column:
    """Check whether the object contains the key, even if its value is null."""
    return when(field(name).isNotNull(), True).otherwise(
        _parse_variant_field(col(source), name).isNotNull()
    )


def identifier(source: str, name: str) -> Column:
    """Return a string value or a number's original text; null for booleans, objects and arrays."""
    quoted = regexp_replace(
        source, rf'("{re.escape(name)}"\s*:\s*){_BARE_NUMBER_PATTERN}', '$1"$2"'
    )
    value = _parse_variant_field(quoted, name)
    resolved = when(schema_of_variant(value) == "STRING", value.try_cast("string"))
    return when(field(name).rlike(_AMBIGUOUS_TEXT_PATTERN), resolved).otherwise(
        field(name)
    )


def as_written(source: str, name: str) -> Column:
    """Like `identifier`, but fall back to the JSON text for other value types."""
    return coalesce(identifier(source, name), field(name))


def number(text: Column) -> Column:
    """Parse a quoted or unquoted number; NaN for any form of NaN or infinity, null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NON_FINITE_PATTERN), float("nan")
    )


def is_integer_or_non_finite(value: Column, bits: int) -> Column:
    """Check whether a number is non-finite or representable as a signed integer of `bits` bits."""
    limit = 2.0 ** (bits - 1)
    return ~is_finite(value) | (
        (value == rint(value)) & (value >= -limit) & (value < limit)
    )
