"""Strict parsing of JSON objects from untrusted text.

Spark's JSON parsers stop after the first value and accept single quotes, so truncated or
concatenated messages could pass as valid. Here the text is parsed as the first element of
``[TEXT, SENTINEL]`` and is well-formed only if that yields exactly two elements, the second being
the sentinel. The sentinel is a random per-process secret, so the input cannot close the array and
forge it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Maps Spark variant type name prefixes to the non-numeric JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the top-level fields in ``schema`` into a struct; null unless ``text`` is a valid object.

    A missing field or type mismatch yields null for that field only. A string field captures any
    non-string value as compact JSON text.
    """

    def validate_and_unwrap(parsed: Column) -> Column:
        # Type mismatches are also reported as errors. Only when there is an error, reparse with
        # an empty schema to distinguish a type mismatch from a syntax error.
        is_well_formed = (
            parsed["error"].isNull()
            | _parse_wrapped(text, StructType())["error"].isNull()
        )
        payload, sentinel = (F.get(parsed[_SENTINEL_KEY], index) for index in (0, 1))
        has_sentinel = (F.size(parsed[_SENTINEL_KEY]) == 2) & sentinel[
            _SENTINEL_KEY
        ].isNotNull()
        return F.when(
            has_sentinel & is_well_formed,
            payload.dropFields(_SENTINEL_KEY) if schema else payload,
        )

    # The one-element array lets ``validate_and_unwrap`` reuse the parse result without recomputing it.
    return F.get(
        F.transform(F.array(_parse_wrapped(text, schema)), validate_and_unwrap), 0
    )


def parse_object_as_map(text: Column) -> Column:
    """Parse all top-level fields into a map of variants; null unless ``text`` is a valid object."""

    def validate_and_unwrap(pair: Column) -> Column:
        has_sentinel = (F.size(pair) == 2) & (
            F.get(pair, 1).try_cast("string") == _SENTINEL_KEY
        )
        return F.when(has_sentinel, F.get(pair, 0).try_cast("map<string, variant>"))

    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL_KEY}"]')))
    return F.get(
        F.transform(F.array(pair.try_cast("array<variant>")), validate_and_unwrap), 0
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    element_schema = StructType([*schema, StructField(_SENTINEL_KEY, StringType())])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("error", StringType())
    )
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":""}}]}}'
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
