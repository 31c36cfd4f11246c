"""Strict parsing of untrusted JSON input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    schema_of_variant,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_integer_field(json_col: Column, key: str) -> Column:
    """Extract the top-level `key` of a strict JSON object, or null if it is not a 64-bit integer literal.

    Most documents contain only this field, so a regex fast path handles them without invoking the JSON parser.
    """
    fast_path_value = regexp_extract(
        json_col, rf'^\{{"{key}": ?(0|[1-9]\d*)\}}\z', 1
    ).try_cast("bigint")
    return coalesce(fast_path_value, _parse_integer_field(json_col, key))


def _parse_integer_field(json_col: Column, key: str) -> Column:
    """Extract an integer field with the JSON parser, rejecting documents with trailing content.

    Spark ignores anything after the first JSON value. To detect it, the document is wrapped in an array with its own
    checksum appended, which is parsed as the second element only if there is no trailing content.
    """
    checksum = md5(json_col)
    wrapped = concat(lit("["), json_col, lit(',{"_checksum":"'), checksum, lit('"}]'))
    elements = from_json(
        wrapped, f"array<struct<{key} variant, _checksum string>>", _STRICT_JSON_OPTIONS
    )
    value = get(elements, 0)[key]
    is_fully_parsed = get(elements, 1)["_checksum"] == checksum
    return when(
        is_fully_parsed & (schema_of_variant(value) == "BIGINT"),
        value.try_cast("bigint"),
    )
