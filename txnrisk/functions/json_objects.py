"""Strict parsing of JSON objects from untrusted text.

``from_json`` alone is too permissive: it ignores content after the object's closing brace, and it
does not distinguish malformed JSON from a type mismatch in one field. It also accepts unquoted
literals such as NaN as numbers, unless it is configured to reject the quoted "NaN" as well.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    from_json,
    get,
    get_json_object,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    transform_values,
    try_parse_json,
    when,
    xxhash64,
)

from txnrisk.functions.columns import any_of
from txnrisk.schemas import to_ddl

_CORRUPT_RECORD_COLUMN = "_unfit_text"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRICT_OPTIONS = {**_OPTIONS, "allowNonNumericNumbers": "false"}
_NON_FINITE_LITERALS = ("NaN", "INF", "Infinity")
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Literals that Spark parses as infinity but that none of our message producers emit.
_UNSUPPORTED_INFINITY_LITERALS = ("+INF", "-INF", "+Infinity")


def parse_fields(text: Column, schema: Mapping[str, str]) -> Column:
    """Parse the schema's top-level keys into a struct. A type mismatch nulls only that field."""
    return from_json(
        text, to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}), _OPTIONS
    )


def matches_schema(parsed: Column) -> Column:
    """Return true if ``parse_fields`` found no syntax error or type mismatch."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_object(text: Column, parsed_cleanly: Column) -> Column:
    """Return true if the text is exactly one JSON object in valid UTF-8; never null.

    Text that ``parsed_cleanly`` is not reparsed if its only closing brace is its last byte and it
    has no non-finite literal. Other text is reparsed strictly inside an array, followed by its own
    hash as a sentinel: the sentinel is the second element only if the object is well-formed and has
    no trailing content.
    """
    is_flat = octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)
    is_simple = is_flat & ~any_of(
        text.contains(literal) for literal in _NON_FINITE_LITERALS
    )
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        format_string("[%s,%s]", text, sentinel), "array<string>", _STRICT_OPTIONS
    )
    is_well_formed = text.rlike(r"^\s*\{") & (get(items, 1) == sentinel)
    return coalesce(
        is_valid_utf8(text) & ((parsed_cleanly & is_simple) | is_well_formed),
        lit(False),
    )


def validate_json_double(parsed: Column, text: Column, key: str) -> Column:
    """Return the parsed double if sent as a number, "NaN", "Infinity" or "-Infinity"; else null."""
    value = parsed[key]
    raw_value = get_json_object(text, f"$.{key}")
    is_unsupported = (F.abs(value) == float("inf")) & raw_value.isin(
        *_UNSUPPORTED_INFINITY_LITERALS
    )
    return when(is_unsupported, None).otherwise(value)


def parse_entries(text: Column) -> Column:
    """Parse an object into a map of top-level keys to VARIANT values; null for malformed JSON.

    The result is also null if a nested object has duplicate keys, which VARIANT does not support.
    """
    return from_json(text, "map<string, variant>", _STRICT_OPTIONS)


def parse_entry_placeholders(text: Column) -> Column:
    """Parse any valid object like ``parse_entries``, with strings, objects and arrays emptied."""
    blanked_text = regexp_replace(
        text, rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")', "$1$2$3"
    )

    def to_placeholder(key: Column, value: Column) -> Column:
        placeholder = when(value == "", '""').when(value.startswith("{"), "{}")
        return try_parse_json(
            placeholder.when(value.startswith("["), "[]").otherwise(value)
        )

    return transform_values(
        from_json(blanked_text, "map<string, string>", _OPTIONS), to_placeholder
    )


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` type to its JSON type name."""
    base_type = substring_index(coalesce(variant_schema, lit("VOID")), "<", 1)
    return (
        when(base_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(base_type))
        .when(base_type == "VOID", "null")
        .otherwise("number")
    )
