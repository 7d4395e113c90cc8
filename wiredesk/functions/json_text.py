"""Strict JSON parsing and lossless serialisation using Spark's built-in functions."""

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from wiredesk.schemas import EVENT_FIELDS

_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# By default, Spark truncates timestamps to milliseconds and omits null fields.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Sentinels are randomly generated per process so producers can't inject them into a payload.
_END_SENTINEL = secrets.token_hex(8)
_NUMBER_SENTINEL = secrets.token_hex(8)
_JSON_LIKE_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+0-9.E]+)\z)'
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_MAYBE_ROUNDED_PATTERN = r'\A(?:-?\d++\.\d|"-?Infinity|[\[{])'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++)*+)(-?\d[-+.\deE]*+)'
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, or return null if it is invalid."""
    return try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text containing exactly one JSON object; return null for anything else.

    ``schema`` is a map of strings, or a struct with a string field ``id``. Spark's parser ignores
    trailing content after the first object. To detect it, the text is parsed as the first element
    of an array and accepted only if a sentinel object immediately follows it.
    """
    # Failed parses are much slower than successful ones, so skip obviously truncated input.
    has_valid_suffix = reduce(or_, [text.endswith(suffix) for suffix in "} \t\r\n"])
    wrapped = concat(lit("["), text, lit(f',{{"id":"{_END_SENTINEL}"}}]'))
    parsed = array(
        from_json(
            when(has_valid_suffix, wrapped), f"array<{schema}>", _STRICT_READ_OPTIONS
        )
    )
    validated = F.filter(
        parsed,
        lambda items: (size(items) == 2) & (get(items, 1)["id"] == _END_SENTINEL),
    )
    return get(get(validated, 0), 0)


def has_field(text: Column, field_name: str) -> Column:
    """Return whether the JSON object has the given top-level field, even if its value is null."""
    return array_contains(json_object_keys(text), field_name)


def is_json_string(text: Column, field_name: str, value: Column) -> Column:
    """Return whether the field parsed as ``value`` is a JSON string in ``text``.

    The text is reparsed only if the value could be the serialised form of another JSON type.
    """
    variant = from_json(text, f"{field_name} variant", _STRICT_READ_OPTIONS)[field_name]
    return when(
        value.rlike(_JSON_LIKE_PATTERN), schema_of_variant(variant).eqNullSafe("STRING")
    ).otherwise(value.isNotNull())


def restore_exact_numbers(text: Column, field_name: str, value: Column) -> Column:
    """Return the parsed field ``value`` with its original numeric literals from ``text``.

    Spark parses fractional numbers as doubles, which can lose precision. If the value may contain
    one, the text is reparsed with its numbers quoted as strings.
    """
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"')
    reparsed = from_json(quoted, f"{field_name} string", _STRICT_READ_OPTIONS)[
        field_name
    ]
    exact_value = regexp_replace(reparsed, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    return when(value.rlike(_MAYBE_ROUNDED_PATTERN), exact_value).otherwise(value)


def field_types(text: Column) -> Column:
    """Return a JSON object's (field, json_type) pairs in order, or null for any other input."""
    # Prefix every string with "s" so that a value's first character identifies its type.
    prefixed = regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1"')

    def infer_field_type(entry: Column) -> Column:
        json_type = when(entry["value"].isNull(), "null")
        for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            json_type = json_type.when(entry["value"].startswith(character), type_name)
        return struct(
            substr(entry["key"], lit(2)).alias("field"),
            json_type.otherwise("number").alias("json_type"),
        )

    return transform(
        map_entries(parse_json_object(prefixed, "map<string,string>")), infer_field_type
    )


def to_single_line(text: Column) -> Column:
    """Replace raw line breaks with spaces. In valid JSON they only occur between tokens."""
    return regexp_replace(text, r"[\r\n]", " ")


def event_to_json() -> Column:
    """Serialise the four event columns to a JSON object that round-trips without loss."""
    return to_json(struct(*EVENT_FIELDS), LOSSLESS_JSON_OPTIONS)
