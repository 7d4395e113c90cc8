"""Validation and normalisation of event ids, which producers send in several UUID formats."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

# Accepted UUID formats (case-insensitive): hyphenated, bare hex, braced or URN.
_HYPHENATED_UUID_PATTERN = (
    "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)
_UUID_PATTERN = rf"(?i)\A(?:{_HYPHENATED_UUID_PATTERN}|[0-9a-f]{{32}}|\{{{_HYPHENATED_UUID_PATTERN}\}}|urn:uuid:{_HYPHENATED_UUID_PATTERN})\z"


def is_uuid(text: Column) -> Column:
    """Return whether the text is a UUID in an accepted format; false for null."""
    return text.isNotNull() & text.rlike(_UUID_PATTERN)


def canonical_uuid(text: Column) -> Column:
    """Normalise a UUID to lowercase hyphenated form, or return null if it is invalid."""
    hex_digits = regexp_replace(lower(text), r"\Aurn:uuid:|[{}-]", "")
    hyphenated = regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(text.rlike(rf"\A{_HYPHENATED_UUID_PATTERN}\z"), text).when(
        is_uuid(text), hyphenated
    )
