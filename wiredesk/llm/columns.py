"""Column expressions shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

# In Java, \S matches everything except space and the characters from tab to carriage return.
WORD = r"\S+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, word_pattern: str | None = None) -> Column:
    """Extract all matches of ``word_pattern``, or split on ASCII whitespace by default."""
    if word_pattern:
        return regexp_extract_all(text, lit(word_pattern), 0)
    # Fast path: Java bypasses the regex engine when splitting on a single character.
    words = array_remove(split(replace(text, lit("\n"), lit(" ")), " "), "")
    has_other_whitespace = greatest(*(text.contains(char) for char in "\t\v\f\r"))
    return when(has_other_whitespace, split_words(text, WORD)).otherwise(words)


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, unpack: str | None = None
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    If ``unpack`` names a struct column, its fields are used instead of the input columns. The
    struct is expanded with a generator so that downstream filters don't re-evaluate it.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.select(f"{unpack}.*" if unpack else "*", struct_col.alias(temp_col))
    base_df = df.drop(*df.schema[temp_col].dataType.names)
    return base_df.select("*", inline(array(temp_col))).drop(temp_col)
