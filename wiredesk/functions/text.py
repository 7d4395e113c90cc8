"""Tokenisation and normalisation of headline text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

# A Unicode letter or digit.
WORD_CHARACTER = r"\p{LD}"


def is_word_character(character: str) -> bool:
    """Match ``WORD_CHARACTER`` in Python; ``isalnum`` would accept fractions and superscripts."""
    return character.isalpha() or character.isdecimal()


def has_text(text: Column) -> Column:
    """Return whether the text contains anything other than Unicode whitespace; false for null."""
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def words(text: Column) -> Column:
    """Tokenise the text into maximal runs of Unicode letters or digits, preserving case."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def keywords(text: Column) -> Column:
    """Lowercase the text and split on each space, keeping punctuation and empty tokens."""
    return split(lower(text), " ")


def normalised(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    irregular_whitespace_pattern = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}+|(?<! ))"
    return trim(regexp_replace(lower(text), irregular_whitespace_pattern, " "))
