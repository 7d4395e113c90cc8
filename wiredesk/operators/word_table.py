"""Word matching against a lookup table, such as a lexicon or a list of ticker symbols."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from wiredesk.functions.text import is_word_character, words
from wiredesk.operators.decode import with_column_evaluated_once
from wiredesk.operators.skew import lookup_join
from wiredesk.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from wiredesk.sources.files import materialise


class WordTable:
    """A lookup table mapping each distinct word to an integer ``value``, or to itself by default.

    A table within the broadcast limits is inlined into the query plan as hash sets, which avoids
    a shuffle and supports streaming. Larger tables fall back to a join.
    """

    def __init__(self, table: DataFrame, word: str, value: str | None = None):
        self._has_values = value is not None
        self._table = table.select(
            col(word).alias("_word"), col(value or word).alias("_value")
        )
        #: The table collected as a dict, or None if it exceeds the broadcast limits.
        self.entries = _collect_if_broadcastable(self._table)

    def with_values(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add an array column with the value of each matched word, once per occurrence."""
        if self.entries is None:
            return self._joined(df, text, output_col)
        # Entries with punctuation can never match a word, and the rest need no SQL escaping.
        valid_entries = {
            word: value for word, value in self.entries.items() if _is_word(word)
        }
        matches_sql = f"filter(_words, word -> {_build_membership_sql(valid_entries)})"
        if self._has_values:
            matches_sql = f"transform({matches_sql}, word -> {_build_value_lookup_sql(valid_entries)})"
        tokenised = df.withColumn("_words", words(text))
        return with_column_evaluated_once(
            tokenised, output_col, coalesce(expr(matches_sql), array())
        ).drop("_words")

    def _joined(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        # Materialise to keep the row ids stable. They are unique, so the join back has no skew.
        with_row_id = materialise(
            df.withColumn("_row", monotonically_increasing_id()), "texts"
        )
        occurrences = with_row_id.select("_row", explode(words(text)).alias("_word"))
        matched = lookup_join(occurrences, self._table, "_word")
        values = matched.groupBy("_row").agg(collect_list("_value").alias(output_col))
        joined = with_row_id.join(values, "_row", "left")
        return joined.withColumn(output_col, coalesce(output_col, array())).drop("_row")


def _collect_if_broadcastable(table: DataFrame) -> dict | None:
    """Collect the table as a dict, or None if too large, fetching at most the broadcast limits."""
    max_rows = MAX_BROADCAST_ROWS.get(table.sparkSession)
    max_word_bytes = MAX_BROADCAST_BYTES.get(table.sparkSession) // (max_rows + 1)
    entry_or_null = when(
        octet_length("_word") <= max_word_bytes, struct("_word", "_value")
    )
    entries = [row[0] for row in table.select(entry_or_null).take(max_rows + 1)]
    return dict(entries) if len(entries) <= max_rows and None not in entries else None


def _is_word(text: str) -> bool:
    return text != "" and all(map(is_word_character, text))


def _build_membership_sql(terms: Iterable[str]) -> str:
    """Build an ``IN`` predicate as SQL text to avoid one JVM call per literal Column."""
    return f"word IN ({', '.join(map(repr, terms)) or 'NULL'})"


def _build_value_lookup_sql(values: dict[str, int]) -> str:
    words_by_value = defaultdict(list)
    for word, value in values.items():
        words_by_value[value].append(word)
    cases = " ".join(
        f"WHEN {_build_membership_sql(terms)} THEN {value}"
        for value, terms in words_by_value.items()
    )
    return f"CASE {cases} END" if cases else "0"
