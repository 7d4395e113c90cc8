"""Scorers that label headlines positive, negative or neutral, and aggregates over those labels."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    lit,
    lower,
    signum,
    size,
    when,
)

from wiredesk.operators.word_table import WordTable
from wiredesk.schemas import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS


class Scorer(Protocol):
    """Interface for adding a ``sentiment`` column to rows with a ``headline``."""

    def label(self, events: DataFrame) -> DataFrame:
        """Add the sentiment label, defaulting to neutral if a headline can't be scored."""


class LexiconScorer:
    """Labels a headline by the sign of the summed weights of its lower-cased words."""

    def __init__(self, lexicon: DataFrame):
        self._weights = WordTable(lexicon, "term", "weight")

    def label(self, events: DataFrame) -> DataFrame:
        """Add the ``matched_words`` count, the summed ``score`` and the ``sentiment`` label."""
        with_weights = self._weights.with_values(events, lower("headline"), "_weights")
        score = aggregate(
            "_weights", lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )
        labels_by_sign = array(lit(NEGATIVE), lit(NEUTRAL), lit(POSITIVE))
        return with_weights.select(
            *events.columns,
            size("_weights").cast("bigint").alias("matched_words"),
            score.alias("score"),
            labels_by_sign[signum(score).cast("int") + 1].alias("sentiment"),
        )


def polarity() -> Column:
    """Map ``sentiment`` to 1 if positive, -1 if negative and 0 otherwise."""
    sentiment = col("sentiment")
    return when(sentiment == POSITIVE, 1).when(sentiment == NEGATIVE, -1).otherwise(0)


def sentiment_counts() -> list[Column]:
    """Return one count aggregate per sentiment, aliased to the sentiment's name."""
    return [count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS]


def total_headline_count() -> Column:
    """Return the sum of the ``sentiment_counts`` columns."""
    return col(POSITIVE) + col(NEGATIVE) + col(NEUTRAL)


def net_sentiment_ratio() -> Column:
    """Return (positive - negative) / total headlines, ranging from -1 to 1."""
    return (col(POSITIVE) - col(NEGATIVE)) / total_headline_count()
