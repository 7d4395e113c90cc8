"""Evaluation of a scorer and its lexicon against human labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    ln,
    lower,
    struct,
    try_divide,
)

from wiredesk.functions.text import words
from wiredesk.operators.sentiment import Scorer
from wiredesk.schemas import NEGATIVE, POSITIVE, SENTIMENTS


def evaluate(labelled: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the scorer's precision, recall and F1 for each of the three labels."""
    ground_truth = labelled.where(col("sentiment").isin(*SENTIMENTS))
    scored = scorer.label(
        ground_truth.select("headline", col("sentiment").alias("given"))
    )
    count_exprs = [
        struct(
            lit(label).alias("label"),
            count_if(col("given") == label).alias("actual"),
            count_if(col("sentiment") == label).alias("predicted"),
            count_if((col("given") == label) & (col("sentiment") == label)).alias(
                "correct"
            ),
        )
        for label in SENTIMENTS
    ]
    actual = col("actual")
    predicted = col("predicted")
    correct = col("correct")
    return scored.agg(inline(array(*count_exprs))).withColumns(
        {
            "precision": try_divide(correct, predicted),
            "recall": try_divide(correct, actual),
            "f1": try_divide(2 * correct, actual + predicted),
        }
    )


def induce_weights(
    labelled: DataFrame, lexicon: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Return each term's smoothed positive-to-negative log ratio alongside its lexicon weight."""
    training_rows = labelled.where(
        ~col("holdout")
        & isnotnull("headline")
        & col("sentiment").isin(POSITIVE, NEGATIVE)
    )
    count_exprs = [
        count_if(col("sentiment") == POSITIVE).alias("positive_rows"),
        count_if(col("sentiment") == NEGATIVE).alias("negative_rows"),
    ]
    positive_total, negative_total = training_rows.agg(*count_exprs).first()
    terms = explode(array_distinct(words(lower("headline")))).alias("term")
    positive_count = col("positive_rows")
    negative_count = col("negative_rows")
    ratio = ((positive_count + 1.0) * (negative_total + 2.0)) / (
        (negative_count + 1.0) * (positive_total + 2.0)
    )
    return (
        training_rows.select("sentiment", terms)
        .groupBy("term")
        .agg(*count_exprs)
        .where(positive_count + negative_count >= min_rows)
        .withColumn("learned_weight", ln(ratio))
        .join(
            lexicon.select("term", col("weight").alias("lexicon_weight")),
            "term",
            "left",
        )
    )
