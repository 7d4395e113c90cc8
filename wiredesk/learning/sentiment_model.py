"""Three-class headline sentiment classifier trained on human labels.

Uses naive Bayes over hashed terms, treating a negated word as a separate term.
Training takes one pass over the data, and model size is independent of vocabulary size.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    when,
)

from wiredesk.functions.text import WORD_CHARACTER
from wiredesk.schemas import NEUTRAL, SENTIMENTS

_NUM_FEATURES = 1 << 17
_SMOOTHING = 0.5
_TERM_PATTERN = f"(?:(?:no|not|never) )?{WORD_CHARACTER}+"


def train(labelled: DataFrame, path: str, num_features: int = _NUM_FEATURES) -> None:
    """Train on the usable non-holdout rows and save the model to a new directory."""
    examples = labelled.where(~col("holdout") & is_usable()).select(
        "headline", "sentiment"
    )
    # One empty example per label smooths the priors and keeps all three labels in the model.
    pseudo_examples = labelled.sparkSession.range(1).select(lit(""), explode(_labels()))
    label_index = array_position(_labels(), col("sentiment")) - 1
    training_rows = _with_features(
        examples.union(pseudo_examples), num_features
    ).withColumn("label", label_index)
    NaiveBayes(smoothing=_SMOOTHING).fit(training_rows).save(path)


class LearnedScorer:
    """Labels headlines with a model saved by ``train``. Inference runs in the JVM."""

    def __init__(self, path: str):
        self._model = (
            NaiveBayesModel.load(path).setRawPredictionCol("").setPredictionCol("")
        )

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``sentiment`` and ``confidence`` (neutral and null for a null or empty headline)."""
        scored = self._model.transform(_with_features(events, self._model.numFeatures))
        with_probabilities = scored.withColumn(
            "_chances", vector_to_array("probability")
        )
        max_probability = when(col("headline") != "", array_max("_chances"))
        predicted_label = get(
            _labels(), array_position("_chances", max_probability).cast("int") - 1
        )
        return with_probabilities.select(
            *events.columns,
            coalesce(predicted_label, lit(NEUTRAL)).alias("sentiment"),
            max_probability.alias("confidence"),
        )


def score_holdout(labelled: DataFrame, scorer: LearnedScorer) -> DataFrame:
    """Return each holdout row with its ``actual`` and ``predicted`` labels and ``usable`` flag."""
    holdout = labelled.where("holdout").withColumn("usable", is_usable())
    scored = scorer.label(holdout.withColumnRenamed("sentiment", "actual"))
    return scored.select(
        "label_id",
        "actual",
        col("sentiment").alias("predicted"),
        "confidence",
        "usable",
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of the usable rows from ``score_holdout``."""
    is_correct = (col("actual") == col("predicted")).cast("int")
    return scored.where("usable").agg(
        count("*").alias("rows"), avg(is_correct).alias("accuracy")
    )


def is_usable() -> Column:
    """Check whether a row has a non-empty headline and a valid sentiment label."""
    return (col("headline") != "") & col("sentiment").isin(*SENTIMENTS)


def _labels() -> Column:
    return array(*map(lit, SENTIMENTS))


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    terms = regexp_extract_all(lower(nvl("headline", lit(""))), lit(_TERM_PATTERN), 0)
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms))
