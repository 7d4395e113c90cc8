"""Headline topic clustering with k-means over a vocabulary filtered by document frequency."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    size,
    sqrt,
)

from wiredesk.functions.text import words
from wiredesk.operators.ranking import top
from wiredesk.operators.word_table import WordTable
from wiredesk.session import parallelism
from wiredesk.sources.files import materialise


@dataclass(frozen=True)
class Topics:
    """Each distinct ``headline`` with its ``row_count``, vocabulary ``terms`` and ``topic``."""

    assigned: DataFrame

    def headlines(self) -> DataFrame:
        """Return each headline's topic, which is null if it has no vocabulary terms."""
        return self.assigned.select("headline", "row_count", "topic")

    def leading_words(self, top_n: int = 10) -> DataFrame:
        """Return the highest-weighted words in each topic's centroid."""
        weights = self.assigned.select(
            "topic",
            (1 / sqrt(size("terms"))).alias("weight"),
            explode("terms").alias("word"),
        )
        total_weights = weights.groupBy("topic", "word").agg(
            F.sum("weight").alias("weight")
        )
        return top(total_weights, top_n, [desc("weight"), asc("word")], ["topic"])


def find_topics(
    events: DataFrame, num_topics: int = 8, min_headlines: int = 5, max_one_in: int = 20
) -> Topics:
    """Cluster the distinct headlines as L2-normalised binary bag-of-words vectors.

    Vocabulary terms must appear in at least ``min_headlines`` headlines and at most one in every
    ``max_one_in``. Each term is a separate dimension, so model size grows with the vocabulary.
    """
    headline_counts = events.groupBy("headline").agg(count("*").alias("row_count"))
    headlines = materialise(headline_counts, "headlines")
    in_frequency_range = col("count").between(
        min_headlines, headlines.count() // max_one_in
    )
    exploded_words = explode(array_distinct(words(lower("headline")))).alias("word")
    doc_frequencies = headlines.select(exploded_words).groupBy("word").count()
    vocabulary = materialise(doc_frequencies.where(in_frequency_range), "words")
    vocab_size = vocabulary.count()

    tokenised = WordTable(vocabulary, "word").with_values(
        headlines, lower("headline"), "terms"
    )
    headline_terms = materialise(
        tokenised.withColumn("terms", array_distinct("terms")), "terms"
    )
    without_terms = headline_terms.where(size("terms") == 0).withColumn(
        "topic", lit(None).cast("int")
    )
    if vocab_size == 0:
        return Topics(without_terms)

    with_terms = headline_terms.where(size("terms") > 0)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="marks", vocabSize=vocab_size, binary=True
    )
    binary_vectors = vectorizer.fit(with_terms).transform(with_terms)
    unit_vectors = Normalizer(inputCol="marks", outputCol="features").transform(
        binary_vectors
    )
    kmeans = KMeans(k=num_topics, predictionCol="topic", maxIter=30, tol=1e-3, seed=1)
    # Every task sends dense sums each iteration, so scale tasks with cluster size, not data size.
    model = kmeans.fit(unit_vectors.coalesce(parallelism(events.sparkSession)))
    return Topics(
        model.transform(unit_vectors)
        .select(*without_terms.columns)
        .union(without_terms)
    )
