"""Sentiment analysis plans for headlines and their sources."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.jobs.daily_sentiment import DailySentiment
from wiredesk.learning import lexicon
from wiredesk.operators import outlets
from wiredesk.operators.python_scorer import PythonScorer, build_word_list_scorer
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.sinks.table import stored
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_repartitioned, read_table, stream_repartitioned
from wiredesk.sources.topic import open_topic
from wiredesk.streaming.sentiment import sentiment_by_source, sentiment_with_failures


def stream_sentiment_by_source(
    spark: SparkSession, data_dir: str, address: str | None = None
) -> DataFrame:
    """Label headlines in the topic stream and count them per source and sentiment.

    Reads the topic at ``address`` if given, otherwise the ``topic_records`` table in ``data_dir``.
    """
    if address:
        records = open_topic(spark, address).stream()
    else:
        records = stream_repartitioned(spark, data_dir, "topic_records")
    workspace = new_workspace(spark, "sentiment")
    return (
        sentiment_by_source(records, _scorer(spark, data_dir), workspace)
        .catch_up()
        .result()
    )


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze enriched with lexicon-based sentiment and return the scores and labels."""
    enriched = _scorer(spark, data_dir).label(
        read_repartitioned(spark, data_dir, "bronze_news")
    )
    table = stored(enriched, new_workspace(spark, "enriched"))
    return table.select("arrival_seq", "matched_words", "score", "sentiment")


def pluggable_scorer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bronze with a Python model, falling back to neutral for rows that fail scoring."""
    labelled = _build_python_scorer(spark, data_dir).label(
        read_repartitioned(spark, data_dir, "bronze_news")
    )
    return labelled.select("arrival_seq", "sentiment", "failed")


def stream_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic stream with a Python model and count labels and failures per source."""
    records = stream_repartitioned(spark, data_dir, "topic_records")
    scorer = _build_python_scorer(spark, data_dir)
    workspace = new_workspace(spark, "sentiment")
    return sentiment_with_failures(records, scorer, workspace).catch_up().result()


def source_bullishness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sources in silver from most bullish to most bearish."""
    events = read_table(spark, data_dir, "silver_history").distinct()
    return outlets.bullishness(_scorer(spark, data_dir).label(events))


def daily_sentiment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sentiment counts from silver and incrementally add new bronze events."""
    history = read_table(spark, data_dir, "silver_history")
    daily_sentiment = DailySentiment(
        spark, new_workspace(spark, "daily"), history, _scorer(spark, data_dir)
    )
    return daily_sentiment.refresh(read_table(spark, data_dir, "bronze_news")).read()


def lexicon_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon scorer against human labels."""
    labelled = read_table(spark, data_dir, "labeled_headlines")
    return lexicon.evaluate(labelled, _scorer(spark, data_dir))


def lexicon_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from human labels and compare them with the curated lexicon weights."""
    return lexicon.induce_weights(
        read_table(spark, data_dir, "labeled_headlines"),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )


def _scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))


def _build_python_scorer(spark: SparkSession, data_dir: str) -> PythonScorer:
    return build_word_list_scorer(read_table(spark, data_dir, "sentiment_lexicon"))
