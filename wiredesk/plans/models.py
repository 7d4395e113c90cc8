"""Model training and inference plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiredesk.learning import sentiment_model
from wiredesk.learning.forecast import forecast_volume
from wiredesk.learning.language_model import create_language_model_scorer
from wiredesk.learning.topics import find_topics
from wiredesk.sinks.table import stored
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_repartitioned, read_table, stream_repartitioned
from wiredesk.streaming.sentiment import label_events

FORECAST_FROM = datetime(2025, 3, 14, tzinfo=UTC)
LANGUAGE_MODEL_SETTING = "spark.wiredesk.languageModel"


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, store its accuracy, and return the holdout predictions."""
    workspace = new_workspace(spark, "training")
    labelled = read_table(spark, data_dir, "labeled_headlines")
    predictions = sentiment_model.score_holdout(
        labelled, _train_scorer(spark, data_dir, workspace)
    )
    holdout = stored(predictions, f"{workspace}/holdout")
    stored(sentiment_model.accuracy(holdout), f"{workspace}/accuracy")
    return holdout.drop("usable")


def stream_learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model and use it to label every event in the topic stream."""
    workspace = new_workspace(spark, "learned")
    records = stream_repartitioned(spark, data_dir, "topic_records")
    labelled = (
        label_events(records, _train_scorer(spark, data_dir, workspace), workspace)
        .catch_up()
        .result()
    )
    return labelled.select(
        "partition_id", "record_offset", "source", "headline", "sentiment"
    )


def model_headline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bronze headline with a trained model and include the model name.

    Uses naive Bayes trained on the human labels unless ``spark.wiredesk.languageModel`` specifies
    a custom language model. Headlines that fail scoring are labelled neutral.
    """
    model_name = spark.conf.get(LANGUAGE_MODEL_SETTING, None)
    if model_name:
        scorer = create_language_model_scorer(model_name)
    else:
        model_name = "naive-bayes"
        scorer = _train_scorer(spark, data_dir, new_workspace(spark, "training"))
    return scorer.label(read_repartitioned(spark, data_dir, "bronze_news")).select(
        "arrival_seq", "headline", "sentiment", lit(model_name).alias("model")
    )


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver headlines into eight topics and store each topic's top terms."""
    topics = find_topics(read_table(spark, data_dir, "silver_history"))
    stored(topics.leading_words(), new_workspace(spark, "topic-words"))
    return topics.headlines()


def source_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return a three-day forecast of hourly event volume per source, with the actual counts."""
    return forecast_volume(read_table(spark, data_dir, "bronze_news"), start)


def _train_scorer(
    spark: SparkSession, data_dir: str, folder: str
) -> sentiment_model.LearnedScorer:
    sentiment_model.train(
        read_table(spark, data_dir, "labeled_headlines"), f"{folder}/model"
    )
    return sentiment_model.LearnedScorer(f"{folder}/model")
