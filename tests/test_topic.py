"""Tests for topic URIs and Kafka connector row conversion. No broker is required."""

from tests.support import NOON, collect_rows
from wiredesk import schemas
from wiredesk.plans.sentiment import stream_sentiment_by_source
from wiredesk.sinks.table import as_struct
from wiredesk.sources.topic import (
    BOOTSTRAP_SERVERS_ENV_VAR,
    ParquetTopic,
    from_kafka,
    open_topic,
)


def test_default_bootstrap_servers_come_from_environment(spark, monkeypatch):
    monkeypatch.delenv(BOOTSTRAP_SERVERS_ENV_VAR, raising=False)
    assert open_topic(spark).servers == "localhost:9092"
    monkeypatch.setenv(BOOTSTRAP_SERVERS_ENV_VAR, "one:9092,two:9092")
    options = open_topic(spark).reader_options()
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert options["subscribe"] == "news_events"


def test_parses_topic_and_reader_options_from_uri(spark):
    options = open_topic(
        spark, "kafka://broker:1/other?startingOffsets=latest"
    ).reader_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("other", "latest")
    parquet_topic = open_topic(spark, "hdfs://lake/topic?maxFilesPerTrigger=5")
    assert parquet_topic == ParquetTopic(
        spark, "hdfs://lake/topic", {"maxFilesPerTrigger": "5"}
    )


def test_sentiment_plan_reads_topic_from_given_uri(spark, empty_dir, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path))
    topic.publish(spark.createDataFrame([("a", "ACME", "Wire", NOON)], schemas.EVENT))
    counts_df = stream_sentiment_by_source(spark, empty_dir, topic.path)
    assert collect_rows(counts_df) == [("Wire", "neutral", 1)]


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records_df = from_kafka(
        spark.createDataFrame([(None, b"{}", "news", 3, 40, NOON, 0)], kafka_schema)
    )
    assert records_df.schema == as_struct(schemas.TOPIC_RECORD)
    assert collect_rows(records_df) == [(3, 40, "news", NOON, None, b"{}")]
