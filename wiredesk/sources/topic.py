"""Kafka and Parquet implementations of the news topic. Both read as ``schemas.TOPIC_RECORD``."""

import os
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from wiredesk import schemas
from wiredesk.functions.json_text import event_to_json
from wiredesk.sinks.batches import BatchTable
from wiredesk.sources import files
from wiredesk.sources.inputs import stream_parquet

# Default topic and brokers for the news feed.
TOPIC_NAME = "news_events"
BOOTSTRAP_SERVERS_ENV_VAR = "KAFKA_BOOTSTRAP_SERVERS"
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 1 << 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options. By default, the job fails if unread records expire."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return from_kafka(self.spark.read.format("kafka").load(**self.reader_options()))

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return from_kafka(
            self.spark.readStream.format("kafka").load(**self.reader_options())
        )

    def publish(self, events: DataFrame, batch_name: str | None = None) -> None:
        """Publish events as JSON with no key. Republishing a batch produces duplicates."""
        kafka_options = {
            k: v for k, v in self.reader_options().items() if k.startswith("kafka.")
        }
        writer = events.select(event_to_json().alias("value")).write.format("kafka")
        writer.mode("append").save(topic=self.name, **kafka_options)


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic, for replays and for running without a broker."""

    spark: SparkSession
    path: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the directory's current records as a batch DataFrame."""
        reader = self.spark.read.schema(schemas.TOPIC_RECORD)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self.path, schemas.TOPIC_RECORD, **self.options
        )

    def publish(self, events: DataFrame, batch_name: str | None = None) -> None:
        """Write events as JSON with no key, once per batch name. Each task writes one partition."""
        base_offset = int(
            files.get_or_create_marker(
                self.spark, f"{self.path}/_first-offset", self._next_offset
            )
        )
        row_index = monotonically_increasing_id().bitwiseAND(_OFFSETS_PER_BATCH - 1)

        def build_records(batch_id: int) -> DataFrame:
            return events.select(
                spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + base_offset + batch_id * _OFFSETS_PER_BATCH).alias(
                    "record_offset"
                ),
                lit(TOPIC_NAME).alias("topic"),
                current_timestamp().alias("broker_time"),
                lit(None).cast("binary").alias("record_key"),
                event_to_json().cast("binary").alias("payload"),
            )

        BatchTable(self.spark, self.path, schemas.TOPIC_RECORD).add_once(
            batch_name, build_records
        )

    def _next_offset(self) -> int:
        if not files.list_directory(self.spark, self.path):
            return 0
        return self.read().agg(zeroifnull(F.max("record_offset") + 1)).first()[0]


def open_topic(
    spark: SparkSession, uri: str | None = None
) -> KafkaTopic | ParquetTopic:
    """Open ``kafka://servers/topic`` or a directory path; ``?key=value`` adds reader options.

    Defaults to the news topic on the brokers in ``KAFKA_BOOTSTRAP_SERVERS``.
    """
    uri = (
        uri
        or f"kafka://{os.environ.get(BOOTSTRAP_SERVERS_ENV_VAR, DEFAULT_BOOTSTRAP_SERVERS)}"
    )
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/") or TOPIC_NAME, options
        )
    return ParquetTopic(spark, location, options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        "topic",
        col("timestamp").alias("broker_time"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
    )
