"""Plans that read and write the topic and its JSON Lines archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from wiredesk import schemas
from wiredesk.jobs.compaction import merge_in_arrival_order
from wiredesk.jobs.strict_read import read_strictly
from wiredesk.operators.decode import (
    decode_records,
    decode_with_status,
    with_parsed_json,
)
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_repartitioned, read_table, stream_repartitioned
from wiredesk.sources.json_lines import write_partitioned_archive, stream_archive
from wiredesk.sources.topic import ParquetTopic
from wiredesk.streaming.archive import archive_topic
from wiredesk.streaming.bronze import ingest_to_bronze, load_archive
from wiredesk.streaming.job import attach_jobs
from wiredesk.streaming.replay import StreamInputDirectory, split_by_time

# Start, stop and restart times for the consumer that starts from the latest offsets.
READER_JOINS = datetime(2025, 3, 18, tzinfo=UTC)
READER_STOPS = datetime(2025, 3, 20, tzinfo=UTC)
READER_RESUMES = datetime(2025, 3, 22, tzinfo=UTC)

# New fields sent by producers, and the time they are added to the bronze schema.
NEW_FIELDS = "lang string, origin struct<id string, hops bigint>"
BRONZE_WIDENS = datetime(2025, 3, 21, tzinfo=UTC)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record and classify its payload as empty, malformed, incomplete or complete."""
    return decode_with_status(read_repartitioned(spark, data_dir, "topic_records"))


def topic_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign arrival sequence numbers across all partitions, as required by the bronze reports."""
    sequenced_df = merge_in_arrival_order(
        decode_records(read_repartitioned(spark, data_dir, "topic_records"))
    )
    return sequenced_df.drop("partition_id", "record_offset")


def topic_strict_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each partition up to its first unreadable record and report that record's offset."""
    records_df = read_table(spark, data_dir, "topic_records")
    return read_strictly(records_df, new_workspace(spark, "strict-read"))


def publish_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver events to a topic and return the payloads with their parsed fields."""
    topic = ParquetTopic(spark, new_workspace(spark, "topic"))
    topic.publish(read_table(spark, data_dir, "silver_history"))
    payloads_df = topic.read().select(col("payload").cast("string"))
    return with_parsed_json(payloads_df, col("payload")).select(
        "posted.id",
        "posted.headline",
        "posted.source",
        col("posted.timestamp").alias("timestamp_text"),
        "payload",
    )


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a JSON Lines archive, deduplicated by id."""
    records_df = stream_repartitioned(spark, data_dir, "topic_records")
    return (
        archive_topic(records_df, new_workspace(spark, "archive")).catch_up().result()
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a bronze table and return the ingested events."""
    work_dir = new_workspace(spark, "bronze")
    records_df = stream_repartitioned(spark, data_dir, "topic_records")
    job = ingest_to_bronze(records_df, f"{work_dir}/bronze", f"{work_dir}/progress")
    return job.catch_up().result().select(*schemas.EVENT_FIELDS)


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    added: str = NEW_FIELDS,
    widens: datetime = BRONZE_WIDENS,
) -> DataFrame:
    """Restart a bronze job with an extended schema and return the rows from both runs."""
    work_dir = new_workspace(spark, "widening")
    topic = StreamInputDirectory(spark, f"{work_dir}/topic", schemas.TOPIC_RECORD)
    paths = f"{work_dir}/bronze", f"{work_dir}/progress"
    before_df, after_df = split_by_time(
        read_repartitioned(spark, data_dir, "topic_records"), "broker_time", [widens]
    )
    topic.play([before_df], ingest_to_bronze(topic.stream, *paths))
    return topic.play(
        [after_df], ingest_to_bronze(topic.stream, *paths, added=added)
    ).drop("broker_time")


def stream_start_from_latest(
    spark: SparkSession,
    data_dir: str,
    joins: datetime = READER_JOINS,
    stops: datetime = READER_STOPS,
    resumes: datetime = READER_RESUMES,
) -> DataFrame:
    """Start a bronze consumer from the latest offsets, then stop and resume it.

    Returns the number of skipped and ingested records per partition.
    """
    work_dir = new_workspace(spark, "from-latest")
    records_df = read_table(spark, data_dir, "topic_records")
    topic = StreamInputDirectory(spark, f"{work_dir}/topic", schemas.TOPIC_RECORD)
    paths = f"{work_dir}/bronze", f"{work_dir}/progress"
    backlog_df, *later_batches = split_by_time(
        records_df, "broker_time", [joins, stops, resumes]
    )
    topic.deliver(backlog_df)
    (job,) = attach_jobs(
        topic.stream, lambda df: [ingest_to_bronze(df, *paths)], from_latest=True
    )
    ingested_df = topic.play(later_batches, job).select("partition_id", "record_offset")
    combined_df = ingested_df.unionByName(
        records_df.select("partition_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("partition_id").agg(
        (count_if(isnull("record_offset")) - count("record_offset")).alias("skipped"),
        count("record_offset").alias("landed"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


def stream_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archive files into a bronze table, quarantining malformed lines."""
    work_dir = new_workspace(spark, "archive-load")
    write_partitioned_archive(
        read_table(spark, data_dir, "archive_lines"), f"{work_dir}/archive"
    )
    return (
        load_archive(stream_archive(spark, f"{work_dir}/archive"), work_dir)
        .catch_up()
        .result()
    )
