"""Streaming counts, windowed aggregations and deduplication."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wiredesk import schemas
from wiredesk.operators.decode import decode_records
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.plans.topic import READER_JOINS, READER_STOPS
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_table, stream_repartitioned, stream_table
from wiredesk.streaming import counts
from wiredesk.streaming.bounded_dedup import dedup_within
from wiredesk.streaming.job import StreamJob, attach_jobs, run_concurrently
from wiredesk.streaming.replay import StreamInputDirectory, split_by_time
from wiredesk.streaming.sentiment import sentiment_by_source

# Clients resent earlier events during this 30-minute interval. Its bounds split the input batches.
RESEND_BEGINS = datetime(2025, 3, 10, 14, 30, tzinfo=UTC)
RESEND_ENDS = datetime(2025, 3, 10, 15, 0, tzinfo=UTC)


def stream_source_and_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic events per source and per finalised hourly window in two concurrent queries."""
    events = decode_records(stream_repartitioned(spark, data_dir, "topic_records"))
    source_job, window_job = counts.source_and_window_counts(
        events, new_workspace(spark, "counts")
    )
    run_concurrently(source_job, window_job, availableNow=True)
    return _union_job_results(windows=window_job, sources=source_job)


def stream_counts_from_latest(
    spark: SparkSession,
    data_dir: str,
    joins: datetime = READER_JOINS,
    stops: datetime = READER_STOPS,
) -> DataFrame:
    """Start sentiment, source and window counts from the latest offsets, then stop and resume."""
    workspace = new_workspace(spark, "from-latest")
    scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
    topic = StreamInputDirectory(spark, f"{workspace}/topic", schemas.TOPIC_RECORD)

    def make_jobs(records: DataFrame) -> list[StreamJob]:
        sentiment_job = sentiment_by_source(records, scorer, f"{workspace}/sentiment")
        return [
            *counts.source_and_window_counts(decode_records(records), workspace),
            sentiment_job,
        ]

    topic_records = read_table(spark, data_dir, "topic_records")
    for batch in split_by_time(topic_records, "broker_time", [joins, stops]):
        topic.deliver(batch)
        source_job, window_job, sentiment_job = attach_jobs(
            topic.stream, make_jobs, from_latest=True
        )
        run_concurrently(source_job, window_job, sentiment_job, availableNow=True)
    reports = _union_job_results(
        windows=window_job, sources=source_job, sentiment=sentiment_job
    )
    return reports.select("report", "window_start", "source", "sentiment", "count")


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per source in one-hour windows that slide every 15 minutes."""
    bronze = stream_table(spark, data_dir, "bronze_news")
    return (
        counts.sliding_windows(bronze, new_workspace(spark, "sliding"))
        .catch_up()
        .result()
    )


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running ranking of the ten most frequent keywords on the topic."""
    events = decode_records(stream_repartitioned(spark, data_dir, "topic_records"))
    return (
        counts.keyword_leaderboard(events, new_workspace(spark, "keywords"))
        .catch_up()
        .result()
    )


def stream_update_changelog(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (RESEND_BEGINS, RESEND_ENDS),
) -> DataFrame:
    """Return a changelog of the running counts per source across three input batches."""
    changelog = _replay_deliveries(
        read_table(spark, data_dir, "bronze_news").select("ingested_at", "source"),
        cuts,
        lambda events, workspace: counts.count_changelog(events, ["source"], workspace),
    )
    return changelog.select((col("batch") + 1).alias("delivery"), "source", "count")


def stream_late_window_counts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (RESEND_BEGINS,)
) -> DataFrame:
    """Append final hourly counts over two input batches, dropping late rows for closed windows."""
    bronze = read_table(spark, data_dir, "bronze_news").select(
        "ingested_at", "source", "timestamp"
    )
    return _replay_deliveries(bronze, cuts, counts.closed_windows)


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (RESEND_BEGINS,)
) -> DataFrame:
    """Deduplicate two input batches, keeping ids in state for ten minutes of event time."""
    deduplicated = _replay_deliveries(
        read_table(spark, data_dir, "bronze_news"), cuts, dedup_within
    )
    batch_number = (col("batch") + 1).alias("delivery")
    return deduplicated.select(
        batch_number, "id", "arrival_seq", "headline", "source", "timestamp"
    )


def _union_job_results(**jobs: StreamJob) -> DataFrame:
    """Union the job results, with each job's name in the ``report`` column."""
    reports = [
        job.result().select(lit(name).alias("report"), "*")
        for name, job in jobs.items()
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    return combined.drop("window_end")


def _replay_deliveries(
    bronze: DataFrame,
    cuts: Sequence[datetime],
    make_job: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    """Replay bronze in batches split by ingestion time, restarting the job for each batch."""
    spark = bronze.sparkSession
    workspace = new_workspace(spark, "replay")
    batches = [
        batch.drop("ingested_at")
        for batch in split_by_time(bronze, "ingested_at", cuts)
    ]
    input_dir = StreamInputDirectory(spark, f"{workspace}/inbox", batches[0].schema)
    return input_dir.play(batches, make_job(input_dir.stream, workspace))
