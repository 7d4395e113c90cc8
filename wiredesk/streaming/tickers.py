"""Streaming jobs that maintain sentiment, mention session and headline tables per ticker."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    isnull,
    lit,
    sequence,
    unix_micros,
)

from wiredesk.functions.rules import is_valid_for_silver
from wiredesk.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    to_micros,
    period_start,
)
from wiredesk.operators.dedup import get_first_per_key
from wiredesk.operators.sentiment import Scorer, sentiment_counts
from wiredesk.operators.tickers import Listings, merge_sessions
from wiredesk.schemas import EVENT_FIELDS
from wiredesk.session import cached
from wiredesk.sinks.batches import KeyedTable
from wiredesk.sinks.daily import DailyTable
from wiredesk.sinks.table import as_struct
from wiredesk.streaming.first_seen import MicroBatch, first_seen_job
from wiredesk.streaming.job import StreamJob

_HOURLY_SENTIMENT_SCHEMA = "symbol string, window_start timestamp, positive bigint, negative bigint, neutral bigint"
_MENTION_SESSION_SCHEMA = (
    "symbol string, first_time timestamp, last_time timestamp, mentions bigint"
)
_LATEST_HEADLINE_SCHEMA = (
    "symbol string, arrival_seq bigint, headline string, source string, timestamp timestamp, "
    "sentiment string"
)


def hourly_sentiment(
    bronze: DataFrame, scorer: Scorer, listings: Listings, folder: str
) -> StreamJob:
    """Maintain sentiment counts per ticker and hour, using the first valid row for each id."""
    keys = ["symbol", "window_start"]
    table = DailyTable(
        bronze.sparkSession, f"{folder}/hours", _HOURLY_SENTIMENT_SCHEMA, "window_start"
    )

    def update_counts(batch_id: int, batch: MicroBatch) -> None:
        mentions_df = listings.mentions(scorer.label(batch.firsts(["arrival_seq"])))
        hourly_df = mentions_df.withColumn(
            "window_start", period_start("timestamp", HOUR)
        )
        table.increase(
            batch_id, hourly_df.groupBy(*keys).agg(*sentiment_counts()), keys
        )

    valid_df = bronze.where(is_valid_for_silver()).select(
        "id", "arrival_seq", "headline", "timestamp"
    )
    return first_seen_job(
        valid_df, lit(True), update_counts, f"{folder}/progress", table.read
    )


def coverage_episodes(
    events: DataFrame, listings: Listings, folder: str, quiet: timedelta = 30 * MINUTE
) -> StreamJob:
    """Sessionize mentions per ticker. A session ends after a gap longer than ``quiet``.

    A late row can bridge existing sessions, which the merged session then replaces. Each batch
    reads only the date partitions with sessions within ``quiet`` of the batch's own dates.
    """
    spark = events.sparkSession
    table = DailyTable(
        spark, f"{folder}/episodes", _MENTION_SESSION_SCHEMA, "last_time", "first_time"
    )
    day_range = sequence(
        floor_div(unix_micros("first_time") - to_micros(quiet), to_micros(DAY)),
        floor_div(unix_micros("last_time") + to_micros(quiet), to_micros(DAY)),
    )

    def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
        mentions_df = listings.mentions(batch_df).select(
            "symbol", "timestamp", "timestamp", lit(1)
        )
        with cached(
            merge_sessions(
                mentions_df.toDF(*as_struct(_MENTION_SESSION_SCHEMA).names), quiet
            )
        ) as sessions_df:
            affected_days = (
                sessions_df.select(explode(day_range).alias("day"))
                .agg(collect_set("day"))
                .first()[0]
            )
            table.update(
                batch_id,
                affected_days,
                lambda existing_df: merge_sessions(
                    existing_df.union(sessions_df), quiet
                ),
            )

    valid_df = events.select("headline", "timestamp").dropna()
    return StreamJob(valid_df, merge_batch, f"{folder}/progress", table.read)


def latest_headlines(
    bronze: DataFrame, scorer: Scorer, listings: Listings, folder: str
) -> StreamJob:
    """Upsert the latest valid headline for each ticker, breaking ties by earliest arrival.

    Only the upserted rows are scored.
    """
    table = KeyedTable(
        bronze.sparkSession, f"{folder}/latest", _LATEST_HEADLINE_SCHEMA, ["symbol"]
    )
    order_by = [-unix_micros("timestamp"), "arrival_seq"]

    def upsert_latest(batch_id: int, batch_df: DataFrame) -> None:
        candidates_df = listings.mentions(batch_df).unionByName(
            table.read_before(batch_id), True
        )
        latest_df = get_first_per_key(candidates_df, ["symbol"], order_by)
        table.upsert(
            batch_id,
            scorer.label(latest_df.where(isnull("sentiment")).drop("sentiment")),
        )

    valid_df = (
        bronze.where(is_valid_for_silver())
        .select("arrival_seq", *EVENT_FIELDS)
        .drop("id")
    )
    return StreamJob(valid_df, upsert_latest, f"{folder}/progress", table.read)
