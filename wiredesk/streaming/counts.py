"""Running and windowed counts over a stream of events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from wiredesk.functions.times import HOUR, MINUTE, to_interval_string, to_micros
from wiredesk.operators.profile import count_keywords, get_top_keywords
from wiredesk.sinks.batches import BatchTable, KeyedTable
from wiredesk.sinks.table import Table
from wiredesk.streaming.job import ROCKSDB_STATE_STORE_CONF, StreamJob

# How far an event may lag behind the maximum event time before it is considered late.
WATERMARK_DELAY = 10 * MINUTE
_EVENT_TIME_SHIFT = timedelta(days=2000 * 365)


def upsert_job(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    spark_conf: Mapping[str, str] | None = None,
) -> StreamJob:
    """Upsert each micro-batch's updated rows from a streaming aggregation into ``counts``."""
    table = KeyedTable(agg_df.sparkSession, f"{folder}/counts", agg_df.schema, keys)
    checkpoint_path = f"{folder}/progress"
    return StreamJob(
        agg_df, table.upsert, checkpoint_path, table.read, "update", spark_conf or {}
    )


def running_counts(events: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Maintain a running count per key. There is no watermark, so no rows are dropped as late."""
    return upsert_job(events.groupBy(*keys).count(), keys, folder)


def count_changelog(events: DataFrame, keys: Sequence[str], folder: str) -> StreamJob:
    """Append the running counts updated by each ``batch`` to a changelog."""
    counts = events.groupBy(*keys).count()
    changelog = BatchTable(events.sparkSession, f"{folder}/changes", counts.schema)
    return StreamJob(
        counts, changelog.write, f"{folder}/progress", changelog.read_numbered, "update"
    )


def closed_windows(
    events: DataFrame,
    folder: str,
    size: timedelta = HOUR,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append each tumbling window's counts per source once the watermark passes the window end.

    The window's state is then evicted, and late rows for that window are dropped.
    """
    # Spark's initial watermark is the Unix epoch; shift event time so older rows aren't dropped.
    shift_micros = to_micros(_EVENT_TIME_SHIFT // size * size)
    shifted_df = _shift_timestamps(events, shift_micros, "timestamp").withWatermark(
        "timestamp", to_interval_string(lateness)
    )
    counts = _shift_timestamps(
        _window_counts(shifted_df, size, size),
        -shift_micros,
        "window_start",
        "window_end",
    )
    table = Table(events.sparkSession, f"{folder}/windows", counts.schema)
    return StreamJob(counts, table, f"{folder}/progress", table.read)


def source_and_window_counts(
    events: DataFrame, folder: str
) -> tuple[StreamJob, StreamJob]:
    """Build two jobs with separate checkpoints: counts per source and finalized hourly counts."""
    source_counts_job = running_counts(events, ["source"], f"{folder}/sources")
    return source_counts_job, closed_windows(events, f"{folder}/windows")


def sliding_windows(
    events: DataFrame,
    folder: str,
    size: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    lateness: timedelta | None = None,
) -> StreamJob:
    """Maintain counts per source over sliding windows, including windows that are still open.

    Without ``lateness``, no rows are dropped and every window stays in the on-disk state store.
    """
    if lateness is not None:
        events = events.withWatermark("timestamp", to_interval_string(lateness))
    counts = _window_counts(events, size, slide)
    return upsert_job(
        counts, ["window_start", "source"], folder, ROCKSDB_STATE_STORE_CONF
    )


def keyword_leaderboard(events: DataFrame, folder: str, size: int = 10) -> StreamJob:
    """Write a snapshot of the ``size`` most frequent keywords after each micro-batch.

    Counts never decrease, so only the previous top keywords and the updated ones need ranking.
    """
    schema = "keyword string, count bigint, position int"
    table = BatchTable(events.sparkSession, f"{folder}/board", schema)

    def update_leaderboard(batch_id: int, updates_df: DataFrame) -> None:
        candidates_df = updates_df.unionByName(
            table.read_batch(batch_id - 1).drop("position")
        )
        latest_counts = candidates_df.groupBy("keyword").agg(
            F.max("count").alias("count")
        )
        table.write(batch_id, get_top_keywords(latest_counts, size))

    counts = count_keywords(events)
    checkpoint_path = f"{folder}/progress"
    return StreamJob(
        counts,
        update_leaderboard,
        checkpoint_path,
        table.read_latest,
        "update",
        ROCKSDB_STATE_STORE_CONF,
    )


def _shift_timestamps(df: DataFrame, shift_micros: int, *columns: str) -> DataFrame:
    return df.withColumns(
        {c: timestamp_micros(unix_micros(c) + shift_micros) for c in columns}
    )


def _window_counts(events: DataFrame, size: timedelta, slide: timedelta) -> DataFrame:
    window = F.window("timestamp", to_interval_string(size), to_interval_string(slide))
    return (
        events.groupBy(window, "source")
        .count()
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "source",
            "count",
        )
    )
