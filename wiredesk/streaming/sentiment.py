"""Score the sentiment of streaming headlines to show which sources are bullish or bearish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from wiredesk import schemas
from wiredesk.operators.decode import decode_records
from wiredesk.operators.python_scorer import PythonScorer
from wiredesk.operators.sentiment import Scorer
from wiredesk.sinks.batches import BatchTable, KeyedTable
from wiredesk.streaming.counts import upsert_job
from wiredesk.streaming.job import StreamJob

_KEYS = ("source", "sentiment")


def sentiment_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the running counts table that each job in this module maintains under ``folder``."""
    schema = "source string, sentiment string, count bigint"
    return KeyedTable(spark, f"{folder}/counts", schema, _KEYS)


def sentiment_by_source(records: DataFrame, scorer: Scorer, folder: str) -> StreamJob:
    """Maintain running counts per source and sentiment, including late and malformed records.

    Counts are stored in the table rather than the state store, so the scorer can change on restart.
    """
    events = decode_records(records).select("source", "headline")
    counts_table = sentiment_counts_table(records.sparkSession, folder)

    def update_counts(batch_id: int, batch_df: DataFrame) -> None:
        counts_table.increase(batch_id, scorer.label(batch_df).groupBy(*_KEYS).count())

    return StreamJob(events, update_counts, f"{folder}/progress", counts_table.read)


def sentiment_with_failures(
    records: DataFrame, scorer: PythonScorer, folder: str
) -> StreamJob:
    """Maintain running counts per source and sentiment using a Python model.

    Rows that fail scoring count as neutral and are also reported in ``failures``.
    """
    labelled_df = scorer.label(decode_records(records).select("source", "headline"))
    counts = labelled_df.groupBy(*_KEYS).agg(
        count("*").alias("count"), count_if("failed").alias("failures")
    )
    return upsert_job(counts, _KEYS, folder)


def label_events(records: DataFrame, scorer: Scorer, folder: str) -> StreamJob:
    """Append each decoded event with its sentiment to ``events`` and update the running counts.

    Counts are computed from the written batch, so each headline is scored only once.
    """
    spark = records.sparkSession
    schema = f"{schemas.TOPIC_POSITION}, {schemas.EVENT}, sentiment string"
    events_table = BatchTable(spark, f"{folder}/events", schema)
    counts_table = sentiment_counts_table(spark, folder)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        events_table.write(batch_id, scorer.label(batch_df))
        counts_table.increase(
            batch_id, events_table.read_batch(batch_id).groupBy(*_KEYS).count()
        )

    events = decode_records(records).select(
        "partition_id", "record_offset", *schemas.EVENT_FIELDS
    )
    return StreamJob(events, write_batch, f"{folder}/progress", events_table.read)
