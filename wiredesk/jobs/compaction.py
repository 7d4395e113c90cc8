"""Compaction of the small files that streaming appends create in bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from wiredesk.functions.times import utc_date
from wiredesk.jobs.silver import get_key_columns
from wiredesk.operators.dedup import exclude_existing_keys
from wiredesk.operators.ranking import with_global_row_number
from wiredesk.schemas import BRONZE, EVENT_FIELDS, TOPIC_POSITION
from wiredesk.session import overridden
from wiredesk.sinks.batches import BatchTable

TARGET_FILE_BYTES = 128 << 20


def merge_in_arrival_order(topic_events: DataFrame, after: int = 0) -> DataFrame:
    """Merge topic partitions into ``schemas.BRONZE`` rows, keeping their partition and offset.

    The broker timestamp is used as the ingestion time. Ties are broken by partition and offset.
    """
    events = topic_events.select(
        "broker_time", "partition_id", "record_offset", *EVENT_FIELDS
    )
    sort_keys = [unix_micros("broker_time"), col("partition_id"), col("record_offset")]
    return with_global_row_number(events, sort_keys).select(
        (col("position") + after).alias("arrival_seq"),
        col("broker_time").alias("ingested_at"),
        *EVENT_FIELDS,
        "partition_id",
        "record_offset",
    )


def compact(
    bronze: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append new rows to the compacted table, in files of up to about ``file_bytes``.

    Each run commits atomically, so any reader of the path sees each row exactly once, even after
    a failure or rerun. Rows keep their bronze key. Adaptive query execution writes one file per
    ingest date per run and splits oversized partitions. Returns the full compacted table.
    """
    has_arrival_seq = "arrival_seq" in bronze.columns
    schema = (
        f"{BRONZE}, {TOPIC_POSITION}" if "record_offset" in bronze.columns else BRONZE
    )
    target = BatchTable(
        bronze.sparkSession, path, f"{schema}, ingest_date date", ("ingest_date",)
    )
    new_rows = exclude_existing_keys(bronze, target.read(), get_key_columns(bronze))
    if not has_arrival_seq:
        new_rows = merge_in_arrival_order(
            new_rows, after=target.read().agg(F.max("arrival_seq")).first()[0] or 0
        )
    aqe_config = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
    }
    with_ingest_date = new_rows.withColumn("ingest_date", utc_date("ingested_at"))
    with overridden(bronze.sparkSession, aqe_config):
        rebalanced = with_ingest_date.hint("rebalance", "ingest_date")
        target.add(rebalanced.sortWithinPartitions("ingest_date", "arrival_seq"))
    return target.read()
