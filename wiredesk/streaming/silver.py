"""Stream bronze rows into the silver and quarantine tables."""

from pyspark.sql import DataFrame

from wiredesk import schemas
from wiredesk.functions.rules import is_valid_for_silver
from wiredesk.functions.times import utc_date
from wiredesk.jobs.silver import select_invalid_rows
from wiredesk.session import cached
from wiredesk.sinks.batches import BatchTable
from wiredesk.streaming.first_seen import MicroBatch, first_seen_job
from wiredesk.streaming.job import StreamJob

_SILVER_SCHEMA = (
    "id string, arrival_seq bigint, headline string, source string, timestamp timestamp, "
    "event_date date"
)


def feed_silver(bronze: DataFrame, folder: str) -> StreamJob:
    """Append the first valid row for each id to ``silver`` and invalid rows to ``quarantine``."""
    spark = bronze.sparkSession
    silver_table = BatchTable(
        spark, f"{folder}/silver", _SILVER_SCHEMA, ("event_date",)
    )
    quarantine_table = BatchTable(
        spark, f"{folder}/quarantine", f"{schemas.BRONZE}, reasons string"
    )

    def write_batch(batch_id: int, batch: MicroBatch) -> None:
        with cached(batch.mixed):
            quarantine_table.write(batch_id, select_invalid_rows(batch.rows()))
            deduped_df = batch.firsts(["arrival_seq"]).withColumn(
                "event_date", utc_date("timestamp")
            )
            silver_table.write(batch_id, deduped_df.hint("rebalance", "event_date"))

    return first_seen_job(
        bronze,
        is_valid_for_silver(),
        write_batch,
        f"{folder}/progress",
        silver_table.read,
    )
