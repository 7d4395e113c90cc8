"""Archive the topic as JSON Lines, deduplicated by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiredesk import schemas
from wiredesk.operators.decode import payload_line, with_raw_id
from wiredesk.session import cached
from wiredesk.sinks.batches import BatchTable
from wiredesk.streaming.first_seen import MicroBatch, first_seen_job
from wiredesk.streaming.job import StreamJob

_TOPIC_ORDER = ("broker_time", "partition_id", "record_offset")


def archive_topic(records: DataFrame, folder: str) -> StreamJob:
    """Append the first parseable record for each raw id to ``lines``, preserving all its fields.

    The job's result is ``index``, which stores each line with its id, partition and offset.
    Records that are not JSON objects with an id are written to ``unreadable``.
    """
    spark = records.sparkSession
    position_ddl = schemas.TOPIC_POSITION
    lines_table = BatchTable(spark, f"{folder}/lines", "line string", format="text")
    index_table = BatchTable(
        spark, f"{folder}/index", f"id string, {position_ddl}, line string"
    )
    unreadable_table = BatchTable(
        spark, f"{folder}/unreadable", f"{position_ddl}, payload binary"
    )

    def write_batch(batch_id: int, batch: MicroBatch) -> None:
        with cached(batch.mixed):
            index_table.write(
                batch_id, batch.firsts(_TOPIC_ORDER).select("*", payload_line())
            )
            unreadable_table.write(batch_id, batch.rows().where(~col("readable")))
        lines_table.write(batch_id, index_table.read_batch(batch_id))

    parsed_df = with_raw_id(records.select(*_TOPIC_ORDER, "payload"))
    return first_seen_job(
        parsed_df, col("readable"), write_batch, f"{folder}/progress", index_table.read
    )
