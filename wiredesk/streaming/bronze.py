"""Ingest events from the topic or archive files into bronze, without validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wiredesk import schemas
from wiredesk.functions.json_text import decode_utf8
from wiredesk.operators.decode import decode_records, with_fields
from wiredesk.session import cached
from wiredesk.sinks.batches import BatchTable
from wiredesk.sinks.table import Table, as_struct
from wiredesk.streaming.job import StreamJob

BRONZE_SCHEMA = f"{schemas.TOPIC_POSITION}, broker_time timestamp, {schemas.EVENT}"


def ingest_to_bronze(
    records: DataFrame,
    path: str,
    checkpoint_path: str,
    format: str = "parquet",
    added: str | None = None,
) -> StreamJob:
    """Decode each record and append the event, with its partition and offset, exactly once.

    ``added`` is DDL for extra fields, such as ``lang string, origin struct<hops bigint>``. It can be
    extended on restart: existing rows are not rewritten and read as null in the new columns.
    """
    extra_schema = as_struct(added) if added else StructType()
    decoded_df = decode_records(records).select(
        *as_struct(BRONZE_SCHEMA).names, "payload"
    )
    events = with_fields(decoded_df, decode_utf8(col("payload")), extra_schema).drop(
        "payload"
    )
    table = Table(records.sparkSession, path, events.schema, format=format)
    return StreamJob(events, table, checkpoint_path, table.read)


def load_archive(lines: DataFrame, folder: str) -> StreamJob:
    """Append events from ``stream_archive`` to ``bronze`` and malformed lines to ``bad_lines``."""
    spark = lines.sparkSession
    bronze_table = BatchTable(
        spark, f"{folder}/bronze", f"file_name string, {schemas.EVENT}"
    )
    bad_lines_table = BatchTable(
        spark, f"{folder}/bad_lines", "file_name string, line string"
    )
    is_malformed = ~col("is_object")

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df):
            bronze_table.write(batch_id, batch_df.where(~is_malformed))
            bad_lines_table.write(batch_id, batch_df.where(is_malformed))

    pruned_df = lines.withColumn("line", when(is_malformed, col("line")))
    return StreamJob(pruned_df, write_batch, f"{folder}/progress", bronze_table.read)
