"""Streaming deduplication within a bounded event-time horizon."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros, unix_millis

from wiredesk import schemas
from wiredesk.functions.times import to_micros
from wiredesk.operators.dedup import get_first_per_key
from wiredesk.sinks.batches import BatchTable
from wiredesk.streaming.counts import WATERMARK_DELAY
from wiredesk.streaming.job import StreamJob

_NO_WATERMARK = -(1 << 62)


def dedup_within(
    bronze: DataFrame, folder: str, horizon: timedelta = WATERMARK_DELAY
) -> StreamJob:
    """Append the first row to arrive for each id, with its ``batch``. Ids expire after ``horizon``.

    The watermark is the maximum timestamp of earlier batches, in whole milliseconds, minus the
    horizon. Rows at or before it are dropped, as are rows with a null id or timestamp. This follows
    ``dropDuplicatesWithinWatermark``, except that the retained row is deterministic and duplicates
    of a hot key are pre-aggregated before the shuffle.

    Ids are not stored as state. They are read from the output batches that are still within the
    horizon, so the state only tracks those batches and the watermark.
    """
    spark = bronze.sparkSession
    horizon_micros = to_micros(horizon)
    output_table = BatchTable(
        spark, f"{folder}/events", f"arrival_seq bigint, {schemas.EVENT}"
    )
    # Expiry time of each output batch. The row with a null `number` holds the watermark.
    state_table = BatchTable(spark, f"{folder}/memory", "number int, until bigint")
    event_micros = unix_micros("timestamp")

    def deduplicate_batch(batch_id: int, batch_df: DataFrame) -> None:
        previous_state_df = state_table.read_batch(batch_id - 1)
        expiry_by_batch = dict(previous_state_df.collect())
        watermark = expiry_by_batch.pop(None, _NO_WATERMARK)
        recent_df = output_table.read_numbered(
            i for i in expiry_by_batch if expiry_by_batch[i] > watermark
        )
        deduped_df = get_first_per_key(
            batch_df.where(event_micros > watermark), ["id"], ["arrival_seq"]
        )
        output_table.write(
            batch_id,
            deduped_df.join(
                recent_df.where(event_micros > watermark - horizon_micros),
                "id",
                "left_anti",
            ),
        )

        watermark_df = batch_df.select(
            lit(None), unix_millis("timestamp") * 1000 - horizon_micros
        )
        expiry_df = output_table.read_batch(batch_id).select(
            lit(batch_id), event_micros + horizon_micros
        )
        state_df = (
            previous_state_df.where(col("until") >= watermark)
            .union(watermark_df)
            .union(expiry_df)
        )
        state_table.write(
            batch_id, state_df.groupBy("number").agg(F.max("until").alias("until"))
        )

    valid_df = bronze.where(isnotnull("id") & isnotnull("timestamp"))
    events = valid_df.select("arrival_seq", *schemas.EVENT_FIELDS)
    return StreamJob(
        events, deduplicate_batch, f"{folder}/progress", output_table.read_numbered
    )
