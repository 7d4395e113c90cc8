"""Reconcile the request stream with the topic stream to alert on undelivered events."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from wiredesk.functions.times import MINUTE, to_micros
from wiredesk.operators.admission import is_valid, validate, with_uuid
from wiredesk.operators.ordered import OrderedGroups, last_before
from wiredesk.sinks.batches import BatchTable
from wiredesk.sinks.table import create_empty_df
from wiredesk.streaming.job import StreamJob

# Each row is either a valid request or a topic record; `at` is its time in epoch microseconds.
_ARRIVAL_SCHEMA = (
    "id string, at bigint, request_id bigint, partition_id bigint, record_offset bigint"
)
_DELIVERY_STATUS_SCHEMA = (
    "request_id bigint, id string, delivered_at timestamp, overdue boolean"
)
_MAX_TIMESTAMP = 1 << 62


class DeliveryMatch:
    """Emits one delivery status per valid request: when its UUID reached the topic, or overdue.

    A request stays pending until all of the topic's ``partitions`` have advanced past its deadline,
    or until ``close`` is called. Records must arrive in broker time order within each partition.
    Any record advances its partition's watermark, so heartbeats keep an idle partition from
    blocking output.

    All input is logged, so requests are matched correctly no matter how late they arrive.
    Spark's stream-stream join would drop late requests, and would produce the cross product of
    requests and records for a hot key.
    """

    def __init__(
        self,
        requests: DataFrame,
        records: DataFrame,
        partitions: Collection[int],
        folder: str,
        timeout: timedelta = 10 * MINUTE,
    ):
        spark = requests.sparkSession
        self._wait = to_micros(timeout)
        self._partitions = set(partitions)
        self._arrivals = BatchTable(spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA)
        self._clocks = BatchTable(
            spark, f"{folder}/clocks", "partition_id bigint, at bigint"
        )
        self._waiting = BatchTable(spark, f"{folder}/waiting", _ARRIVAL_SCHEMA)
        self._verdicts = BatchTable(
            spark, f"{folder}/verdicts", _DELIVERY_STATUS_SCHEMA
        )
        self._last_verdicts = BatchTable(
            spark, f"{folder}/last_verdicts", _DELIVERY_STATUS_SCHEMA
        )

        valid_df = validate(requests).where(is_valid())
        arrivals_df = valid_df.select(
            "id", unix_micros("received_at").alias("at"), "request_id"
        )
        arrivals_df = arrivals_df.unionByName(
            with_uuid(records).select(
                "id",
                unix_micros("broker_time").alias("at"),
                "partition_id",
                "record_offset",
            ),
            allowMissingColumns=True,
        )
        self.job = StreamJob(
            arrivals_df, self._advance, f"{folder}/progress", self.verdicts
        )

    def close(self) -> "DeliveryMatch":
        """Signal end of input: process the remaining data and resolve all pending requests."""
        self.job.catch_up()
        self._last_verdicts.write(0, self._judge(self._waiting.read_latest()))
        return self

    def verdicts(self) -> DataFrame:
        """Return the delivery statuses emitted so far."""
        return self._verdicts.read().union(self._last_verdicts.read())

    def _advance(self, batch_id: int, batch_df: DataFrame) -> None:
        if self._last_verdicts.has(0):
            raise ValueError("More input arrived after the match was closed.")
        self._arrivals.write(batch_id, batch_df)
        arrivals_df = self._arrivals.read_batch(batch_id)
        records = arrivals_df.where(isnull("request_id")).select("partition_id", "at")
        by_partition = records.union(self._clocks.read_batch(batch_id - 1)).groupBy(
            "partition_id"
        )
        self._clocks.write(batch_id, by_partition.agg(F.max("at").alias("at")))
        partition_watermarks = dict.fromkeys(self._partitions, -_MAX_TIMESTAMP)
        partition_watermarks.update(self._clocks.read_batch(batch_id).collect())
        watermark = min(partition_watermarks.values(), default=-_MAX_TIMESTAMP)

        previous_pending_df = self._waiting.read_batch(batch_id - 1)
        pending_df = arrivals_df.where(isnotnull("request_id")).union(
            previous_pending_df
        )
        is_past_deadline = col("at") < watermark - self._wait
        self._verdicts.write(batch_id, self._judge(pending_df.where(is_past_deadline)))
        self._waiting.write(batch_id, pending_df.where(~is_past_deadline))

    def _judge(self, requests: DataFrame) -> DataFrame:
        """Match each request to the next record with its id, in one reverse-chronological scan."""
        start_micros, end_micros = requests.agg(
            F.min("at"), F.max("at") + self._wait
        ).first()
        if start_micros is None:
            return create_empty_df(requests.sparkSession, _DELIVERY_STATUS_SCHEMA)
        arrivals_df = requests.union(self._records_between(start_micros, end_micros))
        # Records have a null request_id, so they sort before requests with the same timestamp.
        order_by = [
            -col("at"),
            *map(col, ["request_id", "partition_id", "record_offset"]),
        ]
        next_record_time = last_before(when(isnull("request_id"), col("at")))
        scanned_df = (
            OrderedGroups(arrivals_df, ["id"], order_by)
            .scan(seen=next_record_time)
            .rows()
        )
        delivered_at = when(
            col("seen") - col("at") <= self._wait, timestamp_micros("seen")
        )
        return scanned_df.where(isnotnull("request_id")).select(
            "request_id",
            "id",
            delivered_at.alias("delivered_at"),
            delivered_at.isNull().alias("overdue"),
        )

    def _records_between(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read the logged records in a time range, skipping batches that ended well before it."""
        num_batches = self._arrivals.next_batch()
        lookback = 1
        while lookback < num_batches and self._had_reached(
            num_batches - lookback - 1, start_micros
        ):
            lookback *= 4
        recent_df = self._arrivals.read_numbered(
            range(max(num_batches - lookback, 0), num_batches)
        ).drop("batch")
        is_record = isnull("request_id") & isnotnull("id")
        return recent_df.where(is_record & col("at").between(start_micros, end_micros))

    def _had_reached(self, batch_id: int, time_micros: int) -> bool:
        return (
            not self._clocks.read_batch(batch_id)
            .where(col("at") >= time_micros)
            .isEmpty()
        )
