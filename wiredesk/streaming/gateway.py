"""Streaming request gateway. Accepted ids are tracked in Spark's state store."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from wiredesk.functions.times import HOUR, period_start
from wiredesk.jobs.gateway import DecisionLog, Publisher
from wiredesk.operators import admission
from wiredesk.session import cached
from wiredesk.sinks.daily import DailyTable
from wiredesk.streaming.first_seen import MicroBatch, first_seen_job
from wiredesk.streaming.job import StreamJob

_KEYS = ("agent", "hour_start")


class StreamingGateway(DecisionLog):
    """Responds to requests, publishes accepted events and updates counters in a single ``job``.

    Batch ids come from the streaming query, so its batches are stored separately from those of a
    batch gateway.
    """

    def __init__(self, requests: DataFrame, publisher: Publisher, folder: str):
        super().__init__(requests.sparkSession, f"{folder}/live", publisher)
        validated_df = admission.clear_valid_bodies(admission.validate(requests))
        is_valid = admission.is_valid()
        checkpoint_path = f"{folder}/live/progress"
        self.job = first_seen_job(
            validated_df, is_valid, self._answer, checkpoint_path, self.replies
        )

    def _answer(self, batch_id: int, batch: MicroBatch) -> None:
        with cached(batch.mixed):
            self._checked.write(batch_id, batch.rows())
            pruned_batch = replace(
                batch, mixed=batch.mixed.drop("body", "headline", "source", "agent")
            )
            accepted_df = pruned_batch.firsts(["request_id"])
            self._duplicates.write(
                batch_id, admission.find_duplicate_requests(batch.rows(), accepted_df)
            )
        self._carry_out(batch_id)


def live_counters(requests: DataFrame, folder: str) -> StreamJob:
    """Maintain the four counters per agent and hour. Each id is accepted once across all agents."""
    schema = f"agent string, hour_start timestamp, {admission.COUNTERS}"
    table = DailyTable(
        requests.sparkSession, f"{folder}/counters", schema, "hour_start"
    )
    validated_df = admission.validate(requests).select(
        "request_id",
        "agent",
        period_start("received_at", HOUR).alias("hour_start"),
        when(admission.is_valid(), col("id")).alias("id"),
    )

    def update_counters(batch_id: int, batch: MicroBatch) -> None:
        with cached(batch.mixed, fill=True):
            accepted_df = batch.firsts(["request_id"]).withColumn("won", lit(True))
            combined_df = batch.rows().unionByName(
                accepted_df, allowMissingColumns=True
            )
            counters = admission.counters(
                count_if(isnull("won")), count("won"), count_if(isnull("id"))
            )
            table.increase(batch_id, combined_df.groupBy(*_KEYS).agg(*counters), _KEYS)

    return first_seen_job(
        validated_df, isnotnull("id"), update_counters, f"{folder}/progress", table.read
    )
