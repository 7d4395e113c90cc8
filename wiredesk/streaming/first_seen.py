"""Exact, deterministic streaming deduplication by id, with no watermark.

``dropDuplicates`` keeps an arbitrary row per batch and shuffles all rows for an id to one task.
Here the state store holds only a count per id, pre-aggregated before the shuffle, and the input
rows bypass the aggregation. An id is new when its count in the batch equals its running total, so
the cost of a batch is independent of the number of ids already seen.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, nvl, when

from wiredesk.operators.dedup import build_sort_struct
from wiredesk.streaming.job import ROCKSDB_STATE_STORE_CONF, StreamJob


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch together with the running counts needed to deduplicate it by id."""

    #: The input rows, plus a row with the running total ``_ever`` for each of their repeated ids.
    mixed: DataFrame
    claims: Column

    def rows(self) -> DataFrame:
        """Return all input rows in the batch."""
        return self.mixed.where(isnull("_ever")).drop("_ever")

    def firsts(self, order_by: Sequence[str]) -> DataFrame:
        """Return the first eligible row by ``order_by`` for each id no earlier batch counted."""
        is_input_row = isnull("_ever")
        first_row = F.min(
            when(is_input_row, build_sort_struct(self.rows().columns, ["id"], order_by))
        )
        is_new = count_if(is_input_row) == nvl(F.max("_ever"), lit(1))
        by_id = self.mixed.where(~is_input_row | self.claims).groupBy("id")
        agg_df = by_id.agg(first_row.alias("_first"), is_new.alias("_new"))
        return agg_df.where("_new").select("id", "_first.*")


def first_seen_job(
    stream: DataFrame,
    is_eligible: Column,
    batch_handler: Callable[[int, MicroBatch], None],
    checkpoint_path: str,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each micro-batch to ``batch_handler``.

    Rows matching ``is_eligible`` mark their id as seen. A null id is treated like any other.
    """
    totals_df = stream.where(is_eligible).groupBy("id").agg(count("*").alias("_ever"))
    combined_df = stream.unionByName(
        totals_df.where("_ever > 1"), allowMissingColumns=True
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_handler(batch_id, MicroBatch(batch_df, is_eligible))

    return StreamJob(
        combined_df,
        process_batch,
        checkpoint_path,
        read_result,
        "update",
        ROCKSDB_STATE_STORE_CONF,
    )
