"""Replay stored rows through a streaming job in batches, simulating their original arrival."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wiredesk.sinks.table import Table
from wiredesk.sources import files
from wiredesk.sources.inputs import stream_parquet
from wiredesk.streaming.job import StreamJob


class StreamInputDirectory:
    """A directory that serves as a streaming file source and accepts appended batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        files.make_directory(spark, path)
        self._table = Table(spark, path, schema)
        self.stream = stream_parquet(spark, path, schema)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the directory for the stream to read."""
        self._table.append(df)

    def play(self, batches: Sequence[DataFrame], job: StreamJob) -> DataFrame:
        """Run the job once per input batch, so each is one micro-batch, and return its result."""
        for batch_df in batches:
            self.deliver(batch_df)
            job.catch_up()
        return job.result()


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into half-open time ranges before, between and after the ``boundaries``."""
    time = col(time_col)
    middle_dfs = [
        df.where((time >= start) & (time < end)) for start, end in pairwise(boundaries)
    ]
    return [
        df.where(time < boundaries[0]),
        *middle_dfs,
        df.where(time >= boundaries[-1]),
    ]
