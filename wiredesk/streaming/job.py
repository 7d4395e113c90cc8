"""Start, drain and supervise streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiredesk.session import overridden
from wiredesk.sinks.table import Table
from wiredesk.sources import files

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# For state that grows with the input and must not be limited by executor heap size.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem rename is atomic, and Spark's default manager forks a process per file.
_FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

BatchHandler = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its sink and checkpoint location (``progress``).

    ``sink`` is either a table to append to or an idempotent function that takes a batch id and a
    DataFrame. ``result`` reads the output written so far. ``settings`` are Spark configs for this
    query only; values already set on the session take precedence.
    """

    stream: DataFrame
    sink: Table | BatchHandler
    progress: str
    result: Callable[[], DataFrame]
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a trigger it runs until it is stopped."""
        spark = self.stream.sparkSession
        query_conf = {
            **(
                _FILESYSTEM_CHECKPOINT_CONF
                if files.is_local(spark, self.progress)
                else {}
            ),
            **self.settings,
        }
        missing_conf = {
            key: value
            for key, value in query_conf.items()
            if not spark.conf.get(key, None)
        }
        writer = self._writer().trigger(**trigger) if trigger else self._writer()
        with overridden(spark, missing_conf):
            return writer.start()

    def catch_up(self) -> "StreamJob":
        """Process all available data, then stop."""
        run_concurrently(self, availableNow=True)
        return self

    def has_begun(self) -> bool:
        """Return whether a previous run has already established the job's starting offsets."""
        spark = self.stream.sparkSession
        is_attached = files.exists(spark, f"{self.progress}/attached")
        return is_attached or bool(
            files.list_directory(spark, f"{self.progress}/commits")
        )

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.mode)
        writer = writer.option("checkpointLocation", self.progress)
        if isinstance(self.sink, Table):
            return writer.format(self.sink.format).option("path", self.sink.path)
        return writer.foreachBatch(self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables adaptive query execution (AQE), but the handler runs regular
        # batch queries, which need it to split large partitions and coalesce small ones.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.sink(batch_id, batch_df)


def attach_jobs(
    records: DataFrame,
    build_jobs: Callable[[DataFrame], Sequence[StreamJob]],
    from_latest: bool,
) -> Sequence[StreamJob]:
    """Build jobs over a stream. With ``from_latest``, new jobs skip the existing backlog.

    Restarts resume from the checkpoint, so data that arrives while a job is stopped is not lost.
    """
    spark = records.sparkSession
    if from_latest:
        # Run the same jobs with all rows filtered out, to commit the backlog with empty state.
        new_jobs = [
            job for job in build_jobs(records.where(lit(False))) if not job.has_begun()
        ]
        run_concurrently(*new_jobs, availableNow=True)
        for job in new_jobs:
            # An empty backlog commits no batch, so record the first run with a separate marker.
            files.make_directory(spark, f"{job.progress}/attached")
    return build_jobs(records)


def run_concurrently(*jobs: StreamJob, **trigger) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(**trigger))
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.2)
            ]
    finally:
        for query in queries:
            query.stop()
