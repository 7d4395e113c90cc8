"""SparkSession helpers and the size thresholds used to select execution strategies."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class Limit:
    """A size threshold, overridable in the Spark config. It affects query plans, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table.
MAX_BROADCAST_ROWS = Limit("spark.wiredesk.maxBroadcastRows", 20_000)
MAX_BROADCAST_BYTES = Limit("spark.wiredesk.maxBroadcastBytes", 16 << 20)
# A group with fewer rows than this is never split across tasks.
MIN_SLICE_ROWS = Limit("spark.wiredesk.minSliceRows", 100_000)
# Maximum number of graph edges that one task holds in memory.
MAX_TASK_EDGES = Limit("spark.wiredesk.maxTaskEdges", 500_000)
# A shuffle of fewer bytes than this is never split into multiple passes.
MIN_WAVE_BYTES = Limit("spark.wiredesk.minWaveBytes", 32 << 20)


def build_session(
    app_name: str = "wiredesk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the project defaults. Jobs also run in any session or time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it ends."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost cache blocks are recomputed.

    ``fill`` populates the cache eagerly. Otherwise, two branches of one query would race to do so.
    """
    # The rows are read only once or twice, so compression isn't worth the overhead.
    with overridden(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            rows.persist()
            if fill:
                rows.count()
            yield rows
        finally:
            rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results.

    Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
