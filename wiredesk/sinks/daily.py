"""A date-partitioned table where each batch reads and rewrites only the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exists, lit

from wiredesk.functions.times import epoch_day
from wiredesk.session import cached
from wiredesk.sinks.batches import BatchTable
from wiredesk.sinks.table import create_empty_df

_INDEX_SCHEMA = "day bigint, first_day bigint, version int"


class DailyTable:
    """A table partitioned by the UTC date of ``until``. Rows may be intervals from ``since``.

    Each batch rewrites the affected partitions, then writes an index that maps every date to the
    batch holding its current rows. Readers use the latest index, so batch writes are atomic and
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        until: str,
        since: str | None = None,
    ):
        self._schema = schema
        self._until = until
        self._since = since or until
        self._rows = BatchTable(
            spark, f"{path}/rows", f"{schema}, day bigint", ("day",)
        )
        self._index = BatchTable(spark, f"{path}/index", _INDEX_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._rows_of(self._index.read_latest())

    def update(
        self,
        batch_id: int,
        days: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the partitions whose intervals overlap ``days``.

        ``days`` are days since the Unix epoch. Every row that ``transform`` returns must end on
        the date of one of those partitions or on one of the ``days``.
        """
        index_df = self._index.read_batch(batch_id - 1)
        days_array = lit(list(days)).cast("array<bigint>")
        is_affected = exists(
            days_array, lambda day: day.between(col("first_day"), col("day"))
        )
        updated_df = transform(self._rows_of(index_df.where(is_affected)))
        output_df = updated_df.withColumn("day", epoch_day(self._until))
        self._rows.write(batch_id, output_df.hint("rebalance", "day"))
        written_by_day = self._rows.read_batch(batch_id).groupBy("day")
        new_entries_df = written_by_day.agg(
            F.min(epoch_day(self._since)), lit(batch_id)
        )
        self._index.write(
            batch_id, index_df.where(~is_affected).union(new_entries_df).coalesce(1)
        )

    def increase(
        self, batch_id: int, increments_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Increment the stored counters, matching on ``keys``, which must include ``until``."""
        agg_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        ]

        def apply_increments(existing_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(increments_df).groupBy(*keys).agg(*agg_exprs)

        with cached(increments_df):
            self.update(
                batch_id,
                increments_df.agg(collect_set(epoch_day(self._until))).first()[0],
                apply_increments,
            )

    def _rows_of(self, index_df: DataFrame) -> DataFrame:
        spark, path = self._rows.spark, self._rows.path
        partition_dirs = [
            f"{path}/batch={entry.version}/day={entry.day}"
            for entry in index_df.collect()
        ]
        if not partition_dirs:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*partition_dirs)
