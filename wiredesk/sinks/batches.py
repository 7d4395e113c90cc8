"""Tables with idempotent writes, identified by batch ID.

A batch is written to a hidden staging directory and then renamed to ``batch=N``, so it becomes
visible atomically to any Spark reader of the table's path. Like Spark's streaming checkpoints, this
requires a file system with atomic renames. IDs are consecutive from 0, like micro-batch IDs.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, when, zeroifnull
from pyspark.sql.types import StructType

from wiredesk.operators.dedup import get_first_per_key
from wiredesk.sinks.table import as_struct, format_options, create_empty_df
from wiredesk.sources import files

# Batches between full snapshots of a keyed table. This bounds how many a reader must merge.
FULL_COPY_EVERY = 16


@dataclass(frozen=True)
class BatchTable:
    """A sequence of batches, read as an append-only table or as successive snapshots."""

    spark: SparkSession
    path: str
    schema: str | StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, self._folder(batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        upper = 0
        while self.has(upper):
            upper = 2 * upper + 1
        return bisect_left(
            range(upper), True, lo=(upper + 1) // 2, key=lambda n: not self.has(n)
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. A single writer must own all batch IDs."""
        if self.has(batch_id):
            # A streaming query commits its state only if the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            files.move(self.spark, self._staged(df), self._folder(batch_id))

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and read it back."""
        batch_id = self.next_batch()
        files.move(self.spark, self._staged(df), self._folder(batch_id))
        return self.read_batch(batch_id)

    def add_once(
        self, idempotency_key: str | None, build_batch: Callable[[int], DataFrame]
    ) -> None:
        """Append ``build_batch(batch_id)`` unless a batch with this idempotency key exists.

        Intended for non-concurrent writers that don't coordinate batch IDs. A batch without a key
        is always appended.
        """
        idempotency_key = idempotency_key or uuid.uuid4().hex
        # Only the marker inside a batch confirms a commit. Attempted IDs just narrow the search.
        attempts_dir = f"{self.path}/_tried/{idempotency_key}"
        marker = f"_named-{idempotency_key}"
        candidate_dirs = (
            self._folder(int(batch_id))
            for batch_id in files.list_directory(self.spark, attempts_dir)
        )
        if any(
            files.exists(self.spark, f"{batch_dir}/{marker}")
            for batch_dir in candidate_dirs
        ):
            return
        batch_id = self.next_batch()
        staging_dir = self._staged(build_batch(batch_id))
        files.make_directory(self.spark, f"{staging_dir}/{marker}")
        files.make_directory(self.spark, f"{attempts_dir}/{batch_id}")
        files.move(self.spark, staging_dir, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.read_numbered().drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if the ID is negative."""
        return self.read_numbered([batch_id] if batch_id >= 0 else []).drop("batch")

    def read_latest(self) -> DataFrame:
        """Read the latest batch, which is the current state of a snapshot table."""
        return self.read_batch(self.next_batch() - 1)

    def read_numbered(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with their IDs in a ``batch`` column."""
        schema = StructType(list(as_struct(self.schema))).add("batch", "integer")
        if batch_ids is None:
            paths = [self.path] if self.has(0) else []
        else:
            paths = [self._folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return create_empty_df(self.spark, schema)
        options = {**format_options(self.format), "basePath": self.path}
        return self.spark.read.load(paths, self.format, schema, **options)

    def _staged(self, df: DataFrame) -> str:
        staging_dir = files.generate_unique_path(self.path, "_staged")
        writer = df.select(*as_struct(self.schema).names).write.format(self.format)
        writer.options(**format_options(self.format)).partitionBy(
            *self.partition_by
        ).save(staging_dir)
        return staging_dir

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key (including null keys), updated by upserts.

    A batch stores only its changed rows, and reads return the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ):
        self._batches = BatchTable(spark, path, as_struct(schema))
        self._keys = list(keys)
        self._values = [name for name in as_struct(schema).names if name not in keys]

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return self._batches.next_batch()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.read_before(self.next_batch())

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the state of the table before the given batch."""
        batch_ids = _batches_since_snapshot(batch_id)
        versions_df = self._batches.read_numbered(batch_ids)
        return (
            self._newest(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch")
        )

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. It is evaluated only once."""
        if batch_id and batch_id % FULL_COPY_EVERY == 0:
            existing_df = self._batches.read_numbered(_batches_since_snapshot(batch_id))
            new_df = updates_df.withColumn("batch", lit(batch_id)).select(
                *existing_df.columns
            )
            updates_df = self._newest(existing_df.union(new_df))
        self._batches.write(batch_id, updates_df)

    def increase(self, batch_id: int, increments_df: DataFrame) -> None:
        """Increment the stored counters. ``increments_df`` may have multiple rows per key."""
        existing_df = self._batches.read_numbered(_batches_since_snapshot(batch_id))
        combined_df = existing_df.unionByName(
            increments_df.select(*self._keys, *self._values), True
        )
        is_increment = isnull("batch")

        def compute_total(name: str) -> Column:
            return zeroifnull(max_by(name, "batch")) + F.sum(
                when(is_increment, col(name))
            )

        agg_exprs = [compute_total(name).alias(name) for name in self._values]
        totals_df = combined_df.groupBy(*self._keys).agg(
            *agg_exprs, bool_or(is_increment).alias("changed")
        )
        self.upsert(batch_id, totals_df.where("changed"))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_first_per_key(versions_df, self._keys, [-col("batch")]).drop("batch")


def _batches_since_snapshot(batch_id: int) -> range:
    """Return the batch IDs needed to reconstruct a keyed table's state before ``batch_id``."""
    return range(max(batch_id - 1, 0) // FULL_COPY_EVERY * FULL_COPY_EVERY, batch_id)
