"""A plain path-based table, readable by any Spark job."""

import re
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from wiredesk.functions.json_text import LOSSLESS_JSON_OPTIONS
from wiredesk.operators.dedup import exclude_existing_keys, exclude_existing_rows
from wiredesk.sinks import swap
from wiredesk.sources import files

# All part files from one Spark write share a UUID. Files with other names have no write ID.
_WRITE_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})[^/]*$"


def as_struct(schema: str | StructType) -> StructType:
    """Return the schema as a StructType."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    null_struct = lit(None).cast(as_struct(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def format_options(format: str) -> dict[str, str]:
    """Return the reader and writer options for a lossless round trip in this format."""
    return LOSSLESS_JSON_OPTIONS if format == "json" else {}


@dataclass(frozen=True)
class Table:
    """A table with one writer at a time, optionally partitioned by a date column.

    ``format`` is any Spark data source, such as ``parquet``, ``json`` or, if installed,
    ``delta``.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    date_column: str | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists, which is true once a write has started."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist.

        An interrupted partition overwrite is read as if it had completed.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.format).options(
            **format_options(self.format)
        )
        # Delta stores its own schema and rejects a user-specified one.
        df = (reader if self.format == "delta" else reader.schema(self.schema)).load(
            self.path
        )
        staged_partitions = swap.list_staged_partitions(self.spark, self.path)
        if not staged_partitions:
            return df
        staging_dir = swap.get_staging_path(self.path)
        is_replaced = col(self.date_column).isin(
            [name.partition("=")[2] for name in staged_partitions]
        )
        staged_df = reader.load(
            [f"{staging_dir}/{name}" for name in staged_partitions],
            basePath=staging_dir,
        )
        return df.where(~is_replaced).unionByName(staged_df)

    def added_later(self) -> Column:
        """Return a predicate for later reads, true for rows in files written after this call."""
        write_ids = {
            "".join(re.findall(_WRITE_ID_PATTERN, path))
            for path in self.read().inputFiles()
        }
        return ~regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1).isin(
            sorted(write_ids)
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Fails if the directory already exists."""
        self._writer(self._arranged(df)).save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        # With Hadoop's default attempt ID, task output left behind by a killed job would be
        # committed along with this job's output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1
        }
        self._writer(self._arranged(df)).mode("append").save(
            self.path, **attempt_options
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str] | None) -> None:
        """Append only rows whose keys aren't in the table yet, making the write idempotent.

        Without keys, entire rows are compared, taking duplicate counts into account.
        """
        if self.exists():
            self.finish_replacing()
            existing_df = self.read()
            df = (
                exclude_existing_keys(df, existing_df, keys)
                if keys
                else exclude_existing_rows(df, existing_df)
            )
        self.append(df)

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given date partitions with ``df``, leaving other partitions untouched.

        All new partitions are fully written before any is swapped in, so ``df`` may be derived
        from this table. The old partitions are backed up in a hidden ``_replaced-*`` directory.
        """
        writer = self._writer(
            self._arranged(df.where(col(self.date_column).isin(*dates)))
        )
        if self.format == "delta":
            date_literals = ", ".join(f"'{day}'" for day in dates)
            writer = writer.option(
                "replaceWhere", f"{self.date_column} IN ({date_literals})"
            )
            writer.mode("overwrite").save(self.path)
            return
        partitions = [f"{self.date_column}={day}" for day in dates]
        swap.replace_partitions(self.spark, self.path, partitions, writer.save)

    def finish_replacing(self) -> None:
        """Swap in partitions staged by ``replace_dates``, including any from an interrupted run."""
        swap.finish_replacing(self.spark, self.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by date to avoid small files and skew."""
        df = df.select(*as_struct(self.schema).names)
        return df.hint("rebalance", self.date_column) if self.date_column else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**format_options(self.format))
        return writer.partitionBy(self.date_column) if self.date_column else writer


def stored(df: DataFrame, path: str, date_column: str | None = None) -> DataFrame:
    """Write ``df`` as a new table and read it back, preserving column order."""
    table = Table(df.sparkSession, path, df.schema, date_column)
    table.create(df)
    return table.read().select(*df.columns)
