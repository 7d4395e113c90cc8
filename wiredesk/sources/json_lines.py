"""JSON Lines I/O for raw archives, which may contain malformed lines, and validated events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nvl,
    replace,
    struct,
    trim,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from wiredesk import schemas
from wiredesk.operators.decode import decode_events
from wiredesk.sinks.batches import BatchTable
from wiredesk.sinks.table import create_empty_df
from wiredesk.sources import files


@dataclass(frozen=True)
class EventFolder:
    """A JSON Lines directory of accepted events that the gateway can use instead of a topic."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all published events."""
        return self._table().read()

    def publish(self, events_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Append events unless a batch with this idempotency key was already published."""
        self._table().add_once(idempotency_key, lambda batch_id: events_df)

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self.path, schemas.EVENT, format="json")


def write_partitioned_archive(lines_df: DataFrame, archive_dir: str) -> None:
    """Write ``schemas.ARCHIVE_LINE`` rows as JSON Lines in a new directory.

    Each file becomes a ``file_name=NAME`` partition of ordered part files, so that large files
    can be processed in parallel.
    """
    partitioned_df = lines_df.repartitionByRange("file_name", "line_no")
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line"
    )
    sorted_df.write.partitionBy("file_name").text(archive_dir)


def read_partitioned_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``write_partitioned_archive`` output. Sorting by ``line_no`` restores line order."""
    if not _is_partitioned_archive(spark, archive_dir):
        return create_empty_df(
            spark, "file_name string, line_no struct<part string>, line string"
        )
    text_df = spark.read.schema("value string, file_name string").text(
        archive_dir, lineSep="\n"
    )
    sort_key = struct(
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    lines_df = text_df.select(nvl("file_name", lit("")), sort_key, "value")
    return lines_df.toDF("file_name", "line_no", "line")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decode each non-blank line under a directory, keeping its ``file_name`` and ``line``.

    The files are read as text and then decoded with the event schema, because Spark's JSON
    reader expands a top-level array into multiple rows and parses timestamps leniently.
    """
    return _read_json_events(spark, spark.read, archive_dir)


def stream_archive(spark: SparkSession, archive_dir: str, **options: str) -> DataFrame:
    """Stream the same rows as ``read_archive`` as files arrive in the directory."""
    return _read_json_events(spark, spark.readStream.options(**options), archive_dir)


def _is_partitioned_archive(spark: SparkSession, archive_dir: str) -> bool:
    return files.glob_exists(spark, f"{archive_dir}/file_name=*/*")


def _read_json_events(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, archive_dir: str
) -> DataFrame:
    if _is_partitioned_archive(spark, archive_dir):
        text_df = reader.schema("value string, file_name string").text(
            archive_dir, lineSep="\n"
        )
        # Spark reads an empty partition value back as null.
        file_name = nvl("file_name", lit(""))
    else:
        text_df = reader.text(archive_dir, lineSep="\n", recursiveFileLookup=True)
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = text_df.select(file_name.alias("file_name"), col("value").alias("line"))
    return decode_events(lines_df.where(trim("line") != ""), col("line"))
