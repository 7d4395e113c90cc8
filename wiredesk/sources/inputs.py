"""Readers for a directory of input tables, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wiredesk import schemas
from wiredesk.sources import files

SCHEMAS = {
    "ingest_requests": schemas.REQUEST,
    "topic_records": schemas.TOPIC_RECORD,
    "archive_lines": schemas.ARCHIVE_LINE,
    "bronze_news": schemas.BRONZE,
    "silver_history": schemas.SILVER,
    "labeled_headlines": schemas.LABELED_HEADLINE,
    "sentiment_lexicon": schemas.LEXICON,
    "ticker_symbols": schemas.LISTING,
}
_MIN_TASK_BYTES = 400_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from file footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in place as a stream."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning if needed so downstream parsing or scoring uses all cores."""
    return spread(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def stream_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Stream a table, repartitioning if needed for downstream parsing or scoring."""
    return spread(
        stream_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Stream a Parquet file or directory, including files added to the directory later."""
    if files.is_file(spark, path):
        # Spark's file stream source accepts a directory or a glob, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition only if the input is one file whose few row groups leave half the cores idle."""
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    max_tasks_by_size = files.size_in_bytes(spark, path) // _MIN_TASK_BYTES
    num_partitions = min(max_tasks_by_size, spark.sparkContext.defaultParallelism)
    needs_repartition = (
        num_partitions > 1 and 2 * files.row_groups(spark, path) <= num_partitions
    )
    return df.repartition(num_partitions) if needs_repartition else df
