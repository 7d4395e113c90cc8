"""Hadoop file system helpers and scratch storage shared by all executors.

Nothing here, or anywhere else in the package, deletes a file.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wiredesk.session import overridden

_SHARED_FOLDER = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than HDFS or an object store."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_or_create_marker(
    spark: SparkSession, folder: str, choose: Callable[[], object]
) -> str:
    """Return a short value persisted as a subdirectory name, set by ``choose`` on first use."""
    if not list_directory(spark, folder):
        make_directory(spark, f"{folder}/{choose()}")
    return min(list_directory(spark, folder))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The destination must not exist, but its parent must."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(
            f"Could not move {path} to {new_path}; is another writer at work?"
        )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def generate_unique_path(folder: str, label: str) -> str:
    """Return a unique path in ``folder``. Spark readers skip it if ``label`` starts with ``_``."""
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def new_workspace(spark: SparkSession, label: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out.
    """
    root = spark.conf.get(_SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {_SHARED_FOLDER} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="wiredesk-")
        spark.sparkContext.setCheckpointDir(root)
    return generate_unique_path(root, label)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BucketedRows:
    """Two views of the same files, hash-bucketed by a key.

    Joining ``in_place`` on that key avoids a shuffle, but is limited to one task per bucket.
    ``rows`` has no bucketing metadata and is shuffled like any other table.
    """

    rows: DataFrame
    in_place: DataFrame
    buckets: int


def materialise_in_buckets(
    df: DataFrame, label: str, key: str, num_buckets: int
) -> BucketedRows:
    """Materialise ``df``, bucketed by ``key``.

    After ``repartition(num_buckets, key)``, each task writes one file.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    table_name = f"wiredesk_{uuid.uuid4().hex}"
    with overridden(
        spark, {"spark.sql.sources.bucketing.maxBuckets": str(num_buckets)}
    ):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=path
        )
        try:
            bucketed_df = spark.table(table_name)
        finally:
            # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
            spark.sql(f"DROP TABLE {table_name}")
    return BucketedRows(
        spark.read.schema(df.schema).parquet(path), bucketed_df, num_buckets
    )
