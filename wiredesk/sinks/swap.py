"""Partition overwrites that a later run can resume after an interruption.

New partitions are fully written and then staged in ``_ready`` until each is moved into place. The
old ones are backed up in a hidden ``_replaced-*`` directory, which Spark readers ignore.
"""

from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

from wiredesk.sources import files


def replace_partitions(
    spark: SparkSession,
    path: str,
    partitions: Collection[str],
    write: Callable[[str], None],
) -> None:
    """Overwrite partitions with the data, if any, that ``write`` saves to a temporary path."""
    temp_dir = files.generate_unique_path(path, "_staged")
    write(temp_dir)
    for partition in partitions:
        files.make_directory(spark, f"{temp_dir}/{partition}")
    files.move(spark, temp_dir, get_staging_path(path))
    finish_replacing(spark, path)


def get_staging_path(path: str) -> str:
    """Return the staging directory for new partitions."""
    return f"{path}/_ready"


def list_staged_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the names of staged partitions that haven't been moved into place yet."""
    return [
        name
        for name in files.list_directory(spark, get_staging_path(path))
        if "=" in name
    ]


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Swap in the staged partitions, including any left by an interrupted run."""
    staging_dir = get_staging_path(path)
    if not files.exists(spark, staging_dir):
        return
    backup_dir = files.generate_unique_path(path, "_replaced")
    files.make_directory(spark, backup_dir)
    for partition in list_staged_partitions(spark, path):
        if files.exists(spark, f"{path}/{partition}"):
            files.move(spark, f"{path}/{partition}", f"{backup_dir}/{partition}")
        files.move(spark, f"{staging_dir}/{partition}", f"{path}/{partition}")
    files.move(spark, staging_dir, get_staging_path(backup_dir))
