"""Measure a job's disk usage."""

import os
from contextlib import suppress
from pathlib import Path


def get_working_file_sizes(spark):
    """Return the size in bytes of each shuffle file and Parquet checkpoint file, keyed by path."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    root_dirs = [
        spark.conf.get("spark.checkpoint.dir"),
        *disk_block_manager.localDirsString(),
    ]
    sizes = {}
    for parent, _, names in (
        entry for root_dir in root_dirs for entry in os.walk(root_dir)
    ):
        for path in (
            Path(parent, name) for name in names if name.endswith((".data", ".parquet"))
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
