"""Co-locate pairs of large values with disk usage proportional to the values, not the pairs.

Cells are partitioned into blocks. A tile holds the pairs between two blocks and receives each
required value once. Tiles are shuffled in waves, each about the total size of the values, and each
wave's shuffle files are cleaned up before the next wave starts.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    shiftright,
    struct,
)

from wiredesk.operators.ranking import with_global_row_number
from wiredesk.operators.skew import lookup_join
from wiredesk.session import MIN_WAVE_BYTES, eager_shuffle_cleanup, overridden
from wiredesk.sources.files import materialise, new_workspace

_MAX_TILE_BYTES = 32 << 20
# By default, Parquet reads and writes hundreds or thousands of rows at a time, regardless of size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
}


def apply_to_pairs(
    values: DataFrame,
    pairs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile and return the materialised results.

    ``values`` has one binary ``value`` per ``cell``, and ``pairs`` refers to cells ``a`` and ``b``.
    A tile has rows of ``cell``, ``value`` and ``partners``. For each pair, ``b`` is listed in the
    partners of ``a`` in exactly one tile, which also contains a row for ``b``.
    """

    def process_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(tile)

    spark = values.sparkSession
    output_dir = new_workspace(spark, "tiles")
    with eager_shuffle_cleanup(spark):
        with overridden(spark, _LARGE_ROW_PARQUET_OPTIONS):
            values = materialise(values, "values")
            sizes = values.select("cell", octet_length("value").alias("bytes"))
            sizes = materialise(sizes, "sizes")
        value_bytes = _total_bytes(sizes)
        wave_bytes = max(value_bytes, MIN_WAVE_BYTES.get(spark))
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(wave_bytes / _MAX_TILE_BYTES),
        )
        num_blocks = math.ceil(2 * num_tasks * value_bytes / wave_bytes)
        routes = materialise(_assign_cells_to_tiles(sizes, pairs, num_blocks), "routes")
        num_waves = math.ceil(_total_bytes(routes.join(sizes, "cell")) / wave_bytes)
        partition_id = (
            (floor(col("tile") / num_waves) % (2 * num_tasks)).cast("int").alias("task")
        )
        for wave in range(num_waves):
            wave_routes = routes.where(col("tile") % num_waves == wave).groupBy("cell")
            wave_routes = wave_routes.agg(
                collect_list(struct(partition_id, "tile", "partners")).alias("routes")
            )
            with overridden(spark, _LARGE_ROW_PARQUET_OPTIONS):
                routed = lookup_join(values, wave_routes, "cell").select(
                    "cell", "value", inline("routes")
                )
                tiles = routed.repartitionById(2 * num_tasks, "task").groupBy(
                    "task", "tile"
                )
                tiles.applyInArrow(process_tile, schema).write.parquet(
                    f"{output_dir}/{wave}"
                )
    return spark.read.schema(schema).parquet(output_dir, recursiveFileLookup=True)


def _total_bytes(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("bytes")).first()[0] or 1


def _assign_cells_to_tiles(
    sizes: DataFrame, pairs: DataFrame, num_blocks: int
) -> DataFrame:
    """Return one row per ``tile`` and required ``cell``, with its ``partners`` in that tile."""
    ranked = with_global_row_number(sizes, [-col("bytes"), col("cell")])
    # Assign cells in serpentine order by size to roughly balance bytes across blocks.
    cycle_offset = (col("position") - 1) % (2 * num_blocks)
    cell_blocks = ranked.select(
        "cell", least(cycle_offset, 2 * num_blocks - 1 - cycle_offset).cast("long")
    )
    for side in "ab":
        pairs = pairs.join(cell_blocks.toDF(side, f"block_{side}"), side)
    low = least("block_a", "block_b")
    high = greatest("block_a", "block_b")
    # Number tiles by diagonal to spread the small within-block tiles across waves.
    diagonal = num_blocks - 1 - (high - low)
    pairs = pairs.withColumn("tile", shiftright(diagonal * (diagonal + 1), 1) + low)
    endpoints = pairs.select("tile", "a", "b").union(
        pairs.select("tile", "b", lit(None))
    )
    return (
        endpoints.groupBy("tile", "a")
        .agg(collect_list("b"))
        .toDF("tile", "cell", "partners")
    )
