"""Fail-fast reader that halts each partition at its first malformed record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from wiredesk.operators.decode import payload_line, with_raw_id
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise


def read_strictly(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the payloads before each partition's first malformed record as JSON Lines.

    ``output_dir`` must not exist. Returns the halt offset and record counts per partition. Halt
    offsets are computed by aggregation, so no single task has to scan a partition sequentially.
    """
    malformed_offset = when(~col("readable"), col("record_offset"))
    halt_offsets = (
        with_raw_id(records)
        .groupBy("partition_id")
        .agg(F.min(malformed_offset).alias("halted_offset"))
    )
    joined = lookup_join(records, materialise(halt_offsets, "halts"), "partition_id")
    is_before_halt = isnull("halted_offset") | (
        col("record_offset") < col("halted_offset")
    )
    joined.where(is_before_halt).select(payload_line()).write.text(output_dir)
    return joined.groupBy("partition_id").agg(
        count_if(is_before_halt).alias("records_read"),
        F.min("halted_offset").alias("halted_offset"),
        count_if(~is_before_halt).alias("records_left"),
    )
