"""Hot key detection and skew-aware joins.

Hot keys are detected by sampling. The sample only affects partitioning: every row is processed,
and results are exact regardless of which rows are sampled.
"""

import uuid
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wiredesk.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    parallelism,
)

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys; ``how`` is ``inner`` or ``left``.

    The lookup table is broadcast if it is within the broadcast limits. Otherwise hot keys are
    salted and their lookup rows are replicated once per salt value. Both inputs are scanned more
    than once, so they should be cheap to read.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)

    key_hash = group_hash([join_key])
    hot_hashes = sorted(
        {value for value, _ in sample_slice_boundaries(df, key_hash, struct(key_hash))}
    )
    if not hot_hashes:
        return df.join(lookup_df, join_key, how)
    is_hot = key_hash.isin(hot_hashes)
    salt_col = f"salt_{uuid.uuid4().hex}"
    num_salts = _SLICES_PER_TASK * parallelism(df.sparkSession)
    # Derive the salt from the row so it is deterministic across task retries. Cast the row to a
    # string first because Spark cannot hash map columns.
    row_salt = pmod(F.hash(struct("*").cast("string")), lit(num_salts))
    salted = df.withColumn(salt_col, when(is_hot, row_salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [join_key, salt_col], how).drop(salt_col)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within both the row and byte limits for broadcasting."""
    spark = df.sparkSession
    max_rows = MAX_BROADCAST_ROWS.get(spark)
    row_sizes = df.select(octet_length(to_json(struct("*")))).take(max_rows + 1)
    return len(row_sizes) <= max_rows and sum(
        row[0] for row in row_sizes
    ) <= MAX_BROADCAST_BYTES.get(spark)


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. With no keys, all rows get the same hash."""
    return xxhash64(lit(0), *keys)


def sample_slice_boundaries(
    df: DataFrame, group_key: Column, sort_key: Column
) -> list[tuple[int, str]]:
    """Return sorted (group key, JSON sort key) boundaries that split hot groups into even slices.

    A group is hot if it has more than one task's share of the rows. ``sort_key`` is a struct whose
    first field is the group key. The sample size scales with the task count, not the row count.
    """
    spark = df.sparkSession
    total_rows = df.count()
    min_slice_rows = MIN_SLICE_ROWS.get(spark)
    if total_rows <= min_slice_rows:
        return []
    rows_per_task = total_rows // parallelism(spark)
    rows_per_slice = max(min_slice_rows, rows_per_task // _SLICES_PER_TASK)
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = step / rows_per_slice
    sample = df.sample(fraction=fraction, seed=0).select(
        group_key.alias("g"), sort_key.alias("place")
    )
    # A global sort scans its input twice. Shuffle first so it rereads the sample, not the table.
    sorted_sample = (
        sample.repartition("place").orderBy("place").select("g", to_json("place"))
    )
    groups = [
        list(group)
        for _, group in groupby(sorted_sample.collect(), key=lambda row: row.g)
    ]
    hot_groups = [group for group in groups if len(group) > rows_per_task * fraction]
    return [tuple(row) for group in hot_groups for row in group[step::step]]
