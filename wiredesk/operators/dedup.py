"""Deduplicate rows by key and exclude rows that are already stored. Key matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
)

_COPIES_PER_CHUNK = 10_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in ascending ``order_by`` order.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    first_rows = df.groupBy(*keys).agg(
        F.min(build_sort_struct(df.columns, keys, order_by)).alias("_row")
    )
    return first_rows.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def build_sort_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Build a struct that sorts by ``order_by`` and contains each non-key column once."""
    covered_columns = {*keys, *(item for item in order_by if isinstance(item, str))}
    return struct(*order_by, *[name for name in columns if name not in covered_columns])


def earliest_per_id(events: DataFrame) -> DataFrame:
    """Return the earliest event for each id, breaking ties by smallest source, then headline."""
    return get_first_per_key(events, ["id"], ["timestamp", "source", "headline"])


def get_latest_per_id(events: DataFrame) -> DataFrame:
    """Return the latest event for each id, breaking ties by smallest source, then headline."""
    return get_first_per_key(
        events, ["id"], [-unix_micros("timestamp"), "source", "headline"]
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing``."""
    existing_keys = existing.select(
        *[col(key).alias(f"_stored_{key}") for key in keys]
    ).distinct()
    join_conditions = [col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys]
    return df.join(existing_keys, join_conditions, "left_anti")


def exclude_existing_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` minus ``existing``.

    Unlike ``exceptAll``, this spreads the copies of a heavily duplicated row across tasks.
    """
    columns = df.columns
    signed = df.withColumn("_copies", lit(1)).union(existing.select(*columns, lit(-1)))
    net_counts = (
        signed.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .where("_copies > 0")
    )
    remaining = explode(sequence("_copies", lit(1), lit(-_COPIES_PER_CHUNK)))
    chunks = net_counts.select(*columns, remaining.alias("_left")).repartition(
        *columns, "_left"
    )
    copies = sequence(lit(1), least("_left", lit(_COPIES_PER_CHUNK)))
    return chunks.select(*columns, explode(copies).alias("_copy")).drop("_copy")
