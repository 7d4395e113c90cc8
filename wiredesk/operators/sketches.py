"""Approximate queries using compact sketches and Bloom filters."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    nvl,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from wiredesk.functions.text import keywords
from wiredesk.functions.times import micros_between, utc_date
from wiredesk.session import parallelism

ID_SKETCH_SCHEMA = "source string, event_date date, row_count bigint, sketch binary"

# The Bloom filter allocates 16 bits per id. An id sets two bits in each 64-bit word of one block.
_BITSET_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_IDS_PER_BLOCK = 16
BLOOM_FILTER_SCHEMA = f"block bigint, blocks bigint, {', '.join(f'{word} bigint' for word in _BITSET_COLUMNS)}"


def id_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the ids per source and date (8 KB and 0.8% error by default)."""
    # Ids are hashed first because the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), lg_config_k)
    return (
        events.where(isnotnull("id"))
        .groupBy("source", utc_date("timestamp").alias("event_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per day and source, per source and overall from ``id_sketches``."""
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    per_source = sketches.groupBy("source").agg(*merge_aggs)
    levels = {"day": sketches, "source": per_source, "all": per_source.agg(*merge_aggs)}
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [df.withColumn("level", lit(level)) for level, df in levels.items()],
    )
    return combined.select(
        "level",
        "source",
        "event_date",
        zeroifnull("row_count").alias("row_count"),
        hll_sketch_estimate("sketch").alias("distinct_ids"),
    )


def estimate_frequent_keywords(
    events: DataFrame, inverse_support: int = 1000, max_error: float = 0.0002
) -> DataFrame:
    """Find all keywords with at least ``1 / inverse_support`` of occurrences, for any row order.

    Frequent-items sketches overcount by at most ``max_error`` times the total, and never undercount.
    They are merged in two stages so that no task receives a sketch from every input split.
    """
    max_items_tracked = max(math.ceil(3.5 / max_error), 2 * inverse_support)
    occurrences = events.select(explode(keywords(col("headline"))).alias("keyword"))
    bucket = spark_partition_id() % parallelism(events.sparkSession)
    partial_sketches = occurrences.groupBy(bucket).agg(
        expr(f"approx_top_k_accumulate(keyword, {max_items_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    # Spark fails when merging zero sketches. A constant grouping key skips the merge on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    items = expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
    estimates = merged.select(inline(items), "total").toDF(
        "keyword", "estimate", "total"
    )
    return estimates.where(col("estimate") * inverse_support >= col("total"))


def estimate_lag_percentiles(
    bronze: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 5_000
) -> DataFrame:
    """Estimate publish-to-ingest lag percentiles per source, within ``1 / accuracy`` rank error."""
    lag = micros_between("timestamp", "ingested_at")
    lag_percentiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], accuracy
    )
    column_names = [f"p{percentile}_us" for percentile in percentiles]
    timestamped = bronze.where(isnotnull("timestamp"))
    estimates = timestamped.groupBy("source").agg(
        count("*").alias("row_count"),
        *[lag_percentiles[i].alias(name) for i, name in enumerate(column_names)],
    )
    # The sketch stores doubles, which lose precision on lags of centuries. Look up their exact values.
    large_lags = (
        timestamped.where(F.abs(lag) >= 2**53)
        .groupBy("source", lag.cast("double"))
        .agg(F.min(lag))
    )
    for name in column_names:
        join_condition = col("source").eqNullSafe(col("owner")) & (
            col(name) == col("rounded")
        )
        joined = estimates.join(
            large_lags.toDF("owner", "rounded", "real"), join_condition, "left"
        )
        estimates = joined.withColumn(name, nvl("real", name)).select(
            *estimates.columns
        )
    return estimates


def id_filter(stored_events: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored ids (about 3 bytes per id, 0.2% false positives).

    The filter is a table with one row per block. It is built with an aggregation and probed with
    a join, so it never has to fit on one machine.
    """
    ids = stored_events.where(isnotnull("id"))
    estimated_id_count = ids.agg(approx_count_distinct("id", rsd=0.05)).first()[0]
    num_blocks = lit(estimated_id_count // _IDS_PER_BLOCK + 1).cast("bigint")
    return ids.groupBy(_block_index(num_blocks)).agg(
        num_blocks.alias("blocks"),
        *[bit_or(mask).alias(word) for word, mask in _bit_masks().items()],
    )


def probe_bloom_filter(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct id with ``maybe_known``, false only if it is definitely not stored."""
    size_row = bloom_filter.select("blocks").first()
    id_counts = (
        events.where(isnotnull("id")).groupBy("id").agg(count("*").alias("row_count"))
    )
    with_block = id_counts.select(
        "*", _block_index(lit(size_row.blocks if size_row else 1))
    )
    mask_checks = [
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks().items()
    ]
    return with_block.join(bloom_filter, "block", "left").select(
        "id", "row_count", reduce(and_, mask_checks).alias("maybe_known")
    )


def _block_index(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks).alias("block")


def _bit_masks() -> dict[str, Column]:
    """Return an id's bit mask for each word, using a hash independent of its block index."""
    id_hash = xxhash64(lit("bits"), "id")

    def build_bit_mask(hash_index: int) -> Column:
        position = (
            shiftrightunsigned(id_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i, word in enumerate(_BITSET_COLUMNS)
    }
