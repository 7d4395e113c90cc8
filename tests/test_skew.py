"""Check that hot keys produce exact results and are distributed across partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import sort_rows, collect_rows
from wiredesk.operators import ordered
from wiredesk.operators.dedup import (
    get_first_per_key,
    exclude_existing_keys,
    exclude_existing_rows,
)
from wiredesk.operators.skew import is_broadcastable, lookup_join
from wiredesk.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    overridden,
)

FIXED_PARTITIONS_CONF = {
    MIN_SLICE_ROWS.key: "500",
    MAX_BROADCAST_ROWS.key: "10",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    # Reference every column so the optimiser does not prune the step under test.
    partition_ids_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("used")
    )
    sizes = [
        row[1]
        for row in partition_ids_df.groupBy("task")
        .agg(count("*"), F.max("used"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    row_id = col("id")
    return spark.range(100_000).select(
        when(row_id % 2 == 0, -1).otherwise(row_id).alias("key"), row_id
    )


def expected_scan_results(rows):
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        for i, row in enumerate(group):
            preceding = [value for *_, value in group[:i] if value is not None]
            first_and_last = (
                (preceding[0], preceding[-1]) if preceding else (None, None)
            )
            following = group[i + 1][2] if i + 1 < len(group) else None
            yield *row, sum(preceding), len(group), max(
                preceding, default=None
            ), *first_and_last, following


@pytest.mark.parametrize("slice_rows", [3, 100_000])
def test_ordered_scans_match_sequential_reference(spark, slice_rows):
    choice = random.Random(5).choice
    keys = ["hot"] * 6 + [None] * 3 + list("abcdef")
    labels = [None, "", "é", "z", '"', "𝔘"]
    values = [None] * 12 + [-4, 0, 3, 9]
    rows = [(choice(keys), choice(labels), n, choice(values)) for n in range(400)] + [
        ("one", "", 0, 1)
    ]
    df = spark.createDataFrame(rows, "key string, label string, n bigint, value bigint")
    with overridden(spark, {MIN_SLICE_ROWS.key: str(slice_rows)}):
        groups = ordered.OrderedGroups(df, ["key"], [col("label"), col("n")])
    result = groups.scan(
        total=ordered.sum_before("value"),
        size=ordered.sum_overall(lit(1)),
        greatest=ordered.max_before("value"),
        first=ordered.first_before("value"),
        last=ordered.last_before("value"),
        following=ordered.lead_value("n"),
    )
    assert collect_rows(result.rows()) == list(expected_scan_results(rows))


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_distributes_hot_key_across_partitions(spark, keys):
    with overridden(spark, FIXED_PARTITIONS_CONF):
        groups = ordered.OrderedGroups(make_skewed_df(spark), keys, [col("id")])
        assert (
            max_partition_share(groups.scan(before=ordered.sum_before("id")).rows())
            < 0.15
        )


def test_join_distributes_hot_key_across_partitions(spark):
    lookup_df = spark.range(-1, 500).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with overridden(spark, FIXED_PARTITIONS_CONF):
        skewed_df = make_skewed_df(spark)
        joined_df = lookup_join(skewed_df, lookup_df, "key", "left")
        assert max_partition_share(joined_df) < 0.15
        assert joined_df.count() == 100_000
        assert joined_df.exceptAll(skewed_df.join(lookup_df, "key", "left")).isEmpty()


def test_salted_join_preserves_columns_of_any_name_and_type(spark, tiny_limits):
    rows = [(0, {"n": n}, n, "own") for n in range(40)]
    df = spark.createDataFrame(
        rows, "key long, tags map<string, int>, `a.b` int, _salt string"
    )
    joined_df = lookup_join(df, spark.range(5).toDF("key"), "key")
    assert joined_df.columns == df.columns
    assert sorted(joined_df.collect(), key=lambda row: row["a.b"]) == rows


def test_broadcast_respects_row_and_byte_limits(spark):
    with overridden(
        spark, {MAX_BROADCAST_ROWS.key: "5", MAX_BROADCAST_BYTES.key: "1000"}
    ):
        assert is_broadcastable(spark.range(5))
        assert not is_broadcastable(spark.range(6))
        assert not is_broadcastable(spark.range(2).withColumn("wide", lit("x" * 600)))


def test_deduplication_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 1), ("a", 3), ("b", 4)], "key string, n int"
    )
    assert collect_rows(get_first_per_key(df, ["key"], ["n"])) == [
        (None, 1),
        ("a", 3),
        ("b", 4),
    ]
    assert collect_rows(
        exclude_existing_keys(df, df.where("n IN (2, 3)"), ["key"])
    ) == [("b", 4)]


def test_exclude_existing_rows_returns_exact_multiset_difference(spark):
    def make_keys_df(null_count, a_count):
        key = when(col("id") >= null_count, "a").alias("key")
        return spark.range(null_count + a_count).select(key)

    remaining_df = exclude_existing_rows(make_keys_df(25_003, 2), make_keys_df(2, 5))
    assert collect_rows(remaining_df.groupBy("key").count()) == [(None, 25_001)]
