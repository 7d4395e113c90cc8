"""Check the error bounds of the approximate plans against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import avg, col, when

from tests.support import connect_duckdb, collect_rows
from wiredesk.operators import sketches
from wiredesk.plans import profile
from wiredesk.plans.common_sql import BRONZE, KEYWORD
from wiredesk.sinks.table import stored
from wiredesk.sources.files import size_in_bytes


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {BRONZE} {sql}").fetchall()


def test_approx_distinct_ids_are_within_tolerance_at_each_rollup_level(spark, any_dir):
    expected = exact(
        any_dir,
        """SELECT ['day', 'source', NULL, 'all'][grouping(source, day) + 1], source, day,
            count(*), count(DISTINCT id)
        FROM (SELECT *, timestamp::DATE AS day FROM bronze WHERE id IS NOT NULL)
        GROUP BY ROLLUP (source, day)""",
    )
    actual = collect_rows(profile.approx_distinct_events(spark, any_dir))
    estimates = {row[:4]: row[4] for row in actual}
    assert len(actual) == len(expected)
    for *group, distinct_count in expected:
        assert abs(estimates[tuple(group)] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def assert_frequent_keywords(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {k for k, n in exact_counts.items() if n * 1000 >= total} <= {
        row.keyword for row in actual
    }
    for row in actual:
        assert row.total == total
        assert exact_counts[row.keyword] >= 0.0008 * total
        assert abs(row.estimate - exact_counts[row.keyword]) <= 0.0002 * total


def test_frequent_keywords_are_all_found(spark, any_dir):
    sql = f"SELECT keyword, count(*) FROM (SELECT {KEYWORD} FROM bronze) GROUP BY ALL"
    actual = profile.approx_frequent_keywords(spark, any_dir).collect()
    assert_frequent_keywords(actual, dict(exact(any_dir, sql)))


def test_frequent_keywords_are_accurate_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = col("id")
    word = (
        when(row_id % 1000 == 0, "threshold")
        .when(row_id % 1300 == 1, "below")
        .when(row_id % 100 == 2, "")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(1_000_000, numPartitions=20).select(word.alias("headline"))
    estimates = {
        row.keyword: row.estimate
        for row in sketches.estimate_frequent_keywords(events_df).collect()
    }
    assert set(estimates) == {"threshold", ""}
    assert 1000 <= estimates["threshold"] <= 1200
    assert 10_000 <= estimates[""] <= 10_200


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    sql = """SELECT source, list_sort(list(epoch_us(ingested_at) - epoch_us(timestamp)))
        FROM bronze WHERE timestamp IS NOT NULL GROUP BY source"""
    lags_by_source = dict(exact(any_dir, sql))
    actual = collect_rows(profile.approx_lag_percentiles(spark, any_dir))
    assert len(actual) == len(lags_by_source)
    for source, count, *estimates in actual:
        lags = lags_by_source[source]
        assert count == len(lags)
        assert estimates == sorted(estimates)
        for quantile, lag in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_lag_percentiles_preserve_precision_for_large_lags(spark):
    lag = 2**53 + 2**52 + 1
    bronze_df = spark.range(1).selectExpr(
        "string(NULL) source",
        f"timestamp_micros({-lag}) timestamp",
        "timestamp(0) ingested_at",
    )
    assert collect_rows(sketches.estimate_lag_percentiles(bronze_df)) == [
        (None, 1, lag, lag, lag)
    ]


def test_known_id_screen_has_no_false_negatives(spark, any_dir):
    expected = exact(
        any_dir,
        """SELECT id, count(*), id IN (SELECT id FROM silver_history WHERE id IS NOT NULL)
        FROM bronze WHERE id IS NOT NULL GROUP BY id ORDER BY id""",
    )
    actual = collect_rows(profile.approx_known_id_screen(spark, any_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    outcomes = [
        (is_known, maybe_known)
        for (*_, is_known), (*_, maybe_known) in zip(expected, actual)
    ]
    assert all(maybe_known for is_known, maybe_known in outcomes if is_known)
    false_positive_flags = [
        maybe_known for is_known, maybe_known in outcomes if not is_known
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 10


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, tmp_path):
    def make_ids_df(start, end):
        return spark.range(start, end).select(col("id").cast("string"))

    path = str(tmp_path / "filter")
    bloom_filter = stored(sketches.id_filter(make_ids_df(0, 500_000)), path)
    assert size_in_bytes(spark, path) <= 3 * 500_000

    def compute_hit_rate(events_df):
        is_hit = col("maybe_known").cast("int")
        return (
            sketches.probe_bloom_filter(events_df, bloom_filter)
            .agg(avg(is_hit))
            .first()[0]
        )

    assert compute_hit_rate(make_ids_df(0, 500_000)) == 1
    assert compute_hit_rate(make_ids_df(500_000, 700_000)) == pytest.approx(
        0, abs=0.004
    )
