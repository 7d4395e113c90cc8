"""Compare every plan that has reference SQL against DuckDB, row by row."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql
from wiredesk.plans.catalog import all_plans

PLANS = {name: plan for name, plan in all_plans().items() if get_reference_sql(plan)}

# Plans whose execution strategy depends on the size of a group or lookup table.
SIZE_DEPENDENT_PLANS = [
    "bronze_retention",
    "dedup_horizon_audit",
    "delivery_latency_hourly",
    "event_version_history",
    "events_per_source",
    "headline_sentiment",
    "pluggable_scorer_labels",
    "quarantine_resolution",
    "sector_sentiment_rollup",
    "source_bullishness",
    "story_clusters",
    "stream_delivery_match",
    "stream_model_sentiment",
    "stream_sentiment_by_source",
    "stream_ticker_sentiment_windows",
    "ticker_co_mentions",
    "ticker_trailing_sentiment",
    "topic_arrival_order",
    "topic_strict_read",
    "topic_to_profile",
    "watermark_loss_audit",
]


def check(spark, name, data_dir):
    result_df = PLANS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, get_reference_sql(PLANS[name]), data_dir)


@pytest.mark.parametrize("name", PLANS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", PLANS)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", PLANS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_matches_sql_with_large_data_strategies(spark, odd_dir, tiny_limits, name):
    check(spark, name, odd_dir)
