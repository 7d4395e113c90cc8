"""Physical plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import get_physical_plan
from wiredesk.jobs.silver import select_valid_events
from wiredesk.operators import admission
from wiredesk.operators.dedup import earliest_per_id
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.operators.versions import build_version_history
from wiredesk.plans.catalog import all_plans
from wiredesk.sources.inputs import read_repartitioned, read_table, table_path


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns", "shuffle_count"),
    [
        ("events_per_hour", "timestamp", 1),
        ("top_keywords", "headline", 1),
        ("top_keywords_per_source", "headline source", 2),
        ("ingest_counters", "body", 2),
        ("payload_decode", "partition_id record_offset payload", 0),
        ("pluggable_scorer_labels", "arrival_seq headline", 0),
        ("gateway_delivery_audit", "request_id body payload", 1),
    ],
)
def test_plans_prune_columns_and_minimise_shuffles(
    spark, odd_dir, name, columns, shuffle_count
):
    plan = get_physical_plan(all_plans()[name](spark, odd_dir))
    assert get_scanned_columns(plan) == set(columns.split())
    assert count_shuffles(plan) == shuffle_count


def test_silver_pushes_down_filters_and_partially_deduplicates_before_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(
        earliest_per_id(select_valid_events(read_table(spark, odd_dir, "bronze_news")))
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(headline\).*IsNotNull\(timestamp\)", plan
    )
    assert "partial_min" in plan
    assert count_shuffles(plan) == 1


def test_request_body_is_parsed_once_when_filtered(spark, odd_dir):
    plan = get_physical_plan(
        admission.get_first_valid_requests(
            read_table(spark, odd_dir, "ingest_requests")
        )
    )
    assert plan.count("from_json(ArrayType") == 1


def test_version_history_scans_bronze_once_with_hot_key(spark, odd_dir, tiny_limits):
    plan = get_physical_plan(
        build_version_history(read_table(spark, odd_dir, "bronze_news"))
    )
    scans = re.findall("ReadSchema: (.*)", plan)
    assert len(scans) > 1
    assert sum("_order_0" not in scan for scan in scans) == 1


def test_gateway_does_not_cache_data_or_shuffle_replies(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert (
        count_shuffles(get_physical_plan(all_plans()["gateway_ingest"](spark, odd_dir)))
        == 0
    )


def test_archive_is_read_without_join(spark, odd_dir):
    assert "Join" not in get_physical_plan(all_plans()["topic_archive"](spark, odd_dir))


def test_lexicon_scoring_uses_no_shuffle_or_python_udf(spark, odd_dir):
    scorer = LexiconScorer(read_table(spark, odd_dir, "sentiment_lexicon"))
    plan = get_physical_plan(scorer.label(read_table(spark, odd_dir, "bronze_news")))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_ranking_applies_partial_top_n_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(all_plans()["top_keywords_per_source"](spark, odd_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(("row_groups", "shuffle_count"), [(1, 1), (8, 0)])
def test_only_unsplittable_files_are_repartitioned(
    spark, data_root, tmp_path, row_groups, shuffle_count
):
    requests = pq.read_table(table_path(data_root / "sf0.1", "ingest_requests"))
    path = table_path(tmp_path, "ingest_requests")
    pq.write_table(requests, path, row_group_size=len(requests) // row_groups)
    result_df = read_repartitioned(spark, str(tmp_path), "ingest_requests")
    assert count_shuffles(get_physical_plan(result_df)) == shuffle_count
    assert result_df.count() == len(requests)


def test_merged_rows_are_flagged_in_one_scan(spark, odd_dir):
    plan = get_physical_plan(all_plans()["silver_incremental_merge"](spark, odd_dir))
    assert "Join" not in plan and count_shuffles(plan) == 0
