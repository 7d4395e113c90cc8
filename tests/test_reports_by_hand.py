"""Check reports against hand-calculated results for a small synthetic feed."""

import pytest

from tests.odd_tables import LEXICON, write_tables
from tests.support import NOON, at, body, make_topic_record, collect_rows, uuid
from wiredesk.plans.catalog import all_plans

BODIES = [body(1), body(2), body(3), body(1), body(4, headline=""), "[]"]
TABLES = {
    "ingest_requests": [
        (n, at(10), "ab"[n // 4], text) for n, text in enumerate(BODIES)
    ],
    # Event 1 is published before and after its request, event 2 only before, and event 3 never.
    "topic_records": [
        make_topic_record(0, body(1), 1),
        make_topic_record(1, body(1), 12),
        make_topic_record(0, body(2), 1, partition=1),
        make_topic_record(1, None, 5, partition=1),
    ],
    "archive_lines": [("a", 1, body(2))],
    "bronze_news": [
        (1, NOON, "x", "b a", "Wire", NOON),
        (2, NOON, "x", "B", "Wire", NOON),
        (3, NOON, None, None, " wire", NOON),
        (4, NOON, None, None, "Other", NOON),
        (5, NOON, "y", None, None, NOON),
    ],
    "sentiment_lexicon": LEXICON,
}
EXPECTED_ROWS = {
    "agent_fault_report": [("b", "body", 1, 0.5), ("b", "headline:invalid", 1, 0.5)],
    "archive_replay_offsets": [(0, 1, 0, at(1))],
    "delivery_latency_hourly": [(NOON, 3, 1, 2, 120.0, 120.0)],
    "duplicate_id_count": [(2,)],
    "lost_event_republish": [(uuid(3), "ACME gains", "Wire", NOON)],
    "source_name_variants": [(" wire", 1, "Wire", 2), ("Wire", 2, "Wire", 2)],
    "stream_gateway_publish": [
        (uuid(n), "ACME gains", "Wire", NOON) for n in (1, 2, 3)
    ],
    "stream_model_sentiment": [(None, "neutral", 1, 1), ("Wire", "positive", 3, 0)],
    "top_keywords": [("a", 1, 2), ("b", 2, 1)],
    "topic_arrival_order": [
        (1, at(1), uuid(1), "ACME gains", "Wire", NOON),
        (2, at(1), uuid(2), "ACME gains", "Wire", NOON),
        (3, at(5), None, None, None, None),
        (4, at(12), uuid(1), "ACME gains", "Wire", NOON),
    ],
    "topic_partition_load": [
        (NOON, 0, 2, 2 * len(body()), 0.5),
        (NOON, 1, 2, len(body()), 0.5),
    ],
}


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("feed"), TABLES))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, feed, name):
    assert collect_rows(all_plans()[name](spark, feed)) == EXPECTED_ROWS[name]
