"""Multi-batch tests for streaming jobs, including crash recovery and restarts."""

from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, unix_seconds

from tests.odd_tables import LEXICON
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    body,
    make_topic_record,
    collect_rows,
    get_reference_sql,
    uuid,
)
from wiredesk import schemas
from wiredesk.operators.decode import decode_records
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.operators.tickers import Listings
from wiredesk.plans import gateway_sql, lakehouse_sql, sentiment_sql, topic_sql
from wiredesk.plans.catalog import all_plans
from wiredesk.plans.common_sql import RECORDS
from wiredesk.session import MAX_BROADCAST_ROWS, overridden
from wiredesk.sources.inputs import SCHEMAS, read_table
from wiredesk.sources.json_lines import EventFolder, stream_archive
from wiredesk.streaming import (
    archive,
    bronze,
    counts,
    gateway,
    sentiment,
    silver,
    tickers,
)
from wiredesk.streaming.bounded_dedup import dedup_within
from wiredesk.streaming.delivery import DeliveryMatch
from wiredesk.streaming.job import attach_jobs, run_concurrently
from wiredesk.streaming.replay import StreamInputDirectory

# Predicates that select the first of two input batches, based on each table's arrival order.
FIRST_DELIVERY_FILTERS = {
    "ingest_requests": "request_id < 65700",
    "bronze_news": "arrival_seq < 65700",
    "topic_records": "broker_time < timestamp '2025-03-18T00:00:00Z'",
}


def crash_before_commit(job):
    """Write the next micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_then_crash(batch_id, batch_df):
        job.sink(batch_id, batch_df)
        raise SimulatedCrash("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, sink=write_then_crash).catch_up()


class CrashReplayHarness:
    """Streams an edge-case table to a job in two batches, replaying the second after a crash."""

    def __init__(self, spark, data_dir, tmp_path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = str(tmp_path)
        self.scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
        self.listings = Listings(read_table(spark, data_dir, "ticker_symbols"))

    def play(self, table_name, make_job, *job_args):
        source = StreamInputDirectory(
            self.spark, f"{self.folder}/inbox", SCHEMAS[table_name]
        )
        df = read_table(self.spark, self.data_dir, table_name)
        in_first_batch = expr(FIRST_DELIVERY_FILTERS[table_name])
        job = make_job(source.stream, *job_args, self.folder)
        source.play([df.where(in_first_batch)], job)
        source.deliver(df.where(~in_first_batch))
        if callable(job.sink):
            crash_before_commit(job)
        return make_job(source.stream, *job_args, self.folder).catch_up().result()

    def read(self, name):
        return self.spark.read.parquet(f"{self.folder}/{name}").drop("batch")

    def check(self, result_df, plan_name):
        assert_matches_sql(
            result_df, get_reference_sql(all_plans()[plan_name]), self.data_dir
        )


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return CrashReplayHarness(spark, odd_dir, tmp_path)


def test_bronze_ingest_matches_reference(run):
    def make_job(records_df, base_dir):
        return bronze.ingest_to_bronze(
            records_df, f"{base_dir}/bronze", f"{base_dir}/progress"
        )

    run.check(
        run.play("topic_records", make_job).select(*schemas.EVENT_FIELDS),
        "bronze_ingest",
    )


def test_archive_matches_reference(run):
    archived_df = run.play("topic_records", archive.archive_topic)
    assert_matches_sql(archived_df, topic_sql.TOPIC_ARCHIVE, run.data_dir)
    unreadable_sql = f"""WITH {RECORDS}
        SELECT partition_id, record_offset, payload FROM records WHERE NOT readable"""
    assert_matches_sql(run.read("unreadable"), unreadable_sql, run.data_dir)


def test_silver_and_quarantine_match_reference(run):
    run.check(run.play("bronze_news", silver.feed_silver), "stream_silver_transform")
    quarantine_df = run.read("quarantine").drop("ingested_at")
    assert_matches_sql(quarantine_df, lakehouse_sql.SILVER_QUARANTINE, run.data_dir)


def test_archive_deduplicates_ids_when_batch_is_recomputed_after_cache_loss(
    run, monkeypatch
):
    monkeypatch.setattr(archive, "cached", nullcontext)
    run.check(run.play("topic_records", archive.archive_topic), "topic_archive")


def test_streaming_gateway_replies_counters_and_events_are_consistent(run):
    publisher = EventFolder(run.spark, f"{run.folder}/events")
    gateways = []

    def make_job(requests_df, base_dir):
        gateways.append(gateway.StreamingGateway(requests_df, publisher, base_dir))
        return gateways[-1].job

    run.check(
        run.play("ingest_requests", make_job).drop("status_code", "details"),
        "gateway_ingest",
    )
    assert_matches_sql(
        publisher.read(), gateway_sql.STREAM_GATEWAY_PUBLISH, run.data_dir
    )
    run.check(
        gateways[-1].rejects().drop("received_at", "body"), "request_reject_reasons"
    )
    run.check(gateways[-1].counters(), "ingest_counters")


def test_gateway_counters_match_reference(run):
    run.check(
        run.play("ingest_requests", gateway.live_counters), "stream_gateway_counters"
    )


def test_sentiment_counts_match_reference(run):
    result_df = run.play("topic_records", sentiment.sentiment_by_source, run.scorer)
    run.check(result_df, "stream_sentiment_by_source")


def test_sentiment_counts_resume_when_lexicon_crosses_broadcast_limit(spark, tmp_path):
    topic = StreamInputDirectory(spark, f"{tmp_path}/topic", schemas.TOPIC_RECORD)
    batch_df = spark.createDataFrame(
        [make_topic_record(0, body())], schemas.TOPIC_RECORD
    )
    for expected_count, limit in enumerate(["100", "2", "100"], 1):
        with overridden(spark, {MAX_BROADCAST_ROWS.key: limit}):
            scorer = LexiconScorer(spark.createDataFrame(LEXICON, schemas.LEXICON))
            job = sentiment.sentiment_by_source(topic.stream, scorer, str(tmp_path))
            assert collect_rows(topic.play([batch_df], job)) == [
                ("Wire", "positive", expected_count)
            ]


def test_labelled_events_and_counts_match_reference(run):
    events_df = run.play("topic_records", sentiment.label_events, run.scorer)
    run.check(events_df.select(*schemas.EVENT_FIELDS), "bronze_ingest")
    counts_df = sentiment.sentiment_counts_table(run.spark, run.folder).read()
    assert_matches_sql(
        counts_df, sentiment_sql.STREAM_SENTIMENT_BY_SOURCE, run.data_dir
    )


def test_sliding_windows_match_reference(run):
    run.check(run.play("bronze_news", counts.sliding_windows), "stream_sliding_counts")


def test_state_and_table_match_after_full_snapshot(run, monkeypatch):
    monkeypatch.setattr("wiredesk.sinks.batches.FULL_COPY_EVERY", 1)
    run.check(run.play("bronze_news", counts.sliding_windows), "stream_sliding_counts")
    run.check(run.read("counts/batch=1"), "stream_sliding_counts")


def test_keyword_leaderboard_matches_reference(run):
    def make_job(records_df, base_dir):
        return counts.keyword_leaderboard(decode_records(records_df), base_dir)

    run.check(run.play("topic_records", make_job), "stream_top_keywords")


def test_hourly_ticker_sentiment_matches_reference(run):
    result_df = run.play(
        "bronze_news", tickers.hourly_sentiment, run.scorer, run.listings
    )
    run.check(result_df, "stream_ticker_sentiment_windows")


def test_ticker_sessions_match_reference(run):
    result_df = run.play("bronze_news", tickers.coverage_episodes, run.listings)
    run.check(result_df, "stream_ticker_sessions")


def test_latest_headlines_match_reference(run):
    result_df = run.play(
        "bronze_news", tickers.latest_headlines, run.scorer, run.listings
    )
    run.check(result_df, "stream_latest_by_ticker")


def make_bronze_deliveries(spark, *batches):
    """Build one bronze DataFrame per list of (id, minutes after noon) pairs."""
    rows_by_batch = [
        [
            (100 * batch_idx + row_idx, at(), id_, "ACME", "Wire", at(minutes))
            for row_idx, (id_, minutes) in enumerate(batch)
        ]
        for batch_idx, batch in enumerate(batches)
    ]
    return [spark.createDataFrame(batch, schemas.BRONZE) for batch in rows_by_batch]


def test_late_event_merges_two_sessions(spark, run):
    source = StreamInputDirectory(spark, f"{run.folder}/inbox", schemas.BRONZE)
    job = tickers.coverage_episodes(source.stream, run.listings, run.folder)
    result_df = source.play(
        make_bronze_deliveries(spark, [("a", 0), ("b", 60), ("c", 91)], [("d", 30)]),
        job,
    )
    assert collect_rows(result_df) == [
        ("ACME", at(0), at(60), 3),
        ("ACME", at(91), at(91), 1),
    ]


def test_session_extends_across_midnight_in_both_directions(spark, run):
    source = StreamInputDirectory(spark, f"{run.folder}/inbox", schemas.BRONZE)
    job = tickers.coverage_episodes(source.stream, run.listings, run.folder)
    result_df = source.play(
        make_bronze_deliveries(
            spark, [("a", 680), ("b", 705)], [("c", 730)], [("d", 655)]
        ),
        job,
    )
    assert collect_rows(result_df) == [("ACME", at(655), at(730), 4)]


def test_pre_epoch_event_is_not_dropped_as_late(spark, tmp_path):
    source = StreamInputDirectory(spark, f"{tmp_path}/inbox", schemas.TOPIC_RECORD)
    records = [make_topic_record(0, body(timestamp=-1)), make_topic_record(1, body())]
    job = counts.closed_windows(decode_records(source.stream), str(tmp_path))
    result_df = source.play([spark.createDataFrame(records, schemas.TOPIC_RECORD)], job)
    assert collect_rows(result_df, unix_seconds("window_start"), "count") == [
        (-3600, 1)
    ]


def test_empty_batch_consumes_a_changelog_batch_id(spark, tmp_path):
    source = StreamInputDirectory(spark, f"{tmp_path}/inbox", schemas.BRONZE)
    job = counts.count_changelog(source.stream, ["id"], str(tmp_path))
    changelog_df = source.play(
        make_bronze_deliveries(spark, [("a", 0), (None, 0)], [], [(None, -999)]), job
    )
    assert collect_rows(changelog_df, "batch", "id", "count") == [
        (0, None, 1),
        (0, "a", 1),
        (2, None, 2),
    ]


def test_closed_windows_are_evicted_from_state_store(spark, tmp_path):
    source = StreamInputDirectory(spark, f"{tmp_path}/inbox", schemas.BRONZE)
    job = counts.closed_windows(source.stream, str(tmp_path))
    batches = make_bronze_deliveries(
        spark, [("a", 0), ("b", 70)], [("late", 59), ("c", 60), ("d", 130)]
    )
    assert collect_rows(source.play(batches, job), "window_start", "count") == [
        (at(0), 1),
        (at(60), 2),
    ]
    assert spark.read.format("statestore").load(job.progress).count() == 1


def test_bounded_dedup_evicts_expired_ids(spark, tmp_path):
    source = StreamInputDirectory(spark, f"{tmp_path}/inbox", schemas.BRONZE)
    job = dedup_within(source.stream, str(tmp_path))
    first_df, second_df = make_bronze_deliveries(
        spark,
        [("old", 0), ("old", 1), ("held", 60)],
        [("old", 55), ("held", 61), ("late", 50)],
    )
    source.play([first_df], job)
    source.deliver(second_df)
    crash_before_commit(job)
    result_rows = collect_rows(job.catch_up().result(), "batch", "id", "arrival_seq")
    assert result_rows == [(0, "held", 2), (0, "old", 0), (1, "old", 100)]
    updated_df = source.play(
        make_bronze_deliveries(spark, [("new", 200)], [("held", 201), ("new", 202)]),
        job,
    )
    assert collect_rows(updated_df.where("batch > 1"), "batch", "id") == [
        (2, "new"),
        (3, "held"),
    ]
    state_df = spark.read.parquet(f"{tmp_path}/memory")
    assert "id" not in state_df.columns
    assert collect_rows(state_df.where("batch = 3"), "number") == [(None,), (2,), (3,)]


@pytest.mark.parametrize("backlog", [0, 2])
def test_from_latest_skips_backlog_only_on_first_start(spark, tmp_path, backlog):
    topic = StreamInputDirectory(spark, f"{tmp_path}/topic", schemas.TOPIC_RECORD)

    def make_jobs(records_df):
        return [
            bronze.ingest_to_bronze(
                records_df, f"{tmp_path}/bronze", f"{tmp_path}/progress"
            )
        ]

    for offset in range(backlog):
        topic.deliver(
            spark.createDataFrame(
                [make_topic_record(offset, body())], schemas.TOPIC_RECORD
            )
        )
    attach_jobs(topic.stream, make_jobs, from_latest=True)
    topic.deliver(
        spark.createDataFrame([make_topic_record(7, body())], schemas.TOPIC_RECORD)
    )
    (job,) = attach_jobs(topic.stream, make_jobs, from_latest=True)
    assert collect_rows(job.catch_up().result(), "record_offset") == [(7,)]


def test_archive_files_are_loaded_exactly_once(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    job = bronze.load_archive(stream_archive(spark, str(archive_dir)), str(tmp_path))
    # The truncated line is synthetic test data.
    (archive_dir / "day 1.jsonl").write_text(f'{body(1)}\n\n  \n{{"id": "cut\n')
    job.catch_up()
    (archive_dir / "day+2.jsonl").write_text(body(2))
    crash_before_commit(job)
    loaded_rows = collect_rows(job.catch_up().result(), "file_name", "id")
    assert loaded_rows == [("day 1.jsonl", uuid(1)), ("day+2.jsonl", uuid(2))]
    bad_lines_df = spark.read.parquet(f"{tmp_path}/bad_lines")
    assert collect_rows(bad_lines_df) == [("day 1.jsonl", '{"id": "cut', 0)]


def test_delivery_status_is_emitted_after_topic_passes_request_deadline(
    spark, tmp_path
):
    request_source = StreamInputDirectory(
        spark, f"{tmp_path}/requests", schemas.REQUEST
    )
    record_source = StreamInputDirectory(
        spark, f"{tmp_path}/records", schemas.TOPIC_RECORD
    )
    matcher = DeliveryMatch(
        request_source.stream, record_source.stream, [0], str(tmp_path)
    )

    def write_inputs(requests, records):
        request_rows = [(n, at(minutes), "a", body(n)) for n, minutes in requests]
        request_source.deliver(spark.createDataFrame(request_rows, schemas.REQUEST))
        record_rows = [make_topic_record(n, body(n), minutes) for n, minutes in records]
        record_source.deliver(spark.createDataFrame(record_rows, schemas.TOPIC_RECORD))

    def collect_delivery_times():
        return dict(
            collect_rows(matcher.job.catch_up().result(), "request_id", "delivered_at")
        )

    write_inputs(requests=[(1, 0), (2, 0)], records=[(3, 5)])
    assert collect_delivery_times() == {}
    write_inputs(requests=[(4, 20)], records=[(1, 10), (2, 11)])
    crash_before_commit(matcher.job)
    assert collect_delivery_times() == {1: at(10), 2: None}
    write_inputs(requests=[(3, 0)], records=[])
    assert collect_delivery_times() == {1: at(10), 2: None, 3: at(5)}
    final_statuses = collect_rows(matcher.close().verdicts(), "request_id", "overdue")
    assert final_statuses == [(1, False), (2, True), (3, False), (4, True)]


def test_delivery_status_waits_for_records_from_every_partition(spark, tmp_path):
    request_source = StreamInputDirectory(
        spark, f"{tmp_path}/requests", schemas.REQUEST
    )
    record_source = StreamInputDirectory(
        spark, f"{tmp_path}/records", schemas.TOPIC_RECORD
    )
    job = DeliveryMatch(
        request_source.stream, record_source.stream, [0, 1], str(tmp_path)
    ).job
    request_source.deliver(
        spark.createDataFrame([(1, at(0), "a", body(1))], schemas.REQUEST)
    )
    heartbeat = make_topic_record(1, None, 30, partition=1)
    batches = [
        [make_topic_record(0, body(9), 30)],
        [make_topic_record(0, body(1), 1, partition=1), heartbeat],
    ]
    result_df = record_source.play(
        [spark.createDataFrame(batch, schemas.TOPIC_RECORD) for batch in batches], job
    )
    assert collect_rows(result_df) == [(1, uuid(1), at(1), False)]


def test_delivery_status_is_independent_of_batch_boundaries(spark, run):
    request_source = StreamInputDirectory(
        spark, f"{run.folder}/requests", schemas.REQUEST
    )
    record_source = StreamInputDirectory(
        spark, f"{run.folder}/records", schemas.TOPIC_RECORD
    )
    matcher = DeliveryMatch(
        request_source.stream, record_source.stream, [0, 1, 5], run.folder
    )
    # Requests arrive out of order. Each topic partition stays ordered but advances at its own rate.
    batch_id_expr = (
        f"int(NOT {FIRST_DELIVERY_FILTERS['topic_records']}) + partition_id % 2"
    )
    for batch_id in range(3):
        requests_df = read_table(spark, run.data_dir, "ingest_requests")
        request_source.deliver(
            requests_df.where(f"pmod(hash(request_id), 3) = {batch_id}")
        )
        record_source.deliver(
            read_table(spark, run.data_dir, "topic_records").where(
                f"{batch_id_expr} = {batch_id}"
            )
        )
        matcher.job.catch_up()
    run.check(matcher.close().verdicts(), "stream_delivery_match")


def test_sink_failure_stops_concurrent_queries(spark, tmp_path):
    def failing_sink(batch_id, batch_df):
        raise SimulatedCrash("made-up crash")

    source = StreamInputDirectory(spark, f"{tmp_path}/inbox", schemas.BRONZE)
    source.deliver(*make_bronze_deliveries(spark, [("a", 0)]))
    source_counts_job, window_counts_job = counts.source_and_window_counts(
        source.stream, str(tmp_path)
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_concurrently(
            window_counts_job, replace(source_counts_job, sink=failing_sink)
        )
    assert not spark.streams.active
