"""Idempotency and crash recovery tests for the batch jobs."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOON,
    assert_matches_sql,
    at,
    body,
    crashing,
    list_data_files,
    make_topic_record,
    collect_rows,
    uuid,
)
from wiredesk import schemas
from wiredesk.functions.times import utc_date
from wiredesk.jobs import compaction, retention, silver, takedown
from wiredesk.jobs.daily_sentiment import DailySentiment
from wiredesk.jobs.gateway import (
    Gateway,
    DedupStore,
    republish_missing_events,
    store_rejects,
)
from wiredesk.jobs.strict_read import read_strictly
from wiredesk.operators import admission
from wiredesk.operators.decode import decode_records
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.plans import gateway_sql, lakehouse_sql, sentiment_sql
from wiredesk.plans.lakehouse import BACKFILL_DATES
from wiredesk.sinks.batches import KeyedTable
from wiredesk.sinks.table import Table
from wiredesk.sources import files
from wiredesk.sources.inputs import read_table, table_path
from wiredesk.sources.json_lines import (
    EventFolder,
    write_partitioned_archive,
    read_partitioned_archive,
)
from wiredesk.sources.topic import ParquetTopic


@pytest.fixture
def bronze(spark, odd_dir):
    return read_table(spark, odd_dir, "bronze_news")


@pytest.fixture
def history(spark, odd_dir):
    return read_table(spark, odd_dir, "silver_history")


@pytest.fixture
def target(spark, tmp_path):
    return silver.silver_table(spark, str(tmp_path / "silver"))


def test_gateway_publishes_events_accepted_before_crash(spark, tmp_path):
    bodies = [body(1, extra=1), "{}", body(1), body(2)]
    rows = [(n, NOON, "a", text) for n, text in enumerate(bodies)]
    requests_df = spark.createDataFrame(rows, schemas.REQUEST)
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    with crashing(ParquetTopic, "publish"):
        Gateway(spark, str(tmp_path), topic).ingest(requests_df.where("request_id < 2"))
    gateway = Gateway(spark, str(tmp_path), topic).ingest(requests_df)

    outcomes = ["accepted", "invalid", "duplicate", "accepted"]
    assert collect_rows(gateway.replies(), "request_id", "outcome") == list(
        enumerate(outcomes)
    )
    assert collect_rows(gateway.counters()) == [(4, 2, 1, 1)]
    assert collect_rows(gateway.rejects(), "request_id", "body") == [(1, "{}")]
    records = topic.read().orderBy("record_offset").collect()
    assert [row.record_key for row in records] == [None, None]
    assert [json.loads(row.payload) for row in records] == [
        json.loads(body(n, timestamp="2025-03-10T12:00:00.000000Z")) for n in (1, 2)
    ]


def posted(spark, *request_ids):
    return spark.createDataFrame(
        [(n, NOON, "a", body(n)) for n in request_ids], schemas.REQUEST
    )


@pytest.mark.parametrize("kind", [ParquetTopic, EventFolder])
def test_interleaved_gateways_publish_exactly_once_with_retry(spark, tmp_path, kind):
    sink = kind(spark, f"{tmp_path}/output")
    with crashing(admission, "count_outcomes"):
        Gateway(spark, f"{tmp_path}/first", sink).ingest(posted(spark, 1, 2))
    Gateway(spark, f"{tmp_path}/second", sink).ingest(posted(spark, 3))
    Gateway(spark, f"{tmp_path}/first", sink).ingest(posted(spark, 1, 2))
    events_df = decode_records(sink.read()) if kind is ParquetTopic else sink.read()
    assert collect_rows(events_df, "id") == [(uuid(n),) for n in (1, 2, 3)]


def test_republish_appends_missing_events_to_non_empty_topic(spark, tmp_path):
    topic = ParquetTopic(spark, f"{tmp_path}/topic")
    spark.createDataFrame(
        [make_topic_record(0, body(1))], schemas.TOPIC_RECORD
    ).write.parquet(topic.path)
    assert collect_rows(republish_missing_events(posted(spark, 1, 2), topic), "id") == [
        (uuid(2),)
    ]
    assert republish_missing_events(posted(spark, 1, 2), topic).isEmpty()
    events_df = decode_records(topic.read())
    assert collect_rows(events_df, "record_offset", "id") == [
        (0, uuid(1)),
        (1, uuid(2)),
    ]


def test_dedup_store_accepts_requests_only_once(spark, odd_dir, history, tmp_path):
    requests_df = read_table(spark, odd_dir, "ingest_requests")
    DedupStore(spark, str(tmp_path)).learn(history)
    accepted_df = DedupStore(spark, str(tmp_path)).accept(requests_df)
    accepted_df = accepted_df.select(
        "id", "request_id", "headline", "source", "timestamp"
    )
    assert_matches_sql(accepted_df, gateway_sql.INGEST_DROP_KNOWN, odd_dir)
    assert DedupStore(spark, str(tmp_path)).accept(requests_df).isEmpty()


def test_rejects_are_stored_once(spark, odd_dir, tmp_path):
    requests_df = read_table(spark, odd_dir, "ingest_requests")
    store_rejects(requests_df.where("agent = 'a'"), str(tmp_path / "rejects"))
    rejects_df = (
        store_rejects(requests_df, str(tmp_path / "rejects"))
        .read()
        .drop("received_at", "body")
    )
    assert_matches_sql(rejects_df, gateway_sql.REQUEST_REJECT_REASONS, odd_dir)


@pytest.mark.parametrize("lost_write", ["quarantine", "earliest_per_id"])
def test_silver_retry_adds_no_duplicates_after_failed_write(
    spark, odd_dir, tmp_path, lost_write
):
    paths = (
        table_path(odd_dir, "bronze_news"),
        f"{tmp_path}/silver",
        f"{tmp_path}/quarantine",
    )
    with crashing(silver, lost_write):
        silver.transform(spark, *paths)
    silver_table, quarantine_table = silver.transform(spark, *paths)
    assert_matches_sql(silver_table.read(), lakehouse_sql.SILVER_TRANSFORM, odd_dir)
    assert_matches_sql(
        quarantine_table.read().drop("ingested_at"),
        lakehouse_sql.SILVER_QUARANTINE,
        odd_dir,
    )


def test_quarantine_preserves_duplicate_counts_when_bronze_has_no_row_key(
    spark, tmp_path
):
    def make_null_events(num_rows):
        return spark.createDataFrame([(None,) * 4] * num_rows, schemas.EVENT)

    row_counts = [
        silver.quarantine(make_null_events(n), f"{tmp_path}/q").read().count()
        for n in (2, 2, 3)
    ]
    assert row_counts == [2, 2, 3]


def test_merge_is_append_only_and_idempotent(bronze, history, target):
    target.create(history)
    files_before = list_data_files(target.path)
    silver.append_new_events(bronze, target)
    files_after = list_data_files(target.path)
    silver.append_new_events(bronze, target)
    assert files_before < files_after == list_data_files(target.path)


@pytest.mark.parametrize("stop", [(Table, "replace_dates"), (files, "move", 3)])
def test_upsert_moves_corrected_row_to_new_partition_after_crash(spark, target, stop):
    old_rows = [("moves", "wrong", "Wire", NOON), ("stays", "right", "Wire", NOON)]
    new_rows = [
        ("moves", "mended", "Wire", at(days=1)),
        ("stays", "same time", "Wire", NOON),
    ]
    target.create(
        silver.get_latest_versions(spark.createDataFrame(old_rows, schemas.EVENT))
    )
    corrections_df = spark.createDataFrame(new_rows, schemas.EVENT)
    with crashing(*stop):
        silver.upsert_corrections(corrections_df, target)
    assert silver.upsert_corrections(corrections_df, target).isEmpty()
    assert collect_rows(target.read()) == [
        (*new_rows[0], date(2025, 3, 11)),
        (*old_rows[1], date(2025, 3, 10)),
    ]


def test_backfill_recovers_from_crash(odd_dir, bronze, history, target):
    target.create(history)
    untouched_files = list_data_files(f"{target.path}/event_date=2025-03-03")
    with crashing(files, "move", 3):
        silver.backfill(bronze, target, BACKFILL_DATES)
    silver.backfill(bronze, target, BACKFILL_DATES)
    assert_matches_sql(target.read(), lakehouse_sql.SILVER_BACKFILL, odd_dir)
    assert list_data_files(f"{target.path}/event_date=2025-03-03") == untouched_files


def test_repair_completes_partially_written_table(odd_dir, history, target):
    silver.repair(history.where(col("id") < uuid(20)), target)
    assert_matches_sql(
        silver.repair(history, target), lakehouse_sql.SILVER_REPAIR, odd_dir
    )


def test_export_prunes_partitions_outside_date_range(history, target, tmp_path):
    target.create(history)
    # Add a deliberately corrupt file so that any read of this partition fails.
    (tmp_path / "silver/event_date=2025-03-03/part-broken.parquet").write_text(
        "not Parquet"
    )
    export_date = date(2025, 3, 4)
    export = silver.export_range(target, f"{tmp_path}/export", export_date, export_date)
    assert collect_rows(export.read()) == collect_rows(
        history.where(col("event_date") == export_date)
    )


def test_refresh_counts_each_event_once_after_crash(
    spark, odd_dir, bronze, history, tmp_path
):
    scorer = LexiconScorer(read_table(spark, odd_dir, "sentiment_lexicon"))
    with crashing(KeyedTable, "increase"):
        DailySentiment(spark, str(tmp_path), history, scorer).refresh(bronze)
    counts_df = (
        DailySentiment(spark, str(tmp_path), history, scorer).refresh(bronze).read()
    )
    assert_matches_sql(counts_df, sentiment_sql.DAILY_SENTIMENT_REFRESH, odd_dir)


def test_compaction_respects_target_file_size_and_recovers_from_crash(
    spark, sample_dir, tmp_path
):
    bronze_df = read_table(spark, sample_dir, "bronze_news").repartition(16)
    large_files_dir = str(tmp_path / "large")
    small_files_dir = str(tmp_path / "small")
    num_dates = (
        compaction.compact(bronze_df, large_files_dir)
        .select("ingest_date")
        .distinct()
        .count()
    )
    assert len(list_data_files(large_files_dir)) == num_dates
    with crashing(files, "move"):
        compaction.compact(
            bronze_df.withColumn("arrival_seq", -1 - col("arrival_seq")),
            large_files_dir,
        )
    compaction.compact(bronze_df, large_files_dir)
    assert collect_rows(
        spark.read.parquet(large_files_dir), *bronze_df.columns
    ) == collect_rows(bronze_df)
    compaction.compact(bronze_df, small_files_dir, file_bytes=10_000)
    assert len(list_data_files(small_files_dir)) > 2 * num_dates


def test_silver_adds_no_duplicates_from_recompacted_bronze(spark, tmp_path):
    records = [
        make_topic_record(n, payload)
        for n, payload in enumerate([body(1), "{}", "{}", body(2)])
    ]
    bronze_df = decode_records(spark.createDataFrame(records, schemas.TOPIC_RECORD))
    bronze_df.write.parquet(f"{tmp_path}/bronze")
    compaction.compact(bronze_df.where("record_offset > 1"), f"{tmp_path}/compacted")
    compacted_df = compaction.compact(bronze_df, f"{tmp_path}/compacted")
    assert collect_rows(compacted_df, "arrival_seq", "record_offset") == [
        (1, 2),
        (2, 3),
        (3, 0),
        (4, 1),
    ]
    for name in ("bronze", "compacted"):
        tables = silver.transform(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/s", f"{tmp_path}/q"
        )
        assert [table.read().count() for table in tables] == [2, 2]


def test_expiry_retains_rows_missing_from_silver_after_crash(spark, tmp_path):
    rows = [
        (1, at(days=-1), "known", "h", "s", NOON),
        (2, at(-1), None, "h", "s", NOON),
        (3, at(-1), "unknown", "h", "s", NOON),
        (4, at(-1), "unknown", "", "s", NOON),
        (5, at(0), "known", None, None, None),
    ]
    table = retention.dated_bronze(spark, f"{tmp_path}/bronze")
    bronze_df = spark.createDataFrame(rows, schemas.BRONZE)
    table.create(bronze_df.withColumn("ingest_date", utc_date("ingested_at")))
    silver_ids_df = spark.createDataFrame(
        [("known",), ("known",), (None,)], "id string"
    )
    expire_args = (table, silver_ids_df, f"{tmp_path}/quarantine", NOON)
    with crashing(files, "move", 3):
        retention.expire(*expire_args)
    assert collect_rows(table.read(), "arrival_seq") == [(3,), (5,)]
    retention.expire(*expire_args)
    assert collect_rows(spark.read.parquet(table.path), "arrival_seq") == [(3,), (5,)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "arrival_seq"
    ) == [(4,)]


def test_takedown_preserves_unmatched_lines_in_order_after_crash(spark, tmp_path):
    unmatched_lines = [
        body(1),
        "",
        body(source="Borse"),
        body(source="Börse")[:-1],
        body(extra="Börse"),
    ]
    mixed_lines = [
        body(source="\u3000BÖRSE\t"),
        *unmatched_lines[:2],
        body(source="Börse"),
        *unmatched_lines[2:],
    ]
    lines = [("a b%=é", n, line) for n, line in enumerate(mixed_lines)]
    lines += [
        ("emptied:1", 0, mixed_lines[0]),
        ("", 0, mixed_lines[0]),
        ("clean", 0, body()),
    ]
    archive_dir = f"{tmp_path}/archive"
    write_partitioned_archive(
        spark.createDataFrame(lines, schemas.ARCHIVE_LINE), archive_dir
    )
    untouched_files = list_data_files(f"{archive_dir}/file_name=clean")
    with crashing(files, "move", 3):
        takedown.delete_from_archive(spark, archive_dir, "börse ")
    retry_report_df = takedown.delete_from_archive(spark, archive_dir, "börse ")
    assert collect_rows(retry_report_df) == [("a b%=é", 0, 5), ("clean", 0, 1)]
    remaining_rows = (
        read_partitioned_archive(spark, archive_dir)
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [row.line for row in remaining_rows] == [*unmatched_lines, body()]
    assert list_data_files(f"{archive_dir}/file_name=clean") == untouched_files


def test_strict_read_delivers_full_payloads_until_each_partition_halts(spark, tmp_path):
    expected_payloads = ['{"id": 1,\n"extra": [2]}', '{"id": null}']
    records = [
        make_topic_record(5, expected_payloads[0]),
        make_topic_record(6, "{}"),
        make_topic_record(7, body()),
        make_topic_record(9, expected_payloads[1], partition=1),
    ]
    halts_df = read_strictly(
        spark.createDataFrame(records, schemas.TOPIC_RECORD), f"{tmp_path}/out"
    )
    assert collect_rows(halts_df) == [(0, 1, 6, 2), (1, 1, None, 0)]
    lines = collect_rows(spark.read.text(f"{tmp_path}/out"))
    assert [json.loads(line) for (line,) in lines] == [
        json.loads(payload) for payload in expected_payloads
    ]
