"""Tests for sink idempotency, crash recovery and the shared checkpoint directory."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_add

from tests.support import at, crashing, list_data_files, collect_rows
from wiredesk.sinks import batches
from wiredesk.sinks.batches import BatchTable, KeyedTable
from wiredesk.sinks.daily import DailyTable
from wiredesk.sinks.table import Table
from wiredesk.sources import files

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in (3, 4, 5, 6))
DATED_SCHEMA = "id bigint, day date"


@pytest.fixture
def week(spark, tmp_path):
    table = Table(spark, str(tmp_path / "week"), DATED_SCHEMA, "day")
    table.create(
        spark.createDataFrame([(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)], DATED_SCHEMA)
    )
    return table


def test_batch_write_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert collect_rows(table.read()) == []
    table.write(0, spark.range(2))
    table.write(0, spark.range(9))
    with crashing(files, "move"):
        table.write(1, spark.range(5, 7))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(table.path), "id")
        == [(0,), (1,)]
    )
    table.write(1, spark.range(5, 6))
    assert collect_rows(table.read()) == [(0,), (1,), (5,)]
    assert collect_rows(table.read_latest()) == [(5,)]


def test_next_batch_id_equals_stored_batch_count(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(20):
        assert table.next_batch() == batch_id
        (tmp_path / f"batch={batch_id}").mkdir()


def test_counters_accumulate_across_snapshots_and_replays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FULL_COPY_EVERY", 2)
    schema = "key string, n bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    increments = [
        [(None, 1), ("a", 1)],
        [("b", 2), ("b", 3)],
        [(None, 4)],
        [("a", 1)],
        [],
    ]
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:
        table.increase(batch_id, spark.createDataFrame(increments[batch_id], schema))
    assert collect_rows(table.read()) == [(None, 5), ("a", 2), ("b", 5)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/batch=3")) == [("a", 2)]


def test_daily_table_reads_only_affected_partitions(spark, tmp_path):
    schema = "hour timestamp, n bigint"
    table = DailyTable(spark, str(tmp_path), schema, "hour")
    history = [(at(days=day), 1) for day in range(3)]
    table.increase(0, spark.createDataFrame(history, schema), ["hour"])
    # Corrupt the two older date partitions so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in sorted(tmp_path.glob("rows/*/day=*/part-*"))[:2]
    }
    for path in original_contents:
        path.write_text("not Parquet")
    for _ in range(2):
        table.increase(1, spark.createDataFrame(history[2:], schema), ["hour"])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_rows(table.read()) == [*history[:2], (at(days=2), 2)]


def test_replace_dates_preserves_other_partitions_and_backs_up_old_files(
    spark, week, tmp_path
):
    monday_files = list_data_files(f"{week.path}/day={MONDAY}")
    shifted_df = week.read().withColumns(
        {"id": col("id") * 10, "day": date_add("day", 2)}
    )
    week.replace_dates(shifted_df, [TUESDAY, WEDNESDAY, THURSDAY])
    assert collect_rows(week.read()) == [(1, MONDAY), (10, WEDNESDAY), (20, THURSDAY)]
    assert list_data_files(f"{week.path}/day={MONDAY}") == monday_files
    assert len(list(tmp_path.glob("week/_replaced-*/day=*/part-*"))) == 2


@pytest.mark.parametrize("move", [2, 3, 5, 6])
def test_recovers_from_interrupted_partition_swap(spark, week, move):
    with crashing(files, "move", move):
        week.replace_dates(
            spark.createDataFrame([(7, MONDAY)], DATED_SCHEMA), [MONDAY, TUESDAY]
        )
    assert collect_rows(week.read()) == [(3, WEDNESDAY), (7, MONDAY)]
    week.finish_replacing()
    assert collect_rows(week.read()) == [(3, WEDNESDAY), (7, MONDAY)]


def test_append_ignores_task_output_from_killed_job(spark, week):
    orphaned_dir = (
        f"{week.path}/_temporary/0/task_20250303_0001_m_000000/day={THURSDAY}"
    )
    shutil.copytree(f"{week.path}/day={MONDAY}", orphaned_dir)
    week.append(spark.createDataFrame([(4, MONDAY)], DATED_SCHEMA))
    assert collect_rows(week.read(), "id") == [(1,), (2,), (3,), (4,)]


def test_move_fails_if_destination_exists(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="another writer"):
        files.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")


def test_materialise_truncates_lineage_using_checkpoint_dir(spark):
    materialised_df = files.materialise(spark.range(3), "numbers")
    assert collect_rows(materialised_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.new_workspace(SimpleNamespace(conf={}, sparkContext=context), "work")
