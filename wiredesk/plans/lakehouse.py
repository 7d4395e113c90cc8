"""Bronze-to-silver transformations and table maintenance."""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wiredesk import schemas
from wiredesk.functions.times import utc_date
from wiredesk.jobs import silver
from wiredesk.jobs.compaction import TARGET_FILE_BYTES, compact
from wiredesk.jobs.retention import dated_bronze, expire
from wiredesk.jobs.takedown import delete_from_archive, delete_from_table
from wiredesk.operators.quality import reconcile_row_counts
from wiredesk.operators.versions import build_version_history
from wiredesk.session import parallelism, run_concurrently
from wiredesk.sinks.table import Table, stored
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import (
    read_table,
    stream_repartitioned,
    stream_table,
    table_path,
)
from wiredesk.sources.json_lines import write_partitioned_archive
from wiredesk.streaming.bronze import ingest_to_bronze
from wiredesk.streaming.silver import feed_silver

EXPORT_FROM = date(2025, 2, 25)
EXPORT_TO = date(2025, 3, 3)
BACKFILL_DATES = (date(2025, 3, 4), date(2025, 3, 5))
RETENTION_CUTOFF = datetime(2025, 3, 6, tzinfo=UTC)
WITHDRAWN_OUTLET = "Zezezonth Börsenblick"
_SMALL_FILES_PER_TASK = 8


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into quarantine and a silver table deduplicated by id; return silver."""
    workspace = new_workspace(spark, "lakehouse")
    bronze_path = table_path(data_dir, "bronze_news")
    valid, _ = silver.transform(
        spark, bronze_path, f"{workspace}/silver", f"{workspace}/quarantine"
    )
    return valid.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail validation and return them with the failure reasons."""
    bronze = read_table(spark, data_dir, "bronze_news")
    return (
        silver.quarantine(bronze, new_workspace(spark, "quarantine"))
        .read()
        .drop("ingested_at")
    )


def topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the topic to silver and reconcile row counts by date."""
    workspace = new_workspace(spark, "lakehouse")
    records = stream_repartitioned(spark, data_dir, "topic_records")
    bronze_job = ingest_to_bronze(
        records, f"{workspace}/bronze", f"{workspace}/progress"
    ).catch_up()
    valid, invalid = silver.transform(
        spark, f"{workspace}/bronze", f"{workspace}/silver", f"{workspace}/quarantine"
    )
    return reconcile_row_counts(bronze_job.result(), invalid.read(), valid.read())


def stream_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and quarantine, keeping the first valid arrival per id."""
    bronze = stream_table(spark, data_dir, "bronze_news")
    return feed_silver(bronze, new_workspace(spark, "lakehouse")).catch_up().result()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bronze events with new ids to silver; return silver with an ``inserted`` flag."""
    workspace = new_workspace(spark, "merge")
    bronze = read_table(spark, data_dir, "bronze_news")
    target = _write_silver(read_table(spark, data_dir, "silver_history"), workspace)
    silver.quarantine(bronze, f"{workspace}/quarantine")
    is_inserted = target.added_later()
    silver.append_new_events(bronze, target)
    return target.read().withColumn("inserted", is_inserted)


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into a table of current versions; return it with each id's ``action``."""
    latest_versions = silver.get_latest_versions(
        read_table(spark, data_dir, "silver_history")
    )
    target = _write_silver(latest_versions, new_workspace(spark, "upsert"))
    actions = silver.upsert_corrections(
        read_table(spark, data_dir, "bronze_news"), target
    )
    return target.read().join(actions, "id", "left").fillna({"action": "kept"})


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left in silver by reruns and report the rows removed per date."""
    target = silver.silver_table(spark, new_workspace(spark, "repaired"))
    return silver.repair(read_table(spark, data_dir, "silver_history"), target)


def silver_backfill(
    spark: SparkSession, data_dir: str, dates: Collection[date] = BACKFILL_DATES
) -> DataFrame:
    """Backfill silver from bronze for the given dates and return the full table."""
    history = read_table(spark, data_dir, "silver_history")
    target = _write_silver(history, new_workspace(spark, "backfill"))
    silver.backfill(read_table(spark, data_dir, "bronze_news"), target, dates)
    return target.read()


def silver_range_export(
    spark: SparkSession,
    data_dir: str,
    first: date = EXPORT_FROM,
    last: date = EXPORT_TO,
) -> DataFrame:
    """Export a date range from silver as JSON Lines and return the exported rows."""
    workspace = new_workspace(spark, "export")
    table = _write_silver(read_table(spark, data_dir, "silver_history"), workspace)
    return silver.export_range(table, f"{workspace}/export", first, last).read()


def bronze_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze as small files to simulate streaming output, then compact by ingestion date."""
    workspace = new_workspace(spark, "compaction")
    bronze = read_table(spark, data_dir, "bronze_news")
    rows_per_file = bronze.count() // (_SMALL_FILES_PER_TASK * parallelism(spark)) + 1
    bronze.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{workspace}/bronze"
    )
    uncompacted = Table(spark, f"{workspace}/bronze", schemas.BRONZE).read()
    return compact(uncompacted, f"{workspace}/compacted", file_bytes)


def bronze_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Expire bronze rows ingested before ``cutoff`` and return the remaining rows.

    Valid rows older than the cutoff are retained and flagged ``held`` until their id is in silver.
    """
    workspace = new_workspace(spark, "retention")
    bronze = _write_bronze(read_table(spark, data_dir, "bronze_news"), workspace)
    expire(
        bronze,
        read_table(spark, data_dir, "silver_history"),
        f"{workspace}/quarantine",
        cutoff,
    )
    return (
        bronze.read()
        .drop("ingest_date")
        .withColumn("held", col("ingested_at") < cutoff)
    )


def source_takedown(
    spark: SparkSession, data_dir: str, outlet: str = WITHDRAWN_OUTLET
) -> DataFrame:
    """Delete an outlet's records from bronze, silver and the archive, and report the counts."""
    workspace = new_workspace(spark, "takedown")
    bronze_table, silver_table, _ = run_concurrently(
        spark,
        lambda: _write_bronze(read_table(spark, data_dir, "bronze_news"), workspace),
        lambda: _write_silver(read_table(spark, data_dir, "silver_history"), workspace),
        lambda: write_partitioned_archive(
            read_table(spark, data_dir, "archive_lines"), f"{workspace}/archive"
        ),
    )
    deletion_reports = run_concurrently(
        spark,
        lambda: delete_from_table(bronze_table, outlet),
        lambda: delete_from_table(silver_table, outlet),
        lambda: delete_from_archive(spark, f"{workspace}/archive", outlet),
    )
    store_reports = zip(("bronze", "silver", "archive"), deletion_reports)
    tagged_reports = [
        df.select(lit(store).alias("store"), "*") for store, df in store_reports
    ]
    return reduce(DataFrame.union, tagged_reports)


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each event's headline versions with validity intervals (SCD Type 2)."""
    history = build_version_history(read_table(spark, data_dir, "bronze_news"))
    return stored(history, new_workspace(spark, "history"))


def _write_bronze(events: DataFrame, workspace: str) -> Table:
    table = dated_bronze(events.sparkSession, f"{workspace}/bronze")
    table.create(events.withColumn("ingest_date", utc_date("ingested_at")))
    return table


def _write_silver(events: DataFrame, workspace: str) -> Table:
    table = silver.silver_table(events.sparkSession, f"{workspace}/silver")
    table.create(events)
    return table
