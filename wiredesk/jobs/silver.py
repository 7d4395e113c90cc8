"""Jobs that build the silver table from bronze and maintain it."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    when,
)

from wiredesk import schemas
from wiredesk.functions.rules import is_valid_for_silver, silver_failure_reasons
from wiredesk.functions.times import utc_date
from wiredesk.operators.dedup import (
    earliest_per_id,
    get_latest_per_id,
    exclude_existing_keys,
)
from wiredesk.session import run_concurrently
from wiredesk.sinks.table import Table
from wiredesk.sources.files import materialise

# Candidate keys for a bronze row, depending on how it was ingested. Compaction adds arrival_seq to
# rows keyed by partition and offset, so partition and offset must take precedence.
_ROW_KEYS = (["partition_id", "record_offset"], ["arrival_seq"])


def silver_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return the table of valid events, partitioned by UTC event date."""
    return Table(spark, path, schemas.SILVER, "event_date", format)


def select_valid_events(bronze: DataFrame) -> DataFrame:
    """Return the rows that pass validation, projected to the silver schema."""
    return bronze.where(is_valid_for_silver()).select(
        *schemas.EVENT_FIELDS, utc_date("timestamp").alias("event_date")
    )


def select_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all original columns plus ``reasons``."""
    return bronze.where(~is_valid_for_silver()).withColumn(
        "reasons", silver_failure_reasons()
    )


def get_key_columns(bronze: DataFrame) -> list[str] | None:
    """Return the bronze table's key columns, or None if it has no key."""
    return next((keys for keys in _ROW_KEYS if set(keys) <= set(bronze.columns)), None)


def quarantine(bronze: DataFrame, path: str, format: str = "parquet") -> Table:
    """Append invalid rows that are not already in the quarantine table."""
    invalid = select_invalid_rows(bronze)
    table = Table(bronze.sparkSession, path, invalid.schema, format=format)
    table.append_missing(invalid, get_key_columns(bronze))
    return table


def transform(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    format: str = "parquet",
) -> tuple[Table, Table]:
    """Split bronze into silver (deduplicated by id) and quarantine, and return both tables.

    Both writes append only missing rows, so a rerun completes an interrupted run without creating
    duplicates.
    """
    bronze = spark.read.load(bronze_path, format)
    silver = silver_table(spark, silver_path, format)
    _, quarantine_table = run_concurrently(
        spark,
        lambda: append_new_events(bronze, silver),
        lambda: quarantine(bronze, quarantine_path, format),
    )
    return silver, quarantine_table


def append_new_events(bronze: DataFrame, silver: Table) -> None:
    """Append the earliest valid row for each id not already in any silver partition."""
    silver.append_missing(earliest_per_id(select_valid_events(bronze)), ["id"])


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest version of each non-null id, projected to the silver schema."""
    latest = get_latest_per_id(
        events.where(isnotnull("id")).select(*schemas.EVENT_FIELDS)
    )
    return latest.withColumn("event_date", utc_date("timestamp"))


def upsert_corrections(bronze: DataFrame, target: Table) -> DataFrame:
    """Upsert new ids and strictly newer versions, and return the changed ids with their ``action``.

    New versions are appended before old ones are deleted, so a failure in between loses no data
    and the next run cleans up. Only partitions containing outdated rows are rewritten.
    """
    target.finish_replacing()
    existing = (
        target.read()
        .groupBy("id")
        .agg(F.max("timestamp").alias("newest"), count("*").alias("versions"))
    )
    action = when(isnull("newest"), "inserted").when(
        col("timestamp") > col("newest"), "updated"
    )
    incoming = get_latest_versions(select_valid_events(bronze))
    joined = incoming.join(existing, "id", "full").withColumn("action", action)
    affected = materialise(
        joined.where("action IS NOT NULL OR versions > 1"), "corrections"
    )
    changes = affected.where(isnotnull("action"))
    target.append(changes)

    current_versions = affected.where(isnotnull("newest")).select(
        col("id").alias("current_id"),
        greatest("newest", "timestamp").alias("current_from"),
    )
    is_outdated = (col("id") == col("current_id")) & (
        col("timestamp") < col("current_from")
    )
    outdated_rows = target.read().join(current_versions, is_outdated, "left_semi")
    dates = outdated_rows.agg(collect_set("event_date")).first()[0]
    if dates:
        target.replace_dates(
            target.read().join(current_versions, is_outdated, "left_anti"), dates
        )
    return changes.select("id", "action")


def backfill(bronze: DataFrame, silver: Table, dates: Collection[date]) -> None:
    """Rebuild the given date partitions from bronze, excluding ids stored in other partitions."""
    silver.finish_replacing()
    is_backfill_date = col("event_date").isin(*dates)
    candidates = earliest_per_id(select_valid_events(bronze).where(is_backfill_date))
    silver.replace_dates(
        exclude_existing_keys(
            candidates, silver.read().where(~is_backfill_date), ["id"]
        ),
        dates,
    )


def repair(events: DataFrame, target: Table) -> DataFrame:
    """Deduplicate events by id into a separate table, and report the rows removed per date.

    The source table is not modified, so it stays intact until its readers are migrated.
    """
    target.append_missing(earliest_per_id(events), ["id"])
    version_counts = (
        events.groupBy(*events.columns).count().select("event_date", "count")
    )
    combined = version_counts.unionByName(
        target.read().select("event_date"), allowMissingColumns=True
    )
    count_before = F.sum("count")
    distinct_count = count("count")
    count_after = count_if(isnull("count"))
    return combined.groupBy("event_date").agg(
        count_before.alias("rows_before"),
        (count_before - distinct_count).alias("exact_copies"),
        (distinct_count - count_after).alias("other_versions"),
        count_after.alias("rows_after"),
    )


def export_range(silver: Table, output_dir: str, first: date, last: date) -> Table:
    """Export an inclusive date range to a new JSON Lines directory, partitioned by date."""
    export = silver_table(silver.spark, output_dir, "json")
    export.create(silver.read().where(col("event_date").between(first, last)))
    return export
