"""Data retention for the bronze table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from wiredesk import schemas
from wiredesk.functions.rules import is_valid_for_silver
from wiredesk.functions.times import utc_date
from wiredesk.jobs.silver import quarantine
from wiredesk.operators.dedup import exclude_existing_keys
from wiredesk.operators.skew import lookup_join
from wiredesk.sinks.table import Table
from wiredesk.sources.files import materialise


def dated_bronze(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return a bronze table partitioned by UTC ingest date."""
    return Table(
        spark, path, f"{schemas.BRONZE}, ingest_date date", "ingest_date", format
    )


def expire(
    bronze: Table, silver: DataFrame, quarantine_path: str, cutoff: datetime
) -> None:
    """Delete rows ingested before the cutoff, except valid rows whose id is not in silver.

    Invalid rows are quarantined before deletion. Only partitions with deleted rows are rewritten,
    so a rerun is a no-op.
    """
    bronze.finish_replacing()
    is_expired = col("ingested_at") < cutoff
    candidates = bronze.read().where(col("ingest_date") <= utc_date(lit(cutoff)))
    quarantine(
        candidates.where(is_expired).drop("ingest_date"), quarantine_path, bronze.format
    )

    # Wrap the id in a struct to make the join key null-safe.
    expired_valid = candidates.where(is_expired & is_valid_for_silver()).withColumn(
        "event", struct("id")
    )
    missing_keys = exclude_existing_keys(
        expired_valid.select("id", "event").distinct(), silver, ["id"]
    ).drop("id")
    not_in_silver = lookup_join(
        expired_valid, materialise(missing_keys, "held-ids"), "event"
    ).drop("event")
    retained = candidates.where(~is_expired).unionByName(not_in_silver)

    counts_before, counts_after = (
        df.groupBy("ingest_date").count() for df in (candidates, retained)
    )
    affected_dates = [
        row.ingest_date for row in counts_before.subtract(counts_after).collect()
    ]
    if affected_dates:
        bronze.replace_dates(retained, affected_dates)
