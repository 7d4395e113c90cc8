"""Data quality reports for bronze: invalid rows by source, and whether they were resolved."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from wiredesk.functions.ids import is_uuid
from wiredesk.functions.rules import is_valid_for_silver, silver_checks
from wiredesk.functions.text import has_text
from wiredesk.functions.times import MINUTE, to_micros, micros_between, utc_date
from wiredesk.operators.dedup import get_first_per_key
from wiredesk.operators.ordered import OrderedGroups, last_before, sum_overall


def compare_validation_rules(events: DataFrame) -> DataFrame:
    """Compare silver and gateway validation per source, counting gateway-only failures by reason."""
    flagged = events.select(
        "source",
        is_valid_for_silver().alias("fit"),
        is_uuid(col("id")).alias("good_id"),
        has_text(col("headline")).alias("has_text"),
    )
    passes_silver = col("fit")
    has_valid_id = col("good_id")
    has_headline = col("has_text")
    return flagged.groupBy("source").agg(
        count_if(passes_silver & has_valid_id & has_headline).alias("pass_both"),
        count_if(~passes_silver).alias("fail_both"),
        count_if(passes_silver & ~has_valid_id & has_headline).alias("bad_id_only"),
        count_if(passes_silver & has_valid_id & ~has_headline).alias("blank_only"),
        count_if(passes_silver & ~has_valid_id & ~has_headline).alias(
            "bad_id_and_blank"
        ),
    )


def build_daily_scorecard(
    bronze: DataFrame, late_threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report missing fields, late rows, duplicates and the valid share by source and ingest date."""
    keys = ["source", "ingest_date"]
    ingested = bronze.withColumn("ingest_date", utc_date("ingested_at"))
    metrics = ingested.groupBy(*keys).agg(
        count("*").alias("total"),
        count_if(isnull("id")).alias("null_ids"),
        count_if(~silver_checks()["headline"]).alias("no_headlines"),
        count_if(isnull("timestamp")).alias("null_timestamps"),
        count_if(
            micros_between("timestamp", "ingested_at") > to_micros(late_threshold)
        ).alias("late"),
        count("id").alias("repeats"),
        count_if(is_valid_for_silver()).alias("valid"),
    )
    # Every row with an id was counted as a duplicate above, so subtract each id's first arrival.
    with_id = ingested.where(col("id").isNotNull()).select("id", "arrival_seq", *keys)
    first_arrivals = get_first_per_key(with_id, ["id"], ["arrival_seq"])
    combined = metrics.unionByName(
        first_arrivals.select(*keys, lit(-1).alias("repeats")), True
    )
    totals = combined.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in metrics.columns if c not in keys]
    )
    return totals.withColumn("valid_share", col("valid") / col("total")).drop("valid")


def quarantine_resolution(bronze: DataFrame) -> DataFrame:
    """Classify each invalid row by whether a valid row with its id came later, earlier or never."""
    flagged = bronze.select("arrival_seq", "id", is_valid_for_silver().alias("fit"))
    newest_first = OrderedGroups(
        flagged.where(isnotnull("id")), ["id"], [-col("arrival_seq")]
    )
    with_resolution = newest_first.scan(
        resolved_by=last_before(when(col("fit"), col("arrival_seq"))),
        valid_rows=sum_overall(col("fit").cast("int")),
    ).rows()
    status = (
        when(isnull("id"), "no_id")
        .when(isnotnull("resolved_by"), "resent")
        .when(col("valid_rows") > 0, "already_valid")
        .otherwise("open")
    )
    all_rows = with_resolution.unionByName(
        flagged.where(isnull("id")), allowMissingColumns=True
    )
    invalid_rows = all_rows.where(~col("fit"))
    return invalid_rows.select(
        "arrival_seq", "id", status.alias("status"), "resolved_by"
    )


def reconcile_row_counts(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame
) -> DataFrame:
    """Reconcile bronze row counts with quarantined, duplicate and silver rows per event date."""
    event_date = utc_date("timestamp").alias("event_date")
    combined = (
        bronze.select(
            event_date, lit("bronze").alias("table"), is_valid_for_silver().alias("fit")
        )
        .union(quarantine.select(event_date, lit("quarantine"), lit(False)))
        .union(silver.select("event_date", lit("silver"), lit(False)))
    )
    table = col("table")
    return combined.groupBy("event_date").agg(
        count_if(table == "bronze").alias("bronze_rows"),
        count_if(table == "quarantine").alias("quarantined_rows"),
        (count_if("fit") - count_if(table == "silver")).alias("duplicate_rows"),
        count_if(table == "silver").alias("silver_rows"),
    )
