"""Data profiling for events: sources, hourly distribution, duplicate ids and keywords."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from wiredesk.functions.ids import canonical_uuid
from wiredesk.functions.text import keywords, normalised
from wiredesk.functions.times import utc_hour
from wiredesk.operators.ordered import OrderedGroups, sum_before
from wiredesk.operators.ranking import top, with_global_row_number
from wiredesk.sources.files import materialise

_REPORTS = ["source", "hour", "duplicate_ids", "keyword"]
_ID = _REPORTS.index("duplicate_ids")
_KEYWORD = _REPORTS.index("keyword")


def events_per_source(events: DataFrame) -> DataFrame:
    """Count events per source and rank the sources by descending count."""
    return with_global_row_number(
        events.groupBy("source").count(), [-col("count"), col("source")]
    )


def events_per_hour(events: DataFrame) -> DataFrame:
    """Count events by UTC hour of day across all dates."""
    return events.groupBy(utc_hour("timestamp").alias("hour")).count()


def duplicate_id_count(events: DataFrame) -> DataFrame:
    """Return one row with the number of duplicated ids, treating null as a single id."""
    id_counts = events.groupBy("id").count()
    return id_counts.agg(count_if(col("count") > 1).alias("duplicate_ids"))


def duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return each duplicated id with its ``versions`` count: 1 for retries, more for conflicts."""
    versions = bronze.groupBy("id", "headline", "source", "timestamp").agg(
        F.count("*").alias("copies"),
        F.min("arrival_seq").alias("first"),
        F.max("arrival_seq").alias("last"),
    )
    per_id = versions.groupBy("id").agg(
        F.sum("copies").alias("count"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_arrival_seq"),
        F.max("last").alias("last_arrival_seq"),
    )
    return per_id.where(col("count") > 1)


def find_id_variants(events: DataFrame) -> DataFrame:
    """Return each distinct id with its canonical UUID and that UUID's number of spellings."""
    id_counts = events.where(col("id").isNotNull()).groupBy("id").count()
    ids = id_counts.withColumn("canonical_id", canonical_uuid(col("id")))
    # Ids are already deduplicated. Malformed ids use their raw value to avoid one null partition.
    id_window = Window.partitionBy(coalesce("canonical_id", "id"))
    variant_count = when(col("canonical_id").isNotNull(), F.count("*").over(id_window))
    return ids.select(
        "id",
        "canonical_id",
        col("count").alias("row_count"),
        variant_count.alias("spellings"),
    )


def find_source_variants(events: DataFrame) -> DataFrame:
    """Return sources that differ only in case or whitespace, with their most common spelling."""
    source_counts = events.where(isnotnull("source")).groupBy("source").count()
    name_window = Window.partitionBy(normalised(col("source")))
    most_common_spelling = min_by("source", struct(-col("count"), "source")).over(
        name_window
    )
    variants = source_counts.select(
        "source",
        col("count").alias("row_count"),
        most_common_spelling.alias("usual_spelling"),
        F.count("*").over(name_window).alias("spellings"),
    )
    return variants.where(col("spellings") > 1)


def count_keywords(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each headline keyword, overall or per group."""
    occurrences = events.select(
        *per, explode(keywords(col("headline"))).alias("keyword")
    )
    return occurrences.groupBy(*per, "keyword").count()


def get_top_keywords(
    counts: DataFrame, limit: int = 10, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top rows of ``count_keywords``, breaking ties by ascending keyword."""
    return top(counts, limit, [desc("count"), asc("keyword")], per)


def find_trending_keywords(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the keywords with the highest day-over-day growth for each date."""
    keyword_window = Window.partitionBy("keyword").orderBy("event_date")
    has_previous_day = lag("event_date").over(keyword_window) == date_sub(
        "event_date", 1
    )
    previous_count = when(
        has_previous_day, lag("count").over(keyword_window)
    ).otherwise(0)
    daily_counts = count_keywords(silver, ["event_date"]).withColumn(
        "previous_count", previous_count
    )
    count = col("count")
    previous_count = col("previous_count")
    trending = daily_counts.where(count > previous_count).withColumn(
        "growth", (count + 1) / (previous_count + 1)
    )
    return top(
        trending, limit, [desc("growth"), count.desc(), asc("keyword")], ["event_date"]
    )


def profile(events: DataFrame, top_keywords: int = 10) -> DataFrame:
    """Compute the source, hour, duplicate-id and keyword reports in one pass over the events."""
    # An item's array index identifies its report. Keywords occupy all the trailing indices.
    items = concat(
        array("source", utc_hour("timestamp").cast("string"), "id"),
        coalesce(keywords(col("headline")), array()),
    )
    exploded = events.select(posexplode(items).alias("place", "item"))
    item_counts = exploded.groupBy(
        least("place", lit(_KEYWORD)).alias("report"), "item"
    ).count()
    # Ensure the duplicate count is reported even for empty input.
    zero_count_row = events.sparkSession.range(1).select(lit(_ID), lit(None), lit(0))
    is_id = col("report") == _ID
    is_keyword = col("report") == _KEYWORD
    contribution = when(is_id, (col("count") > 1).cast("bigint")).otherwise(
        col("count")
    )
    totals = (
        item_counts.union(zero_count_row)
        .groupBy("report", when(~is_id, col("item")).alias("item"))
        .agg(F.sum(contribution).alias("count"))
    )
    # The top-N limit applies only to keywords, so every other item gets its own group.
    grouped = totals.withColumn("alone", when(~is_keyword, col("item")))
    top_items = top(
        grouped, top_keywords, [desc("count"), asc("item")], ["report", "alone"]
    )
    return top_items.select(
        lit(_REPORTS)[col("report")].alias("report"), "item", "count"
    )


def build_ordered_profile(events: DataFrame) -> DataFrame:
    """Return ``profile`` with a per-report ``position``, by ascending hour or descending count."""
    sort_key = when(col("report") == "hour", col("item").cast("int")).otherwise(
        -col("count")
    )
    profile_df = materialise(profile(events), "profile")
    reports = OrderedGroups(profile_df, ["report"], [sort_key, col("item")])
    numbered = reports.scan(position=sum_before(lit(1))).rows()
    return numbered.withColumn("position", col("position") + 1)


def split_reports(ordered_profile: DataFrame) -> dict[str, DataFrame]:
    """Split ``build_ordered_profile`` output into four named reports, sorted by ``position``."""
    return {
        name: ordered_profile.where(col("report") == name).orderBy("position")
        for name in _REPORTS
    }
