"""Exact and sketch-based data profiling for the archive, bronze and silver."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators import profile, sketches
from wiredesk.sinks.table import stored
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_table, stream_repartitioned
from wiredesk.sources.json_lines import write_partitioned_archive, read_archive
from wiredesk.streaming.archive import archive_topic


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON Lines archive: sources, hours of day, duplicate ids and top keywords."""
    workspace = new_workspace(spark, "archive")
    write_partitioned_archive(read_table(spark, data_dir, "archive_lines"), workspace)
    return profile.profile(read_archive(spark, workspace))


def topic_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, deduplicated by id, and store the four sorted profile reports."""
    workspace = new_workspace(spark, "archive")
    archive_topic(
        stream_repartitioned(spark, data_dir, "topic_records"), workspace
    ).catch_up()
    ordered_profile = profile.build_ordered_profile(
        read_archive(spark, f"{workspace}/lines")
    )
    reports = profile.split_reports(ordered_profile).items()
    return reduce(
        DataFrame.union, [stored(df, f"{workspace}/{name}") for name, df in reports]
    )


def events_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sources in bronze by event count."""
    return profile.events_per_source(read_table(spark, data_dir, "bronze_news"))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze events by UTC hour of day."""
    return profile.events_per_hour(read_table(spark, data_dir, "bronze_news"))


def duplicate_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that occur more than once in bronze."""
    return profile.duplicate_id_count(read_table(spark, data_dir, "bronze_news"))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids in bronze, distinguishing identical retries from conflicting content."""
    return profile.duplicate_ids(read_table(spark, data_dir, "bronze_news"))


def canonical_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every id in bronze to its canonical UUID and count the format variants per UUID."""
    return profile.find_id_variants(read_table(spark, data_dir, "bronze_news"))


def source_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose counts are split across multiple name variants."""
    return profile.find_source_variants(read_table(spark, data_dir, "bronze_news"))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent headline keywords in bronze."""
    counts = profile.count_keywords(read_table(spark, data_dir, "bronze_news"))
    return profile.get_top_keywords(counts)


def top_keywords_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's ten most frequent headline keywords."""
    counts = profile.count_keywords(
        read_table(spark, data_dir, "bronze_news"), ["source"]
    )
    return profile.get_top_keywords(counts, per=["source"])


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten keywords in silver by day-over-day growth."""
    return profile.find_trending_keywords(
        read_table(spark, data_dir, "silver_history").distinct()
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store id sketches per source and day and use them to estimate distinct id counts."""
    daily_sketches = sketches.id_sketches(read_table(spark, data_dir, "bronze_news"))
    return sketches.estimate_distinct_ids(
        stored(daily_sketches, new_workspace(spark, "id-sketches"))
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent headline keywords at a 0.1% support threshold, in fixed memory."""
    return sketches.estimate_frequent_keywords(
        read_table(spark, data_dir, "bronze_news")
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's median and tail latency from publication to ingestion."""
    return sketches.estimate_lag_percentiles(read_table(spark, data_dir, "bronze_news"))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of silver ids and check bronze ids against it."""
    bloom_filter = sketches.id_filter(read_table(spark, data_dir, "silver_history"))
    bronze = read_table(spark, data_dir, "bronze_news")
    return sketches.probe_bloom_filter(
        bronze, stored(bloom_filter, new_workspace(spark, "id-filter"))
    )
