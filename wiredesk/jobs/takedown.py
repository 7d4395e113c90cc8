"""Deletion of an outlet's events from tables and the JSON Lines archive.

Only partitions and files containing matching events are rewritten, so a rerun is a no-op. The old
data remains in hidden directories, which readers skip, until your own retention policy removes it.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, regexp_replace, split_part

from wiredesk.functions.json_text import is_json_string
from wiredesk.operators.decode import with_parsed_json
from wiredesk.sinks import swap
from wiredesk.sinks.table import Table
from wiredesk.sources.files import materialise
from wiredesk.sources.json_lines import (
    write_partitioned_archive,
    read_partitioned_archive,
)

_EDGE_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def delete_from_table(table: Table, outlet: str) -> DataFrame:
    """Delete the outlet's rows; return ``removed`` and ``remaining`` counts per date (``unit``)."""
    table.finish_replacing()
    is_match = _matches_outlet(col("source"), outlet)
    removal_counts = _count_removals(table.read(), is_match, col(table.date_column))
    affected_dates = [row.unit for row in removal_counts.where("removed > 0").collect()]
    if affected_dates:
        table.replace_dates(table.read().where(~is_match), affected_dates)
    return _build_takedown_report(
        removal_counts, table.read().select(col(table.date_column).alias("unit"))
    )


def delete_from_archive(
    spark: SparkSession, archive_dir: str, outlet: str
) -> DataFrame:
    """Delete the outlet's lines from a partitioned archive, preserving the order of the rest.

    Returns ``removed`` and ``remaining`` counts per file (``unit``).
    """
    swap.finish_replacing(spark, archive_dir)
    line = col("line")
    source = col("posted.source")
    lines = with_parsed_json(
        read_partitioned_archive(spark, archive_dir), line, ("id", "source")
    )
    is_match = _matches_outlet(source, outlet) & is_json_string(line, "source", source)
    partition = split_part("line_no.part", lit("/"), lit(-2))
    removal_counts = _count_removals(
        lines, is_match, col("file_name"), F.min(partition).alias("partition")
    )
    affected_files = removal_counts.where("removed > 0").collect()
    if affected_files:
        retained = lines.where(
            col("file_name").isin([row.unit for row in affected_files]) & ~is_match
        )
        partition_names = [unquote(row.partition) for row in affected_files]
        swap.replace_partitions(
            spark,
            archive_dir,
            partition_names,
            lambda path: write_partitioned_archive(retained, path),
        )
    return _build_takedown_report(
        removal_counts,
        read_partitioned_archive(spark, archive_dir).select(
            col("file_name").alias("unit")
        ),
    )


def _matches_outlet(source: Column, outlet: str) -> Column:
    """Compare names, ignoring case and surrounding whitespace. Return false for a null source."""
    normalised_source, normalised_outlet = (
        lower(regexp_replace(name, _EDGE_WHITESPACE_PATTERN, ""))
        for name in (source, lit(outlet))
    )
    return normalised_source.eqNullSafe(normalised_outlet)


def _count_removals(
    df: DataFrame, is_match: Column, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    counts = df.groupBy(group_key.alias("unit")).agg(
        count_if(is_match).alias("removed"), *extra_aggs
    )
    return materialise(counts, "withdrawn")


def _build_takedown_report(
    removal_counts: DataFrame, remaining: DataFrame
) -> DataFrame:
    joined = removal_counts.join(
        remaining.groupBy("unit").count(), "unit", "left"
    ).fillna({"count": 0})
    return joined.select(
        col("unit").cast("string"), "removed", col("count").alias("remaining")
    )
