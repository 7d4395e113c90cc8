"""Story clustering: group events linked by duplicate headlines or by corrections sharing an id."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from wiredesk.functions.rules import is_valid_for_silver
from wiredesk.functions.text import has_text, normalised
from wiredesk.functions.times import MINUTE, to_micros
from wiredesk.operators.graph import connected_components
from wiredesk.operators.ordered import OrderedGroups, last_before, max_before
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise


def story_clusters(bronze: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Assign each id a ``story_id`` (the smallest id in its cluster) and a ``story_size``.

    Ids are linked if their rows have the same normalised headline and are at most ``max_gap``
    apart. Each story is a connected component of the resulting graph.
    """
    valid_events = bronze.where(is_valid_for_silver() & isnotnull("id"))
    components = connected_components(
        _build_duplicate_edges(valid_events, max_gap)
    ).toDF("id", "root")
    stories = components.groupBy("root").agg(
        F.min("id").alias("story_id"), count("*").alias("story_size")
    )
    clustered_ids = lookup_join(components, materialise(stories, "stories"), "root")
    all_ids = valid_events.select("id").distinct().join(clustered_ids, "id", "left")
    return all_ids.select(
        "id",
        coalesce("story_id", "id").alias("story_id"),
        coalesce("story_size", lit(1)).alias("story_size"),
    )


def _build_duplicate_edges(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link each duplicate headline to the first row of its session, avoiding pairwise edges."""
    headlines = events.where(has_text(col("headline"))).select(
        normalised(col("headline")).alias("text"),
        unix_micros("timestamp").alias("at"),
        "arrival_seq",
        "id",
    )
    is_within_gap = isnotnull("previous") & (
        col("at") - col("previous") <= to_micros(max_gap)
    )
    sessionised = (
        OrderedGroups(
            materialise(headlines, "copies"), ["text"], [col("at"), col("arrival_seq")]
        )
        .scan(previous=max_before("at"))
        .scan(opener=last_before(when(~is_within_gap, col("id"))))
        .rows()
    )
    return sessionised.where(is_within_gap).select(
        col("id").alias("a"), col("opener").alias("b")
    )
