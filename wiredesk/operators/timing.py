"""Event timing analysis: watermark losses, deduplication horizons and feed outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
)

from wiredesk.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_index,
)
from wiredesk.operators.ordered import (
    OrderedGroups,
    first_before,
    max_before,
    sum_before,
)
from wiredesk.sources.files import materialise

_TICK = 15 * SECOND


def compute_watermark_losses(
    bronze: DataFrame, delay_minutes: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Count rows per source that lag the max event time seen so far by more than each delay."""
    timestamped = bronze.where(isnotnull("timestamp")).select(
        "arrival_seq", "source", "timestamp"
    )
    arrivals = OrderedGroups(timestamped, [], [col("arrival_seq")])
    with_max_time = arrivals.scan(newest=max_before("timestamp")).rows()
    lateness = greatest(micros_between("timestamp", "newest"), lit(0))
    return with_max_time.groupBy("source").agg(
        count("*").alias("total"),
        *[
            count_if(lateness > to_micros(n * MINUTE)).alias(f"over_{n}_min")
            for n in delay_minutes
        ],
        F.max(lateness).alias("max_lateness_us"),
    )


def evaluate_dedup_horizons(
    bronze: DataFrame, horizon_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Report caught and missed duplicates and peak state size for each TTL from first arrival."""
    events = bronze.where(isnotnull("id")).select(
        "id", "arrival_seq", unix_micros("ingested_at").alias("at")
    )
    arrivals = OrderedGroups(events, ["id"], [col("arrival_seq")])
    with_first_seen = arrivals.scan(first=first_before("at")).rows()
    ages = materialise(
        with_first_seen.select("at", (col("at") - col("first")).alias("age")), "ages"
    )

    horizon_aggs = [
        struct(
            lit(n).alias("horizon_minutes"),
            count_if(col("age") < to_micros(n * MINUTE)).alias("caught"),
            count_if(col("age") >= to_micros(n * MINUTE)).alias("missed"),
        )
        for n in horizon_minutes
    ]
    peaks = _compute_peak_state_size(ages.where(isnull("age")), horizon_minutes)
    return (
        ages.agg(inline(array(*horizon_aggs)))
        .join(peaks, "horizon_minutes", "left")
        .fillna(0)
    )


def _compute_peak_state_size(
    first_arrivals: DataFrame, horizon_minutes: Sequence[int]
) -> DataFrame:
    """Compute the exact peak number of ids in state for each horizon.

    Counts per tick (a fixed time bucket) give the state size at the end of each tick. The peak can
    only be in ticks whose arrivals could reach the largest such size, so only those are replayed.
    """
    first_arrivals = first_arrivals.withColumn(
        "arrived", floor_div(col("at"), to_micros(_TICK))
    )
    # Each id is added to state on arrival and evicted one horizon later.
    transitions = [
        struct(
            lit(n).alias("horizon_minutes"),
            lit(step).alias("step"),
            lit(to_micros(delay)).cast("bigint").alias("delay"),
        )
        for n in horizon_minutes
        for step, delay in [(1, timedelta(0)), (-1, n * MINUTE)]
    ]
    tick_deltas = (
        first_arrivals.groupBy("arrived")
        .count()
        .select("*", inline(array(*transitions)))
    )
    tick = col("arrived") + floor_div(col("delay"), to_micros(_TICK))
    tick_deltas = materialise(tick_deltas.withColumn("tick", tick), "flows")
    delta = col("step") * col("count")
    tick_keys = ["horizon_minutes", "tick"]
    ticks = tick_deltas.groupBy(*tick_keys).agg(
        F.sum(delta).alias("net"), F.max(delta).alias("rise")
    )
    ordered_ticks = OrderedGroups(ticks, ["horizon_minutes"], [col("tick")])
    tick_sizes = ordered_ticks.scan(opening=sum_before("net")).rows()
    max_sizes = tick_sizes.groupBy("horizon_minutes").agg(
        expr("max(opening + net) AS best")
    )
    candidate_ticks = tick_sizes.join(max_sizes, "horizon_minutes").where(
        "rise > 0 AND opening + rise >= best"
    )
    candidate_deltas = materialise(
        candidate_ticks.join(tick_deltas, tick_keys), "ticks"
    )

    changes = (
        first_arrivals.join(candidate_deltas, "arrived")
        .groupBy(*tick_keys, "opening", (col("at") + col("delay")).alias("instant"))
        .agg(F.sum("step").alias("change"))
    )
    ordered_changes = OrderedGroups(
        materialise(changes, "changes"), tick_keys, [col("instant")]
    )
    state_size = col("opening") + col("earlier") + col("change")
    running_totals = ordered_changes.scan(earlier=sum_before("change")).rows()
    return running_totals.groupBy("horizon_minutes").agg(
        F.max(state_size).alias("peak_ids")
    )


def find_inactive_periods(
    events: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find each source's gaps longer than ``gap_threshold`` and flag those that are ongoing.

    Such a gap cannot fit inside a ``gap_threshold``-sized bucket, so only the first and last
    timestamps of each bucket are shuffled.
    """
    valid_events = events.where(isnotnull("source") & isnotnull("timestamp"))
    buckets = valid_events.groupBy(
        "source", period_index("timestamp", gap_threshold)
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    resumed_at = lead("first").over(Window.partitionBy("source").orderBy("first"))
    end_of_feed = valid_events.agg(F.max("timestamp")).scalar()
    gaps = buckets.withColumn("resumed", resumed_at).withColumn(
        "silent_until", coalesce("resumed", end_of_feed)
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return gaps.where(gap_micros > to_micros(gap_threshold)).select(
        "source",
        "silent_from",
        "silent_until",
        floor_div(gap_micros, to_micros(SECOND)).alias("seconds"),
        isnull("resumed").alias("ongoing"),
    )
