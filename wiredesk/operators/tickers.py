"""News analytics for listed companies: ticker mentions, volume, sentiment and co-mentions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wiredesk.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from wiredesk.operators.graph import page_rank
from wiredesk.operators.ordered import OrderedGroups, sum_before
from wiredesk.operators.sentiment import net_sentiment_ratio, sentiment_counts, polarity
from wiredesk.operators.skew import lookup_join
from wiredesk.operators.word_table import WordTable
from wiredesk.schemas import NEGATIVE, POSITIVE, SENTIMENTS
from wiredesk.sources.files import materialise


class Listings:
    """Listed companies, matched to headlines by whole-word, case-sensitive ticker symbol."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._symbols = WordTable(table, "symbol")

    def with_symbols(self, events: DataFrame) -> DataFrame:
        """Add ``symbols``, a sorted array of the distinct symbols in the headline."""
        matched = self._symbols.with_values(events, col("headline"), "symbols")
        distinct_symbols = when(
            size("symbols") > 1, sort_array(array_distinct("symbols"))
        )
        return matched.withColumn("symbols", coalesce(distinct_symbols, "symbols"))

    def mentions(self, events: DataFrame) -> DataFrame:
        """Return one row per event and mentioned ``symbol``."""
        symbol = explode("symbols").alias("symbol")
        return self.with_symbols(events).select(*events.columns, symbol)


def compute_daily_sentiment(labelled: DataFrame, listings: Listings) -> DataFrame:
    """Compute news volume, distinct source count and net sentiment per company and date."""
    daily = (
        listings.mentions(labelled)
        .groupBy("symbol", "event_date")
        .agg(*sentiment_counts(), count_distinct("source").alias("sources"))
    )
    return daily.join(listings.table, "symbol").select(
        "symbol",
        "event_date",
        "company",
        *SENTIMENTS,
        "sources",
        net_sentiment_ratio().alias("net_sentiment"),
    )


def compute_sector_rollup(labelled: DataFrame, listings: Listings) -> DataFrame:
    """Roll up headline and sentiment counts to symbol, sector and market level.

    Headlines are pre-aggregated by symbol set. To count each headline once per group, a set is
    attributed only to its first symbol within each sector and within the market.
    """
    count_cols = ["headlines", POSITIVE, NEGATIVE]
    symbol_sets = _aggregate_symbol_sets(labelled, listings, *sentiment_counts())
    exploded = symbol_sets.select("*", explode("symbols").alias("symbol"))
    first_in_sector = F.min("symbol").over(Window.partitionBy("symbols", "sector"))
    with_sector = lookup_join(exploded, listings.table, "symbol").withColumn(
        "leader", first_in_sector
    )

    def build_group(
        level: str, sector: Column | None, symbol: Column | None, counted_symbol: Column
    ) -> Column:
        return struct(
            lit(level).alias("level"),
            lit(sector).cast("string").alias("sector"),
            lit(symbol).cast("string").alias("symbol"),
            (col("symbol") == counted_symbol).alias("counts"),
        )

    groups = array(
        build_group("symbol", col("sector"), col("symbol"), col("symbol")),
        build_group("sector", col("sector"), None, col("leader")),
        build_group("market", None, None, get("symbols", 0)),
    )
    # Add rows with null counts so that groups with no mentions still appear, with zeros.
    all_symbols = with_sector.unionByName(listings.table, allowMissingColumns=True)
    market = labelled.sparkSession.range(1).select(lit("market").alias("level"))
    return (
        all_symbols.select(inline(groups), *count_cols)
        .where("counts IS NOT FALSE")
        .unionByName(market, allowMissingColumns=True)
        .groupBy("level", "sector", "symbol")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )


def compute_trailing_sentiment(
    mentions: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Compute each company's trailing ``mentions`` and ``net`` sentiment at every mention time.

    Each timestamp emits a positive delta, then a negative one after ``lookback``. This turns the
    sliding window into a running sum, which is O(1) per row and can be split across tasks.
    """
    per_timestamp = mentions.groupBy(
        "symbol", unix_micros("timestamp").alias("at")
    ).agg(count("*").alias("mentions"), F.sum(polarity()).alias("net"))
    entry_delta = struct("at", lit(True).alias("enters"), "mentions", "net")
    exit_delta = struct(
        (col("at") + to_micros(lookback)).alias("at"),
        lit(False).alias("enters"),
        (-col("mentions")).alias("mentions"),
        (-col("net")).alias("net"),
    )
    deltas = materialise(per_timestamp, "moments").select(
        "symbol", inline(array(entry_delta, exit_delta))
    )
    ordered_deltas = OrderedGroups(deltas, ["symbol"], [col("at"), col("enters")])
    running_totals = ordered_deltas.scan(
        mentions_before=sum_before("mentions"), net_before=sum_before("net")
    )
    entry_rows = running_totals.rows().where("enters")
    return entry_rows.select(
        "symbol",
        timestamp_micros("at").alias("timestamp"),
        (col("mentions") + col("mentions_before")).alias("mentions"),
        (col("net") + col("net_before")).alias("net"),
    )


def detect_bursts(
    mentions: DataFrame,
    min_mentions: int = 5,
    factor: int = 4,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours in which a company's mentions reach ``factor`` times its trailing hourly mean."""
    hourly = mentions.groupBy(
        "symbol", period_start("timestamp", HOUR).alias("hour_start")
    ).agg(count("*").alias("mentions"))
    symbol_window = Window.partitionBy("symbol").orderBy(
        period_index("hour_start", HOUR)
    )
    trailing_sum = zeroifnull(
        F.sum("mentions").over(symbol_window.rangeBetween(-lookback_hours, -1))
    )
    current = col("mentions")
    prior = col("prior_mentions")
    return (
        hourly.withColumn("prior_mentions", trailing_sum)
        .where((current >= min_mentions) & (current * lookback_hours >= prior * factor))
        .withColumn("ratio", try_divide(current * lookback_hours, prior))
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each symbol's partial sessions that are at most ``max_gap`` apart.

    Input and output have ``first_time``, ``last_time`` and ``mentions``. Sessions starting in the
    same ``max_gap``-sized bucket always merge, so the window only processes one row per bucket.
    """
    session_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("mentions").alias("mentions"),
    ]
    buckets = sessions.groupBy("symbol", period_index("first_time", max_gap)).agg(
        *session_aggs
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first_time")
    previous_end = F.max("last_time").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "starts", micros_between(previous_end, "first_time") > to_micros(max_gap)
    )
    numbered = flagged.withColumn("episode", count_if("starts").over(symbol_window))
    return numbered.groupBy("symbol", "episode").agg(*session_aggs).drop("episode")


def compute_co_mentions(events: DataFrame, listings: Listings) -> DataFrame:
    """Compute the co-mention count (``together``) and ``lift`` for each co-mentioned pair."""
    symbol_sets = materialise(_aggregate_symbol_sets(events, listings), "line-ups")
    exploded = symbol_sets.select(explode("symbols").alias("symbol"), "headlines")
    symbol_counts = exploded.groupBy("symbol").agg(F.sum("headlines").cast("double"))
    total_headlines = symbol_sets.agg(F.sum("headlines").cast("double")).scalar()
    lift = col("together") * total_headlines / (col("own_a") * col("own_b"))
    return (
        _count_symbol_pairs(symbol_sets)
        .join(symbol_counts.toDF("symbol_a", "own_a"), "symbol_a")
        .join(symbol_counts.toDF("symbol_b", "own_b"), "symbol_b")
        .select("symbol_a", "symbol_b", "together", lift.alias("lift"))
    )


def compute_centrality(events: DataFrame, listings: Listings) -> DataFrame:
    """Compute each listed company's PageRank in the co-mention graph."""
    edges = _count_symbol_pairs(_aggregate_symbol_sets(events, listings)).toDF(
        "a", "b", "weight"
    )
    nodes = listings.table.select(col("symbol").alias("node"))
    return page_rank(nodes, edges).withColumnRenamed("node", "symbol")


def _aggregate_symbol_sets(
    events: DataFrame, listings: Listings, *extra_aggs: Column
) -> DataFrame:
    """Count the ``headlines`` that mention exactly each distinct, non-empty set of ``symbols``."""
    matched = listings.with_symbols(events).where(size("symbols") > 0)
    return matched.groupBy("symbols").agg(count("*").alias("headlines"), *extra_aggs)


def _count_symbol_pairs(symbol_sets: DataFrame) -> DataFrame:
    """Count headlines per symbol pair. Each set's size is bounded by the number of companies."""
    exploded = symbol_sets.select("*", posexplode("symbols").alias("at", "symbol_a"))
    remaining_symbols = F.slice("symbols", col("at") + 2, size("symbols"))
    pairs = exploded.select(
        "symbol_a", explode(remaining_symbols).alias("symbol_b"), "headlines"
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        F.sum("headlines").alias("together")
    )
