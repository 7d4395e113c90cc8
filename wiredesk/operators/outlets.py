"""News source comparisons by sentiment, reporting speed and agreement with the consensus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, signum, when

from wiredesk.functions.text import has_text, normalised
from wiredesk.functions.times import SECOND, to_micros, micros_between
from wiredesk.operators.ranking import with_global_row_number
from wiredesk.operators.sentiment import (
    total_headline_count,
    net_sentiment_ratio,
    sentiment_counts,
    polarity,
)


def bullishness(labelled: DataFrame) -> DataFrame:
    """Rank sources from most bullish to most bearish, breaking ties by higher headline count."""
    source_counts = labelled.groupBy("source").agg(*sentiment_counts())
    scored = source_counts.withColumn("bullishness", net_sentiment_ratio())
    return with_global_row_number(
        scored, [-col("bullishness"), -total_headline_count(), col("source")]
    )


def compute_first_report_stats(silver: DataFrame) -> DataFrame:
    """Count the shared headlines each source reported first, and average its delay on the rest."""
    story = normalised(col("headline")).alias("story")
    reports = (
        silver.where(has_text(col("headline")))
        .groupBy(story, "event_date", "source")
        .agg(F.min("timestamp").alias("reported"))
    )
    # Each window partition has one row per source, however often the story is duplicated.
    story_window = Window.partitionBy("story", "event_date")
    report_delays = reports.select(
        "source",
        count("*").over(story_window).alias("sources"),
        micros_between(F.min("reported").over(story_window), "reported").alias("delay"),
    )
    delay = col("delay")
    return (
        report_delays.where(col("sources") > 1)
        .groupBy("source")
        .agg(
            count("*").alias("stories"),
            count_if(delay == 0).alias("firsts"),
            (avg(when(delay > 0, delay)) / to_micros(SECOND)).alias(
                "mean_delay_seconds"
            ),
        )
    )


def compute_source_consensus(mentions: DataFrame) -> DataFrame:
    """Count how often each source's daily sentiment on a company agrees with the rest combined."""
    daily_sentiment = (
        mentions.groupBy("symbol", "event_date", "source")
        .agg(F.sum(polarity()).alias("view"))
        .where(col("view") != 0)
    )
    peer_sentiment = F.sum("view").over(
        Window.partitionBy("symbol", "event_date")
    ) - col("view")
    agreement = daily_sentiment.select(
        "source", (signum("view") * signum(peer_sentiment)).alias("accord")
    )
    agreed = count_if(col("accord") > 0)
    opposed = count_if(col("accord") < 0)
    return (
        agreement.where(col("accord") != 0)
        .groupBy("source")
        .agg(
            agreed.alias("agreed"),
            opposed.alias("opposed"),
            (opposed / count("*")).alias("opposed_share"),
        )
    )
