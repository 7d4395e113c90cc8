"""News analytics by listed company. Reports on silver drop exact duplicate rows first."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators import outlets, tickers
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.sinks.table import stored
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_table, stream_repartitioned, stream_table
from wiredesk.streaming.tickers import (
    coverage_episodes,
    hourly_sentiment,
    latest_headlines,
)


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each company's daily news volume and sentiment."""
    daily = tickers.compute_daily_sentiment(
        _read_labelled_events(spark, data_dir), _read_listings(spark, data_dir)
    )
    return stored(daily, new_workspace(spark, "ticker-days"), "event_date")


def sector_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment to company, sector and market level."""
    return tickers.compute_sector_rollup(
        _read_labelled_events(spark, data_dir), _read_listings(spark, data_dir)
    )


def ticker_trailing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing 24-hour volume and net sentiment at each mention."""
    mentions = _read_listings(spark, data_dir).mentions(
        _read_labelled_events(spark, data_dir)
    )
    trailing = tickers.compute_trailing_sentiment(mentions)
    return trailing.withColumnsRenamed({"mentions": "mentions_24h", "net": "net_24h"})


def ticker_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a company's mentions spike relative to the previous 24 hours."""
    return tickers.detect_bursts(
        _read_listings(spark, data_dir).mentions(_read_events(spark, data_dir))
    )


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-mention counts and lift for company pairs."""
    return tickers.compute_co_mentions(
        _read_events(spark, data_dir), _read_listings(spark, data_dir)
    )


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score companies by PageRank in the co-mention graph."""
    return tickers.compute_centrality(
        _read_events(spark, data_dir), _read_listings(spark, data_dir)
    )


def source_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contrarian sources, whose sentiment on a company opposes the others' consensus."""
    return outlets.compute_source_consensus(
        _read_listings(spark, data_dir).mentions(_read_labelled_events(spark, data_dir))
    )


def stream_ticker_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and score the bronze stream, then aggregate by company and hour."""
    job = hourly_sentiment(
        stream_table(spark, data_dir, "bronze_news"),
        _scorer(spark, data_dir),
        _read_listings(spark, data_dir),
        new_workspace(spark, "ticker-hours"),
    )
    return job.catch_up().result()


def stream_ticker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's mentions into sessions with a 30-minute inactivity gap."""
    bronze = stream_repartitioned(spark, data_dir, "bronze_news")
    job = coverage_episodes(
        bronze, _read_listings(spark, data_dir), new_workspace(spark, "episodes")
    )
    return job.catch_up().result()


def stream_latest_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's latest headline and its sentiment."""
    job = latest_headlines(
        stream_repartitioned(spark, data_dir, "bronze_news"),
        _scorer(spark, data_dir),
        _read_listings(spark, data_dir),
        new_workspace(spark, "latest"),
    )
    return job.catch_up().result()


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_history").distinct()


def _read_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scorer(spark, data_dir).label(_read_events(spark, data_dir))


def _scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))


def _read_listings(spark: SparkSession, data_dir: str) -> tickers.Listings:
    return tickers.Listings(read_table(spark, data_dir, "ticker_symbols"))
