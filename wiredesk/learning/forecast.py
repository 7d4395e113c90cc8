"""Hourly volume forecasts per source, based on the feed's daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
)

from wiredesk.functions.times import HOUR, floor_div, to_micros, period_index
from wiredesk.sources.files import materialise

# Smoothing prior: at this many rows for an hour of day, source and feed seasonality weigh equally.
_SEASONALITY_PRIOR_ROWS = 50.0


def forecast_volume(
    bronze: DataFrame, start: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Forecast hourly volume from ``start``, a UTC midnight, using the rows ingested before it.

    The baseline is the feed's mean volume for the day of week, multiplied by the hour-of-day share
    and the source's share. It is then adjusted by the source's hourly seasonality, shrunk towards
    the feed's when the source has little data. ``actual`` is the observed row count.
    """
    start_hour = period_index(lit(start), HOUR)
    hour = col("hour")
    counts = bronze.groupBy(
        "source", period_index("ingested_at", HOUR).alias("hour")
    ).count()
    hourly_counts = materialise(counts, "hourly")
    source_counts = hourly_counts.where(isnotnull("source"))
    history = source_counts.where(hour < start_hour)

    first_day = hourly_counts.agg(floor_div(F.min(hour), 24)).scalar()
    weeks_observed = floor_div(col("last_day") - first_day, 7) + 1
    weekday_means = (
        history.groupBy(_last_same_weekday(hour, start_hour).alias("last_day"))
        .agg(F.sum("count").alias("rows"))
        .select("last_day", (col("rows") / weeks_observed).alias("day_volume"))
    )
    feed_hourly_profile = history.groupBy(_hour_of_day(hour)).agg(
        F.sum("count").alias("feed_rows")
    )
    source_hourly_profile = history.groupBy("source", _hour_of_day(hour)).agg(
        F.sum("count").alias("own_rows")
    )
    total_rows = history.agg(F.sum("count")).scalar()
    source_shares = history.groupBy("source").agg(
        (F.sum("count") / total_rows).alias("share")
    )

    forecast_hours = explode(
        sequence(start_hour, start_hour + horizon_hours - 1)
    ).alias("hour")
    grid = (
        source_shares.select("*", forecast_hours)
        .select(
            "*",
            _hour_of_day(hour),
            _last_same_weekday(hour, start_hour).alias("last_day"),
        )
        .join(weekday_means, "last_day", "left")
        .join(feed_hourly_profile, "of_day", "left")
        .join(source_hourly_profile, ["source", "of_day"], "left")
        .join(source_counts.where(hour >= start_hour), ["source", "hour"], "left")
        .fillna(0, ["feed_rows", "own_rows", "count"])
    )
    # Fall back to the overall daily mean for days of the week that the history doesn't cover.
    daily_mean = total_rows / (floor_div(start_hour, 24) - first_day)
    day_volume = coalesce(
        "day_volume", when(col("last_day") < first_day, daily_mean), lit(0)
    )
    expected_rows = col("share") * col("feed_rows")
    seasonal_factor = (col("own_rows") + _SEASONALITY_PRIOR_ROWS) / (
        expected_rows + _SEASONALITY_PRIOR_ROWS
    )
    return grid.select(
        "source",
        timestamp_micros(hour * to_micros(HOUR)).alias("hour_start"),
        col("count").alias("actual"),
        (day_volume * expected_rows / total_rows * seasonal_factor).alias("forecast"),
    )


def _hour_of_day(hour: Column) -> Column:
    return pmod(hour, lit(24)).alias("of_day")


def _last_same_weekday(hour: Column, start_hour: Column) -> Column:
    """Return the last epoch day before the forecast with the same day of week as ``hour``."""
    last_history_day = floor_div(start_hour, 24) - 1
    return last_history_day - pmod(last_history_day - floor_div(hour, 24), lit(7))
