"""Correlation between weather and sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.events import event_date, is_purchase
from cartlake.functions.measures import round_for_comparison
from cartlake.operators.joins import lookup_join
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_EVENTS, WEATHER

# Any two points are collinear, so a meaningful correlation needs at least three days.
MIN_DAYS = 3


def correlate_weather_with_orders(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each location's daily temperature and wind with total orders.

    Days with no events are treated as outages rather than zero-sales days and are excluded.
    """
    daily_weather = (
        readings.dropna(
            subset=["location_id", "observation_time", "temperature", "wind_speed"]
        )
        .groupBy("location_id", F.to_date("observation_time").alias("day"))
        .agg(
            *(
                round_for_comparison(F.avg(name)).alias(name)
                for name in ("temperature", "wind_speed")
            )
        )
    )
    daily_orders = events.groupBy(event_date().alias("day")).agg(
        F.count_if(is_purchase()).alias("orders")
    )
    return (
        lookup_join(daily_weather, daily_orders, "day", "inner")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("day_count"),
            _safe_corr("temperature", "orders").alias("temperature_correlation"),
            _safe_corr("wind_speed", "orders").alias("wind_correlation"),
        )
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of dividing by zero when a series is constant."""
    is_defined = (
        (F.count("*") >= MIN_DAYS) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def weather_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how each location's temperature and wind correlate with daily orders."""
    source = TableFolder(spark, source_dir)
    return correlate_weather_with_orders(source.read(WEATHER), source.read(USER_EVENTS))
