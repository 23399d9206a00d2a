"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.events import event_date, is_purchase, is_view
from cartlake.functions.measures import distinct_estimate, distinct_sketch
from cartlake.functions.times import format_month
from cartlake.sources import TableFolder
from cartlake.sources.inputs import API_LOGS, USER_EVENTS

ACTIVITY_WINDOWS_DAYS = (1, 7, 30)
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def active_users(events: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with events.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy(event_date().alias("day"))
        .agg(
            F.count("*").alias("events"),
            distinct_sketch(F.col("user_id")).alias("users"),
        )
    )
    age_days = F.col("age")
    window_sketches = {
        f"users_{window_days}d": F.hll_union_agg(
            F.when(age_days < window_days, F.col("users"))
        )
        for window_days in ACTIVITY_WINDOWS_DAYS
    }
    return (
        daily_sketches.withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOWS_DAYS) - 1))),
        )
        .groupBy(F.date_add("day", age_days).alias("activity_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("events"))).alias("event_count"),
            *(
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            ),
        )
        .dropna(subset="event_count")
    )


def api_latency(logs: DataFrame) -> DataFrame:
    """Estimate latency percentiles per service and month, dropping negatives as measurement errors."""
    latency_ms = F.col("response_time_ms")
    quantiles = F.percentile_approx(
        latency_ms, list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        logs.dropna(subset=["api_source", "call_timestamp"])
        .filter(latency_ms >= 0)
        .groupBy("api_source", F.trunc("call_timestamp", "month").alias("call_month"))
        .agg(
            F.count("*").alias("total_calls"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max(latency_ms).alias("max_ms"),
        )
        .withColumn("call_month", format_month("call_month"))
    )


def product_reach(events: DataFrame) -> DataFrame:
    """Return exact view and purchase counts and approximate unique viewers and buyers per product."""
    user_id = F.col("user_id")
    return (
        events.filter((is_view() | is_purchase()) & F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.count_if(is_view()).alias("total_views"),
            F.count_if(is_purchase()).alias("total_purchases"),
            distinct_estimate(F.when(is_view(), user_id)).alias("unique_viewers"),
            distinct_estimate(F.when(is_purchase(), user_id)).alias("unique_buyers"),
        )
    )


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day."""
    return active_users(TableFolder(spark, source_dir).read(USER_EVENTS))


def approx_api_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail response times per service and month."""
    return api_latency(TableFolder(spark, source_dir).read(API_LOGS))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many distinct users viewed and purchased each product."""
    return product_reach(TableFolder(spark, source_dir).read(USER_EVENTS))
