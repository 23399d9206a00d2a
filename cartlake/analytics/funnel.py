"""Product conversion funnel from view to click to purchase."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.events import is_click, is_purchase, is_view
from cartlake.operators.joins import lookup_join
from cartlake.sources import TableFolder
from cartlake.sources.inputs import USER_EVENTS

JOURNEY_KEYS = ["user_id", "session_id", "product_id"]


def product_funnel(events: DataFrame) -> DataFrame:
    """Count the journeys per product that reach each stage in order: view, click, purchase.

    A journey is the set of events for one user, session and product. Equal timestamps count as in
    order. Stages are computed by aggregation to avoid sorting or collecting each journey's events.
    """
    event_time = F.col("event_timestamp")
    # Unlike dropna, this matches the filter inferred from the joins, so both branches reuse one shuffle.
    valid_events = events.filter(
        reduce(operator.and_, map(F.isnotnull, [*JOURNEY_KEYS, event_time]))
    )
    journeys = (
        valid_events.groupBy(JOURNEY_KEYS)
        .agg(
            F.min(F.when(is_view(), event_time)).alias("first_view"),
            F.max(F.when(is_click(), event_time)).alias("last_click"),
            F.max(F.when(is_purchase(), event_time)).alias("last_purchase"),
        )
        .filter(F.isnotnull("first_view"))
    )
    first_view, last_click, last_purchase = (
        F.col(name) for name in ("first_view", "last_click", "last_purchase")
    )

    # The last click determines conversion unless it follows the purchase; then check earlier clicks.
    ambiguous_journeys = journeys.filter(
        (first_view <= last_purchase) & (last_purchase < last_click)
    )
    clicks = (
        valid_events.filter(is_click()).select(*JOURNEY_KEYS, event_time).distinct()
    )
    earlier_click_conversions = (
        lookup_join(clicks, ambiguous_journeys, JOURNEY_KEYS, "inner")
        .filter(event_time.between(first_view, last_purchase))
        .groupBy("product_id")
        .agg(F.count_distinct("user_id", "session_id").alias("by_earlier_click"))
    )
    conversion_count = F.col("by_last_click") + F.zeroifnull("by_earlier_click")
    return (
        journeys.groupBy("product_id")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(last_click >= first_view).alias("clicked"),
            F.count_if(last_click.between(first_view, last_purchase)).alias(
                "by_last_click"
            ),
        )
        .join(earlier_click_conversions, "product_id", "left")
        .select("product_id", "viewed", "clicked", conversion_count.alias("purchased"))
        .withColumn("conversion_rate", F.col("purchased") / F.col("viewed"))
    )


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions per product that go from view to click to purchase, in that order."""
    return product_funnel(TableFolder(spark, source_dir).read(USER_EVENTS))
