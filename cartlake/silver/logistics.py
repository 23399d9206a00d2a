"""Weather disruptions per location and day, with cost estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.bands import bucket_le
from cartlake.functions.events import event_date, is_purchase
from cartlake.functions.measures import total
from cartlake.operators.joins import lookup_join
from cartlake.silver.health import rate_system_health
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS, USER_EVENTS, WEATHER

# Maximum mean delay in hours for each severity; anything above is "high".
DELAY_HOURS_UPPER_BOUNDS = {"low": 6, "medium": 24}

LOGISTICS_IMPACT = Table(
    "silver_logistics_impact",
    "silver",
    """impact_id string, impact_type string, severity string, affected_systems array<string>,
    recorded_at timestamp""",
    stamp="processed_at",
)


@dataclass(frozen=True)
class DisruptionRates:
    """Cost model parameters. No table records these, so the defaults are planning assumptions.

    Attributes:
        holding_cost_per_order_hour: Hourly storage and handling cost per delayed order.
        refund_share_per_day: Fraction of delayed order value refunded per day of delay.
        cost_per_degraded_service: Daily incident cost per service, split across all locations.
        minutes_per_degraded_service: Resolution time added by each degraded service.
    """

    holding_cost_per_order_hour: float = 0.25
    refund_share_per_day: float = 0.05
    cost_per_degraded_service: float = 200.0
    minutes_per_degraded_service: int = 30


def located_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null location ID or observation time."""
    return readings.dropna(subset=["location_id", "observation_time"])


def describe_disruptions(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the most frequent weather, severity and degraded services per location and day."""
    degraded_services = (
        rate_system_health(logs)
        .filter(F.col("status") != "healthy")
        .groupBy(F.col("recorded_date").alias("impact_date"))
        .agg(F.sort_array(F.collect_list("system_name")).alias("affected_systems"))
    )
    delay = F.col("delay_hours")
    return lookup_join(
        _aggregate_by_location_day(readings), degraded_services, "impact_date"
    ).withColumns(
        {
            "impact_id": F.concat_ws("_", "location_id", "impact_date"),
            "severity": F.when(
                delay.isNotNull(), bucket_le(delay, DELAY_HOURS_UPPER_BOUNDS, "high")
            ),
            "affected_systems": F.coalesce("affected_systems", F.array()),
        }
    )


def estimate_disruption_costs(
    disruptions: DataFrame,
    events: DataFrame,
    rates: DisruptionRates = DisruptionRates(),
) -> DataFrame:
    """Estimate the cost of each ``describe_disruptions`` row; null if no delay was reported.

    Orders have no location, so each day's orders are allocated evenly across the locations that
    reported that day. Holding and refund costs are based on each location's mean delay.
    """
    location_counts = disruptions.groupBy("impact_date").agg(
        F.count("*").alias("locations")
    )
    daily_sales = (
        events.filter(is_purchase())
        .groupBy(event_date().alias("impact_date"))
        .agg(F.count("*").alias("orders"), total("event_value").alias("revenue"))
    )
    exposure = location_counts.join(daily_sales, "impact_date", "left").select(
        "impact_date",
        "locations",
        (F.zeroifnull("orders") / F.col("locations")).alias("exposed_orders"),
        (F.greatest("revenue", F.lit(0.0)) / F.col("locations")).alias(
            "exposed_revenue"
        ),
    )
    delay = F.when(F.col("delay_hours") < 0, 0.0).otherwise(F.col("delay_hours"))
    degraded_count = F.size("affected_systems")
    holding_cost = F.col("exposed_orders") * delay * rates.holding_cost_per_order_hour
    refund_cost = F.col("exposed_revenue") * F.least(
        delay / 24 * rates.refund_share_per_day, F.lit(1)
    )
    incident_cost = (
        degraded_count * rates.cost_per_degraded_service / F.col("locations")
    )
    resolution_minutes = (
        delay * 60 + degraded_count * rates.minutes_per_degraded_service
    )
    return lookup_join(disruptions, exposure, "impact_date").select(
        "impact_id",
        "location_id",
        "impact_date",
        "impact_type",
        "severity",
        "delay_hours",
        degraded_count.alias("degraded_services"),
        "exposed_orders",
        "exposed_revenue",
        (holding_cost + refund_cost + incident_cost).alias("estimated_cost"),
        F.round(resolution_minutes).cast("bigint").alias("resolution_minutes"),
    )


def _aggregate_by_location_day(readings: DataFrame) -> DataFrame:
    condition_stats = (
        located_readings(readings)
        .groupBy(
            "location_id",
            F.to_date("observation_time").alias("impact_date"),
            F.lower("weather_condition").alias("condition"),
        )
        .agg(
            F.count("weather_condition").alias("reports"),
            F.sum("data_delay_hours").alias("delay_sum"),
            F.count("data_delay_hours").alias("delay_count"),
            F.max("observation_time").alias("recorded_at"),
        )
    )
    frequency_sort_key = F.struct(-F.col("reports"), "condition")
    return condition_stats.groupBy("location_id", "impact_date").agg(
        F.min_by("condition", frequency_sort_key).alias("impact_type"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("delay_hours"),
        F.max("recorded_at").alias("recorded_at"),
    )


def silver_logistics_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each location's daily weather disruption and the services degraded that day."""
    source = TableFolder(spark, source_dir)
    disruptions = describe_disruptions(source.read(WEATHER), source.read(API_LOGS))
    return Warehouse(spark, warehouse_dir).publish(LOGISTICS_IMPACT, disruptions)


def logistics_cost_estimate(
    spark: SparkSession, source_dir: str, rates: DisruptionRates = DisruptionRates()
) -> DataFrame:
    """Estimate the cost and resolution time of each weather disruption."""
    source = TableFolder(spark, source_dir)
    disruptions = describe_disruptions(source.read(WEATHER), source.read(API_LOGS))
    return estimate_disruption_costs(disruptions, source.read(USER_EVENTS), rates)
