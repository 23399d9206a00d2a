"""Daily business summary of actual sales, churn and uptime."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.defaults import INACTIVITY_DAYS
from cartlake.functions.events import event_date, is_purchase, purchase_value
from cartlake.functions.measures import true_ratio, total
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS, USER_EVENTS

DAILY_BUSINESS = Table(
    "gold_daily_business_summary",
    "gold",
    """summary_date date, total_revenue double, total_orders bigint, unique_customers bigint,
    avg_order_value double, churn_rate double, system_uptime_pct double""",
    generated={"year int": "year(summary_date)", "month int": "month(summary_date)"},
    stamp="processed_at",
    partition_by=("year", "month"),
)


def build_daily_business_summary(events: DataFrame, api_logs: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, unique buyers, churn and service uptime per event date."""
    sales = (
        events.dropna(subset="event_timestamp")
        .groupBy(event_date().alias("summary_date"))
        .agg(
            total(purchase_value()).alias("total_revenue"),
            F.count_if(is_purchase()).alias("total_orders"),
            F.count_distinct(F.when(is_purchase(), F.col("user_id"))).alias(
                "unique_customers"
            ),
        )
        .withColumn("avg_order_value", F.try_divide("total_revenue", "total_orders"))
    )
    uptime = api_logs.groupBy(F.to_date("call_timestamp").alias("summary_date")).agg(
        (100 * true_ratio(F.col("success_flag"))).alias("system_uptime_pct")
    )
    churn = daily_churn(events)
    return sales.join(churn, "summary_date", "left").join(
        uptime, "summary_date", "left"
    )


def daily_churn(events: DataFrame, inactivity_days: int = INACTIVITY_DAYS) -> DataFrame:
    """Compute the fraction of the previous day's active users who churn on each day.

    Each visit starts an active interval that ends when the user returns or churns. A user's
    intervals never overlap, so they can be aggregated by start date and length before being
    exploded into days, which avoids a sliding-window distinct count.
    """
    churn_days = inactivity_days + 1
    next_visit = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap = F.least(F.datediff(next_visit, "day"), F.lit(churn_days + 1))
    active_intervals = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .select("user_id", event_date().alias("day"))
        .distinct()
        .withColumn("gap", gap)
        .groupBy("day", "gap")
        .agg(F.count("*").alias("users"))
    )
    days_since = F.explode(F.sequence(F.lit(1), F.least("gap", F.lit(churn_days))))
    is_churned = (F.col("days_since") == churn_days) & (F.col("gap") > churn_days)
    return (
        active_intervals.withColumn("days_since", days_since)
        .groupBy(F.date_add("day", "days_since").alias("summary_date"))
        .agg(
            (total(F.when(is_churned, F.col("users"))) / F.sum("users")).alias(
                "churn_rate"
            )
        )
    )


def gold_daily_business_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish actual daily revenue, orders, unique buyers, churn and system uptime."""
    source = TableFolder(spark, source_dir)
    summary = build_daily_business_summary(
        source.read(USER_EVENTS), source.read(API_LOGS)
    )
    return Warehouse(spark, warehouse_dir).publish(DAILY_BUSINESS, summary)
