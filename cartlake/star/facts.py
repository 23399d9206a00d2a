"""Fact tables for customer activity and operational metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.defaults import AS_OF
from cartlake.functions.events import event_date, purchase_value
from cartlake.functions.ids import hash64, hash128
from cartlake.functions.measures import true_ratio, total
from cartlake.functions.times import (
    clock_seconds_between,
    date_key,
    whole_minutes_between,
)
from cartlake.operators.joins import lookup_join
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import (
    API_LOGS,
    INGESTION_TIME_COLUMN,
    CUSTOMER_CHANGES,
    PRODUCTS,
    USER_EVENTS,
)
from cartlake.sources.scratch import materialize
from cartlake.star.customers import rebuild_customer_dimension, with_customer_version
from cartlake.star.products import (
    DIM_PRODUCT,
    build_product_dimension,
    with_product_attributes,
)

# Daily service targets. The success rate target is a minimum; the others are maximums.
METRIC_TARGETS = {
    "success_rate": 0.9,
    "avg_response_time_ms": 500.0,
    "avg_delay_seconds": 300.0,
}

_YEAR_AND_MONTH = {
    "year int": "date_key div 10000",
    "month int": "date_key div 100 % 100",
}

FACT_CUSTOMER_ACTIVITY = Table(
    "fact_customer_activity",
    "gold",
    """activity_key binary, customer_id string, product_id string, date_key int,
    activity_type string, customer_key bigint, product_key bigint, has_customer boolean,
    has_product boolean, segment string, activity_count bigint, revenue double,
    session_duration bigint""",
    generated=_YEAR_AND_MONTH,
    partition_by=("year", "month"),
)
FACT_OPERATIONAL_METRICS = Table(
    "fact_operational_metrics",
    "gold",
    """metric_key bigint, date_key int, system_name string, metric_name string,
    metric_value double, target_value double, variance double, status string""",
    generated=_YEAR_AND_MONTH,
    partition_by=("year", "month"),
)


def build_customer_activity_fact(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate timestamped events by customer, product, day and type, and add dimension keys.

    Events with an unknown customer or product are retained with a null surrogate key.
    ``session_duration`` is the total length in minutes, first event to last, of the sessions
    containing the activity. The output is clustered by month to match the table's partitioning.
    """
    grain = ["customer_id", "product_id", "day", "activity_type"]
    dated_events = (
        events.dropna(subset="event_timestamp")
        .withColumns(
            {"customer_id": F.col("user_id"), "activity_type": F.col("event_type")}
        )
        .withColumn("day", event_date())
    )
    by_session = dated_events.groupBy(*grain, "session_id").agg(
        F.count("*").alias("activity_count"), total(purchase_value()).alias("revenue")
    )
    duration_minutes = whole_minutes_between(
        F.min("event_timestamp"), F.max("event_timestamp")
    )
    sessions = dated_events.groupBy("session_id").agg(
        duration_minutes.alias("session_duration")
    )
    partial_aggs = materialize(
        lookup_join(by_session, sessions, "session_id").drop("session_id")
    )
    # Join customers last: that lookup co-locates each group's rows, avoiding another shuffle.
    partial_aggs = with_customer_version(
        with_product_attributes(partial_aggs, products, "product_key"), customers, "day"
    )
    measures = (
        F.sum(name).alias(name)
        for name in ("activity_count", "revenue", "session_duration")
    )
    dim_columns = (
        F.any_value(name).alias(name)
        for name in ("customer_key", "segment", "product_key")
    )
    activity = partial_aggs.groupBy(grain).agg(*measures, *dim_columns)
    # The activity key is a hash and does not compress, so it is derived after the last shuffle.
    by_month = activity.withColumn("_month", F.trunc("day", "month")).hint(
        "rebalance", "_month"
    )
    return by_month.drop("_month").withColumns(
        {
            "activity_key": hash128(
                "customer_id", "product_id", "day", "activity_type"
            ),
            "date_key": date_key("day"),
            "has_customer": F.isnotnull("customer_key"),
            "has_product": F.isnotnull("product_key"),
        }
    )


def build_operational_metrics_fact(logs: DataFrame) -> DataFrame:
    """Evaluate each metric in ``METRIC_TARGETS`` per service and day as met, missed or unknown."""
    grain = ["date_key", "system_name"]
    daily_metrics = (
        logs.dropna(subset=["api_source", "call_timestamp"])
        .groupBy(
            F.to_date("call_timestamp").alias("day"),
            F.col("api_source").alias("system_name"),
        )
        .agg(
            true_ratio(F.col("success_flag")).alias("success_rate"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.avg(clock_seconds_between("call_timestamp", INGESTION_TIME_COLUMN)).alias(
                "avg_delay_seconds"
            ),
        )
        .withColumn("date_key", date_key("day"))
        .unpivot(grain, list(METRIC_TARGETS), "metric_name", "metric_value")
    )
    name = F.col("metric_name")
    value = F.col("metric_value")
    target = F.coalesce(
        *(
            F.when(name == metric, threshold)
            for metric, threshold in METRIC_TARGETS.items()
        )
    )
    meets_target = F.when(name == "success_rate", value >= target).otherwise(
        value <= target
    )
    return daily_metrics.withColumns(
        {
            "metric_key": hash64(*grain, "metric_name"),
            "target_value": target,
            "variance": value - target,
            "status": F.when(meets_target, "met")
            .when(~meets_target, "missed")
            .otherwise("unknown"),
        }
    )


def rebuild_customer_activity_tables(
    source: TableFolder, warehouse: Warehouse, as_of: date
) -> None:
    """Rebuild the customer and product dimensions, then the fact table that references them."""
    product_dimension = build_product_dimension(source.read(PRODUCTS), as_of)
    customers, products = run_concurrently(
        warehouse.spark,
        lambda: rebuild_customer_dimension(source.read(CUSTOMER_CHANGES), warehouse),
        lambda: warehouse.publish(DIM_PRODUCT, product_dimension),
    )
    activity = build_customer_activity_fact(
        source.read(USER_EVENTS), customers, products
    )
    warehouse.overwrite(FACT_CUSTOMER_ACTIVITY, activity, regroup=False)


def fact_customer_activity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the daily activity fact table and its customer and product dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_customer_activity_tables(TableFolder(spark, source_dir), warehouse, as_of)
    return warehouse.contents(FACT_CUSTOMER_ACTIVITY).drop(
        "activity_key", "session_duration"
    )


def fact_operational_metrics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each service's daily success rate, response time and ingestion delay versus targets."""
    metrics = build_operational_metrics_fact(
        TableFolder(spark, source_dir).read(API_LOGS)
    )
    return (
        Warehouse(spark, warehouse_dir)
        .publish(FACT_OPERATIONAL_METRICS, metrics)
        .drop("metric_key")
    )
