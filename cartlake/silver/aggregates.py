"""The five core silver tables, which aggregate bronze by user, product, location and service.

Bronze is not cleaned first, so that totals reconcile: duplicates are counted, strings are not
normalized and null keys form their own group. The data quality checks report invalid data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.derivation import Derivation, build_tables
from cartlake.functions.bands import bucket_lt, bucket_ge
from cartlake.functions.events import is_purchase, is_view
from cartlake.functions.ids import parse_numeric_id
from cartlake.functions.measures import round_for_comparison, true_ratio
from cartlake.operators.joins import lookup_join
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS, PRODUCTS, USER_EVENTS, WEATHER

# Bucket thresholds by label. The default label is passed at each call site.
SEGMENT_EVENT_UPPER_BOUNDS = {"new": 10}
TEMPERATURE_UPPER_BOUNDS = {"cold": 10, "moderate": 25}
SUCCESS_RATE_LOWER_BOUNDS = {"Good": 0.9}
PRICE_UPPER_BOUNDS = {"Low": 50, "Medium": 200}
RATING_LOWER_BOUNDS = {"Excellent": 4.5, "Good": 3.5}

USER_BEHAVIOR = Table(
    "silver_user_behavior",
    "silver",
    """user_id string, total_events bigint, unique_products_viewed bigint,
    avg_session_duration double, last_activity_date date, user_segment string""",
    stamp="ingestion_timestamp",
)
PRODUCT_ANALYTICS = Table(
    "silver_product_analytics",
    "silver",
    """product_id bigint, product_name string, category string, current_price double,
    avg_rating double, total_views bigint, total_purchases bigint, conversion_rate double""",
    stamp="ingestion_timestamp",
)
WEATHER_IMPACT = Table(
    "silver_weather_impact",
    "silver",
    """location_id string, date date, avg_temperature double, weather_category string,
    delivery_delay_hours int, impact_score double""",
    stamp="ingestion_timestamp",
    partition_by=("date",),
    small_partitions=True,
)
API_PERFORMANCE = Table(
    "silver_api_performance",
    "silver",
    """api_source string, date date, total_calls bigint, avg_response_time_ms double,
    success_rate double, error_count bigint, performance_grade string""",
    stamp="ingestion_timestamp",
    partition_by=("date",),
    small_partitions=True,
)
PRODUCT_PERFORMANCE = Table(
    "silver_product_performance",
    "silver",
    """product_key string, product_name string, price_tier string, category_std string,
    popularity_score double, quality_rating string, last_updated date""",
    stamp="ingestion_timestamp",
)


def with_user_segment(users: DataFrame) -> DataFrame:
    """Add a ``user_segment`` column (new or engaged) based on ``total_events``."""
    segment = bucket_lt(F.col("total_events"), SEGMENT_EVENT_UPPER_BOUNDS, "engaged")
    return users.withColumn("user_segment", segment)


def summarize_users(events: DataFrame) -> DataFrame:
    """Aggregate event and distinct product counts per user, across all event types.

    ``avg_session_duration`` is a placeholder; the measured value is in the conversion features.
    """
    user_stats = events.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        F.lit(0.0).alias("avg_session_duration"),
        F.to_date(F.max("event_timestamp")).alias("last_activity_date"),
    )
    return with_user_segment(user_stats)


def attach_product_activity(products: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each catalog record with its product's views, purchases and conversion rate."""
    activity = (
        events.filter(is_view() | is_purchase())
        .groupBy(parse_numeric_id("product_id").alias("product_id"))
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    return lookup_join(products, activity, "product_id").select(
        "product_id",
        F.col("title").alias("product_name"),
        "category",
        F.col("price").alias("current_price"),
        F.col("rating_score").alias("avg_rating"),
        F.zeroifnull("views").alias("total_views"),
        F.zeroifnull("purchases").alias("total_purchases"),
        F.zeroifnull(F.try_divide("purchases", "views")).alias("conversion_rate"),
    )


def summarize_weather(readings: DataFrame) -> DataFrame:
    """Aggregate weather per location and day. Impact rises with delay and falls with temperature."""
    daily_stats = readings.groupBy(
        "location_id", F.to_date("observation_time").alias("date")
    ).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("data_delay_hours").cast("int").alias("delivery_delay_hours"),
    )
    temperature = F.col("avg_temperature")
    impact_score = F.try_divide("delivery_delay_hours", temperature + 1) * 100
    return daily_stats.withColumns(
        {
            "weather_category": bucket_lt(
                round_for_comparison(temperature), TEMPERATURE_UPPER_BOUNDS, "hot"
            ),
            "impact_score": F.when(
                round_for_comparison(temperature) != -1, impact_score
            ),
        }
    )


def summarize_api_calls(logs: DataFrame) -> DataFrame:
    """Aggregate API calls per service and day. The success rate excludes null outcomes."""
    daily_stats = logs.groupBy(
        "api_source", F.to_date("call_timestamp").alias("date")
    ).agg(
        F.count("*").alias("total_calls"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        true_ratio(F.col("success_flag")).alias("success_rate"),
        F.count_if(~F.col("success_flag")).alias("error_count"),
        F.count_if("success_flag").alias("success_count"),
    )
    grade = bucket_ge(F.col("success_rate"), SUCCESS_RATE_LOWER_BOUNDS, "Poor")
    return daily_stats.withColumn("performance_grade", grade)


def standardize_products(products: DataFrame) -> DataFrame:
    """Return one row per product ID, title, category and price, with price tier and quality rating."""
    variants = products.groupBy("product_id", "title", "category", "price").agg(
        F.avg("rating_score").alias("popularity_score"),
        F.max("ingestion_date").alias("last_updated"),
    )
    return variants.select(
        F.col("product_id").cast("string").alias("product_key"),
        F.col("title").alias("product_name"),
        bucket_lt(F.col("price"), PRICE_UPPER_BOUNDS, "High").alias("price_tier"),
        F.upper("category").alias("category_std"),
        "popularity_score",
        bucket_ge(
            round_for_comparison("popularity_score"), RATING_LOWER_BOUNDS, "Average"
        ).alias("quality_rating"),
        "last_updated",
    )


DERIVATIONS = {
    USER_BEHAVIOR: Derivation(summarize_users, [USER_EVENTS]),
    PRODUCT_ANALYTICS: Derivation(attach_product_activity, [PRODUCTS, USER_EVENTS]),
    WEATHER_IMPACT: Derivation(summarize_weather, [WEATHER]),
    API_PERFORMANCE: Derivation(summarize_api_calls, [API_LOGS]),
    PRODUCT_PERFORMANCE: Derivation(standardize_products, [PRODUCTS]),
}
SILVER_TABLES = tuple(DERIVATIONS)


def build_silver(
    bronze: TableFolder, warehouse: Warehouse, tables: Iterable[Table] = SILVER_TABLES
) -> None:
    """Rebuild core silver tables from bronze. Tables are overwritten, so reruns are idempotent."""
    build_tables({table: DERIVATIONS[table] for table in tables}, bronze, warehouse)


def _build_table(
    table: Table, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    build_silver(TableFolder(spark, source_dir), warehouse, [table])
    return warehouse.contents(table)


def silver_user_behavior(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each user's activity metrics and segment (new or engaged)."""
    return _build_table(USER_BEHAVIOR, spark, source_dir, warehouse_dir)


def silver_product_analytics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every catalog record with its views, purchases and conversion rate."""
    return _build_table(PRODUCT_ANALYTICS, spark, source_dir, warehouse_dir)


def silver_weather_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each location's daily weather with its impact on deliveries."""
    return _build_table(WEATHER_IMPACT, spark, source_dir, warehouse_dir)


def silver_api_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the call count, average response time and success rate per service and day."""
    return _build_table(API_PERFORMANCE, spark, source_dir, warehouse_dir)


def silver_product_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product catalog with price tiers, standardized categories and quality ratings."""
    return _build_table(PRODUCT_PERFORMANCE, spark, source_dir, warehouse_dir)
