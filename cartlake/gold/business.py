"""The five core gold tables, which derive business metrics from persisted silver tables.

The metrics are traffic-based proxies: every event or API call counts as an order of a fixed
value, and some columns are placeholders. For actual revenue and spending, see
``gold_daily_business_summary`` and ``customer_overview``.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF, INACTIVITY_DAYS
from cartlake.derivation import Derivation, build_tables
from cartlake.functions.bands import bucket_gt
from cartlake.functions.measures import true_ratio
from cartlake.operators.ranking import with_global_row_number
from cartlake.operators.rows import concat_single_rows
from cartlake.silver import aggregates as silver
from cartlake.sources import Table, TableFolder, Warehouse

# Placeholder values for data that the core tables do not have.
ORDER_VALUE = 25.0
ORDERS_PER_ACTIVE_CUSTOMER = 3
ORDERS_PER_NEW_CUSTOMER = 10
PROFIT_MARGIN = 0.2
MARKET_SHARE = 0.1
CUSTOMER_NAME = "Unknown Customer"
TOP_CATEGORY = "Electronics"
INVENTORY_STATUS = "In Stock"

# Business rules for tiers, churn risk, pricing actions and ratings.
TIER_ORDER_THRESHOLDS = {"Gold": 20, "Silver": 10}
CHURN_RISK_LAPSED = 0.8
CHURN_RISK_ACTIVE = 0.2
DISCOUNT_RATE_THRESHOLD = 0.1
PROMOTE_RATE_THRESHOLD = 0.5
MAX_RATING = 5

_BUSINESS_MONTH = {"business_month date": "trunc(business_date, 'month')"}

CUSTOMER_ANALYTICS = Table(
    "gold_customer_analytics",
    "gold",
    """customer_id string, customer_name string, total_orders bigint, total_spent double,
    avg_order_value double, favorite_category string, last_order_date date, customer_tier string,
    lifetime_value double, churn_risk_score double""",
    stamp="ingestion_timestamp",
)
DAILY_SUMMARY = Table(
    "gold_daily_summary",
    "gold",
    """business_date date, total_revenue double, total_orders bigint, active_customers bigint,
    new_customers bigint, avg_order_value double, top_selling_category string,
    weather_impact_score double, api_performance_score double, overall_health_score double""",
    generated=_BUSINESS_MONTH,
    stamp="ingestion_timestamp",
    partition_by=("business_month",),
    catalog_name="gold_daily_summary_by_month",
)
PRODUCT_RANKING = Table(
    "gold_product_performance",
    "gold",
    """product_id bigint, product_name string, category string, revenue_rank bigint,
    conversion_rank bigint, customer_satisfaction double, inventory_status string,
    price_optimization_score double, recommended_action string""",
    stamp="ingestion_timestamp",
)
EXECUTIVE_DASHBOARD = Table(
    "gold_executive_dashboard",
    "gold",
    """kpi_date date, revenue_growth_rate double, customer_acquisition_rate double,
    customer_retention_rate double, average_customer_lifetime_value double, profit_margin double,
    operational_efficiency_score double, customer_satisfaction_index double,
    market_share_estimate double""",
    stamp="ingestion_timestamp",
    partition_by=("kpi_date",),
)
WEATHER_CORRELATION = Table(
    "gold_weather_correlation",
    "gold",
    """correlation_id string, location_id string, weather_condition string,
    avg_temperature double, sales_impact_percentage double, optimal_weather_score double,
    business_date date""",
    generated=_BUSINESS_MONTH,
    stamp="ingestion_timestamp",
    partition_by=("business_month",),
    catalog_name="gold_weather_correlation_by_month",
)
GOLD_TABLES = (
    CUSTOMER_ANALYTICS,
    DAILY_SUMMARY,
    PRODUCT_RANKING,
    EXECUTIVE_DASHBOARD,
    WEATHER_CORRELATION,
)


def rate_customers(users: DataFrame, as_of: date) -> DataFrame:
    """Compute each user's customer tier, lifetime value and churn risk."""
    order_count = F.col("total_events")
    churn_risk = F.when(_is_inactive(as_of), CHURN_RISK_LAPSED).otherwise(
        CHURN_RISK_ACTIVE
    )
    return users.select(
        F.col("user_id").alias("customer_id"),
        F.lit(CUSTOMER_NAME).alias("customer_name"),
        order_count.alias("total_orders"),
        (order_count * ORDER_VALUE).alias("total_spent"),
        F.when(order_count > 0, ORDER_VALUE).otherwise(0.0).alias("avg_order_value"),
        F.lit(TOP_CATEGORY).alias("favorite_category"),
        F.col("last_activity_date").alias("last_order_date"),
        bucket_gt(order_count, TIER_ORDER_THRESHOLDS, "Bronze").alias("customer_tier"),
        (order_count * ORDER_VALUE).alias("lifetime_value"),
        churn_risk.alias("churn_risk_score"),
    )


def summarize_days(services: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per day with API traffic. Scores weight all services and locations equally."""
    daily_impact = weather.groupBy(F.col("date").alias("business_date")).agg(
        F.avg("impact_score").alias("weather_impact_score")
    )
    health_score = (F.col("weather_impact_score") + F.col("api_performance_score")) / 2
    return (
        _aggregate_daily_traffic(services)
        .join(daily_impact, "business_date", "left")
        .withColumns(
            {
                "total_revenue": F.col("total_orders") * ORDER_VALUE,
                "avg_order_value": F.lit(ORDER_VALUE),
                "top_selling_category": F.lit(TOP_CATEGORY),
                "overall_health_score": health_score,
            }
        )
    )


def rank_products(products: DataFrame) -> DataFrame:
    """Rank all catalog records by views and by conversion rate, and recommend a pricing action.

    ``products`` should be read from storage so that row order is deterministic across task retries.
    Row order is then a safe final tiebreaker that spreads duplicate records across tasks.
    """
    record_cols = ["product_id", "product_name", "category", "avg_rating"]
    tiebreakers = [F.asc_nulls_last(name) for name in record_cols]
    ranked = products.select(
        *record_cols,
        "total_views",
        "conversion_rate",
        F.monotonically_increasing_id().alias("copy")
    )
    ranked = with_global_row_number(
        ranked, [F.desc("total_views"), *tiebreakers, F.asc("copy")], "revenue_rank"
    )
    ranked = with_global_row_number(
        ranked,
        [F.desc("conversion_rate"), *tiebreakers, F.asc("revenue_rank")],
        "conversion_rank",
    )
    conversion_rate = F.col("conversion_rate")
    action = (
        F.when(conversion_rate < DISCOUNT_RATE_THRESHOLD, "Discount")
        .when(conversion_rate > PROMOTE_RATE_THRESHOLD, "Promote")
        .otherwise("Monitor")
    )
    return ranked.select(
        "product_id",
        "product_name",
        "category",
        "revenue_rank",
        "conversion_rank",
        F.col("avg_rating").alias("customer_satisfaction"),
        F.lit(INVENTORY_STATUS).alias("inventory_status"),
        (conversion_rate * 100).alias("price_optimization_score"),
        action.alias("recommended_action"),
    )


def compute_dashboard(
    users: DataFrame, services: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return a single row of KPIs. A KPI is null when there is not enough data to compute it."""
    daily_traffic = _aggregate_daily_traffic(services).dropna(subset="business_date")
    latest, previous = (
        agg_fn("total_orders", "business_date") for agg_fn in (F.max_by, F.min_by)
    )
    growth_kpis = (
        daily_traffic.orderBy(F.desc("business_date"))
        .limit(2)
        .agg(
            F.when(F.count("*") == 2, latest / previous - 1).alias(
                "revenue_growth_rate"
            )
        )
    )
    acquisition_rate = F.try_divide(F.sum("new_customers"), F.sum("active_customers"))
    operational_kpis = daily_traffic.agg(
        acquisition_rate.alias("customer_acquisition_rate"),
        F.avg("api_performance_score").alias("operational_efficiency_score"),
    )
    customer_kpis = users.agg(
        true_ratio(~_is_inactive(as_of)).alias("customer_retention_rate"),
        (F.avg("total_events") * ORDER_VALUE).alias("average_customer_lifetime_value"),
    )
    rating_kpis = products.agg(
        (F.avg("avg_rating") / MAX_RATING).alias("customer_satisfaction_index")
    )
    return concat_single_rows(
        growth_kpis, operational_kpis, customer_kpis, rating_kpis
    ).withColumns(
        {
            "kpi_date": F.lit(as_of),
            "profit_margin": F.lit(PROFIT_MARGIN),
            "market_share_estimate": F.lit(MARKET_SHARE),
        }
    )


def score_weather(weather: DataFrame) -> DataFrame:
    """Return the sales impact and weather score (100 minus impact) per location and day."""
    return weather.select(
        F.concat_ws("_", "location_id", "date").alias("correlation_id"),
        "location_id",
        F.col("weather_category").alias("weather_condition"),
        "avg_temperature",
        F.col("impact_score").alias("sales_impact_percentage"),
        (100 - F.col("impact_score")).alias("optimal_weather_score"),
        F.col("date").alias("business_date"),
    )


def _is_inactive(as_of: date) -> Column:
    """Check whether the last activity date is over ``INACTIVITY_DAYS`` days old; false if null."""
    return (
        F.datediff(F.lit(as_of), "last_activity_date") > INACTIVITY_DAYS
    ).eqNullSafe(True)


def _aggregate_daily_traffic(services: DataFrame) -> DataFrame:
    order_count = F.sum("total_calls")
    return services.groupBy(F.col("date").alias("business_date")).agg(
        order_count.alias("total_orders"),
        F.floor(order_count / ORDERS_PER_ACTIVE_CUSTOMER).alias("active_customers"),
        F.floor(order_count / ORDERS_PER_NEW_CUSTOMER).alias("new_customers"),
        F.avg("success_rate").alias("api_performance_score"),
    )


def _get_derivations(as_of: date) -> dict[Table, Derivation]:
    return {
        CUSTOMER_ANALYTICS: Derivation(
            partial(rate_customers, as_of=as_of), [silver.USER_BEHAVIOR]
        ),
        DAILY_SUMMARY: Derivation(
            summarize_days, [silver.API_PERFORMANCE, silver.WEATHER_IMPACT]
        ),
        PRODUCT_RANKING: Derivation(rank_products, [silver.PRODUCT_ANALYTICS]),
        EXECUTIVE_DASHBOARD: Derivation(
            partial(compute_dashboard, as_of=as_of),
            [silver.USER_BEHAVIOR, silver.API_PERFORMANCE, silver.PRODUCT_ANALYTICS],
            keeps_other_partitions=True,
        ),
        WEATHER_CORRELATION: Derivation(score_weather, [silver.WEATHER_IMPACT]),
    }


def build_gold(
    warehouse: Warehouse, as_of: date, tables: Iterable[Table] = GOLD_TABLES
) -> None:
    """Rebuild core gold tables using only the warehouse's persisted silver tables.

    The dashboard keeps one row per as-of date; the other tables are overwritten.
    """
    derivations = _get_derivations(as_of)
    build_tables({table: derivations[table] for table in tables}, warehouse, warehouse)


def _build_from_bronze(
    table: Table,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    as_of: date = AS_OF,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    silver_inputs = _get_derivations(as_of)[table].inputs
    silver.build_silver(TableFolder(spark, source_dir), warehouse, silver_inputs)
    build_gold(warehouse, as_of, [table])
    return warehouse.contents(table)


def gold_customer_analytics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each customer's tier, lifetime value and churn risk."""
    return _build_from_bronze(
        CUSTOMER_ANALYTICS, spark, source_dir, warehouse_dir, as_of
    )


def gold_daily_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a daily summary of API traffic and weather impact."""
    return _build_from_bronze(DAILY_SUMMARY, spark, source_dir, warehouse_dir)


def gold_product_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the full catalog ranked by views and by conversion rate, with a pricing action."""
    return _build_from_bronze(PRODUCT_RANKING, spark, source_dir, warehouse_dir)


def gold_executive_dashboard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the day's growth, acquisition, retention, value, efficiency and satisfaction KPIs."""
    history = _build_from_bronze(
        EXECUTIVE_DASHBOARD, spark, source_dir, warehouse_dir, as_of
    )
    return history.filter(F.col("kpi_date") == as_of)


def gold_weather_correlation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each location's daily weather with its sales impact and weather score."""
    return _build_from_bronze(WEATHER_CORRELATION, spark, source_dir, warehouse_dir)
