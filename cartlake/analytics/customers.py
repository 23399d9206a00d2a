"""Customer profiles and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.events import event_date, is_purchase
from cartlake.operators.latest import latest_per_key
from cartlake.sources import TableFolder
from cartlake.sources.inputs import CUSTOMER_CHANGES, PRODUCTS, USER_EVENTS, USER_POSTS
from cartlake.star.customers import DELETE
from cartlake.star.products import build_product_dimension, with_product_attributes


def build_customer_profiles(
    changes: DataFrame, events: DataFrame, products: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return each current customer's order count, spending, most ordered category and post count.

    Every source is reduced to one row per customer before the sources are joined.
    """
    records = changes.select(
        "customer_id", "change_seq", "change_type", "customer_name", "segment"
    )
    customers = (
        latest_per_key(records, ["customer_id"], ["change_seq"])
        .filter(F.col("change_type") != DELETE)
        .select("customer_id", "customer_name", "segment")
    )
    post_counts = posts.groupBy(
        F.col("user_id").cast("string").alias("customer_id")
    ).agg(F.count_distinct("post_id").alias("post_count"))
    return (
        customers.join(_aggregate_spending(events, products), "customer_id", "left")
        .join(post_counts, "customer_id", "left")
        .fillna(0, ["total_orders", "total_spent", "post_count"])
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .select("user_id", F.trunc(event_date(), "week").alias("week"))
        .distinct()
    )
    # Both windows have at most one row per week in each partition, which bounds partition size.
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    cohort_size = F.first("count").over(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    return (
        user_weeks.groupBy("cohort_week", "week")
        .count()
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            cohort_size.alias("cohort_size"),
            F.col("count").alias("active_users"),
        )
        .withColumn("retention_rate", F.col("active_users") / F.col("cohort_size"))
    )


def _aggregate_spending(events: DataFrame, products: DataFrame) -> DataFrame:
    by_product = (
        events.filter(is_purchase())
        .groupBy(F.col("user_id").alias("customer_id"), "product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("event_value").alias("spent"),
            F.max("event_timestamp").alias("last_order"),
        )
    )
    by_category = (
        with_product_attributes(
            by_product, build_product_dimension(products), "category"
        )
        .groupBy("customer_id", "category")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("spent").alias("spent"),
            F.max("last_order").alias("last_order"),
        )
    )
    category_sort_key = F.struct(F.isnull("category"), -F.col("orders"), "category")
    return by_category.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("spent").alias("total_spent"),
        F.to_date(F.max("last_order")).alias("last_order_date"),
        F.min_by("category", category_sort_key).alias("favorite_category"),
    )


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each current customer's actual name, spending, favorite category and post count."""
    inputs = (CUSTOMER_CHANGES, USER_EVENTS, PRODUCTS, USER_POSTS)
    return build_customer_profiles(*map(TableFolder(spark, source_dir).read, inputs))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure acquisition and retention by weekly cohorts of first activity."""
    return weekly_retention(TableFolder(spark, source_dir).read(USER_EVENTS))
