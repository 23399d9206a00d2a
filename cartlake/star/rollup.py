"""Revenue rollup across the star schema dimensions, with subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.events import event_date, is_purchase
from cartlake.functions.measures import total
from cartlake.functions.times import format_month
from cartlake.operators.rows import union_all
from cartlake.sources import TableFolder
from cartlake.sources.inputs import CUSTOMER_CHANGES, PRODUCTS, USER_EVENTS
from cartlake.sources.local_rows import create_local_df
from cartlake.star.customers import customer_history, with_customer_version
from cartlake.star.products import build_product_dimension, with_product_attributes

ROLLUP_COLUMNS = ("order_month", "segment", "category")
UNKNOWN = "unknown"


def build_revenue_rollup(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up orders, revenue and unique customers by month, segment and category.

    ``detail_level`` is the number of columns a row is grouped by (0 for the grand total). The
    customer segment is as of the order date; the product category is the current one.
    """
    orders = (
        events.filter(is_purchase() & F.isnotnull("event_timestamp"))
        .groupBy(
            F.col("user_id").alias("customer_id"),
            "product_id",
            event_date().alias("day"),
        )
        .agg(F.count("*").alias("orders"), F.sum("event_value").alias("revenue"))
    )
    orders = (
        with_product_attributes(
            with_customer_version(orders, customers, "day"), products, "category"
        )
        .fillna(UNKNOWN, ["segment", "category"])
        .withColumn("order_month", format_month("day"))
    )
    # A rollup of empty input has no grand total row; a zero-order placeholder guarantees one.
    placeholder = create_local_df(events.sparkSession, [(0,)], "orders int")
    return (
        union_all([orders, placeholder])
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            sum(1 - F.grouping(name) for name in ROLLUP_COLUMNS).alias("detail_level"),
            F.sum("orders").alias("total_orders"),
            total("revenue").alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .filter((F.col("total_orders") > 0) | (F.col("detail_level") == 0))
        .select(
            "detail_level",
            *ROLLUP_COLUMNS,
            "total_orders",
            "total_revenue",
            "unique_customers"
        )
    )


def star_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue, orders and buyers by month, segment and category, with subtotals."""
    source = TableFolder(spark, source_dir)
    customers = customer_history(source.read(CUSTOMER_CHANGES))
    products = build_product_dimension(source.read(PRODUCTS))
    return build_revenue_rollup(source.read(USER_EVENTS), customers, products)
