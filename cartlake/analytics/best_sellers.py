"""Best-selling products by category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.measures import total
from cartlake.functions.times import format_month
from cartlake.sources import TableFolder
from cartlake.sources.inputs import PRODUCTS, USER_EVENTS
from cartlake.star.products import join_orders_to_catalog_as_of


def best_sellers(events: DataFrame, products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most ordered products per month and category.

    Ties are broken by ascending product ID. A point-in-time join uses the category and price in
    effect when each order was placed, so later catalog changes do not affect past months.
    """
    sales = (
        join_orders_to_catalog_as_of(events, products, orders=F.count("*"))
        .dropna(subset="category")
        .groupBy(
            format_month("event_timestamp").alias("order_month"),
            "category",
            "product_id",
        )
        .agg(
            F.sum("orders").alias("total_orders"),
            total(F.col("orders") * F.col("price")).alias("list_revenue"),
        )
    )
    # Spark pushes the rank filter down, so each task keeps only its top N rows before the shuffle.
    rank_window = Window.partitionBy("order_month", "category")
    rank = F.row_number().over(
        rank_window.orderBy(F.desc("total_orders"), "product_id")
    )
    return sales.select(
        "order_month",
        "category",
        rank.alias("sales_rank"),
        "product_id",
        "total_orders",
        "list_revenue",
    ).filter(F.col("sales_rank") <= top_n)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each category's five best-selling products per month."""
    source = TableFolder(spark, source_dir)
    return best_sellers(source.read(USER_EVENTS), source.read(PRODUCTS))
