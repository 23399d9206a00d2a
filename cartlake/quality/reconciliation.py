"""Reconciliation of counts and totals across the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.measures import total
from cartlake.gold import business as gold
from cartlake.operators.rows import concat_single_rows, union_all, union_labelled
from cartlake.silver import aggregates as silver
from cartlake.sources import TableFolder
from cartlake.sources.inputs import API_LOGS, USER_EVENTS

# Totals that must match across layers: (silver table, aggregate, gold table, aggregate).
CROSS_LAYER_TOTALS = {
    "customers": (
        silver.USER_BEHAVIOR,
        "count(*)",
        gold.CUSTOMER_ANALYTICS,
        "count(*)",
    ),
    "customer_events": (
        silver.USER_BEHAVIOR,
        "sum(total_events)",
        gold.CUSTOMER_ANALYTICS,
        "sum(total_orders)",
    ),
    "api_calls": (
        silver.API_PERFORMANCE,
        "sum(total_calls)",
        gold.DAILY_SUMMARY,
        "sum(total_orders)",
    ),
    "catalog_records": (
        silver.PRODUCT_ANALYTICS,
        "count(*)",
        gold.PRODUCT_RANKING,
        "count(*)",
    ),
    "last_revenue_rank": (
        silver.PRODUCT_ANALYTICS,
        "count(*)",
        gold.PRODUCT_RANKING,
        "max(revenue_rank)",
    ),
    "location_days": (
        silver.WEATHER_IMPACT,
        "count(*)",
        gold.WEATHER_CORRELATION,
        "count(*)",
    ),
}


def find_count_mismatches(bronze: TableFolder, warehouse: TableFolder) -> DataFrame:
    """Return the users and API call dates whose counts differ between the stored layers."""
    row_count = F.lit(1)
    mismatches = {
        "user_events": _compare_counts(
            bronze.read(USER_EVENTS).select("user_id", row_count),
            warehouse.read(silver.USER_BEHAVIOR).select("user_id", "total_events"),
            warehouse.read(gold.CUSTOMER_ANALYTICS).select(
                "customer_id", "total_orders"
            ),
        ),
        "api_calls": _compare_counts(
            bronze.read(API_LOGS).select(F.to_date("call_timestamp"), row_count),
            warehouse.read(silver.API_PERFORMANCE).select("date", "total_calls"),
            warehouse.read(gold.DAILY_SUMMARY).select("business_date", "total_orders"),
        ),
    }
    return union_labelled("subject", mismatches)


def _compare_counts(*layer_dfs: DataFrame) -> DataFrame:
    """Compare three (key, count) DataFrames, using a union rather than a join so null keys match."""
    count_cols = ("bronze_count", "silver_count", "gold_count")
    bronze_count, silver_count, gold_count = map(F.col, count_cols)
    status = (
        F.when(silver_count == 0, "missing_in_silver")
        .when(silver_count != bronze_count, "silver_differs")
        .when(gold_count == 0, "missing_in_gold")
        .otherwise("gold_differs")
    )
    return (
        union_all(
            df.toDF("key", name) for df, name in zip(layer_dfs, count_cols, strict=True)
        )
        .groupBy("key")
        .agg(*(total(name).alias(name) for name in count_cols))
        .filter((silver_count != bronze_count) | (gold_count != silver_count))
        .select(
            F.col("key").cast("string").alias("key_value"),
            *count_cols,
            status.alias("status")
        )
    )


def compare_totals(warehouse: TableFolder) -> DataFrame:
    """Return the silver value, gold value and pass flag for each ``CROSS_LAYER_TOTALS`` entry."""

    def build_measure(sql: str, name: str) -> Column:
        return F.zeroifnull(F.expr(sql)).alias(name)

    totals = {
        name: concat_single_rows(
            warehouse.read(silver_table).agg(build_measure(silver_sql, "silver_value")),
            warehouse.read(gold_table).agg(build_measure(gold_sql, "gold_value")),
        )
        for name, (
            silver_table,
            silver_sql,
            gold_table,
            gold_sql,
        ) in CROSS_LAYER_TOTALS.items()
    }
    totals_match = F.col("silver_value") == F.col("gold_value")
    return union_labelled("measure", totals).withColumn("passed", totals_match)
