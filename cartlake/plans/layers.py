"""Jobs that build or validate entire warehouse layers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.gold import business as gold
from cartlake.ingest.feeds import FEEDS, run_feeds
from cartlake.operators.rows import union_labelled
from cartlake.quality.warehouse_checks import check_warehouse
from cartlake.silver import aggregates as silver
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.topics import stored_topics

# Each control total depends on its table's transformation logic, making runs easy to compare.
SILVER_CONTROL_TOTALS = {
    silver.USER_BEHAVIOR: "sum(unique_products_viewed)",
    silver.PRODUCT_ANALYTICS: "sum(total_views)",
    silver.WEATHER_IMPACT: "sum(delivery_delay_hours)",
    silver.API_PERFORMANCE: "sum(error_count)",
    silver.PRODUCT_PERFORMANCE: "count_if(price_tier = 'Low')",
}
GOLD_CONTROL_TOTALS = {
    gold.CUSTOMER_ANALYTICS: "count_if(customer_tier = 'Gold')",
    gold.DAILY_SUMMARY: "sum(active_customers)",
    gold.PRODUCT_RANKING: "count_if(recommended_action = 'Promote')",
    gold.EXECUTIVE_DASHBOARD: "count(kpi_date)",
    gold.WEATHER_CORRELATION: "count_if(weather_condition = 'cold')",
}


def report_written(
    warehouse: Warehouse, control_totals: Mapping[Table, str], as_of: date = AS_OF
) -> DataFrame:
    """Return each stored table's row count and control total (``as_of`` only for the dashboard)."""

    def read_table(table: Table) -> DataFrame:
        if table is gold.EXECUTIVE_DASHBOARD:
            return warehouse.read_partitions(table, [as_of])
        return warehouse.read(table)

    reports = {
        table.name: read_table(table).agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.expr(sql)).alias("control_total"),
        )
        for table, sql in control_totals.items()
    }
    return union_labelled("table_name", reports)


def report_ingested(warehouse: Warehouse) -> DataFrame:
    """Count stored rows and malformed messages per bronze table and ingestion date."""
    bronze_dfs = {
        feed.table.name: warehouse.read_or_empty(feed.landing_table).select(
            "ingested_on", "is_readable", INGESTION_TIME_COLUMN
        )
        for feed in FEEDS
    }
    return (
        union_labelled("table_name", bronze_dfs)
        .groupBy("table_name", "ingested_on")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_readable")).alias("unreadable_rows"),
            F.max(INGESTION_TIME_COLUMN).alias("last_ingested"),
        )
    )


def topics_to_bronze_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all five feeds from topics into bronze exactly once, and report ingestion counts.

    Processes the available data and stops; use ``follow_topics`` to keep the same feeds running.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_feeds(stored_topics(TableFolder(spark, source_dir)), warehouse)
    return report_ingested(warehouse)


def bronze_to_silver_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all five silver tables from bronze, and report what was written."""
    warehouse = Warehouse(spark, warehouse_dir)
    silver.build_silver(TableFolder(spark, source_dir), warehouse)
    return report_written(warehouse, SILVER_CONTROL_TOTALS)


def silver_to_gold_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild all five gold tables from stored silver, and report what was written.

    Any missing or incomplete silver tables are built from bronze first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _build_missing_silver(TableFolder(spark, source_dir), warehouse)
    gold.build_gold(warehouse, as_of)
    return report_written(warehouse, GOLD_CONTROL_TOTALS, as_of)


def quality_checks_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    build_layers: bool = True,
) -> DataFrame:
    """Run the eighteen data quality checks on bronze, silver and gold, and log each result.

    Silver and gold are built first; set ``build_layers=False`` to validate the existing tables.
    """
    bronze = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if build_layers:
        silver.build_silver(bronze, warehouse)
        gold.build_gold(warehouse, as_of)
    checks = check_warehouse(bronze, warehouse).checks
    schema = "dataset string, layer string, observed bigint, passed boolean"
    return create_local_df(spark, checks, schema)


def _build_missing_silver(bronze: TableFolder, warehouse: Warehouse) -> None:
    missing = [
        table for table in silver.SILVER_TABLES if not warehouse.is_complete(table)
    ]
    silver.build_silver(bronze, warehouse, missing)
