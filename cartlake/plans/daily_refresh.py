"""End-to-end daily pipeline, from message ingestion to quality-checked gold tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.gold.business import CUSTOMER_ANALYTICS, build_gold
from cartlake.ingest.feeds import FEEDS, load_history, run_feeds
from cartlake.plans.setup import create_warehouse, refresh_catalog
from cartlake.quality.warehouse_checks import (
    CHECKED_BRONZE_TABLES,
    QualityReport,
    check_warehouse,
)
from cartlake.silver.aggregates import build_silver
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.catalog import Database
from cartlake.sources.topics import Subscribe, stored_topics

# The topics retain a week of messages, so this job defaults to a week after the usual as-of date.
REFRESH_AS_OF = date(2025, 3, 8)


def refresh_warehouse(
    subscribe: Subscribe, database: Database, as_of: date
) -> QualityReport:
    """Run setup, ingestion, silver, gold and the quality checks, in that order.

    Each stage reads the previous stage's persisted output, and a stage failure aborts the run.
    Failed checks are only reported. Every stage is idempotent, so a retry starts from the first.
    """
    warehouse = database.warehouse
    create_warehouse(database)
    run_feeds(subscribe, warehouse)
    build_silver(warehouse, warehouse)
    build_gold(warehouse, as_of)
    refresh_catalog(database)
    return check_warehouse(warehouse, warehouse)


def daily_refresh_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REFRESH_AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Ingest new messages, refresh silver and gold, check quality, and return customer analytics.

    The first run bootstraps the warehouse with the source bronze tables that silver depends on.
    """
    source = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_history(
        source,
        warehouse,
        [feed for feed in FEEDS if feed.table in CHECKED_BRONZE_TABLES],
    )
    refresh_warehouse(stored_topics(source), Database(warehouse, database), as_of)
    return warehouse.read(CUSTOMER_ANALYTICS).select(
        "customer_id",
        "total_orders",
        "total_spent",
        "last_order_date",
        "customer_tier",
        "churn_risk_score",
    )
