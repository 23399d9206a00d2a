"""Build the star schema and validate its primary and foreign keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.defaults import AS_OF
from cartlake.operators.rows import union_all, union_labelled
from cartlake.operators.rules import count_rule_failures
from cartlake.quality.keys import orphan_report
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS, USER_EVENTS
from cartlake.star.customers import DIM_CUSTOMER, count_history_violations
from cartlake.star.dates import DIM_DATE, HOLIDAYS, build_date_dimension
from cartlake.star.facts import (
    FACT_CUSTOMER_ACTIVITY,
    FACT_OPERATIONAL_METRICS,
    build_operational_metrics_fact,
    rebuild_customer_activity_tables,
)
from cartlake.star.products import DIM_PRODUCT

DIMENSION_BY_KEY = {
    "customer_key": DIM_CUSTOMER,
    "product_key": DIM_PRODUCT,
    "date_key": DIM_DATE,
}
FACTS = (FACT_CUSTOMER_ACTIVITY, FACT_OPERATIONAL_METRICS)


def build_star_schema(
    source: TableFolder,
    warehouse: Warehouse,
    as_of: date,
    holidays: tuple[str, ...] = HOLIDAYS,
) -> None:
    """Rebuild the three dimension tables and both fact tables."""
    events = source.read(USER_EVENTS)
    logs = source.read(API_LOGS)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_customer_activity_tables(source, warehouse, as_of),
        lambda: warehouse.overwrite(DIM_DATE, build_date_dimension(events, holidays)),
        lambda: warehouse.overwrite(
            FACT_OPERATIONAL_METRICS, build_operational_metrics_fact(logs)
        ),
    )


def check_star_schema(warehouse: TableFolder) -> DataFrame:
    """Validate key uniqueness, referential integrity and customer dimension history.

    Returns one row per table and rule.
    """
    checks = {
        dimension.name: _check_unique(warehouse.read(dimension), key)
        for key, dimension in DIMENSION_BY_KEY.items()
    }
    history_checks = count_history_violations(warehouse.read(DIM_CUSTOMER))
    checks[DIM_CUSTOMER.name] = checks[DIM_CUSTOMER.name].unionByName(history_checks)
    for fact in FACTS:
        checks[fact.name] = union_all(
            _check_foreign_key(warehouse.read(fact), warehouse.read(dimension), key)
            for key, dimension in DIMENSION_BY_KEY.items()
            if key in fact.column_names
        )
    return union_labelled("table_name", checks).withColumn(
        "passed", F.col("failed_rows") == 0
    )


def _check_unique(dim_df: DataFrame, key: str) -> DataFrame:
    return count_rule_failures(
        dim_df.groupBy(key).count(), {f"{key}_unique": F.col("count") == 1}
    )


def _check_foreign_key(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    return orphan_report(fact_df, key, dim_df, key).select(
        F.lit(f"{key}_known").alias("rule_name"),
        "checked_rows",
        F.col("orphan_rows").alias("failed_rows"),
    )


def star_schema_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    holidays: tuple[str, ...] = HOLIDAYS,
) -> DataFrame:
    """Write all dimension and fact tables, and return the results of their integrity checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_star_schema(TableFolder(spark, source_dir), warehouse, as_of, holidays)
    return check_star_schema(warehouse)
