"""API performance grades with stricter criteria than the core silver table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.bands import bucket_ge
from cartlake.silver.aggregates import summarize_api_calls
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import API_LOGS
from cartlake.sources.local_rows import create_local_df

logger = logging.getLogger(__name__)

# Minimum success rate for each grade; anything below gets a C.
GRADE_LOWER_BOUNDS = {"A+": 0.99, "A": 0.95, "B": 0.90}

API_GRADES = Table(
    "silver_api_performance_graded",
    "silver",
    """api_source string, date date, total_calls bigint, avg_response_time_ms double,
    error_count bigint, success_rate double, performance_grade string""",
    stamp="ingestion_timestamp",
)


def grade_api_calls(logs: DataFrame) -> DataFrame:
    """Grade each service per day. Null outcomes lower the success rate but do not count as errors."""
    success_rate = F.col("success_count") / F.col("total_calls")
    return summarize_api_calls(logs).withColumns(
        {
            "success_rate": success_rate,
            "performance_grade": bucket_ge(success_rate, GRADE_LOWER_BOUNDS, "C"),
        }
    )


def silver_api_performance_graded(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a grade from A+ to C for each service and day.

    If the log is empty, keep the existing grades and return an empty DataFrame, since an upstream
    failure is more likely than zero traffic.
    """
    logs = TableFolder(spark, source_dir).read(API_LOGS)
    if logs.isEmpty():
        logger.warning("%s is empty; %s is not written", API_LOGS.name, API_GRADES.name)
        return create_local_df(spark, [], API_GRADES.columns)
    return Warehouse(spark, warehouse_dir).publish(API_GRADES, grade_api_calls(logs))
