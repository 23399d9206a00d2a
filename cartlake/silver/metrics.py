"""Standardize product metrics, flag outliers and compute baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.outliers import clip_outliers, flag_outliers
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import PRODUCT_METRICS

MAX_CLIPPING_PASSES = 10
MEASUREMENT_COLUMNS = ("product_id", "metric_name", "recorded_at", "metric_value")

STANDARD_METRICS = Table(
    "silver_product_metrics",
    "silver",
    """product_id string, metric_name string, recorded_at timestamp, metric_value double,
    metric_category string, recorded_date date, is_outlier boolean""",
    stamp="processed_at",
    partition_by=("recorded_date",),
)


def with_standard_names(metrics: DataFrame) -> DataFrame:
    """Normalize metric names (e.g. ``sales_units``) and drop rows missing a name or value."""
    normalized_name = F.translate(F.lower(F.trim("metric_name")), " -", "__")
    return metrics.withColumn("metric_name", normalized_name).filter(
        (F.col("metric_name") != "") & F.isnotnull("metric_value")
    )


def complete_measurements(metrics: DataFrame) -> DataFrame:
    """Apply ``with_standard_names`` and drop rows with a null product ID or timestamp."""
    return with_standard_names(metrics).dropna(subset=["product_id", "recorded_at"])


def standardize_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate complete measurements across source systems and flag outliers."""
    measurements = (
        complete_measurements(metrics).select(*MEASUREMENT_COLUMNS).distinct()
    )
    return flag_outliers(
        measurements, "metric_name", "metric_value", "is_outlier"
    ).withColumns(
        {
            "metric_category": F.substring_index("metric_name", "_", 1),
            "recorded_date": F.to_date("recorded_at"),
        }
    )


def compute_robust_baselines(
    metrics: DataFrame, max_passes: int = MAX_CLIPPING_PASSES
) -> DataFrame:
    """Compute baseline statistics for each metric, excluding outliers.

    Extreme values inflate the standard deviation enough to mask smaller outliers, so outliers are
    removed iteratively until none remain or ``max_passes`` is reached.
    """
    clipped = clip_outliers(
        with_standard_names(metrics), "metric_name", "metric_value", max_passes
    )
    return clipped.select(
        "metric_name",
        F.col("total").alias("total_values"),
        F.col("kept").alias("kept_values"),
        F.col("passes").alias("removal_rounds"),
        F.col("mean").alias("baseline_mean"),
        F.col("stddev").alias("baseline_stddev"),
        F.col("lowest").alias("lowest_kept"),
        F.col("highest").alias("highest_kept"),
    )


def silver_product_metrics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write standardized product measurements with a category and an outlier flag."""
    metrics = TableFolder(spark, source_dir).read(PRODUCT_METRICS)
    return Warehouse(spark, warehouse_dir).publish(
        STANDARD_METRICS, standardize_metrics(metrics)
    )


def metric_robust_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product metric's baseline using iterative outlier removal."""
    return compute_robust_baselines(
        TableFolder(spark, source_dir).read(PRODUCT_METRICS)
    )
