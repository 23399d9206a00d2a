"""Record data quality results in the lineage log and build summary reports from it."""

from collections.abc import Iterable
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.measures import percent
from cartlake.functions.times import ISO_LOCAL_TIME, parse_time
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.inputs import QUALITY_LINEAGE
from cartlake.sources.local_rows import create_local_df

OPERATION = "data_quality_validation"

# Minimum percentage of successful checks for a run or suite to pass.
PASS_THRESHOLD_PCT = 70


def record_outcomes(
    warehouse: Warehouse, platform: str, outcomes: Iterable[tuple[str, str, bool]]
) -> None:
    """Append ``(dataset, layer, passed)`` outcomes to the lineage log, creating it if needed."""
    checked_at = warehouse.run_time.astimezone(UTC).replace(tzinfo=None).isoformat()
    records = [
        (checked_at, dataset, layer, OPERATION, passed, platform)
        for dataset, layer, passed in outcomes
    ]
    df = create_local_df(warehouse.spark, records, QUALITY_LINEAGE.schema)
    warehouse.append(QUALITY_LINEAGE, df.coalesce(1))


def checks_by_layer(lineage: DataFrame) -> DataFrame:
    """Count total and passed checks per layer, sorted by layer name."""
    return (
        lineage.groupBy("layer")
        .agg(
            F.count("*").alias("checks_performed"),
            F.count_if("quality_score").alias("checks_passed"),
        )
        .withColumn("lineage_records", lineage.agg(F.count("*")).scalar())
        .orderBy("layer")
    )


def checks_by_day(lineage: DataFrame) -> DataFrame:
    """Summarize check results and failed datasets per day. A null score counts as a failure."""
    passed = F.col("quality_score").eqNullSafe(True)
    pass_rate = percent(F.count_if(passed), F.count("*"))
    failed_datasets = F.sort_array(F.collect_set(F.when(~passed, F.col("dataset"))))
    run_date = F.to_date(parse_time(F.col("checked_at"), ISO_LOCAL_TIME))
    return lineage.groupBy(run_date.alias("run_date")).agg(
        F.count("*").alias("total_checks"),
        F.count_if(passed).alias("passed_checks"),
        F.count_if(~passed).alias("failed_checks"),
        pass_rate.alias("success_rate_pct"),
        (pass_rate >= PASS_THRESHOLD_PCT).alias("meets_threshold"),
        F.array_join(failed_datasets, ",").alias("failed_datasets"),
    )


def quality_report_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report total and passed quality checks per layer from the lineage log."""
    return checks_by_layer(TableFolder(spark, source_dir).read(QUALITY_LINEAGE))


def dq_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each day's quality checks from the lineage log and list the failed datasets."""
    return checks_by_day(TableFolder(spark, source_dir).read(QUALITY_LINEAGE))
