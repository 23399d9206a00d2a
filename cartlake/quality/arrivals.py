"""Timeliness, freshness and volume checks for the ingestion feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.functions.lateness import delay_seconds
from cartlake.functions.times import MINUTE, seconds_between
from cartlake.operators.outliers import STDDEV_THRESHOLD
from cartlake.operators.rows import union_all, union_labelled
from cartlake.sources import TableFolder
from cartlake.sources.inputs import (
    API_LOGS,
    INGESTION_TIME_COLUMN,
    STREAMED_TABLES,
    USER_EVENTS,
    USER_POSTS,
    WEATHER,
)
from cartlake.sources.local_rows import create_local_df

# Event-time column for each table.
EVENT_TIME_COLUMNS = {
    USER_EVENTS: "event_timestamp",
    API_LOGS: "call_timestamp",
    WEATHER: "observation_time",
    USER_POSTS: "created_timestamp",
}

# Timeliness thresholds.
MEAN_DELAY_THRESHOLD_MINUTES = 5
MAX_DELAY_THRESHOLD_MINUTES = 30
LATE_AFTER_MINUTES = 30
LATE_PCT_BELOW = 1
STALE_AFTER_MINUTES = 5

TIMELINESS_CHECKS = ("avg_ok", "max_ok", "late_ok", "future_ok")

BASELINE_DAYS = 14


def delay_metrics(delay: Column) -> dict[str, Column]:
    """Return aggregates and ``TIMELINESS_CHECKS`` results for non-null delays given in seconds."""
    row_count = F.count(delay)
    avg_delay = F.avg(delay) / MINUTE
    max_delay = F.max(delay) / MINUTE
    late_count = F.count_if(delay > LATE_AFTER_MINUTES * MINUTE)
    future_count = F.count_if(delay < 0)
    return {
        "row_count": row_count,
        "avg_delay_minutes": avg_delay,
        "max_delay_minutes": max_delay,
        "late_rows": late_count,
        "future_rows": future_count,
        "avg_ok": avg_delay < MEAN_DELAY_THRESHOLD_MINUTES,
        "max_ok": max_delay < MAX_DELAY_THRESHOLD_MINUTES,
        "late_ok": late_count * 100 < row_count * LATE_PCT_BELOW,
        "future_ok": future_count == 0,
    }


def daily_timeliness(df: DataFrame, event_time_column: str) -> DataFrame:
    """Return delays, late and future-dated row counts, and check results per ingestion date."""
    metrics = delay_metrics(delay_seconds(event_time_column))
    by_date = df.dropna(subset=event_time_column).groupBy(
        F.to_date(INGESTION_TIME_COLUMN).alias("ingested_on")
    )
    return by_date.agg(*(metric.alias(name) for name, metric in metrics.items()))


def is_fresh(last_arrival: Column, as_of_ts: Column) -> Column:
    """Return whether ``last_arrival`` is within the freshness threshold; false if it is null."""
    return (
        seconds_between(last_arrival, as_of_ts) <= STALE_AFTER_MINUTES * MINUTE
    ).eqNullSafe(True)


def freshness_report(feeds: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Report each feed's staleness at the start of ``as_of`` and its earlier ingestion gaps.

    Rows are first aggregated into fixed time buckets. A bucket is too short to contain a gap, and
    the bucket count is bounded by the time range. An empty feed is reported as not fresh.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    time_bucket = F.floor(
        F.unix_seconds(INGESTION_TIME_COLUMN) / (STALE_AFTER_MINUTES * MINUTE)
    )
    previous_arrival = F.lag("last").over(
        Window.partitionBy("table_name").orderBy("first")
    )
    gap_minutes = seconds_between(previous_arrival, "first") / MINUTE
    buckets_df = (
        union_labelled(
            "table_name",
            {name: df.select(INGESTION_TIME_COLUMN) for name, df in feeds.items()},
        )
        .filter(F.col(INGESTION_TIME_COLUMN) < as_of_ts)
        .groupBy("table_name", time_bucket)
        .agg(
            F.min(INGESTION_TIME_COLUMN).alias("first"),
            F.max(INGESTION_TIME_COLUMN).alias("last"),
        )
        .withColumn("silence", F.when(gap_minutes > STALE_AFTER_MINUTES, gap_minutes))
    )
    table_names_df = create_local_df(
        buckets_df.sparkSession, zip(feeds), "table_name string"
    )
    minutes_stale = seconds_between(F.max("last"), as_of_ts) / MINUTE
    return (
        union_all([buckets_df, table_names_df])
        .groupBy("table_name")
        .agg(
            F.max("last").alias("last_arrival"),
            minutes_stale.alias("minutes_stale"),
            F.count("silence").alias("silences"),
            F.max("silence").alias("longest_silence_minutes"),
            is_fresh(F.max("last"), as_of_ts).alias("is_fresh"),
        )
    )


def detect_volume_anomalies(arrivals: DataFrame) -> DataFrame:
    """Compare row counts per ``table_name`` and ingestion date with a trailing two-week baseline.

    Date gaps are filled with zero counts, since a feed outage is the most important anomaly.
    """
    date_window = Window.partitionBy("table_name").orderBy("ingested_on")
    day = F.col("ingested_on")
    row_count = F.col("row_count")
    gap_fill_dates = F.sequence(day, F.coalesce(F.lead(day).over(date_window) - 1, day))
    daily_counts_df = (
        arrivals.groupBy(
            "table_name", F.to_date(INGESTION_TIME_COLUMN).alias("ingested_on")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("days", gap_fill_dates)
        .select(
            "table_name",
            row_count,
            F.posexplode("days").alias("days_silent", "ingested_on"),
        )
        .withColumn(
            "row_count", F.when(F.col("days_silent") == 0, row_count).otherwise(0)
        )
    )
    baseline = date_window.rowsBetween(-BASELINE_DAYS, -1)
    has_baseline = F.count("*").over(baseline) == BASELINE_DAYS
    # Square and cross-multiply the z-score test to avoid floating-point error at the threshold.
    x = row_count.cast("decimal(17, 0)")
    n = BASELINE_DAYS
    baseline_sum = F.sum(x).over(baseline)
    baseline_sum_squares = F.sum(x * x).over(baseline)
    scaled_deviation = x * n - baseline_sum
    scaled_variance = baseline_sum_squares * n - baseline_sum * baseline_sum
    is_outlier = scaled_deviation * scaled_deviation * (n - 1) > scaled_variance * (
        STDDEV_THRESHOLD**2 * n
    )
    return daily_counts_df.select(
        "table_name",
        day,
        row_count,
        F.when(has_baseline, F.avg(row_count).over(baseline)).alias("baseline_mean"),
        F.when(has_baseline, F.stddev_samp(row_count).over(baseline)).alias(
            "baseline_stddev"
        ),
        (has_baseline & is_outlier).alias("is_anomaly"),
    )


def dq_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each feed's daily delays, late-row rate and future-dated rows against thresholds."""
    source = TableFolder(spark, source_dir)
    reports = {
        table.name: daily_timeliness(source.read(table), event_time_column)
        for table, event_time_column in EVENT_TIME_COLUMNS.items()
    }
    return union_labelled("table_name", reports)


def dq_freshness(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each feed's time since last ingestion and any gaps longer than five minutes."""
    source = TableFolder(spark, source_dir)
    return freshness_report(
        {table.name: source.read(table) for table in STREAMED_TABLES}, as_of
    )


def dq_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the days on which a feed's row count was unusually high or low."""
    source = TableFolder(spark, source_dir)
    arrivals = {
        table.name: source.read(table).select(INGESTION_TIME_COLUMN)
        for table in STREAMED_TABLES
    }
    return detect_volume_anomalies(union_labelled("table_name", arrivals))
