"""Value range and cross-source consistency checks for bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.rows import union_labelled
from cartlake.quality.event_rules import accuracy_report
from cartlake.silver.sessions import validate_sessions
from cartlake.sources import TableFolder
from cartlake.sources.inputs import (
    API_LOGS,
    PRODUCTS,
    USER_EVENTS,
    USER_SESSIONS,
    WEATHER,
)

# Validation rules for non-null values. The weather bounds lie just beyond recorded extremes.
VALUE_RULES = {
    USER_EVENTS: {
        "purchase_has_amount": "if(event_type = 'purchase', event_value IS NOT NULL, NULL)"
    },
    PRODUCTS: {
        "price_positive": "price > 0",
        "rating_on_scale": "rating_score BETWEEN 1 AND 5",
        "rating_count_not_negative": "rating_count >= 0",
    },
    WEATHER: {
        "temperature_possible": "temperature BETWEEN -90 AND 60",
        "wind_speed_possible": "wind_speed BETWEEN 0 AND 120",
        "delay_within_limit": "data_delay_hours BETWEEN 0 AND 48",
    },
    API_LOGS: {"response_time_positive": "response_time_ms > 0"},
    USER_SESSIONS: {
        "page_views_not_negative": "page_views >= 0",
        "end_not_before_start": "end_time >= start_time",
    },
}


def check_session_consistency(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Check deduplicated session records against their events and return one row per rule."""
    event_stats = (
        events.dropna(subset="session_id")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            F.min("user_id").alias("first_user"),
            F.max("user_id").alias("last_user"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )
    user_id = F.col("user_id")
    return accuracy_report(
        validate_sessions(sessions).join(event_stats, "session_id", "left"),
        {
            "has_events": F.isnotnull("events"),
            "same_user": (user_id == F.col("first_user"))
            & (user_id == F.col("last_user")),
            "no_event_before_start": F.col("first_event") >= F.col("start_time"),
            "no_event_after_end": F.col("last_event") <= F.col("end_time"),
            "page_views_within_events": F.col("page_views") <= F.col("events"),
        },
    )


def dq_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check prices, ratings, weather readings, response times and sessions for invalid values."""
    source = TableFolder(spark, source_dir)
    reports = {
        table.name: accuracy_report(
            source.read(table), {name: F.expr(sql) for name, sql in rules.items()}
        )
        for table, rules in VALUE_RULES.items()
    }
    return union_labelled("table_name", reports)


def dq_session_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the tracker's session records are consistent with their events."""
    source = TableFolder(spark, source_dir)
    return check_session_consistency(
        source.read(USER_SESSIONS), source.read(USER_EVENTS)
    )
