"""Deduplicate and validate the tracker's session reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.times import whole_minutes_between
from cartlake.operators.latest import latest_per_key
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import USER_SESSIONS

# A closed-session report takes precedence over an open one, even if the open one arrives later.
DEDUP_ORDER = (
    "is_closed",
    "ingestion_timestamp",
    "end_time",
    "start_time",
    "page_views",
    "user_id",
)

VALIDATED_SESSIONS = Table(
    "silver_user_sessions",
    "silver",
    """session_id string, user_id string, start_time timestamp, end_time timestamp,
    duration_minutes bigint, page_views int, is_valid_session boolean""",
    generated={"start_date date": "to_date(start_time)"},
    stamp="processed_at",
    partition_by=("start_date",),
)


def identified_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null ``session_id``."""
    return reports.dropna(subset="session_id")


def validate_sessions(reports: DataFrame) -> DataFrame:
    """Deduplicate sessions, marking those with a duration and at least one page view as valid."""
    reports = identified_reports(reports).withColumn(
        "is_closed", F.isnotnull("end_time")
    )
    sessions = latest_per_key(
        reports.select("session_id", *DEDUP_ORDER), ["session_id"], DEDUP_ORDER
    )
    minutes = whole_minutes_between("start_time", "end_time")
    page_views = F.col("page_views")
    return sessions.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        F.when(minutes >= 0, minutes).alias("duration_minutes"),
        F.when(page_views >= 0, page_views).alias("page_views"),
        ((minutes >= 0) & (page_views > 0)).eqNullSafe(True).alias("is_valid_session"),
    )


def silver_user_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one validated record per reported session, with its duration."""
    reports = TableFolder(spark, source_dir).read(USER_SESSIONS)
    return Warehouse(spark, warehouse_dir).publish(
        VALIDATED_SESSIONS, validate_sessions(reports)
    )
