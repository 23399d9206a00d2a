"""Alerts for late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.lateness import delay_seconds, is_on_time, lateness_columns
from cartlake.functions.times import MINUTE
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, USER_EVENTS
from cartlake.streaming.runner import run_streaming_queries, start_file_sink

LATE_ALERTS = Table(
    "late_data_alerts",
    "monitoring",
    """event_id string, user_id string, event_timestamp timestamp, processing_timestamp timestamp,
    arrival_delay_hours double, delay_minutes bigint, late_data_category string,
    data_quality_score double""",
    generated={"monitoring_timestamp timestamp": "current_timestamp()"},
)


def build_lateness_alerts(events: DataFrame) -> DataFrame:
    """Return one alert per late or rejected event."""
    alerts = events.filter(~is_on_time()).withColumns(
        {
            **lateness_columns(),
            "processing_timestamp": F.col(INGESTION_TIME_COLUMN),
            "delay_minutes": F.floor(delay_seconds() / MINUTE),
        }
    )
    return alerts.select(LATE_ALERTS.column_names)


def start_alerts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends alerts to a table, which a notifier can read as a stream."""
    return start_file_sink(build_lateness_alerts(events), warehouse, LATE_ALERTS, every)


def late_event_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream an alert for every event that arrives more than an hour late."""
    events = TableFolder(spark, source_dir).stream(USER_EVENTS)
    warehouse = Warehouse(spark, warehouse_dir)
    run_streaming_queries(lambda: start_alerts(events, warehouse))
    return warehouse.contents(LATE_ALERTS)
