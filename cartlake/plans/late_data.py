"""End-to-end pipeline for late-arriving events."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.times import PLAIN_TIME
from cartlake.ingest.feeds import EVENTS_FEED, LATE_EVENTS_TOPIC
from cartlake.late.alerts import LATE_ALERTS, start_alerts
from cartlake.late.queue import DETECTED_DATES, ReplayQueue
from cartlake.late.replay import SESSION_METRICS, replay_pending_dates
from cartlake.late.routing import TABLE_BY_ROUTE, route_events, store_routed
from cartlake.operators.rows import union_labelled
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.inputs import TOPIC_MESSAGES
from cartlake.sources.scratch import cached
from cartlake.streaming.runner import run_streaming_queries, start_batches
from cartlake.streaming.sliding_windows import (
    SESSION_WINDOWS,
    read_session_windows,
    start_session_windows,
)

EVENT_TOPICS = (EVENTS_FEED.topic, LATE_EVENTS_TOPIC)

# Evaluate lateness only for timestamps that match the tracker's specified format.
_STRICT_EVENTS_FEED = replace(EVENTS_FEED, time_shape=PLAIN_TIME)


def events_in(messages: DataFrame) -> DataFrame:
    """Parse messages from both event topics. All streams ignore events without a timestamp."""
    return _STRICT_EVENTS_FEED.parse(
        messages.filter(F.col("topic").isin(*EVENT_TOPICS))
    )


def start_routing_with_queue(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Route events, writing late ones before enqueuing their dates so a replay can read them."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store_routed(warehouse, batch_df, batch_id)
            ReplayQueue(warehouse).add_late_dates(batch_df, batch_id)

    routed_df = route_events(events)
    tables = (*TABLE_BY_ROUTE.values(), DETECTED_DATES)
    return start_batches(
        routed_df,
        warehouse,
        "late_data_routing",
        process_batch,
        every,
        appends_to=tables,
    )


# Start function of each late-data stream, mapped to its trigger interval for long-running jobs.
LATE_DATA_STREAMS = {
    start_routing_with_queue: "30 seconds",
    start_session_windows: "60 seconds",
    start_alerts: "120 seconds",
}


def late_data_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route both event topics, raise alerts, update window metrics, and replay affected dates.

    Returns the row count of each output, or the distinct date count for the queue. Processes the
    available data and stops; use ``follow_late_data`` to keep the same streams running.
    """
    events = events_in(TableFolder(spark, source_dir).stream(TOPIC_MESSAGES))
    warehouse = Warehouse(spark, warehouse_dir)
    run_streaming_queries(
        *(partial(start, events, warehouse) for start in LATE_DATA_STREAMS)
    )
    replay_pending_dates(warehouse)

    output_tables = (*TABLE_BY_ROUTE.values(), LATE_ALERTS, SESSION_METRICS)
    outputs = {table: warehouse.contents(table) for table in output_tables} | {
        SESSION_WINDOWS: read_session_windows(warehouse),
        DETECTED_DATES: warehouse.contents(DETECTED_DATES)
        .select("event_date")
        .distinct(),
    }
    row_count = F.count("*").alias("row_count")
    return union_labelled(
        "output_name", {t.name: df.agg(row_count) for t, df in outputs.items()}
    )
