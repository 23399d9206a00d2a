"""Sessionize each user's event stream by inactivity gap.

Spark's streaming session window emits a session only when it closes, which waiting for late
events would delay by two days. Instead, open sessions are stored in dedicated buckets of the
table, where readers see them immediately. Each micro-batch is merged with its users' open
sessions, and sessions past the retention period move to a closed partition. Closed partitions
are only read again when a batch is far out of arrival order.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import is_purchase, is_view
from cartlake.functions.lateness import ACCEPTED_HOURS, is_accepted
from cartlake.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    whole_minutes_between,
)
from cartlake.operators.rows import union_all
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, USER_EVENTS
from cartlake.sources.scratch import cached
from cartlake.sources.table import BUCKET_COUNT, collect_partition_values
from cartlake.sources.upsert import UpdatableTable
from cartlake.streaming.backfill import Backfill
from cartlake.streaming.runner import start_batches
from cartlake.streaming.watermark import DISORDER_HOURS

# Maximum inactivity gap between events in the same session.
SESSION_GAP_SECONDS = 30 * MINUTE
# A session is closed once its end time is more than this far behind the arrival watermark.
SESSION_RETENTION_SECONDS = (
    ACCEPTED_HOURS + DISORDER_HOURS
) * HOUR + SESSION_GAP_SECONDS

# ``closed_in_batch`` is null while a session is open. Open sessions are bucketed by user into
# negative partition values; closed sessions are partitioned by the batch that closed them.
STREAM_SESSIONS = Table(
    "silver_stream_sessions",
    "silver",
    """user_id string, start_time timestamp, end_time timestamp, duration_minutes bigint,
    event_count bigint, page_views bigint, converted boolean, is_valid_session boolean,
    closed_in_batch bigint""",
    generated={
        "part bigint": f"coalesce(closed_in_batch, -1 - pmod(xxhash64(user_id), {BUCKET_COUNT}))"
    },
    partition_by=("part",),
)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows the length of the session gap.

    Events in one window always belong to the same session. This is a plain aggregation, so even
    the most active user is reduced to 48 rows per day before any sort.
    """
    return (
        events.groupBy(
            "user_id", F.window("event_timestamp", f"{SESSION_GAP_SECONDS} seconds")
        )
        .agg(
            F.min("event_timestamp").alias("start_time"),
            F.max("event_timestamp").alias("end_time"),
            F.count("*").alias("event_count"),
            F.count_if(is_view()).alias("page_views"),
            (F.count_if(is_purchase()) > 0).alias("converted"),
        )
        .drop("window")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial or existing sessions that are at most the session gap apart."""
    gap_duration = F.make_interval(
        secs=seconds_between("start_time", "end_time") + SESSION_GAP_SECONDS
    )
    start = F.min("start_time")
    end = F.max("end_time")
    return (
        partial_sessions.groupBy(
            "user_id", F.session_window("start_time", gap_duration)
        )
        .agg(
            start.alias("start_time"),
            end.alias("end_time"),
            whole_minutes_between(start, end).alias("duration_minutes"),
            F.sum("event_count").alias("event_count"),
            F.sum("page_views").alias("page_views"),
            F.bool_or("converted").alias("converted"),
        )
        .withColumn("is_valid_session", F.col("page_views") > 0)
        .drop("session_window")
    )


def update_sessions(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of accepted events into its users' stored sessions."""
    time_bounds = F.min(F.unix_seconds("event_timestamp")), F.max(
        F.unix_seconds(INGESTION_TIME_COLUMN)
    )
    min_event_time, max_arrival_time = events.agg(*time_bounds).first()
    previous_watermark, watermark = _advance_arrival_watermark(
        warehouse, batch_id, max_arrival_time
    )
    if max_arrival_time is None:
        return
    table = UpdatableTable(warehouse, STREAM_SESSIONS)
    partial_sessions = build_partial_sessions(events)
    batch_users = partial_sessions.select(
        "user_id", F.lit(None).cast("bigint").alias("closed_in_batch")
    )
    end_seconds = F.unix_seconds("end_time")

    def merge_and_close_sessions(existing: DataFrame) -> DataFrame:
        affected = existing.join(batch_users, "user_id", "left_semi").select(
            partial_sessions.columns
        )
        unaffected = existing.join(batch_users, "user_id", "left_anti")
        sessions = union_all(
            [unaffected, merge_partial_sessions(affected.union(partial_sessions))]
        )
        closed_in_batch = F.coalesce(
            "closed_in_batch",
            F.when(end_seconds < watermark - SESSION_RETENTION_SECONDS, batch_id),
        )
        return sessions.withColumn("closed_in_batch", closed_in_batch)

    with cached(partial_sessions):
        partitions = set(table.partitions_of(batch_users))
        if (
            min_mergeable_end := min_event_time - SESSION_GAP_SECONDS
        ) < previous_watermark - SESSION_RETENTION_SECONDS:
            candidates = warehouse.read_or_empty(STREAM_SESSIONS).filter(
                end_seconds >= min_mergeable_end
            )
            partitions.update(
                collect_partition_values(
                    candidates.join(batch_users, "user_id", "left_semi"), "part"
                )
            )
        table.rewrite_partitions(
            f"batch-{batch_id}", list(partitions), merge_and_close_sessions
        )


def _advance_arrival_watermark(
    warehouse: Warehouse, batch_id: int, max_arrival_time: int | None
) -> tuple[float, float]:
    """Persist this batch's arrival watermark and return (previous, current) in epoch seconds."""
    files = warehouse.files
    state_dir = warehouse.state_path("clocks", STREAM_SESSIONS.name)
    previous_watermark = (
        float(files.read_text(f"{state_dir}/{batch_id - 1}")) if batch_id else -math.inf
    )
    watermark = (
        previous_watermark
        if max_arrival_time is None
        else max(previous_watermark, max_arrival_time)
    )
    if not files.exists(f"{state_dir}/{batch_id}"):
        files.write_text(f"{state_dir}/{batch_id}", str(watermark))
    return previous_watermark, watermark


def start_sessions(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the sessions table. Late events extend or merge sessions."""
    accepted_events = events.dropna(subset="user_id").filter(is_accepted())
    process_batch = partial(update_sessions, warehouse)
    return start_batches(
        accepted_events, warehouse, STREAM_SESSIONS.name, process_batch, every
    )


def stream_user_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream events into sessions that end after more than 30 minutes of inactivity."""
    source = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Backfill(STREAM_SESSIONS.name, source, USER_EVENTS, warehouse).run(start_sessions)
    return warehouse.contents(STREAM_SESSIONS).drop("closed_in_batch")
