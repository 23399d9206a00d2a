"""Reprocessing of session metrics for dates affected by late events."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.functions.times import MINUTE, clock_seconds_between, parse_date
from cartlake.late.queue import CLOSURES, ENTRY, ReplayQueue
from cartlake.late.routing import ACCEPTED_EVENTS, ON_TIME_EVENTS, route_stored_events
from cartlake.operators.rows import union_all
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import REPLAY_REQUESTS
from cartlake.sources.table import BATCH_ID, collect_partition_values

LATE_DATA_ARRIVAL = "late_data_arrival"

SESSION_METRICS = Table(
    "session_metrics_reprocessed",
    "silver",
    """event_date date, user_id string, session_id string, total_events bigint,
    session_value double, session_start timestamp, session_end timestamp,
    session_duration_min double, reprocessing_reason string""",
    stamp="reprocessed_timestamp",
    partition_by=("event_date",),
)
# Overwritten by each replay, so data does not accumulate even if replays run every five minutes.
IN_PROGRESS_REPLAYS = Table(
    "reprocessing_queue_in_replay",
    "monitoring",
    "event_date string, trigger_batch_id bigint, trigger_timestamp timestamp, reason string",
)


def session_metrics(events: DataFrame, reason: str | None = None) -> DataFrame:
    """Aggregate stored routed events by event date, user and session."""
    start = F.min("event_timestamp")
    end = F.max("event_timestamp")
    return events.groupBy("event_date", "user_id", "session_id").agg(
        F.count("*").alias("total_events"),
        F.sum("event_value").alias("session_value"),
        start.alias("session_start"),
        end.alias("session_end"),
        (clock_seconds_between(start, end) / MINUTE).alias("session_duration_min"),
        F.lit(reason).cast("string").alias("reprocessing_reason"),
    )


def refresh_on_time_metrics(warehouse: Warehouse) -> None:
    """Refresh the session metrics for every date with new on-time events.

    Late events are included only for dates that have already been replayed.
    """
    files = warehouse.files
    state_dir = warehouse.state_path("reported_batches", ON_TIME_EVENTS.name)
    high_water_mark = max(map(int, files.children(state_dir)), default=-1)
    new_events = warehouse.read_or_empty(ON_TIME_EVENTS).filter(
        F.col(BATCH_ID) > high_water_mark
    )
    last_batches = dict(
        new_events.groupBy(F.col("event_date").cast("string")).max(BATCH_ID).collect()
    )
    if not last_batches:
        return
    replayed = last_batches.keys() & collect_partition_values(
        warehouse.contents(CLOSURES), "event_date"
    )
    on_time_events = warehouse.read_partitions(
        ON_TIME_EVENTS, last_batches.keys() - replayed
    )
    metrics = session_metrics(on_time_events).union(
        _recompute_with_late_events(warehouse, replayed)
    )
    warehouse.replace_partitions(SESSION_METRICS, metrics)
    files.write_text(f"{state_dir}/{max(last_batches.values())}")


def replay_pending_dates(
    warehouse: Warehouse, replay_time: datetime | None = None
) -> None:
    """Recompute all queued dates in one pass, including late events, and close their entries.

    Entries are snapshotted before any event is read and closed only after the metrics are written,
    so entries added concurrently stay open and an interrupted replay can be retried.
    """
    queue = ReplayQueue(warehouse)
    if (open_entries := queue.open_entries()).isEmpty():
        return
    entries = warehouse.publish(IN_PROGRESS_REPLAYS, open_entries)
    entries = entries.withColumn("day", parse_date(F.col("event_date")))
    # Entries without a valid date appear as None. They are closed like the others.
    dates = collect_partition_values(entries, "day")
    warehouse.replace_partitions(
        SESSION_METRICS, _recompute_with_late_events(warehouse, dates)
    )
    metrics = warehouse.read_partitions(SESSION_METRICS, dates)
    session_counts = metrics.groupBy(F.col("event_date").alias("day")).count()
    queue.close(
        entries.join(session_counts, "day", "left").select(
            *ENTRY,
            F.lit(replay_time or datetime.now(UTC)).alias("processed_timestamp"),
            F.zeroifnull("count").alias("sessions_recomputed"),
        )
    )


def _recompute_with_late_events(
    warehouse: Warehouse, dates: Collection[str | None]
) -> DataFrame:
    events = union_all(
        warehouse.read_partitions(table, dates) for table in ACCEPTED_EVENTS
    )
    return session_metrics(events, LATE_DATA_ARRIVAL)


def _route_and_queue(source: TableFolder, warehouse: Warehouse) -> None:
    route_stored_events(source, warehouse)
    ReplayQueue(warehouse).set_requests(source.read(REPLAY_REQUESTS))


def replay_session_metrics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute session metrics for queued dates, including late events; keep all other dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    _route_and_queue(TableFolder(spark, source_dir), warehouse)
    refresh_on_time_metrics(warehouse)
    replay_pending_dates(warehouse)
    return warehouse.contents(SESSION_METRICS)


def replay_queue_update(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Replay open entries, mark them processed at the start of ``as_of``, and return the queue."""
    warehouse = Warehouse(spark, warehouse_dir)
    _route_and_queue(TableFolder(spark, source_dir), warehouse)
    replay_pending_dates(warehouse, datetime.combine(as_of, time(), UTC))
    return ReplayQueue(warehouse).state()
