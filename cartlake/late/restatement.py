"""Impact of late-arriving events on initially reported daily metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.defaults import AS_OF
from cartlake.functions.events import event_date, purchase_value
from cartlake.functions.lateness import is_accepted, is_late, is_on_time
from cartlake.functions.measures import total
from cartlake.functions.times import HOUR, parse_date, seconds_between
from cartlake.late.queue import ReplayQueue
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.inputs import REPLAY_REQUESTS, USER_EVENTS


def daily_restatement(events: DataFrame) -> DataFrame:
    """Aggregate events and revenue per day and route, and count users added by late events."""
    routes = {"on_time": is_on_time(), "late": is_late(), "rejected": ~is_accepted()}
    measures = {
        f"{route}_events": F.count_if(condition) for route, condition in routes.items()
    }
    for route, condition in routes.items():
        measures[f"{route}_revenue"] = total(F.when(condition, purchase_value()))
    is_late_only = (F.col("late_events") > 0) & (F.col("on_time_events") == 0)
    return (
        events.dropna(subset="event_timestamp")
        .groupBy(event_date().alias("event_date"), "user_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy("event_date")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count_if(is_late_only & F.isnotnull("user_id")).alias("users_added"),
        )
    )


def open_requests_by_date(
    requests: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Summarize open requests by date, with the late events and revenue a replay would add."""
    open_requests = (
        requests.filter(~F.col("processed") & F.isnotnull("event_date"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("open_entries"),
            F.min("trigger_timestamp").alias("waiting_since"),
        )
        .withColumn("day", parse_date(F.col("event_date")))
    )
    late_totals = (
        events.filter(is_late())
        .groupBy(event_date().alias("day"))
        .agg(
            F.count("*").alias("late_events"),
            F.sum(purchase_value()).alias("late_revenue"),
        )
    )
    waiting_hours = (
        seconds_between("waiting_since", F.lit(as_of).cast("timestamp")) / HOUR
    )
    return (
        open_requests.join(late_totals, "day", "left")
        .fillna(0, ["late_events", "late_revenue"])
        .withColumn("is_valid_date", F.isnotnull("day"))
        .withColumn("waiting_hours", F.greatest(waiting_hours, F.lit(0.0)))
        .drop("day")
    )


def late_restatement_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how late and rejected events change each day's counts, users and revenue."""
    return daily_restatement(TableFolder(spark, source_dir).read(USER_EVENTS))


def replay_queue_open(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """List dates pending replay with their wait time, late event count and late revenue.

    Includes source requests and dates queued by the warehouse's streams, excluding entries already
    replayed there. Wait time is measured up to the start of ``as_of``. This job is read-only.
    """
    source = TableFolder(spark, source_dir)
    queue = ReplayQueue(Warehouse(spark, warehouse_dir))
    entries = queue.state(source.read(REPLAY_REQUESTS))
    return open_requests_by_date(entries, source.read(USER_EVENTS), as_of)
