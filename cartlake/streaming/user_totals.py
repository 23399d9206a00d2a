"""Maintain the silver user table with incremental upserts instead of nightly rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import event_date
from cartlake.functions.measures import total
from cartlake.operators.rows import union_all
from cartlake.silver.aggregates import with_user_segment
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import INGESTION_TIME_COLUMN, USER_EVENTS
from cartlake.sources.upsert import BUCKET_COLUMN, bucketed_by
from cartlake.streaming.backfill import Backfill
from cartlake.streaming.distinct import first_sightings
from cartlake.streaming.upserts import start_upsert_stream

# Split even a small backfill into several batches, so an interruption loses only part of the work.
MIN_BATCHES = 3

USER_TOTALS = Table(
    "silver_user_behavior_live",
    "silver",
    """user_id string, total_events bigint, unique_products_viewed bigint,
    last_activity_date date, user_segment string, last_ingested timestamp""",
    generated=bucketed_by("user_id"),
    partition_by=(BUCKET_COLUMN,),
    key=("user_id",),
)


def compute_user_increments(events: DataFrame) -> DataFrame:
    """Convert an event stream into increments to the per-user totals.

    Distinct product counts are not additive across batches, so the stream keeps the (user, product)
    pairs it has seen in state and counts only the first occurrence of each.
    """
    activity_increments = events.select(
        "user_id",
        F.lit(1).alias("total_events"),
        event_date().alias("last_activity_date"),
        F.col(INGESTION_TIME_COLUMN).alias("last_ingested"),
    )
    new_pairs = first_sightings(
        events.dropna(subset="product_id"), ["user_id", "product_id"]
    )
    product_increments = new_pairs.select(
        "user_id", F.lit(1).alias("unique_products_viewed")
    )
    return union_all([activity_increments, product_increments])


def add_up_users(parts: DataFrame) -> DataFrame:
    """Aggregate increments and existing totals into one row per user."""
    user_totals = parts.groupBy("user_id").agg(
        total("total_events").alias("total_events"),
        total("unique_products_viewed").alias("unique_products_viewed"),
        F.max("last_activity_date").alias("last_activity_date"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return with_user_segment(user_totals)


def start_user_totals(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the query that upserts user totals. Late and out-of-order events are always counted."""
    return start_upsert_stream(
        compute_user_increments(events), warehouse, USER_TOTALS, add_up_users, every
    )


def stream_user_behavior_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream events in several micro-batches into a table with one up-to-date row per user."""
    source = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    backfill = Backfill(
        USER_TOTALS.name, source, USER_EVENTS, warehouse, min_batches=MIN_BATCHES
    )
    backfill.run(start_user_totals)
    return warehouse.contents(USER_TOTALS)
