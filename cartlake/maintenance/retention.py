"""Data retention policies for the bronze, silver and gold layers."""

from datetime import date
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.defaults import AS_OF
from cartlake.functions.events import event_date
from cartlake.operators.rows import union_labelled
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.catalog import Database
from cartlake.sources.inputs import USER_EVENTS
from cartlake.sources.scratch import materialize
from cartlake.sources.swap import FileSwap
from cartlake.sources.table import partition_folder

RETENTION = {
    "bronze": pd.DateOffset(days=90),
    "silver": pd.DateOffset(years=2),
    "gold": pd.DateOffset(years=7),
}

EVENT_ARCHIVE = Table(
    "bronze_event_archive",
    "bronze",
    USER_EVENTS.columns,
    generated={"ingested_on date": "to_date(ingestion_timestamp)"},
    partition_by=("ingested_on",),
)
USER_DAYS = Table(
    "silver_user_days",
    "silver",
    "user_id string, event_count bigint, event_date date",
    partition_by=("event_date",),
)
USER_MONTHS = Table(
    "gold_user_months",
    "gold",
    "user_id string, event_count bigint, event_month date",
    partition_by=("event_month",),
)


def retention_cutoff(layer: str, as_of: date) -> date:
    """Return the earliest partition date that the layer retains on ``as_of``."""
    return (as_of - RETENTION[layer]).date()


def list_expired_partitions(
    warehouse: Warehouse, table: Table, as_of: date
) -> list[str]:
    """List partitions entirely before the retention cutoff. Rows with a null date never expire."""
    partition_col, cutoff = table.partition_by[0], retention_cutoff(table.layer, as_of)
    if partition_col.endswith("_month"):
        cutoff = cutoff.replace(day=1)
    # Years beyond 9999 begin with a plus sign, which sorts before the digits.
    partition_dates = (
        day for day in warehouse.partition_values(table) if not day.startswith("+")
    )
    return [
        partition_folder(partition_col, day)
        for day in partition_dates
        if day < cutoff.isoformat()
    ]


def expire_partitions(warehouse: Warehouse, table: Table, as_of: date) -> list[str]:
    """Soft-delete expired partitions and return their names. Other partitions are untouched.

    The directories are moved to the warehouse's ``job_state/expired``, so a run with the wrong
    date can be rolled back. Refresh the table's catalog entry afterwards.
    """
    table_path = warehouse.location(table)
    FileSwap(warehouse.files, table_path).finish()
    archive_path = f"{warehouse.state_path('expired', table.name)}/{uuid4().hex}"
    expired_partitions = list_expired_partitions(warehouse, table, as_of)
    for partition in expired_partitions:
        warehouse.files.move(f"{table_path}/{partition}", f"{archive_path}/{partition}")
    return expired_partitions


def build_activity_layers(events: DataFrame) -> dict[Table, DataFrame]:
    """Return events at raw, user-day and user-month grain. Coarser grains are retained longer."""
    timestamped_events = events.dropna(subset="event_timestamp")
    event_count = F.count("*").alias("event_count")
    month = F.trunc(event_date(), "month")
    return {
        EVENT_ARCHIVE: events,
        USER_DAYS: timestamped_events.groupBy(
            "user_id", event_date().alias("event_date")
        ).agg(event_count),
        USER_MONTHS: timestamped_events.groupBy(
            "user_id", month.alias("event_month")
        ).agg(event_count),
    }


def table_retention(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write events to each layer, apply retention, and report row counts per partition."""
    layers = build_activity_layers(TableFolder(spark, source_dir).read(USER_EVENTS))
    warehouse = Warehouse(spark, warehouse_dir)
    database = Database(warehouse)
    database.create()

    def count_partition_rows(table: Table, count_col: str) -> DataFrame:
        counts = warehouse.read(table).groupBy(*table.partition_by).count()
        return counts.toDF("partition_date", count_col)

    def write_and_expire(table: Table) -> tuple[str, DataFrame]:
        database.create_table(table)
        warehouse.overwrite(table, layers[table])
        counts_before = materialize(count_partition_rows(table, "rows_before"))
        expire_partitions(warehouse, table, as_of)
        database.refresh(table)
        counts_after = count_partition_rows(table, "rows_after")
        return table.layer, counts_before.join(
            counts_after, "partition_date", "left"
        ).fillna(0, "rows_after")

    return union_labelled(
        "layer", dict(map_concurrently(spark, write_and_expire, layers))
    )
