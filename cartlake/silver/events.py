"""Event cleaning: validation, normalization and deduplication by event ID."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.defaults import EVENT_TYPES
from cartlake.functions.measures import total
from cartlake.operators.latest import latest_per_key
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import USER_EVENTS

EVENT_ID_PATTERN = r"^evt_[0-9]{5,}\z"
POSITIVE_INTEGER_PATTERN = r"^0*[1-9][0-9]*\z"

# Keep the most recently ingested row per event ID; the other columns are tiebreakers.
DEDUP_ORDER = (
    "ingestion_timestamp",
    "event_timestamp",
    "user_id",
    "event_type",
    "product_id",
    "event_value",
    "session_id",
)

CLEAN_EVENTS = Table(
    "silver_events",
    "silver",
    f"{USER_EVENTS.columns}, duplicates_removed bigint",
    generated={"event_date date": "to_date(event_timestamp)"},
    stamp="processed_at",
    partition_by=("event_date",),
)
INVALID_EVENTS = Table(
    "quarantined_events",
    "monitoring",
    f"{USER_EVENTS.columns}, failed_rule string",
    stamp="processed_at",
)


class CleaningCounts(NamedTuple):
    """Input row counts by cleaning outcome."""

    kept: int
    duplicates: int
    quarantined: int


def failed_rule() -> Column:
    """Return the first rule a bronze event fails, or null. Ignores case and surrounding spaces."""
    rules = {
        "event_id_format": F.lower(F.trim("event_id")).rlike(EVENT_ID_PATTERN),
        "event_type_allowed": F.lower(F.trim("event_type")).isin(*EVENT_TYPES),
        "timestamp_present": F.isnotnull("event_timestamp"),
        "user_id_format": F.trim("user_id").rlike(POSITIVE_INTEGER_PATTERN),
        "product_id_format": F.isnull("product_id")
        | F.trim("product_id").rlike(POSITIVE_INTEGER_PATTERN),
    }
    return F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items())
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Filter to events that pass all validation rules and normalize their IDs and event type."""
    return events.filter(failed_rule().isNull()).withColumns(
        {
            "event_id": F.lower(F.trim("event_id")),
            "event_type": F.lower(F.trim("event_type")),
            "user_id": F.ltrim(F.trim("user_id"), F.lit("0")),
            "product_id": F.ltrim(F.trim("product_id"), F.lit("0")),
        }
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Return valid, normalized events deduplicated by event ID. Cleaning is idempotent."""
    valid_df = valid_events(events)
    return latest_per_key(
        valid_df, ["event_id"], DEDUP_ORDER, duplicates_removed=F.count("*") - 1
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the raw events that fail validation, with a ``failed_rule`` column added."""
    return events.withColumn("failed_rule", failed_rule()).filter(
        F.isnotnull("failed_rule")
    )


def write_clean_events(events: DataFrame, warehouse: Warehouse) -> CleaningCounts:
    """Write the clean and quarantined events, then reconcile row counts against the input."""
    outputs = {
        CLEAN_EVENTS: clean_events(events),
        INVALID_EVENTS: invalid_events(events),
    }
    map_concurrently(
        warehouse.spark, lambda item: warehouse.overwrite(*item), outputs.items()
    )
    clean_stats = (
        warehouse.read(CLEAN_EVENTS)
        .agg(F.count("*"), total("duplicates_removed"))
        .first()
    )
    counts = CleaningCounts(*clean_stats, warehouse.read(INVALID_EVENTS).count())
    if sum(counts) != (input_count := events.count()):
        raise RuntimeError(f"{counts} does not add up to the {input_count} input rows")
    return counts


def silver_events_clean(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid, normalized and deduplicated events, and quarantine invalid ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    write_clean_events(TableFolder(spark, source_dir).read(USER_EVENTS), warehouse)
    return warehouse.read(CLEAN_EVENTS).select(USER_EVENTS.column_names)
