"""Intensity scoring and item extraction for customer behavior (searches, carts, reviews, etc.)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.bands import bucket_ge
from cartlake.functions.json_text import json_type, parse_object
from cartlake.operators.outliers import flag_outliers
from cartlake.operators.rows import with_column_evaluated_once
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import CUSTOMER_BEHAVIOR
from cartlake.sources.scratch import cached

# Minimum records per active day for each intensity level; anything below is "low".
INTENSITY_LOWER_BOUNDS = {"high": 5, "medium": 2}

BEHAVIOR_SCORES = Table(
    "silver_customer_behavior",
    "silver",
    """customer_id string, behavior_type string, record_count bigint, active_days bigint,
    recorded_date date, behavior_score double, behavior_category string, is_anomaly boolean""",
    stamp="processed_at",
)
BEHAVIOR_ITEMS = Table(
    "silver_behavior_items",
    "silver",
    """customer_id string, behavior_type string, recorded_at timestamp, channel string,
    item_no int, product_id string, quantity int""",
    stamp="processed_at",
)
MALFORMED_BEHAVIOR = Table(
    "quarantined_behavior",
    "monitoring",
    CUSTOMER_BEHAVIOR.columns,
    stamp="processed_at",
)


def complete_records(records: DataFrame) -> DataFrame:
    """Normalize ``behavior_type`` and drop records missing a customer ID, timestamp or type."""
    return (
        records.withColumn("behavior_type", F.lower(F.trim("behavior_type")))
        .filter(F.col("behavior_type") != "")
        .dropna(subset=["customer_id", "recorded_at"])
    )


def score_behavior(records: DataFrame) -> DataFrame:
    """Compute records per active day by customer and behavior type, and flag outliers per type."""
    recorded_date = F.to_date("recorded_at")
    scores = (
        complete_records(records)
        .select("customer_id", "behavior_type", "behavior_data", "recorded_at")
        .distinct()
        .groupBy("customer_id", "behavior_type")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(recorded_date).alias("active_days"),
            F.max(recorded_date).alias("recorded_date"),
        )
        .withColumn("behavior_score", F.col("record_count") / F.col("active_days"))
        .withColumn(
            "behavior_category",
            bucket_ge(F.col("behavior_score"), INTENSITY_LOWER_BOUNDS, "low"),
        )
    )
    return flag_outliers(scores, "behavior_type", "behavior_score", "is_anomaly")


def with_parsed_outline(records: DataFrame) -> DataFrame:
    """Parse ``behavior_data`` into an ``outline`` struct (null if malformed), unless already present."""
    if "outline" in records.columns:
        return records
    # Parse items as strings first so that one malformed element does not invalidate the others.
    schema = StructType.fromDDL("device struct<channel: string>, items array<string>")
    return with_column_evaluated_once(
        records, "outline", parse_object(F.col("behavior_data"), schema)
    )


def flatten_items(records: DataFrame) -> DataFrame:
    """Explode each record's ``items`` array into typed rows, numbered from 1."""
    payload = F.col("behavior_data")
    # Once parsed as text, a string containing JSON is indistinguishable from an object. Reparse
    # only the rare records that may contain such a string, as variants, to get the element types.
    variant_items = parse_object(payload, StructType.fromDDL("items array<variant>"))[
        "items"
    ]
    variants = F.when(payload.rlike(r'"\s*[{\[]|\\'), variant_items).otherwise(
        F.array()
    )
    item_schema = StructType.fromDDL("product_id string, quantity int")

    def parse_item(text: Column, variant: Column) -> Column:
        is_object = text.startswith("{") & (
            variant.isNull() | (json_type(variant) == "object")
        )
        return F.when(is_object, F.from_json(text, item_schema))

    records = with_parsed_outline(records)
    items = F.zip_with("outline.items", variants, parse_item)
    return records.select("*", F.posexplode(items).alias("position", "item")).select(
        "customer_id",
        "behavior_type",
        "recorded_at",
        "outline.device.channel",
        (F.col("position") + 1).alias("item_no"),
        "item.product_id",
        "item.quantity",
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return records whose ``behavior_data`` is null or not a well-formed JSON object."""
    return with_parsed_outline(records).filter(F.isnull("outline")).drop("outline")


def silver_customer_behavior(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write intensity scores and anomaly flags per customer and behavior type."""
    records = TableFolder(spark, source_dir).read(CUSTOMER_BEHAVIOR)
    return Warehouse(spark, warehouse_dir).publish(
        BEHAVIOR_SCORES, score_behavior(records)
    )


def silver_behavior_items(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the flattened behavior items and quarantine malformed records."""
    records = with_parsed_outline(
        TableFolder(spark, source_dir).read(CUSTOMER_BEHAVIOR)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with cached(records):
        warehouse.overwrite(MALFORMED_BEHAVIOR, get_malformed_records(records))
        return warehouse.publish(BEHAVIOR_ITEMS, flatten_items(records))
