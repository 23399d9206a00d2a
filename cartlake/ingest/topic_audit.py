"""Topic audits for schema drift and offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.json_text import json_type, parse_object_as_map
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import with_column_evaluated_once
from cartlake.sources import TableFolder
from cartlake.sources.inputs import TOPIC_MESSAGES
from cartlake.sources.scratch import materialize

# Maximum number of offsets, or offset blocks, sorted in one window partition.
OFFSET_BLOCK_SIZE = 2**14


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute frequency and first and last seen times per topic, top-level field and JSON type."""
    # Materialize the stats because they are used twice and payloads should be parsed only once.
    field_stats = materialize(
        with_column_evaluated_once(
            messages, "fields", parse_object_as_map(F.col("payload"))
        )
        .dropna(subset="fields")
        .select("topic", "broker_timestamp", F.posexplode_outer("fields"))
        .withColumns(
            {"field_name": F.col("key"), "json_type": json_type(F.col("value"))}
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_timestamp").alias("first_seen"),
            F.max("broker_timestamp").alias("last_seen"),
            # Count each message once: it has one row at pos 0, or a null pos if it is empty.
            F.count_if(F.zeroifnull("pos") == 0).alias("messages_begun"),
        )
    )
    topic_totals = field_stats.groupBy("topic").agg(
        F.sum("messages_begun").alias("messages")
    )
    return lookup_join(
        field_stats.dropna(subset="field_name"), topic_totals, "topic"
    ).select(
        "topic",
        "field_name",
        "json_type",
        "message_count",
        (F.col("message_count") / F.col("messages")).alias("share"),
        "first_seen",
        "last_seen",
    )


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Summarize the gaps between the first and last offset of each topic partition.

    Partitions are skewed (one can hold a third of all messages), so gaps are found hierarchically:
    within offset blocks, then within groups of blocks, and finally across the partition.
    """
    partition_keys = ["topic", "partition_no"]
    ranges = messages.select(
        *partition_keys,
        F.col("offset_no").alias("first_offset"),
        F.col("offset_no").alias("last_offset"),
        F.lit(1).alias("message_count"),
        F.lit(0).alias("gap_count"),
        F.lit(0).alias("largest_gap"),
    )
    for size in (block_size, block_size**2):
        block = F.floor(F.col("first_offset") / size)
        ranges = _merge_offset_ranges(
            ranges.withColumn("block", block), [*partition_keys, "block"]
        )
    span = F.col("last_offset") - F.col("first_offset") + 1
    return _merge_offset_ranges(ranges, partition_keys).withColumn(
        "missing_offsets", span - F.col("message_count")
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's offset ranges into one, accumulating gap statistics."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn("gap", F.col("first_offset") - previous_end - 1)
        .groupBy(keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("message_count").alias("message_count"),
            (F.sum("gap_count") + F.count_if(F.col("gap") > 0)).alias("gap_count"),
            F.max(F.greatest("largest_gap", "gap")).alias("largest_gap"),
        )
    )


def topic_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the JSON fields and types in each topic and when they first appeared."""
    return profile_fields(TableFolder(spark, source_dir).read(TOPIC_MESSAGES))


def topic_offset_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing offsets per topic partition, which a loss-tolerant consumer silently skips."""
    return find_offset_gaps(TableFolder(spark, source_dir).read(TOPIC_MESSAGES))
