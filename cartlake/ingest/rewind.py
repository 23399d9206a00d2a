"""Feed replay from given starting offsets, including offsets already ingested into bronze.

Each starting position runs as a separate stream with its own checkpoint. All streams append to the
regular bronze tables, deduplicating against existing rows by partition and offset.
"""

import json
from collections.abc import Mapping
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import map_concurrently
from cartlake.ingest.feeds import FEEDS, Feed, append_unseen, positions_folder
from cartlake.operators.rows import union_labelled
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.inputs import TOPIC_MESSAGES
from cartlake.sources.local_rows import create_local_df
from cartlake.sources.table import BATCH_ID
from cartlake.streaming.backfill import Backfill
from cartlake.streaming.runner import start_batches

EARLIEST = "earliest"
LATEST = "latest"
# Batch ids for the n-th starting position begin at n times this value.
BATCHES_PER_POSITION = 10**9
# Topic retention is one week, and the default start falls in the middle of the usual week of data.
DEFAULT_START = date(2025, 3, 5)

_PARTITION_KEYS = ["topic", "partition_no"]

# The first offset to read, by topic and partition.
type Offsets = Mapping[str, Mapping[str, int]]


def ingest_from_offsets(
    source: TableFolder,
    warehouse: Warehouse,
    starting_offsets: str,
    max_messages: int | None = None,
) -> int:
    """Ingest messages missing from bronze, starting at these offsets, and return the position id.

    ``starting_offsets`` is ``earliest``, ``latest``, or JSON such as ``{"products": {"0": 17}}``,
    where omitted partitions start at their earliest offset. ``latest`` resolves to the log end on
    first use. Batches are capped at ``max_messages``. Other feeds must not run concurrently.
    """
    position_id, offsets = _get_or_create_position(source, warehouse, starting_offsets)
    offsets_df = F.broadcast(_offsets_to_df(source.spark, offsets))

    def filter_by_offset(messages: DataFrame) -> DataFrame:
        feed_messages = messages.filter(_is_feed_topic()).join(
            offsets_df, _PARTITION_KEYS, "left"
        )
        is_in_range = F.col("offset_no") >= F.coalesce("start_offset", "offset_no")
        return feed_messages.filter(is_in_range).select(TOPIC_MESSAGES.column_names)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        def write_topic(feed: Feed) -> None:
            rows = feed.parse(messages.filter(F.col("topic") == feed.topic))
            append_unseen(
                feed, warehouse, rows, position_id * BATCHES_PER_POSITION + batch_id
            )

        map_concurrently(warehouse.spark, write_topic, FEEDS)

    name = f"feeds_from_position_{position_id}"
    backfill = Backfill(
        name,
        source,
        TOPIC_MESSAGES,
        warehouse,
        "broker_timestamp",
        filter_by_offset,
        max_messages,
    )
    backfill.run(partial(start_batches, name=name, handle=write_batch))
    return position_id


def offsets_for_timestamp(source: TableFolder, timestamp: datetime | None) -> Offsets:
    """Return each partition's first offset at or after ``timestamp``, or its end offset if none."""
    first = F.min(
        F.when(F.col("broker_timestamp") >= F.lit(timestamp), F.col("offset_no"))
    )
    partitions = (
        source.read(TOPIC_MESSAGES).filter(_is_feed_topic()).groupBy(_PARTITION_KEYS)
    )
    offsets: dict[str, dict[str, int]] = {}
    for topic, partition, start in partitions.agg(
        F.nvl(first, F.max("offset_no") + 1)
    ).collect():
        offsets.setdefault(topic, {})[str(partition)] = start
    return offsets


def _get_or_create_position(
    source: TableFolder, warehouse: Warehouse, spec: str
) -> tuple[int, Offsets]:
    """Return an offset spec's position id and offsets, persisted on first use so reruns resume."""
    files = warehouse.files
    folder = positions_folder(warehouse)
    existing_ids = files.children(folder)
    for position_id in existing_ids:
        saved_position = json.loads(files.read_text(f"{folder}/{position_id}"))
        if saved_position["choice"] == spec:
            return int(position_id), saved_position["offsets"]
    if spec == LATEST:
        offsets = offsets_for_timestamp(source, None)
    else:
        offsets = {} if spec == EARLIEST else json.loads(spec)
    position_id = len(existing_ids) + 1
    files.write_text(
        f"{folder}/{position_id}", json.dumps({"choice": spec, "offsets": offsets})
    )
    return position_id, offsets


def _offsets_to_df(spark: SparkSession, offsets: Offsets) -> DataFrame:
    rows = (
        (topic, int(p), start)
        for topic, starts in offsets.items()
        for p, start in starts.items()
    )
    return create_local_df(
        spark, rows, "topic string, partition_no bigint, start_offset bigint"
    )


def _is_feed_topic() -> Column:
    return F.col("topic").isin([feed.topic for feed in FEEDS])


def rewind_topics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    starting_offsets: str = EARLIEST,
    max_messages: int | None = None,
) -> None:
    """Run the five feeds from earliest, latest or given offsets without writing duplicates."""
    source = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_from_offsets(source, warehouse, starting_offsets, max_messages)


def topic_rewind_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: date = DEFAULT_START,
    max_messages: int | None = None,
) -> DataFrame:
    """Ingest messages from a start date, backfill earlier ones, and report counts per partition."""
    source = TableFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    offsets = offsets_for_timestamp(source, datetime.combine(since, time(), UTC))
    first_run_id, rewind_id = (
        ingest_from_offsets(source, warehouse, starting_offsets, max_messages)
        for starting_offsets in (json.dumps(offsets, sort_keys=True), EARLIEST)
    )
    position_id = F.floor(F.col(BATCH_ID) / BATCHES_PER_POSITION)
    columns = ["partition_no", "offset_no", "is_readable", BATCH_ID]
    topic_dfs = {
        f.topic: warehouse.read_or_empty(f.landing_table).select(columns) for f in FEEDS
    }
    by_partition = union_labelled("topic", topic_dfs).groupBy(_PARTITION_KEYS)
    report = by_partition.agg(
        F.count_if(position_id == first_run_id).alias("first_run_rows"),
        F.count_if(position_id == rewind_id).alias("recovered_rows"),
        F.count_if(~F.col("is_readable")).alias("unreadable_rows"),
        (F.max("offset_no") + 1).alias("next_offset"),
    )
    return _offsets_to_df(spark, offsets).join(report, _PARTITION_KEYS)
