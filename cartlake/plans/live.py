"""Long-running streaming jobs that read from Kafka or a landing directory of message files.

Checkpoints are source-specific, so a warehouse must always use the same source.
"""

import math
import time
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from cartlake.ingest.feeds import FEEDS, start_feed
from cartlake.late.replay import replay_pending_dates
from cartlake.plans.late_data import EVENT_TOPICS, LATE_DATA_STREAMS, events_in
from cartlake.sources import TableFolder, Warehouse
from cartlake.sources.topics import Subscribe, kafka_topics, stored_topics
from cartlake.streaming.runner import running, wait_for

FEED_INTERVAL = "30 seconds"
REPLAY_SECONDS = 300.0


def follow_topics(
    spark: SparkSession,
    warehouse_dir: str,
    source_dir: str | None = None,
    kafka_servers: str | None = None,
    kafka_options: tuple[str, ...] = (),
    seconds: float = math.inf,
) -> None:
    """Continuously ingest the five feeds from topics into bronze in 30-second micro-batches.

    ``kafka_options`` are KEY=VALUE connector options, such as ``startingOffsets=earliest`` or
    ``maxOffsetsPerTrigger=1000000``.
    """
    subscribe = _create_subscriber(spark, source_dir, kafka_servers, kafka_options)
    warehouse = Warehouse(spark, warehouse_dir)
    start_fns = (
        partial(start_feed, feed, subscribe, warehouse, FEED_INTERVAL) for feed in FEEDS
    )
    with running(*start_fns) as queries:
        wait_for(queries, seconds)


def follow_late_data(
    spark: SparkSession,
    warehouse_dir: str,
    source_dir: str | None = None,
    kafka_servers: str | None = None,
    kafka_options: tuple[str, ...] = (),
    seconds: float = math.inf,
    replay_seconds: float = REPLAY_SECONDS,
) -> None:
    """Run the routing, window and alert streams continuously, replaying queued dates periodically.

    Messages that the broker has already deleted are skipped; the offset audit measures the loss.
    """
    options = ("failOnDataLoss=false", *kafka_options)
    subscribe = _create_subscriber(spark, source_dir, kafka_servers, options)
    events = events_in(subscribe(EVENT_TOPICS))
    warehouse = Warehouse(spark, warehouse_dir)
    start_fns = (
        partial(start, events, warehouse, interval)
        for start, interval in LATE_DATA_STREAMS.items()
    )
    with running(*start_fns) as queries:
        deadline = time.monotonic() + seconds
        while time.monotonic() < deadline and any(query.isActive for query in queries):
            wait_for(queries, min(replay_seconds, deadline - time.monotonic()))
            # Use a new Warehouse instance so each replay gets its own processing timestamp.
            replay_pending_dates(Warehouse(spark, warehouse_dir))
        # A stream may have failed during the last replay.
        wait_for(queries, seconds=0)


def _create_subscriber(
    spark: SparkSession,
    source_dir: str | None,
    kafka_servers: str | None,
    options: Iterable[str],
) -> Subscribe:
    if bool(source_dir) == bool(kafka_servers):
        raise ValueError("give either a source folder or Kafka servers")
    if kafka_servers:
        return kafka_topics(
            spark, kafka_servers, **dict(opt.split("=", 1) for opt in options)
        )
    return stored_topics(TableFolder(spark, source_dir))
