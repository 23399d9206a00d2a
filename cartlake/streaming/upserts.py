"""Streaming upserts into tables with one row per key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.sources import Table, Warehouse
from cartlake.sources.scratch import cached
from cartlake.sources.upsert import Rewrite, UpdatableTable
from cartlake.streaming.runner import start_batches


def start_upsert_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    combine: Rewrite,
    every: str | None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of ``stream`` into ``table``."""
    process_batch = partial(upsert_batch, warehouse, table, combine)
    return start_batches(
        stream, warehouse, table.name, process_batch, every, mode="update"
    )


def upsert_batch(
    warehouse: Warehouse,
    table: Table,
    combine: Rewrite,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Upsert a micro-batch into the buckets for its keys. Replaying the last batch is a no-op.

    ``combine`` reduces rows to one per key. It is applied to both stored rows and changes, so it
    must be associative and commutative, like a sum or a maximum.
    """
    changes = combine(batch).select(table.column_names)
    with cached(changes):
        UpdatableTable(warehouse, table).upsert(f"batch-{batch_id}", changes, combine)
