"""Helpers for starting streaming queries and awaiting their termination.

Every ``start_*`` function in the library takes ``every``: a trigger interval such as
``"30 seconds"`` to run continuously, or None to process all available data and then stop. Both
modes share a checkpoint, so a job can switch between them.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.sources import Table, Warehouse

POLL_INTERVAL_SECONDS = 0.2
# How often to check query progress. Spark retains progress for only the last 100 batches.
PROGRESS_CHECK_INTERVAL_SECONDS = 30

type StartQuery = Callable[[], StreamingQuery]


def start_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[DataFrame, int], object],
    every: str | None = None,
    mode: str = "append",
    appends_to: Iterable[Table] = (),
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that passes each micro-batch and its id to ``handle``.

    ``handle`` must be idempotent, because the last batch may be replayed.
    ``appends_to`` lists the tables in which compaction must skip uncommitted batches.
    """
    for table in appends_to:
        warehouse.register_stream(table, name)
    return (
        _writer(stream, warehouse, name, every)
        .outputMode(mode)
        .foreachBatch(handle)
        .start()
    )


def start_append_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
    mode: str = "append",
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Append each micro-batch, or its summary, exactly once to a table partitioned by batch id.

    Rows are written without a shuffle, so any other partition column, such as the ingestion
    date, should have low cardinality within a batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(table, summarize(batch_df), batch_id, regroup=False)

    return start_batches(
        stream, warehouse, table.name, write_batch, every, mode, [table]
    )


def start_file_sink(
    stream: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Write the stream with Spark's built-in file sink. The table must have no other writers.

    The sink's metadata log exposes only committed batches, so downstream streams can read safely.
    """
    writer = _writer(warehouse.conform(table, stream), warehouse, table.name, every)
    writer = writer.format(warehouse.file_format).option(
        "compression", table.compression
    )
    return writer.partitionBy(*table.partition_by).start(warehouse.location(table))


def run_streaming_queries(*starters: StartQuery) -> None:
    """Start queries and wait for all to terminate. If one fails, stop the others and raise."""
    with running(*starters) as queries:
        wait_for(queries)


@contextmanager
def running(*starters: StartQuery) -> Iterator[list[StreamingQuery]]:
    """Start queries and stop them all when the context exits, even on error."""
    with ExitStack() as stack:
        queries = []
        for start_query in starters:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        yield queries


def wait_for(queries: Sequence[StreamingQuery], seconds: float = math.inf) -> None:
    """Wait until all queries terminate or the timeout expires. Raise as soon as any query fails."""
    deadline, active = time.monotonic() + seconds, queries
    while True:
        next_check = min(deadline, time.monotonic() + PROGRESS_CHECK_INTERVAL_SECONDS)
        while active := [
            query
            for query in active
            if not query.awaitTermination(POLL_INTERVAL_SECONDS)
        ]:
            if time.monotonic() >= next_check:
                break
        for query in queries:
            _raise_on_dropped_rows(query)
        if not active or next_check == deadline:
            return


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    """Raise if the watermark dropped late rows, which would otherwise be silent data loss."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if any(op.numRowsDroppedByWatermark for op in operators):
        raise RuntimeError(
            f"{query.name} dropped rows that reached it far out of arrival order; "
            "rebuild its table in a new warehouse, and allow for more disorder"
        )


def _writer(
    stream: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.queryName(f"{name}_{warehouse.short_id}")
    writer = writer.option(
        "checkpointLocation", warehouse.state_path("checkpoints", name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
