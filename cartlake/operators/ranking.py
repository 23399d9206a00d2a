"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.sources.local_rows import create_local_df
from cartlake.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add the column ``name`` with a 1-based row number, sorted by ``order``.

    The table is range-partitioned and sorted; a row's number is its position in its partition
    plus the row count of all preceding partitions. Tied rows land in the same partition, so end
    ``order`` with a unique column if many rows can tie.
    """
    # Range boundaries are sampled, so materialize the sorted rows before using them twice.
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - first_row_id))
        next_row_number += row_count
    offsets = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )
