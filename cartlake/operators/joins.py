"""Joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.rows import union_all


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size allows, and
    otherwise splits skewed partitions across tasks. Skew join optimization only applies when both
    sides come directly from a shuffle, though, and a lookup table just grouped by the join key
    needs none. The rebalance hint keeps the join eligible.

    Spark detects skew by compressed size, and exact duplicates compress to almost nothing.
    Where possible, deduplicate before the join.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    period: Column | None = None,
) -> DataFrame:
    """Join each row of ``df`` to the latest version of its key at or before the row's time.

    Both sides must have the columns ``key`` and ``time_col`` and be unique on that pair.
    The remaining columns of ``versions`` are added, and are null where no version matches.

    Both sides are unioned into one timeline per key, so the cost is a sort rather than a per-key
    cross join. With dates, the number of calendar days bounds a timeline's size. With timestamps,
    pass ``period``, a coarser form of ``time_col`` such as its hour, to partition each timeline
    into periods that are processed independently.
    """
    value_cols = [name for name in versions.columns if name not in (key, time_col)]
    timeline = union_all(
        [
            versions.select(
                key, time_col, F.struct(time_col, *value_cols).alias("_version")
            ),
            df.select(key, time_col, F.struct(*df.columns).alias("_moment")),
        ]
    )
    partition_cols = [key]
    if period is not None:
        partition_cols.append("_period")
        timeline = timeline.withColumn("_period", period)
        timeline = union_all(
            [timeline, _versions_at_period_start(timeline, key, time_col)]
        )
    is_left_row = F.col("_moment").isNotNull()
    window = Window.partitionBy(partition_cols).orderBy(time_col, is_left_row)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.withColumn(
            "_version", F.last("_version", ignorenulls=True).over(window)
        )
        .filter(is_left_row)
        .select(
            "_moment.*", *(F.col("_version")[name].alias(name) for name in value_cols)
        )
    )


def _versions_at_period_start(
    timeline: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the version in effect at the start of each period, for each key."""
    prior_periods = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.groupBy(key, "_period")
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_version", F.last("_version", ignorenulls=True).over(prior_periods)
        )
        .filter(F.col("_version").isNotNull())
        .withColumn(time_col, F.col("_version")[time_col])
    )
