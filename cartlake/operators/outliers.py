"""Per-group z-score outlier detection and sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all
from cartlake.sources.scratch import materialize

STDDEV_THRESHOLD = 3


def flag_outliers(
    df: DataFrame,
    group_col: str,
    value_col: str,
    flag_col: str,
    threshold: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Flag values more than ``threshold`` standard deviations from their group's mean.

    ``flag_col`` is false for single-row and constant groups.

    Groups are few and large, so their statistics are aggregated and joined back; a window would
    put each group into one task.
    """
    stats = _compute_group_stats(df, group_col, value_col)
    return lookup_join(df, stats, group_col).select(
        *df.columns, _is_outlier(F.col(value_col), threshold).alias(flag_col)
    )


def clip_outliers(
    df: DataFrame,
    group_col: str,
    value_col: str,
    max_passes: int,
    threshold: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Apply iterative sigma clipping to each group and summarize the retained values.

    Returns one row per group: ``total`` and ``kept`` counts, the number of ``passes`` that removed
    values, and the ``mean``, ``stddev``, ``lowest`` and ``highest`` of the retained values.

    A group's retained values always form an interval, so each pass only tightens its bounds and
    aggregates the values within them. The values are not rewritten per pass, and a group
    converges as soon as neither its minimum nor its maximum is an outlier.
    """
    values = materialize(df.select(group_col, value_col))
    has_outliers = _is_outlier(F.col("lowest"), threshold) | _is_outlier(
        F.col("highest"), threshold
    )
    stats = _compute_group_stats(values, group_col, value_col).withColumns(
        {"total": F.col("kept")}
    )
    converged_stats = []
    for num_passes in range(max_passes + 1):
        stats = materialize(stats.withColumn("passes", F.lit(num_passes)))
        unconverged_stats = stats.filter(has_outliers)
        if num_passes == max_passes or unconverged_stats.isEmpty():
            break
        converged_stats.append(stats.filter(~has_outliers))
        inliers = values.join(unconverged_stats, group_col).filter(
            F.col(value_col).between(F.col("lowest"), F.col("highest"))
            & ~_is_outlier(F.col(value_col), threshold)
        )
        stats = _compute_group_stats(
            inliers, group_col, value_col, F.max("total").alias("total")
        )
    return union_all([*converged_stats, stats])


def _compute_group_stats(
    df: DataFrame, group_col: str, value_col: str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(group_col).agg(
        F.count(value_col).alias("kept"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("stddev"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        *extra_aggs,
    )


def _is_outlier(value: Column, threshold: float) -> Column:
    # The mean of identical values can have floating-point error while their stddev is exactly 0.
    has_variance = F.col("lowest") < F.col("highest")
    return has_variance & (F.abs(value - F.col("mean")) > threshold * F.col("stddev"))
