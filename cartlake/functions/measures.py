"""Aggregate expressions and numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%; low-cardinality counts are nearly exact.
SKETCH_PRECISION = 14


def true_ratio(condition: Column) -> Column:
    """Return the fraction of non-null ``condition`` values that are true; null if all are null."""
    return F.avg(condition.cast("int"))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean so floating-point error from summation order does not affect threshold checks."""
    return F.round(mean, 9)


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, of any type.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def distinct_estimate(value: Column) -> Column:
    """Return the approximate number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(value))
