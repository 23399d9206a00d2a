"""Bucket numeric values into labels by threshold.

``thresholds`` maps each label to its threshold and is evaluated in order. Nulls and values that
match no threshold get ``default``.
"""

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type Label = str | float
type Limits = Mapping[Label, float]


def bucket_lt(value: Column, thresholds: Limits, default: Label) -> Column:
    return _bucket(value, operator.lt, thresholds, default)


def bucket_le(value: Column, thresholds: Limits, default: Label) -> Column:
    return _bucket(value, operator.le, thresholds, default)


def bucket_ge(value: Column, thresholds: Limits, default: Label) -> Column:
    return _bucket(value, operator.ge, thresholds, default)


def bucket_gt(value: Column, thresholds: Limits, default: Label) -> Column:
    return _bucket(value, operator.gt, thresholds, default)


def _bucket(
    value: Column, compare: Callable, thresholds: Limits, default: Label
) -> Column:
    matches = (
        F.when(compare(value, threshold), F.lit(label))
        for label, threshold in thresholds.items()
    )
    return F.coalesce(*matches, F.lit(default))
