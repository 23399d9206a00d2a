"""Deduplication to the latest row per business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Ties are broken by the remaining columns, so the result is independent of input order.
    ``summaries`` are additional aggregates computed over all rows of the key.

    This uses an aggregation rather than a window to benefit from map-side partial aggregation:
    even a hot key holding a third of the table shuffles only one row per task.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in key and name not in order
    ]
    return (
        rows.groupBy(*key)
        .agg(
            F.max(F.struct(*order, *tiebreak_cols)).alias("_winner"),
            *(agg_expr.alias(name) for name, agg_expr in summaries.items()),
        )
        .select(*key, "_winner.*", *summaries)
        .select(*rows.columns, *summaries)
    )
