"""Column expressions for user events."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.defaults import CLICK, PURCHASE, VIEW


def is_view() -> Column:
    return F.col("event_type") == VIEW


def is_click() -> Column:
    return F.col("event_type") == CLICK


def is_purchase() -> Column:
    return F.col("event_type") == PURCHASE


def purchase_value() -> Column:
    """Return the purchase amount (negative for a refund), or null for other event types."""
    return F.when(is_purchase(), F.col("event_value"))


def event_date() -> Column:
    return F.to_date("event_timestamp")


def is_before(cutoff_date: date) -> Column:
    """Check whether the event precedes the start of ``cutoff_date``. Supports file skipping."""
    return F.col("event_timestamp") < F.lit(cutoff_date).cast("timestamp")
