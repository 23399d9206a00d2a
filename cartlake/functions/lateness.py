"""Column expressions for classifying late-arriving data.

Delay is measured against the row's ingestion time, never the wall clock, so classification is
deterministic across reruns. A future-dated row has a negative delay and is on time. A row with a
null event time is neither on time nor accepted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.bands import bucket_le
from cartlake.functions.times import HOUR, clock_seconds_between
from cartlake.sources.inputs import INGESTION_TIME_COLUMN

ON_TIME_HOURS = 1
ACCEPTED_HOURS = 48

# Each entry is (name, maximum delay in hours, quality score).
LATENESS_CLASSES = (
    ("On-time", ON_TIME_HOURS, 100.0),
    ("Slightly Late", 6, 90.0),
    ("Late", 24, 75.0),
    ("Very Late", ACCEPTED_HOURS, 50.0),
)
TOO_LATE, TOO_LATE_SCORE = "Too Late", 0.0


def delay_seconds(event_time_col: str = "event_timestamp") -> Column:
    """Return ingestion time minus event time, both truncated to whole seconds."""
    return clock_seconds_between(event_time_col, INGESTION_TIME_COLUMN)


def is_on_time(event_time_col: str = "event_timestamp") -> Column:
    return delay_seconds(event_time_col) <= ON_TIME_HOURS * HOUR


def is_accepted(event_time_col: str = "event_timestamp") -> Column:
    """Check whether the row arrived on time or within the allowed lateness."""
    return delay_seconds(event_time_col) <= ACCEPTED_HOURS * HOUR


def is_late(event_time_col: str = "event_timestamp") -> Column:
    """Check whether the row arrived late but within the allowed lateness."""
    return is_accepted(event_time_col) & ~is_on_time(event_time_col)


def lateness_columns() -> dict[str, Column]:
    """Return the arrival delay, late flag, lateness category and quality score columns."""
    delay_hours = delay_seconds() / F.lit(HOUR)
    category_thresholds = {name: max_hours for name, max_hours, _ in LATENESS_CLASSES}
    score_thresholds = {score: max_hours for _, max_hours, score in LATENESS_CLASSES}
    return {
        "arrival_delay_hours": delay_hours,
        "is_late_data": ~is_on_time(),
        "late_data_category": bucket_le(delay_hours, category_thresholds, TOO_LATE),
        "data_quality_score": bucket_le(delay_hours, score_thresholds, TOO_LATE_SCORE),
    }
