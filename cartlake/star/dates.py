"""The date dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.times import date_key
from cartlake.sources import Table, TableFolder, Warehouse
from cartlake.sources.inputs import USER_EVENTS

# Holidays that fall on the same day every year, as MM-dd.
HOLIDAYS = ("01-01", "05-01", "12-25")
SATURDAY = 6

DIM_DATE = Table(
    "dim_date",
    "gold",
    """date_key int, date date, year int, quarter int, month int, day int, day_of_week int,
    day_name string, month_name string, is_weekend boolean, is_holiday boolean""",
)


def build_date_dimension(
    events: DataFrame, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Return one row per date from the first event to the last, so every fact row has a match.

    Specify recurring holidays as ``MM-dd`` and one-off holidays as ``yyyy-MM-dd``.
    """
    date_range = F.sequence(
        F.to_date(F.min("event_timestamp")), F.to_date(F.max("event_timestamp"))
    )
    dates = events.agg(date_range.alias("dates")).select(
        F.explode("dates").alias("date")
    )
    day_of_week = F.weekday("date") + 1
    month_day, full_date = (
        F.date_format("date", pattern) for pattern in ("MM-dd", "yyyy-MM-dd")
    )
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        day_of_week.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        (day_of_week >= SATURDAY).alias("is_weekend"),
        (month_day.isin(*holidays) | full_date.isin(*holidays)).alias("is_holiday"),
    )


def dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    holidays: tuple[str, ...] = HOLIDAYS,
) -> DataFrame:
    """Write the date dimension covering every event date.

    Specify recurring holidays as ``MM-dd`` and one-off holidays as ``yyyy-MM-dd``.
    """
    events = TableFolder(spark, source_dir).read(USER_EVENTS)
    return Warehouse(spark, warehouse_dir).publish(
        DIM_DATE, build_date_dimension(events, holidays)
    )
