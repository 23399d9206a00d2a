"""Timestamp parsing, arithmetic and formatting. Dates and months are in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
MICROS_PER_SECOND = 1_000_000

# Spark's cast accepts partial values such as "2025", so input must match one of these patterns first.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"
PLAIN_TIME = rf"{_DATE} {_TIME}"
ISO_LOCAL_TIME = rf"{_DATE}T{_TIME}(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)?"
_ISO_EXTENDED = rf"{_DATE}(T\d\d(:\d\d(:\d\d([.,]\d+)?)?)?{_ZONE})?"
_ISO_BASIC = rf"\d{{8}}T\d\d(\d\d(\d\d([.,]\d+)?)?)?{_ZONE}"
ANY_TIME = rf"({PLAIN_TIME}|{_ISO_EXTENDED}|{_ISO_BASIC})"

_ISO_FIELDS = r"^(\d{4})-?(\d\d)-?(\d\d)T?(\d\d)?:?(\d\d)?:?(\d\d)?"


def parse_time(text: Column, pattern: str = ANY_TIME) -> Column:
    """Parse a timestamp matching ``pattern``, assuming UTC if it has no offset; null if invalid."""
    # The cast requires all separators and fields, some of which are optional in ISO 8601.
    delimited = F.regexp_replace(
        F.translate(text, ",", "."), _ISO_FIELDS, "$1-$2-$3T$4:$5:$6"
    )
    padded_iso = F.regexp_replace(delimited, r"(?<=[T:])(?!\d)", "00")
    normalized = F.when(F.substring(text, 11, 1) == " ", text).otherwise(padded_iso)
    return F.when(text.rlike(rf"^{pattern}\z"), normalized.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for any other input."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def clock_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    return F.floor(seconds_between(start, end) / MINUTE)


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / HOUR)


def format_month(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, "yyyy-MM")


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key, an integer in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
