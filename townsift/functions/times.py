"""Timestamp bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_number(moment: Column, period_seconds: int) -> Column:
    """Return the number of whole ``period_seconds`` intervals between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(moment) / period_seconds)


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(moment, SECONDS_PER_DAY).cast("int"))


def utc_week(moment: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    return F.trunc(utc_day(moment), "week")
