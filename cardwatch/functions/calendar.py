"""Calendar fields of payment times and batch names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch folders and batch names write a date as day_month_year.
BATCH_DATE_FORMAT = "dd_MM_yyyy"


def day_of_week(ts: Column) -> Column:
    """1 for Sunday to 7 for Saturday, the form the models use."""
    return F.dayofweek(ts).cast("int")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(ts).cast("int")


def second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def batch_first_day(batch_name: Column) -> Column:
    """First date of a ``dd_MM_yyyy-dd_MM_yyyy`` batch name."""
    return F.to_date(F.substring_index(batch_name, "-", 1), BATCH_DATE_FORMAT)


def batch_last_day(batch_name: Column) -> Column:
    return F.to_date(F.substring_index(batch_name, "-", -1), BATCH_DATE_FORMAT)


def batch_name_of(first: Column, last: Column) -> Column:
    """Batch name of the days ``first`` to ``last``, both included."""
    return F.concat_ws(
        "-", F.date_format(first, BATCH_DATE_FORMAT), F.date_format(last, BATCH_DATE_FORMAT)
    )


def midnight(d: Column) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"))


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)
