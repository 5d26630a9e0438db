"""UTC days, weeks and time buckets.

They are computed from epoch seconds, so they are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.timeline import DAY, HOUR


def bucket_number(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole buckets of `width` between the epoch and `time`."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def bucket_from_number(number: Column, width: timedelta) -> Column:
    """Convert a `bucket_number` to the bucket's start timestamp."""
    return F.timestamp_seconds(number.cast("bigint") * int(width.total_seconds()))


def bucket_start(time: Column | str, width: timedelta) -> Column:
    """Truncate `time` to the start of its bucket of `width`."""
    return bucket_from_number(bucket_number(time, width), width)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration.total_seconds():.0f} seconds"


def day_from_number(epoch_day: Column) -> Column:
    """Convert a number of days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_day(time: Column | str = "time") -> Column:
    """Return the UTC date of `time`."""
    return day_from_number(bucket_number(time, DAY))


def utc_week(time: Column | str = "time") -> Column:
    """Return the Sunday on or before the UTC date of `time`."""
    return F.next_day(F.date_sub(utc_day(time), 7), "Sunday")


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of `time`, from 0 to 23."""
    return F.pmod(bucket_number(time, HOUR), 24).cast("int")


def format_minute(time: Column | str) -> Column:
    """`time` in UTC, written like `2023-07-01 09:05`."""
    minute = F.pmod(bucket_number(time, timedelta(minutes=1)), 60)
    return F.format_string(
        "%s %02d:%02d", utc_day(time).cast("string"), hour_of_day(time), minute
    )
