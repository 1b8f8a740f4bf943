"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    minute,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

from wattsite.market import INTERVAL_MINUTES

# Approximate limit of the timestamp range, in minutes before or after the Unix epoch.
_MAX_MINUTES = 150_000_000_000


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return timestamp_add("MINUTE", lit(minutes), ts)


def epoch_minute(ts_col: str) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounded down."""
    return (
        unix_date(col(ts_col).cast("date")).cast("long") * 24 + F.hour(ts_col)
    ) * 60 + minute(ts_col)


def interval_timestamp(
    date: Column, hour: Column | int = 0, interval: Column | int = 1
) -> Column:
    """Return midnight of ``date`` plus ``hour`` hours and 15 minutes for each interval after the first.

    Reports number their hours from 1 to 24, so hour 24 falls on the next date.
    """
    ts = add_minutes(
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
        _epoch_minutes(date, hour, interval),
    )
    return when(has_interval_timestamp(date, hour, interval), ts)


def has_interval_timestamp(
    date: Column, hour: Column | int = 0, interval: Column | int = 1
) -> Column:
    """Check whether ``interval_timestamp`` is non-null, at a fraction of the cost of computing it."""
    return F.abs(_epoch_minutes(date, hour, interval)) < _MAX_MINUTES


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the wall-clock difference in whole seconds, ignoring daylight saving time."""
    return (end_ts - start_ts).cast("long")


def price_date(ts_col: str = "ts") -> Column:
    """Return the calendar date of a price timestamp."""
    return col(ts_col).cast("date").alias("price_date")


def year_month(time_col: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(col(time_col).cast("date").cast("string"), "-", 2).alias(
        "year_month"
    )


def _epoch_minutes(date: Column, hour: Column | int, interval: Column | int) -> Column:
    hours = unix_date(date).cast("long") * 24 + hour
    return hours * 60 + (lit(interval).cast("long") - 1) * INTERVAL_MINUTES
