"""Strict parsers for numbers, timestamps and names. Malformed input returns null.

Spark's built-in casts are too lenient for price data: they accept ``1d`` as a number and ``2025`` as
a timestamp. Each parser therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    hour,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    to_timestamp_ntz,
    translate,
    try_to_timestamp,
    upper,
    when,
)

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_MONTH_FIRST_PATTERN = r"\A\s*+(\d\d?)/(\d\d?)/(\d{4})"
_COMMON_TIMESTAMP_PATTERN = (
    r"\A\s*+((?!0000)\d{4}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d++)?+)?+|(?=\s*+\z)))"
    r" ?(?i:([AP])M|Z|UTC|[+-]\d\d(?::?\d\d)?+)?+\s*+\z"
)
_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown on an expensive derived column without changing its value.

    Spark inlines an expression into every filter that it pushes down, but cannot do so through a
    generator. Filters on other columns are still pushed down and run before the expensive expression.
    """
    return explode(array(value))


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for null, infinities and NaN, which Spark sorts above infinity."""
    return (F.abs(number) < float("inf")).eqNullSafe(True)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional padding, sign and exponent. Overflow returns infinity."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` in the given format, by default ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``."""
    if time_format:
        is_parseable = try_to_timestamp(text, lit(time_format)).isNotNull()
        return to_timestamp_ntz(when(is_parseable, text), lit(time_format))
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_common_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` from one of several common formats.

    The date can be ``2025-01-31``, ``2025/1/31`` or ``1/31/2025``. A time of day may follow, with
    optional seconds and fractional seconds, and then AM, PM or a time zone. The time zone is ignored.
    """
    year_first = regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2")
    ts_text, am_pm = (
        regexp_extract(year_first, _COMMON_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    ts = translate(ts_text, "/", "-").try_cast("timestamp_ntz")
    half_day_offset = (upper(am_pm) == "P").cast("int") - (hour(ts) == 12).cast("int")
    fallback_ts = when(am_pm == "", ts).when(
        hour(ts).between(1, 12), timestamp_add("HOUR", 12 * half_day_offset, ts)
    )
    return coalesce(parse_timestamp(text), fallback_ts)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
