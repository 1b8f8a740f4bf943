"""Normalize raw reports with varying column names to the standard price schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wattsite.errors import MissingColumnError
from wattsite.functions.clock import (
    add_minutes,
    has_interval_timestamp,
    interval_timestamp,
)
from wattsite.functions.parsing import (
    prevent_pushdown,
    is_finite,
    parse_common_timestamp,
    parse_date,
    parse_decimal,
    parse_timestamp,
)
from wattsite.market import POINT
from wattsite.operators.staging import broadcast_if_small, size_of, stage

# Accepted lower-case column names for each role, in priority order.
ROLE_ALIASES = {
    "ts": ("deliverydatetime", "delivery_datetime", "timestamp"),
    "point": ("settlementpoint", "settlement_point", "settlement_point_name"),
    "price": ("settlementpointprice", "price", "spp"),
    "date": ("deliverydate", "delivery_date", "date"),
    "hour": ("deliveryhour", "hour"),
    "interval": ("deliveryinterval", "interval"),
}


def resolve_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each role to its source column, ignoring case. Unmatched roles are omitted."""
    resolved = {}
    for role, aliases in ROLE_ALIASES.items():
        matches = [
            name
            for alias in aliases
            for name in reversed(columns)
            if name.lower() == alias
        ]
        if matches:
            resolved[role] = matches[0]
    return resolved


def require_column(raw_df: DataFrame, *roles: str) -> str:
    """Return the column name for the first matching role, or raise ``MissingColumnError``."""
    resolved = resolve_columns(raw_df.columns)
    for role in roles:
        if role in resolved:
            return resolved[role]
    accepted = [alias for role in roles for alias in ROLE_ALIASES[role]]
    raise MissingColumnError(
        f"No {' or '.join(roles)} column: expected one of {accepted}, found {raw_df.columns}."
    )


@dataclass(frozen=True)
class ReportFormat:
    """Report parsing options that supplement the mapping from ``resolve_columns``.

    Attributes:
        row_number: Tie-breaker column for rows with the same settlement point and timestamp. If
            the column is missing, ties are ordered by price.
        hour_ending: Shift timestamps back one hour so that hours 1 to 24 stay on their delivery date.
        time_format: Spark datetime pattern for timestamps or dates. Defaults to the formats
            supported by ``parse_common_timestamp``.
        iso_times: Restrict the default timestamp formats to ``yyyy-MM-dd HH:mm:ss``, with a space or ``T``.
    """

    row_number: str = "row_id"
    hour_ending: bool = False
    time_format: str | None = None
    iso_times: bool = False


def normalize_prices(
    raw_df: DataFrame,
    report_format: ReportFormat = ReportFormat(),
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return rows with a point, a timestamp and a finite price in the price schema, plus the ``keep`` columns.

    A timestamp column takes precedence over date, hour and interval. Duplicates are preserved.
    """
    parsed = _parse_row(raw_df, report_format)
    price = prevent_pushdown(parsed.price)
    return (
        raw_df.filter(parsed.point.isNotNull() & parsed.has_time)
        .select(
            *keep,
            parsed.point.alias(POINT),
            parsed.ts.alias("ts"),
            price.alias("parsed_price"),
            parsed.seq.alias("seq"),
        )
        .withColumnRenamed("parsed_price", "price")
        .filter(is_finite(col("price")))
    )


def row_positions(
    raw_df: DataFrame, report_format: ReportFormat = ReportFormat()
) -> DataFrame:
    """Select point, timestamp and ``seq`` without validation, as a cheap approximation of ``normalize_prices``."""
    parsed = _parse_row(raw_df, report_format)
    return raw_df.select(
        parsed.point.alias(POINT), parsed.ts.alias("ts"), parsed.seq.alias("seq")
    )


def rejected_rows(
    raw_df: DataFrame, report_format: ReportFormat = ReportFormat()
) -> DataFrame:
    """Return the raw rows dropped by ``normalize_prices``, with the first failed check in ``reason``."""
    parsed = _parse_row(raw_df, report_format)
    reason = rejection_reason(parsed.point, parsed.ts, parsed.raw_price, parsed.price)
    return raw_df.withColumn("reason", reason).filter("reason IS NOT NULL")


def rejection_reason(
    point: Column, ts: Column, raw_price: Column, price: Column
) -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        when(point.isNull(), "no_point")
        .when(ts.isNull(), "no_time")
        .when(raw_price.isNull(), "no_price")
        .when(~is_finite(price), "bad_price")
    )


def scan_price_report(
    raw_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    points: DataFrame | None = None,
    time_format: str | None = None,
    keep_undated: bool = False,
) -> DataFrame:
    """Filter raw rows by delivery date (``start`` to ``end``, inclusive) and settlement point.

    ``points`` must have a ``settlement_point`` column. If it is None or empty, all points are kept.
    ``keep_undated`` retains rows with a missing or unparseable date so that they can be reported.
    """
    if start or end:
        delivery_date = _as_date(
            raw_df, require_column(raw_df, "date", "ts"), time_format
        )
        undated = delivery_date.isNull() & keep_undated
        raw_df = raw_df.filter((delivery_date >= start) | undated) if start else raw_df
        raw_df = raw_df.filter((delivery_date <= end) | undated) if end else raw_df
    if points is None:
        return raw_df
    point_col = require_column(raw_df, "point")
    lookup_df = stage(points.select(col(POINT).alias(point_col)).distinct())
    if not size_of(lookup_df).rows:
        return raw_df
    return raw_df.join(
        broadcast_if_small(lookup_df),
        raw_df[point_col].cast("string") == lookup_df[point_col],
        "left_semi",
    )


def has_point(prices: DataFrame, name: str) -> bool:
    """Return whether the settlement point has at least one price."""
    return not prices.filter(col(POINT) == name).isEmpty()


def append_hub(df: DataFrame, source_df: DataFrame, hub: str) -> DataFrame:
    """Append the hub's rows from ``source_df`` to ``df``. Accepts raw or normalized data."""
    return df.unionByName(
        source_df.filter(col(require_column(source_df, "point")) == hub)
    )


def backfill_hub(prices: DataFrame, all_prices: DataFrame, hub: str) -> DataFrame:
    """Append the hub's prices if ``prices`` has none, flagging the added rows as ``backfilled``."""
    if has_point(prices, hub):
        return prices.withColumn("backfilled", lit(False))
    return append_hub(prices, all_prices, hub).withColumn(
        "backfilled", col(POINT) == hub
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(batches) == 1:
        return batches[0]
    mid = len(batches) // 2
    return union_batches(batches[:mid]).unionByName(
        union_batches(batches[mid:]), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _ParsedRow:
    point: Column
    has_time: Column
    ts: Column
    raw_price: Column
    price: Column
    seq: Column


def _parse_row(raw_df: DataFrame, report_format: ReportFormat) -> _ParsedRow:
    point_col = require_column(raw_df, "point")
    price_col = require_column(raw_df, "price")
    has_time, ts = _extract_timestamp(raw_df, report_format)
    price = (
        parse_decimal(col(price_col))
        if _is_text(raw_df, price_col)
        else col(price_col).try_cast("double")
    )
    has_row_number = report_format.row_number in raw_df.columns
    return _ParsedRow(
        point=col(point_col).cast("string"),
        has_time=has_time,
        ts=add_minutes(ts, -60) if report_format.hour_ending else ts,
        raw_price=col(price_col),
        price=price,
        seq=col(report_format.row_number).cast("long") if has_row_number else price,
    )


def _extract_timestamp(
    raw_df: DataFrame, report_format: ReportFormat
) -> tuple[Column, Column]:
    """Return expressions for whether a row has a valid timestamp and for the timestamp itself."""
    time_col = require_column(raw_df, "ts", "date")
    resolved = resolve_columns(raw_df.columns)
    if "ts" in resolved:
        ts = (
            _parse_time(col(time_col), report_format)
            if _is_text(raw_df, time_col)
            else col(time_col).cast("timestamp_ntz")
        )
        return ts.isNotNull(), ts
    delivery_date = _as_date(raw_df, time_col, report_format.time_format)
    time_parts = {
        role: col(resolved[role]).try_cast("int")
        for role in ("hour", "interval")
        if role in resolved
    }
    return has_interval_timestamp(delivery_date, **time_parts), interval_timestamp(
        delivery_date, **time_parts
    )


def _parse_time(text: Column, report_format: ReportFormat) -> Column:
    if report_format.time_format or report_format.iso_times:
        return parse_timestamp(text, report_format.time_format)
    return parse_common_timestamp(text)


def _as_date(raw_df: DataFrame, column: str, time_format: str | None) -> Column:
    value = col(column)
    if not _is_text(raw_df, column):
        return value.cast("date")
    date_from_ts = _parse_time(value, ReportFormat(time_format=time_format)).cast(
        "date"
    )
    return date_from_ts if time_format else coalesce(parse_date(value), date_from_ts)


def _is_text(raw_df: DataFrame, column: str) -> bool:
    return dict(raw_df.dtypes)[column] == "string"
