"""Price panels: one time series per settlement point, prepared for window functions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wattsite.market import POINT
from wattsite.operators.normalize import ReportFormat, normalize_prices, row_positions
from wattsite.operators.series import OrderedSeries


def price_panel(
    prices: DataFrame, by: Sequence[str] = (), outline: DataFrame | None = None
) -> OrderedSeries:
    """Build a panel keyed by study and point and ordered by timestamp, with ``seq`` as the tie-breaker.

    ``outline`` is passed to ``OrderedSeries.of`` and does not need the ``by`` columns.
    """
    panel = OrderedSeries.of(
        prices.select(*by, POINT, "ts", "seq", "price"), [POINT], ["ts", "seq"], outline
    )
    return replace(panel, keys=(POINT, *by))


def report_panel(
    raw_df: DataFrame, report_format: ReportFormat = ReportFormat()
) -> OrderedSeries:
    """Build a price panel from the valid rows of a raw report."""
    return price_panel(
        normalize_prices(raw_df, report_format),
        outline=row_positions(raw_df, report_format),
    )


def get_study_keys(panel: OrderedSeries) -> tuple[str, ...]:
    """Return the key columns that identify a study, or an empty tuple for a single-study panel."""
    return tuple(key for key in panel.keys if key != POINT)
