"""Basis: a point's price minus the hub price at the same timestamp.

Timestamps must match exactly; there is no nearest-time fallback. A timestamp with several hub
prices produces one basis row for each, and the hub's own prices are included in the join.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from wattsite.errors import NoHubPricesError
from wattsite.functions.clock import price_date, year_month
from wattsite.market import DEFAULT_HUB, POINT, TOLERANCE, TRADING_HUBS
from wattsite.operators.exposure import mean_run_length
from wattsite.operators.panel import get_study_keys
from wattsite.operators.quantiles import group_quantiles, quantile_floor
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import attach_study_columns, broadcast_if_small, stage

# The sign is null when the absolute basis is below this threshold.
SIGN_DEAD_BAND = 1e-6

# Percentiles of the absolute basis: p95 and p99 for the tail, p90 as the threshold for extreme values.
TAIL_LEVELS = {"basis_abs_p95": 0.95, "basis_abs_p99": 0.99}
FEATURE_LEVELS = TAIL_LEVELS | {"basis_abs_p90": 0.9}

# Current and lagged values needed on each row to compute all basis features.
MARKER_COLUMNS = ("size", "previous_size", "sign", "previous_sign", "weight")

# Maximum rank error of an approximate percentile, as a fraction of the value count.
RANK_ERROR = 0.001

_GRAIN_KEYS = ("grain", POINT, "year_month")
# Number of percentile histogram buckets per band of the coarse histogram.
_BUCKETS_PER_BAND = 125


def require_hub(prices: DataFrame, hub: str) -> None:
    """Raise ``NoHubPricesError`` if the hub has no prices."""
    if prices.filter(col(POINT) == hub).isEmpty():
        raise NoHubPricesError(
            f"The hub {hub!r} has no usable prices, so basis cannot be measured."
        )


def hub_series(prices: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return the hub's prices as ``ts``, ``hub_seq`` and ``hub_price``."""
    return prices.filter(col(POINT) == hub).selectExpr(
        "ts", "seq AS hub_seq", "price AS hub_price"
    )


def join_hub_prices(
    prices: DataFrame, hub_prices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join prices to hub prices on ``by`` and timestamp, and add ``basis``."""
    return prices.join(broadcast_if_small(hub_prices), [*by, "ts"]).withColumn(
        "basis", expr("price - hub_price")
    )


def hub_basis(prices: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Return one basis row for each price and hub price that share a timestamp."""
    require_hub(prices, hub)
    return join_hub_prices(prices, hub_series(prices, hub))


def basis_series(
    panel: OrderedSeries, hub: str | Column = DEFAULT_HUB
) -> OrderedSeries:
    """Return each point's ordered basis series, with its absolute value (``size``) and ``sign``.

    A hub price that is ingested repeatedly would fan out every point's rows in the join. To avoid
    this, consecutive duplicates are collapsed into one row, with their count as ``weight``.
    """
    by = get_study_keys(panel)
    window = panel.window
    quote = struct("ts", "price")
    weighted_hub_prices = (
        panel.rows.filter(col(POINT) == hub)
        .withColumns(
            {"place": row_number().over(window), "next_quote": lead(quote).over(window)}
        )
        .filter(~quote.eqNullSafe(col("next_quote")))
        .withColumn("weight", col("place") - lag("place", 1, 0).over(window))
        .selectExpr(*by, "ts", "seq AS hub_seq", "price AS hub_price", "weight")
    )
    rows = join_hub_prices(panel.rows, weighted_hub_prices, by).selectExpr(
        "*",
        "abs(basis) AS size",
        f"IF(abs(basis) >= {SIGN_DEAD_BAND}, signum(basis), NULL) AS sign",
    )
    return replace(panel, rows=rows, order=(*panel.order, "hub_seq"))


def add_basis_markers(series: OrderedSeries) -> DataFrame:
    """Return the rows of a ``basis_series`` with ``MARKER_COLUMNS``, so they can be aggregated in any order."""
    return series.with_previous(previous_size="size", previous_sign="sign").rows


def basis_sign_flip_rate(series: OrderedSeries) -> DataFrame:
    """Compute how often each point switches between trading above and below the hub."""
    return (
        add_basis_markers(series).groupBy(*series.keys).agg(*_sign_flip_aggregates("1"))
    )


def basis_features(series: OrderedSeries, rank_error: float = 0.0) -> DataFrame:
    """Compute tail percentiles, sign flips and extreme-basis run lengths from a ``basis_series``."""
    with_percentiles = series.with_quantiles(
        col("size"), FEATURE_LEVELS, col("weight"), rank_error
    )
    return aggregate_basis_markers(add_basis_markers(with_percentiles), series.keys)


def aggregate_basis_markers(
    markers: DataFrame, keys: Sequence[str], multiplicity: str = "1"
) -> DataFrame:
    """Aggregate rows with ``MARKER_COLUMNS`` and their point's ``FEATURE_LEVELS`` into basis features.

    A row is extreme if its absolute basis exceeds its point's 90th percentile. ``multiplicity`` is
    a SQL expression for the number of times each row is counted.
    """
    is_extreme = f"size - basis_abs_p90 > {TOLERANCE}"
    previous_not_extreme = f"(previous_size - basis_abs_p90 > {TOLERANCE}) IS NOT TRUE"
    extreme_rows = _total(is_extreme, f"weight * {multiplicity}")
    run_count = _total(f"{is_extreme} AND {previous_not_extreme}", multiplicity)
    return markers.groupBy(*keys).agg(
        *(expr(f"first({name}) AS {name}") for name in FEATURE_LEVELS),
        *_sign_flip_aggregates(multiplicity),
        extreme_rows.alias("extreme_rows"),
        run_count.alias("run_count"),
        mean_run_length(extreme_rows, run_count).alias("basis_extreme_avg_runlen"),
    )


def hub_quotes(prices: DataFrame, hubs: Sequence[str]) -> DataFrame:
    """Deduplicate and stage the prices per ``hub`` and timestamp, with the occurrence count as ``weight``."""
    quotes = prices.filter(col(POINT).isin(*hubs)).selectExpr(
        f"{POINT} AS hub", "ts", "price AS hub_price"
    )
    return stage(quotes.groupBy(quotes.columns).agg(count("*").alias("weight")))


def basis_tails(prices: DataFrame, hubs: Sequence[str] = TRADING_HUBS) -> DataFrame:
    """Compute tail percentiles per point and hub. ``is_closest`` flags the hub with the lowest p95.

    The prices are scanned twice, but are not shuffled as long as the hub prices can be broadcast.
    """
    rows = join_hub_prices(prices, hub_quotes(prices, hubs))
    tails = group_quantiles(
        rows, [POINT, "hub"], F.abs("basis"), TAIL_LEVELS, col("weight")
    )
    point_window = Window.partitionBy(POINT)
    is_lowest = (
        col("basis_abs_p95") <= F.min("basis_abs_p95").over(point_window) + TOLERANCE
    )
    return (
        tails.withColumnRenamed("value_count", "basis_rows")
        .withColumn("close_hub", when(is_lowest, col("hub")))
        .withColumn("is_closest", col("hub") == F.min("close_hub").over(point_window))
        .drop("close_hub")
    )


def approx_basis_tail(prices: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Estimate tail percentiles within ``RANK_ERROR`` at each ``grain``: point-month, point, month and overall.

    Only histograms are shuffled, with duplicate hub prices represented as weights.
    """
    joined = join_hub_prices(prices, hub_quotes(prices, [hub]))
    abs_basis = joined.select(
        POINT,
        trunc(price_date(), "month").alias("month"),
        F.abs("basis").alias("size"),
        "weight",
    )
    rows = _explode_grains(
        stage(
            _collapse_below_tails(abs_basis).select(
                POINT, year_month("month"), "size", "weight"
            )
        )
    )
    tails = group_quantiles(
        rows, _GRAIN_KEYS, col("size"), TAIL_LEVELS, col("weight"), RANK_ERROR
    )
    return tails.withColumnRenamed("value_count", "basis_rows")


def mean_hub_prices(
    prices: DataFrame, hub: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute and stage the mean hub price per timestamp, with the hub name as ``hub_point``."""
    hub_rows = prices.filter(col(POINT) == hub)
    return stage(
        hub_rows.groupBy(*by, col(POINT).alias("hub_point"), "ts").agg(
            avg("price").alias("hub_price")
        )
    )


def mean_basis(
    prices: DataFrame, hub_means: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean ``basis`` per point and timestamp, given the output of ``mean_hub_prices``.

    The mean of all pairwise differences equals the difference of the means, which avoids a many-to-many join.
    """
    means = prices.groupBy(*by, POINT, "ts").agg(avg("price").alias("price"))
    joined = means.join(broadcast_if_small(hub_means), [*by, "ts"])
    return joined.selectExpr(*by, POINT, "ts", "price - hub_price AS basis")


def _collapse_below_tails(abs_basis: DataFrame) -> DataFrame:
    """Collapse values below the tails of all four grains into one row of ``size`` 0 per point and ``month``.

    The cutoffs come from a coarse histogram. Its band edges align with the bucket edges of the
    percentile histogram, so the estimates are unchanged.
    """
    keys = [POINT, "month"]
    banded = abs_basis.withColumn(
        "band", expr(f"floor(log1p(size) * {1 / RANK_ERROR}) DIV {_BUCKETS_PER_BAND}")
    )
    histogram = stage(
        banded.groupBy(*keys, "band").agg(F.sum("weight").alias("weight"))
    )
    grains = _explode_grains(
        histogram.select("*", struct(*keys).alias("own"), year_month("month"))
    )
    grain_cutoffs = quantile_floor(
        grains, _GRAIN_KEYS, col("band"), min(TAIL_LEVELS.values()), col("weight")
    )
    cutoffs = attach_study_columns(grains, grain_cutoffs, _GRAIN_KEYS).select(
        "own.*", "floor"
    )
    cutoffs = stage(cutoffs.groupBy(keys).agg(F.min("floor").alias("floor")))
    below_tail = (
        attach_study_columns(histogram, cutoffs, keys)
        .filter("band < floor")
        .groupBy(*keys, lit(0.0).alias("size"))
    )
    tail_rows = (
        attach_study_columns(banded, cutoffs, keys)
        .filter("band >= floor")
        .select(abs_basis.columns)
    )
    return tail_rows.unionByName(below_tail.agg(F.sum("weight").alias("weight")))


def _explode_grains(rows: DataFrame) -> DataFrame:
    """Replicate each row per ``grain``, setting the point or month to an empty string where it is rolled up."""
    return rows.withColumn(
        "grain", explode(lit(["point_month", "point", "month", "all"]))
    ).withColumns(
        {
            POINT: expr(f"IF(startswith(grain, 'point'), {POINT}, '')"),
            "year_month": expr("IF(endswith(grain, 'month'), year_month, '')"),
        }
    )


def _total(condition: str, amount: str) -> Column:
    return expr(f"sum(IF({condition}, {amount}, 0))")


def _sign_flip_aggregates(multiplicity: str) -> list[Column]:
    signed_rows = _total("sign IS NOT NULL", f"weight * {multiplicity}")
    flips = _total("sign <> previous_sign", multiplicity)
    rate = flips / greatest(signed_rows - 1, lit(1))
    return [
        signed_rows.alias("signed_rows"),
        flips.alias("flips"),
        rate.alias("basis_sign_flip_rate"),
    ]
