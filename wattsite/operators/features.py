"""Compute the twelve battery-relevant features for each settlement point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import lag, lit

from wattsite.functions.clock import price_date, year_month
from wattsite.market import DEFAULT_HUB, FEATURES
from wattsite.operators import basis, exposure, spreads
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import run_in_parallel, stage


def daily_point_stats(
    panel: OrderedSeries, window_rows: int | None = None
) -> DataFrame:
    """Compute the spread and exposure counts per point and date in a single window pass.

    The spread is null on a day that ends before the point's first full window.
    """
    window_size = window_rows or spreads.infer_window_rows(panel)

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "rolling_mean": spreads.trailing_mean(window, window_size),
            "previous_price": lag("price").over(window),
        }

    return (
        panel.with_lookback(max(1, window_size - 1), build_lookback_columns)
        .rows.groupBy(*panel.keys, price_date())
        .agg(
            lit(window_size).cast("long").alias("window_rows"),
            spreads.spread_of_means(),
            *exposure.exposure_counts(),
        )
    )


def price_features(daily_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``daily_point_stats`` into the eight hub-independent features, dropping points with no spread."""
    features = daily_stats.groupBy(*keys).agg(
        *spreads.spread_features(), *exposure.exposure_features()
    )
    return features.filter("spread_mean IS NOT NULL")


def assemble_features(
    price_features_df: DataFrame, basis_features_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all twelve features plus ``basis_abs_p90``. Basis features are null for points with no basis rows."""
    return price_features_df.join(basis_features_df, list(keys), "left").select(
        *keys, *FEATURES, "basis_abs_p90"
    )


def approx_node_features(panel: OrderedSeries, hub: str = DEFAULT_HUB) -> DataFrame:
    """Compute the features, estimating basis percentiles from histograms so that no task holds a full series."""
    price_features_df, basis_features_df = run_in_parallel(
        panel.rows.sparkSession,
        lambda: stage(price_features(daily_point_stats(panel), panel.keys)),
        lambda: stage(
            basis.basis_features(basis.basis_series(panel, hub), basis.RANK_ERROR)
        ),
    )
    return assemble_features(price_features_df, basis_features_df, panel.keys)


def monthly_node_features(panel: OrderedSeries, hub: str = DEFAULT_HUB) -> DataFrame:
    """Compute the features per month. Rolling means cross month boundaries, but runs do not."""
    monthly_panel = panel.divided_by("year_month", year_month("ts"))
    daily_spreads, counts, basis_features_df = run_in_parallel(
        panel.rows.sparkSession,
        lambda: stage(
            spreads.daily_spread(panel).withColumn(
                "year_month", year_month("price_date")
            )
        ),
        lambda: stage(exposure.count_exposure(monthly_panel)),
        lambda: stage(basis.basis_features(basis.basis_series(monthly_panel, hub))),
    )
    price_features_df = price_features(
        daily_spreads.unionByName(counts, allowMissingColumns=True), monthly_panel.keys
    )
    return assemble_features(price_features_df, basis_features_df, monthly_panel.keys)


def modelled_points(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows the model can use: those with no missing features."""
    return features.dropna(subset=list(feature_names))


def left_out_points(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows with at least one null feature, which ``modelled_points`` drops."""
    return features.filter(" OR ".join(f"{name} IS NULL" for name in feature_names))
