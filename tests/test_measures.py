"""Spread, exposure, basis and risk metrics, checked against hand-computed values."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    PRICE_SCHEMA,
    assert_same,
    assert_within_rank_error,
    make_df,
    make_panel,
    price_rows,
    rows,
    spark_conf,
)
from wattsite import price_panel, session
from wattsite.errors import NoHubPricesError, ZeroCadenceError
from wattsite.operators import basis, exposure, risk, spreads
from wattsite.operators.features import approx_node_features
from wattsite.operators.staging import stage
from wattsite.plans import study


def test_cadence_and_window_are_rounded_half_to_even(spark):
    windows = {5: 36, 15: 12, 40: 4, 60: 3, 72: 2, 1440: 1, 2.5: 90, 0.5: None}
    prices = [
        (str(minutes), *row)
        for minutes in windows
        for row in price_rows({"A": [1, 2, 3]}, minutes=minutes)
    ]
    prices += [("no gaps", *row) for row in price_rows({"A": [1], "B": [2]})]
    cadence = spreads.infer_cadence(
        price_panel(
            make_df(spark, prices, f"source string, {PRICE_SCHEMA}"), ["source"]
        )
    )
    expected = [(str(minutes), size) for minutes, size in windows.items()] + [
        ("no gaps", 12)
    ]
    assert_same(cadence.select("source", "window_rows"), expected)
    assert all(
        spreads.rows_per_cycle(minutes) == windows[minutes]
        for minutes in (5, 15, 40, 60, 72, 1440)
    )


def test_zero_cadence_raises(spark):
    with pytest.raises(ZeroCadenceError):
        spreads.daily_spread(make_panel(spark, {"A": [1, 2, 3]}, minutes=0))


def test_windows_cross_midnight_and_ignore_the_price_level(spark):
    prices = [10, 20, 30, 40, 50, 0]
    series = {
        "A": prices,
        "raised": [price + 1000 for price in prices],
        "short": [1, 2],
    }
    daily = spreads.daily_spread(
        make_panel(spark, series, start=datetime(2025, 1, 1, 20), minutes=60)
    )
    assert_same(
        daily,
        [
            (point, date(2025, 1, day), 2, 10.0)
            for point in ("A", "raised")
            for day in (1, 2)
        ],
    )


def test_spread_percentiles_interpolate(spark):
    daily = make_df(
        spark,
        [("A", 10.0), ("A", 20.0), ("A", 40.0)],
        "settlement_point string, daily_3h_spread double",
    )
    assert_same(spreads.spread_stats(daily), [("A", 3, 36.0, 38.0, 70 / 3)])


def test_thresholds_are_exclusive(spark):
    panel = make_panel(spark, {"A": [600, 700, 500, 1200, 10, 1001, 1000, -5]})
    assert_same(exposure.negative_price_frequency(panel.rows), [("A", 8, 1, 1 / 8)])
    assert_same(
        exposure.spike_exposure(panel),
        [("A", 500, 5, 5 / 8, 3, 5 / 3), ("A", 1000, 2, 1 / 4, 2, 1.0)],
    )


def test_spike_episode_can_span_multiple_blocks(spark, strained):
    episodes = exposure.spike_episodes(
        make_panel(spark, {"A": [1, *range(501, 700), None, 900]}), [500]
    )
    assert rows(episodes.select("first_seq", "length_rows", "peak_price")) == [
        (1, 200, 900.0)
    ]


def test_basis_features(spark, either_path):
    series = {
        "HB_NORTH": [0] * 20,
        "tail": range(1, 11),
        "flips": [1, 0, -2, 5e-7, -1, 1e-6],
        "runs": [1] * 18 + [9, -9],
        "unmatched": [None] * 20 + [3],
    }
    features = basis.basis_features(basis.basis_series(make_panel(spark, series)))
    by_point = {row.settlement_point: row for row in features.collect()}
    assert (
        by_point["tail"].basis_abs_p95,
        by_point["tail"].basis_abs_p99,
    ) == pytest.approx((9.55, 9.91))
    assert by_point["flips"].basis_sign_flip_rate == pytest.approx(2 / 3)
    assert (
        by_point["runs"].basis_abs_p90,
        by_point["runs"].basis_extreme_avg_runlen,
    ) == pytest.approx((1.8, 2))
    assert not any(by_point["HB_NORTH"][1:])
    assert "unmatched" not in by_point


def test_duplicate_hub_prices_collapse_into_weighted_rows(spark):
    panel = make_panel(spark, {"HB_NORTH": [5] * 300 + [9, 5], "A": [7]}, minutes=0)
    series = basis.basis_series(panel)
    assert series.rows.filter("settlement_point = 'A'").count() == 3
    assert rows(
        basis.basis_sign_flip_rate(series).filter("settlement_point = 'A'")
    ) == [("A", 302, 2, 2 / 301)]


@pytest.mark.parametrize("hub_copies", [1, 9])
def test_approx_tails_are_within_rank_error_on_large_input(spark, hub_copies):
    magnitudes = np.random.default_rng(4).lognormal(size=40_000).tolist()
    prices = price_rows({"A": magnitudes}) + price_rows({"HB_NORTH": [0] * 40_000})
    prices += price_rows({"HB_NORTH": [0] * 10_000}) * (hub_copies - 1)
    magnitudes += magnitudes[:10_000] * (hub_copies - 1)
    tails = basis.approx_basis_tail(make_df(spark, prices, PRICE_SCHEMA))
    ((*_, count, p95, p99),) = rows(
        tails.filter("grain = 'point' AND settlement_point = 'A'")
    )
    assert count == len(magnitudes)
    assert_within_rank_error(p95, magnitudes, 0.95)
    assert_within_rank_error(p99, magnitudes, 0.99)


def test_missing_hub_raises(spark):
    with pytest.raises(NoHubPricesError, match="HB_NORTH"):
        basis.hub_basis(make_panel(spark, {"hb_north": [1]}).rows)


def test_months_are_weighted_equally(spark):
    spreads_by_day = [
        ("A", 1, 1, 10),
        ("A", 1, 2, 20),
        ("A", 2, 1, 30),
        ("B", 1, 1, 40),
        ("B", 2, 1, 50),
    ]
    daily = make_df(
        spark,
        [
            (point, date(2025, month, day), float(spread))
            for point, month, day, spread in spreads_by_day
        ],
        "settlement_point string, price_date date, daily_3h_spread double",
    )
    monthly = stage(risk.monthly_revenue_proxy(daily))
    assert_same(risk.expected_revenue(monthly), [("A", 2, 22.5), ("B", 2, 45.0)])
    downside = risk.cvar_shortfall(study.monthly_shortfalls(monthly))
    assert_same(
        downside.select("settlement_point", "hurdle", "d_i"),
        [("A", 26.25, 11.25), ("B", 26.25, 0.0)],
    )


def test_cvar_tail_grows_to_two_months_at_21_observations(spark):
    losses = {"twenty": range(1, 21), "twenty-one": range(1, 22), "none": [-1, -2]}
    months = [
        (point, 100.0 - loss) for point, values in losses.items() for loss in values
    ]
    monthly = make_df(
        spark, months, "settlement_point string, r_i_m double"
    ).withColumn("hurdle", lit(100.0))
    downside = risk.cvar_shortfall(risk.monthly_shortfall(monthly)).select(
        "settlement_point", "tail_months", "d_i"
    )
    assert_same(
        downside, [("twenty", 1, 20.0), ("twenty-one", 2, 20.5), ("none", 2, 0.0)]
    )


def test_approx_features_are_independent_of_block_boundaries(spark):
    magnitudes = np.random.default_rng(5).lognormal(4, 0.1, 6000).tolist()

    def estimate_p95():
        panel = make_panel(spark, {"HB_NORTH": [0] * len(magnitudes), "A": magnitudes})
        return (
            approx_node_features(panel)
            .filter("settlement_point = 'A'")
            .first()
            .basis_abs_p95
        )

    unsplit_p95 = estimate_p95()
    with spark_conf(spark, {session.TASK_ROWS: 100}):
        assert (
            estimate_p95()
            == unsplit_p95
            != pytest.approx(np.quantile(magnitudes, 0.95), abs=1e-9)
        )
    assert_within_rank_error(unsplit_p95, magnitudes, 0.95)
