"""Approximate tail quantiles keep fine resolution only for large magnitudes."""

import numpy as np
from pyspark.sql.functions import col

from tests.helpers import assert_same, make_price_df, rows
from wattsite.operators import basis
from wattsite.operators.quantiles import group_quantiles


def test_merging_small_magnitudes_preserves_tail_estimates(spark, monkeypatch):
    rng = np.random.default_rng(6)
    num_times = 6000
    input_counts = []
    series = {"HB_NORTH": [0] * num_times} | {
        f"P{n}": rng.lognormal(size=num_times) * (10 + n) for n in range(9)
    }

    def group_quantiles_spy(df, *args):
        input_counts.append(df.count())
        return group_quantiles(df, *args)

    monkeypatch.setattr(basis, "group_quantiles", group_quantiles_spy)
    prices = make_price_df(spark, series)
    tails = (
        basis.approx_basis_tail(prices)
        .filter("grain = 'point'")
        .drop("grain", "year_month")
    )
    expected = group_quantiles(
        prices,
        ["settlement_point"],
        col("price"),
        basis.TAIL_LEVELS,
        1,
        basis.RANK_ERROR,
    )
    assert_same(tails, rows(expected), tolerance=0)
    assert sum(input_counts) < 1.5 * len(series) * num_times
