"""Check that weighting a series within its task matches replicating it for every resample."""

from datetime import date

import numpy as np

from tests.helpers import (
    PRICE_SCHEMA,
    assert_same,
    make_df,
    price_rows,
    rows,
    count_shuffled_rows,
    spark_conf,
)
from wattsite import price_panel, session
from wattsite.operators.basis import basis_series
from wattsite.plans import stability


def test_resampling_replicates_only_long_series(spark):
    rng, results = np.random.default_rng(7), []
    series = {
        point: rng.normal(0, 3, 480).round() for point in ["HB_NORTH", *"ABC"]
    } | {"one day": [4, -9, 2]}
    prices = price_rows(series) + price_rows({"HB_NORTH": series["HB_NORTH"][:150]})
    draws = [
        (n, date(2025, 1, day), 1 + n * day % 3)
        for n in range(1, 5)
        for day in range(1, 5)
        if n != day
    ]
    draws_df = make_df(
        spark, draws, "resample int, price_date date, times_drawn bigint"
    )

    unsplit_basis = basis_series(price_panel(make_df(spark, prices, PRICE_SCHEMA)))
    assert count_shuffled_rows(
        spark,
        lambda: results.append(
            stability._resampled_basis_features(unsplit_basis, draws_df)
        ),
    ) <= len(prices)
    expected = rows(
        stability._basis_features_by_replication(unsplit_basis, draws_df).select(
            results[0].columns
        )
    )
    assert_same(results[0], expected)
    with spark_conf(spark, {session.TASK_ROWS: 8}):
        split_basis = basis_series(price_panel(make_df(spark, prices, PRICE_SCHEMA)))
    assert split_basis.is_split
    assert_same(stability._resampled_basis_features(split_basis, draws_df), expected)
