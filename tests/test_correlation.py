from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.brute_force import Market
from tests.helpers import assert_same, make_df, make_price_df, price_rows, rows
from wattsite.operators import correlation, similarity


def test_missing_timestamps_are_excluded_pairwise(spark):
    series = {
        "A": [1, 2, 3, 4],
        "B": [2, 4, 6],
        "C": [4, 3, 2, 1],
        "E": [None, None, None, 5],
        "HB_NORTH": [0] * 4,
    }
    expected = [
        ("A", "B", 3, 1.0),
        ("A", "C", 4, -1.0),
        ("B", "C", 3, -1.0),
        ("A", "E", 1, None),
        ("C", "E", 1, None),
    ]
    expected += [
        (point, "HB_NORTH", shared, None) for point, shared in zip("ABCE", (4, 3, 4, 1))
    ]
    assert_same(correlation.basis_correlation(make_price_df(spark, series)), expected)


def test_tiled_correlation_is_numerically_stable(spark, either_path):
    rng, num_times = np.random.default_rng(9), 400
    common = rng.normal(size=num_times)
    series = {
        f"P{n}": np.where(
            rng.random(num_times) < 0.3, None, common + rng.normal(size=num_times)
        )
        for n in range(16)
    }
    series |= {
        "HB_NORTH": [0] * num_times,
        "far from zero": 1e5 + common / 100,
        "flat at first": [3.3] * 200 + list(1e4 * common[200:]),
        "calm at first": list(common[:200] / 1e6) + [1e5] * 200,
        "first half": common[:200],
    }
    prices = make_price_df(spark, series)
    market = Market(price_rows(series))
    expected = [
        (a, b, market.rho(a, b) or None) for a, b in combinations(sorted(series), 2)
    ]
    assert_same(correlation.basis_correlation(prices).drop("shared_times"), expected)

    requested_pairs = make_df(
        spark, [(b, a) for a, b, _ in expected[::9]], "point_a string, point_b string"
    )
    assert_same(
        correlation.correlate_pairs(requested_pairs, prices).drop("shared_times"),
        expected[::9],
    )


def test_finds_near_duplicates_despite_unshared_spikes(spark, strained):
    rng, num_times = np.random.default_rng(10), 200
    series = {"HB_NORTH": [0] * num_times}
    for n in range(40):
        signal = rng.standard_t(3, size=num_times) + n
        near_duplicate = signal + rng.normal(size=num_times) * signal.std() / 4
        signal[n // 2] += 5000 * (n % 2)
        series |= {f"{n}a": signal, f"{n}b": [None] * 20 + list(near_duplicate[20:])}
    cluster_signal = rng.normal(size=num_times)
    series |= {f"crowd{n}": cluster_signal * (n + 1) for n in range(20)}

    market = Market(price_rows(series))
    expected_pairs = {
        pair for pair in combinations(sorted(series), 2) if market.rho(*pair) >= 0.95
    }
    result = rows(
        similarity.near_duplicate_pairs(
            correlation.basis_chunks(make_price_df(spark, series))
        )
    )
    pairs = {row[:2] for row in result}
    assert len(pairs) == len(result) and pairs <= expected_pairs
    assert len(expected_pairs) == 230 and len(expected_pairs - pairs) <= 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_pairs_correlated_only_by_a_few_spikes(spark, seed):
    rng, num_times = np.random.default_rng(seed), 960
    series = {"HB_NORTH": [0] * num_times}
    for n in range(20):
        *shared, only_a, only_b = rng.choice(num_times, 5, replace=False)
        a, b = (
            rng.normal(0, 2, (2, num_times))
            + 600 * np.isin(np.arange(num_times), shared)
        ).tolist()
        a[only_a], b[only_a], a[only_b], b[only_b] = 3000, None, None, 3000
        series |= {f"{n}a": a, f"{n}b": b}
    result = similarity.near_duplicate_pairs(
        correlation.basis_chunks(make_price_df(spark, series))
    )
    assert_same(
        result.drop("rho"), [(f"{n}a", f"{n}b", num_times - 2) for n in range(20)]
    )


def test_correlation_of_many_short_series_is_spread_across_tasks(spark, capsys):
    prices = spark.range(2500 * 24).selectExpr(
        "IF(id < 24, 'HB_NORTH', string(id DIV 24)) AS settlement_point",
        "timestampadd(HOUR, id % 24, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS ts",
        "hash(id) / 1e7 AS price",
    )
    pairs = correlation.basis_correlation(prices)
    pairs.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Window" not in plan
    partition_sizes = [
        count for _, count in rows(pairs.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2500 * 2499 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_pairs_are_pruned_for_many_identical_series(spark, monkeypatch):
    signal = np.random.default_rng(11).normal(size=100)
    series = {f"P{n:03}": signal for n in range(300)} | {"HB_NORTH": [0] * 100}
    basis = correlation.basis_chunks(make_price_df(spark, series))
    captured_results = []

    def correlate_spy(*args, **kwargs):
        captured_results.append(correlation.correlate(*args, **kwargs))
        return captured_results[-1]

    monkeypatch.setattr(similarity, "correlate", correlate_spy)
    peers = similarity.most_correlated_peers(basis).filter("settlement_point = 'P002'")
    assert_same(
        peers.select("peer_rank", "peer"),
        enumerate(["P000", "P001", "P003", "P004", "P005"], 1),
    )
    groups = similarity.redundant_site_groups(basis).drop("settlement_point").distinct()
    assert_same(groups, [("P000", 300), ("HB_NORTH", 1)])
    assert all(pairs.count() < 300 * 299 / 2 / 4 for pairs in captured_results)
