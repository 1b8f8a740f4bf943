"""Windows, percentiles, rankings and connected components give the same results regardless of partitioning."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lag

from tests.brute_force import group_by_key, quantile
from tests.helpers import (
    assert_same,
    assert_within_rank_error,
    make_df,
    rows,
    spark_conf,
)
from wattsite import session
from wattsite.operators import ranking
from wattsite.operators.components import connected_components
from wattsite.operators.quantiles import group_quantiles
from wattsite.operators.series import OrderedSeries
from wattsite.operators.staging import (
    broadcast_if_small,
    run_in_parallel,
    size_of,
    stage,
)


@pytest.fixture
def skewed():
    """Return (key, time, n, value) rows, a third of which share the same key and time."""
    rng = random.Random(5)
    key_times = [("hot", 7)] * 400 + [("hot", rng.randrange(20)) for _ in range(200)]
    key_times += [(f"key{n % 40}", rng.randrange(20)) for n in range(600)]
    values = [
        None if 100 < n < 260 or rng.random() < 0.2 else rng.uniform(-9, 9)
        for n in range(len(key_times))
    ]
    return sorted(
        (*key_time, n * n, value)
        for n, (key_time, value) in enumerate(zip(key_times, values))
    )


@pytest.fixture
def series(spark, strained, skewed):
    df = make_df(spark, skewed, "key string, time int, n bigint, value double")
    return OrderedSeries.of(df, ["key"], ["time", "n"])


def test_hot_key_is_split_even_within_one_timestamp(series):
    block_sizes = Counter(rows(series.rows.select("key", "block")))
    assert max(block_sizes.values()) < 40
    assert {key for key, block in block_sizes if block is not None} == {"hot"}


def test_windows_span_block_boundaries(series, skewed):
    lookback = 45
    result = (
        series.with_previous(previous="value")
        .with_running_totals({"total": col("n")})
        .with_quantiles(col("value"), {"p90": 0.9})
        .with_lookback(
            lookback, lambda window: {"far_back": lag("n", lookback).over(window)}
        )
    )
    expected = []
    for group in group_by_key(
        (key, (n, value)) for key, _, n, value in skewed
    ).values():
        numbers, values = zip(*group)
        previous = accumulate(
            values, lambda last, value: last if value is None else value
        )
        p90 = quantile([value for value in values if value is not None], 0.9)
        lagged = (None,) * lookback + numbers
        expected += zip(
            numbers,
            [None, *previous],
            accumulate(numbers),
            [p90] * len(numbers),
            lagged,
        )
    assert_same(
        result.rows.select("n", "previous", "total", "p90", "far_back"), expected
    )


def test_many_long_series_are_not_held_in_memory(spark):
    df = spark.range(200_000).selectExpr("id % 1000 AS key", "id AS n")
    with spark_conf(spark, {session.TASK_ROWS: 8}):
        series = OrderedSeries.of(df, ["key"], ["n"])
    assert not series.fits_memory and not series.is_split
    medians = (
        series.with_quantiles(col("n"), {"median": 0.5})
        .rows.select("key", "median")
        .distinct()
    )
    assert_same(medians, [(key, 99_500.0 + key) for key in range(1000)])


def test_cache_is_released_after_an_error(series):
    with pytest.raises(KeyError), series.cached() as cached:
        raise KeyError
    assert not cached.rows.storageLevel.useMemory


@pytest.mark.parametrize("keys", [["key"], []])
def test_quantiles_are_exact(spark, either_path, keys):
    rng = random.Random(6)
    samples = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 12) for _ in range(300)],
        "crowded": [100 + rng.random() ** 8 / 1e3 for _ in range(600)],
        "tied": [rng.choice([0.0, -0.0, 2.5]) for _ in range(100)],
        "single": [4.0],
    }
    data = [
        (key, value, rng.randint(1, 4))
        for key, values in samples.items()
        for value in values
    ]
    levels = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    df = stage(
        make_df(
            spark, [*data, ("empty", None, 1)], "key string, value double, copies int"
        )
    )
    groups = group_by_key(
        ((key,) if keys else (), value)
        for key, value, copies in data
        for _ in range(copies)
    )
    expected = [
        (*key, len(values), *np.quantile(values, list(levels.values())))
        for key, values in groups.items()
    ]
    assert_same(
        group_quantiles(df, keys, col("value"), levels, col("copies")),
        expected,
        tolerance=1e-12,
    )


def test_approx_quantiles_are_within_rank_error(spark):
    values = np.random.default_rng(6).exponential(20, 30_000).tolist()
    estimate = group_quantiles(
        make_df(spark, zip(values), "value double"),
        [],
        col("value"),
        {"p90": 0.9},
        1,
        0.001,
    )
    assert_within_rank_error(estimate.first().p90, values, 0.9)


def test_quantile_search_terminates_with_infinite_values(spark, strained):
    df = make_df(
        spark, [(value,) for value in [1.0] * 30 + [math.inf] * 20], "value double"
    )
    assert rows(group_quantiles(df, [], col("value"), {"low": 0.5, "high": 1.0})) == [
        (50, 1.0, math.inf)
    ]


@pytest.mark.parametrize("by", [["study"], []])
def test_ranking_ignores_floating_point_noise(spark, by):
    scores = {
        "z": 9.0,
        "d": 5 + 9e-10,
        "c": 5 + 6e-10,
        "b": 5 + 4e-10,
        "a": 5 + 1e-10,
        "A": 5 - 5e-9,
    }
    df = stage(
        make_df(
            spark,
            [(1, *entry) for entry in scores.items()],
            "study int, name string, score double",
        )
    )
    top = ranking.top_ranked(df, 3, "score", ["name"], "rank", by)
    assert_same(top.select("rank", "name"), [(1, "z"), (2, "a"), (3, "b")])
    assert rows(
        ranking.best_row(df.filter("name <> 'z'"), "score", ["name"], by).select("name")
    ) == [("a",)]
    assert ranking.best_row(df.limit(0), "score", ["name"], by).isEmpty()


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(1000), 90)
    chain = nodes[:60]
    star = nodes[60:80]
    clique = nodes[80:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *((a, b) for a in clique for b in clique),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, clique)
        for node in group
        if node != min(group)
    ]
    assert_same(connected_components(make_df(spark, edges, "a int, b int")), expected)


def test_only_small_tables_are_broadcast(spark, capsys):
    names = stage(
        make_df(
            spark,
            [(n, ["x" * 1000]) for n in range(100)],
            "id bigint, names array<string>",
        )
    )
    assert size_of(names).rows == 100 and 100_000 < size_of(names).bytes < 110_000
    for limit, expected in [(200_000, True), (50_000, False)]:
        with spark_conf(
            spark,
            {
                session.BROADCAST_BYTES: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            spark.range(10).join(broadcast_if_small(names), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


def test_stage_checkpoints_to_configured_directory(spark):
    assert (
        spark.conf.get(session.CHECKPOINT_DIR) in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in stage(spark.range(3)).rdd.toDebugString()


def test_run_in_parallel_raises_first_error(spark):
    assert run_in_parallel(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: spark.range(9).count() / 0, lambda: {}["other"])
