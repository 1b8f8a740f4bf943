"""Shuffle volume and memory usage when correlating many points."""

import tracemalloc

import numpy as np
import pytest

from tests.helpers import make_df, rows, spark_conf, collect_stage_metrics
from wattsite import session
from wattsite.operators import correlation, similarity
from wattsite.operators.tile_moments import Block, TileMoments

POINTS, TIMES = 48, 2000


def correlate_given_pairs(prices):
    pairs = [(str(a), str(b)) for a in range(1, POINTS) for b in range(1, a)]
    return correlation.correlate_pairs(
        make_df(prices.sparkSession, pairs, "point_a string, point_b string"), prices
    )


JOBS = {
    "matrix": correlation.correlation_matrix,
    "given pairs": correlate_given_pairs,
    "duplicates": lambda prices: similarity.near_duplicate_pairs(
        correlation.basis_chunks(prices)
    ),
    "all pairs": correlation.basis_correlation,
    "peers": lambda prices: similarity.most_correlated_peers(
        correlation.basis_chunks(prices)
    ),
    "groups": lambda prices: similarity.redundant_site_groups(
        correlation.basis_chunks(prices)
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_large_basis_is_not_shuffled_once_per_tile(spark, job):
    prices = spark.range(POINTS * TIMES).selectExpr(
        f"IF(id < {TIMES}, 'HB_NORTH', string(id DIV {TIMES})) AS settlement_point",
        f"timestampadd(HOUR, id % {TIMES}, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS ts",
        "hash(id) / 1e7 AS price",
    )
    with spark_conf(
        spark, {session.TILE_POINTS: POINTS // 6, session.BROADCAST_BYTES: 500_000}
    ):
        stages = collect_stage_metrics(spark, lambda: rows(JOBS[job](prices)))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 4 * 8 * POINTS * TIMES


def test_peak_memory_is_bounded_for_two_full_tiles(spark):
    points, times = (
        session.get_setting(spark, name)
        for name in (session.TILE_POINTS, session.TILE_TIMES)
    )
    basis = np.random.default_rng(3).normal(size=(2 * points, times))
    names = [f"{n:05}" for n in range(2 * points)]
    chunk = [
        Block(names[:points], (True, False), basis[:points]),
        Block(names[points:], (False, True), basis[points:]),
    ]
    moments = TileMoments()
    tracemalloc.start()
    moments.add(chunk)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100e6
    assert np.allclose(
        moments.pairs().rho[:points, points:], np.corrcoef(basis)[:points, points:]
    )


def test_multi_strip_tile_counts_each_pair_once():
    basis = np.random.default_rng(4).normal(size=(300, 20))
    moments = TileMoments()
    moments.add([Block([f"{n:03}" for n in range(300)], (True, True), basis)])
    assert (moments.pairs().shared_times == 20).all() and np.allclose(
        moments.pairs().rho, np.corrcoef(basis)
    )
