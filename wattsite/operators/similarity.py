"""Find points with highly correlated basis, to identify substitute and redundant sites.

Each task that correlates two tiles returns only the few candidate pairs that the job needs, so the
full correlation matrix is never shuffled or stored.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wattsite.market import POINT, TOLERANCE
from wattsite.operators.components import connected_components
from wattsite.operators.correlation import (
    PAIR_KEYS,
    BasisChunks,
    symmetrize_pairs,
    correlate,
)
from wattsite.operators.joins import skew_aware_join
from wattsite.operators.ranking import top_ranked
from wattsite.operators.staging import stage
from wattsite.operators.tile_moments import TilePairs

# A meaningful correlation needs at least one day's worth of shared 15-minute intervals.
MIN_SHARED_TIMES = 96
# Two points with at least this correlation are treated as the same location.
DUPLICATE_RHO = 0.95


def most_correlated_peers(
    basis: BasisChunks, peers: int = 5, min_shared_times: int = MIN_SHARED_TIMES
) -> DataFrame:
    """Return the top ``peers`` other points for each point by signed ``rho``, breaking ties by name."""

    def select_candidates(tile: TilePairs) -> np.ndarray:
        is_valid = (
            (tile.shared_times >= min_shared_times)
            & ~np.isnan(tile.rho)
            & ~np.eye(len(tile.points), dtype=bool)
        )
        return np.array(
            [
                _top_k_candidates(row, peers)
                for row in np.where(is_valid, tile.rho, -np.inf)
            ]
        )

    directed_pairs = symmetrize_pairs(
        stage(correlate(basis, choose=select_candidates))
    ).withColumnsRenamed(dict(zip(PAIR_KEYS, (POINT, "peer"))))
    return top_ranked(directed_pairs, peers, "rho", ["peer"], "peer_rank", [POINT])


def redundant_site_groups(
    basis: BasisChunks,
    min_rho: float = DUPLICATE_RHO,
    min_shared_times: int = MIN_SHARED_TIMES,
) -> DataFrame:
    """Group near-duplicate points into connected components, each named after its first point in name order."""

    def select_spanning_edges(tile: TilePairs) -> np.ndarray:
        return _spanning_forest(
            (tile.rho >= min_rho) & (tile.shared_times >= min_shared_times)
        )

    roots = connected_components(
        correlate(basis, choose=select_spanning_edges).select(*PAIR_KEYS)
    )
    members = (
        basis.rows.select(POINT)
        .distinct()
        .join(roots.withColumnRenamed("node", POINT), POINT, "left")
    )
    members = stage(members.select(POINT, coalesce("root", POINT).alias("group_name")))
    sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return skew_aware_join(
        members, sizes, ["group_name"], frequency="group_size"
    ).select(POINT, "group_name", "group_size")


def near_duplicate_pairs(
    basis: BasisChunks,
    min_rho: float = DUPLICATE_RHO,
    min_overlap: float = 0.9,
    min_shared_times: int = MIN_SHARED_TIMES,
) -> DataFrame:
    """Return all near-duplicate pairs that share at least ``min_overlap`` of each point's timestamps.

    Hashing each series on its own cannot guarantee finding them: nearly all of a series' variance
    may come from spikes at a few timestamps that are missing from the other series.
    """

    def select_near_duplicates(tile: TilePairs) -> np.ndarray:
        overlap = tile.shared_times / np.maximum.outer(tile.own_times, tile.own_times)
        return np.triu(
            (tile.rho >= min_rho)
            & (tile.shared_times >= min_shared_times)
            & (overlap >= min_overlap),
            1,
        )

    return correlate(basis, choose=select_near_duplicates)


def _top_k_candidates(rho: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the peers that could rank in the global top ``count``. Expects peers in name order."""
    candidates = np.flatnonzero(
        np.isfinite(rho) & (rho + TOLERANCE >= np.sort(rho)[-count:][0])
    )
    num_dominating = np.tril(rho[candidates] >= rho[candidates, None], -1).sum(axis=1)
    return np.isin(np.arange(len(rho)), candidates[num_dominating < count])


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return a breadth-first spanning forest: the same components with at most one parent edge per point."""
    forest = np.zeros_like(adjacency)
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            forest[node] = adjacency[node] & unvisited
            unvisited &= ~forest[node]
            queue += np.flatnonzero(forest[node]).tolist()
    return forest
