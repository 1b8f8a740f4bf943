"""Per-task accumulation of moments for all point pairs across two tiles, one time chunk at a time."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wattsite.market import TOLERANCE

# Statistics over a pair's shared timestamps: the count, the sum of deviation products, and four moments per side.
MOMENTS = (
    "times",
    "products",
    *(f"{name}_{side}" for name in ("mean", "squares", "low", "high") for side in "ab"),
)
_MEANS, _SQUARES, _LOWS, _HIGHS = (slice(start, start + 2) for start in (2, 4, 6, 8))
_EMPTY_MOMENTS = np.array([0] * 6 + [np.inf] * 2 + [-np.inf] * 2)
_SIDE_SWAP_INDICES = [0, 1, 3, 2, 5, 4, 7, 6, 9, 8]

# A variance this small relative to the raw sum of squares has lost precision and is recomputed directly.
_CANCELLATION_THRESHOLD = 1e-4
_DIRECT_BATCH_SIZE = 256
# Number of left-tile points whose pairs are computed at once.
_STRIP_POINTS = 128


class Block(NamedTuple):
    """A tile's point-by-time basis matrix for one chunk. ``sides`` flags it as the left tile, the right, or both."""

    points: list[str]
    sides: tuple[bool, bool]
    basis: np.ndarray


class TilePairs(NamedTuple):
    """Symmetric matrices over the points of two tiles, in name order.

    Pairs assigned to other tasks have zero ``shared_times``.
    """

    points: list[str]
    own_times: np.ndarray
    shared_times: np.ndarray
    rho: np.ndarray


class TileMoments:
    """Accumulates ``MOMENTS`` for each point pair across two tiles. Memory use is independent of series length."""

    def __init__(self) -> None:
        self._places: tuple[dict[str, int], dict[str, int]] = {}, {}
        self._own_times: dict[str, int] = {}
        self._moments = np.empty((len(MOMENTS), 0, 0))

    def add(self, blocks: Sequence[Block]) -> None:
        """Accumulate the tiles' blocks for one time chunk. Each block's points must be sorted by name."""
        self._make_room(blocks)
        left, right = (
            next((block for block in blocks if block.sides[side]), None)
            for side in (0, 1)
        )
        if left and right:
            rows = self._places_of(left.points)[0]
            columns = self._places_of(right.points)[1]
            for idx_a, idx_b, moments in _block_moments(left.basis, right.basis):
                cells = (slice(None), rows[idx_a], columns[idx_b])
                self._moments[cells] = _merge_moments(self._moments[cells], moments)

    def pairs(self) -> TilePairs:
        """Return the current pair statistics. ``rho`` is NaN if either series is constant over shared timestamps."""
        points = sorted(self._own_times)
        moments = self._moments
        has_variance = (moments[_HIGHS] - moments[_LOWS] > TOLERANCE).all(axis=0)
        denominator = np.sqrt(
            np.where(has_variance, moments[_SQUARES].prod(axis=0), np.nan)
        )

        point_index = {point: i for i, point in enumerate(points)}
        rows, columns = np.ix_(
            *(
                np.array([point_index[point] for point in side], int)
                for side in self._places
            )
        )
        shared_times = np.zeros((len(points),) * 2, np.int64)
        rho = np.full((len(points),) * 2, np.nan)
        shared_times[rows, columns], rho[rows, columns] = moments[0], np.clip(
            moments[1] / denominator, -1, 1
        )
        np.fill_diagonal(rho, np.sign(rho.diagonal()))
        own_times = np.array([self._own_times[point] for point in points])
        return TilePairs(
            points,
            own_times,
            np.maximum(shared_times, shared_times.T),
            np.fmax(rho, rho.T),
        )

    def of(self, idx_a: np.ndarray, idx_b: np.ndarray) -> np.ndarray:
        """Return the moments at the given indices into the ``pairs`` matrices. The smaller index must come first."""
        rows, columns = self._places_of(sorted(self._own_times))
        unswapped = self._moments[:, rows[idx_a], columns[idx_b]]
        return np.where(
            rows[idx_a] >= 0,
            unswapped,
            self._moments[:, rows[idx_b], columns[idx_a]][_SIDE_SWAP_INDICES],
        )

    def _places_of(self, points: Sequence[str]) -> list[np.ndarray]:
        return [
            np.array([side.get(point, -1) for point in points]) for side in self._places
        ]

    def _make_room(self, blocks: Sequence[Block]) -> None:
        for points, sides, basis in blocks:
            for point, count in zip(points, (~np.isnan(basis)).sum(axis=1).tolist()):
                self._own_times[point] = self._own_times.get(point, 0) + count
                for point_index, is_member in zip(self._places, sides):
                    if is_member:
                        point_index.setdefault(point, len(point_index))
        old_moments = self._moments
        shape = tuple(map(len, self._places))
        if old_moments.shape[1:] != shape:
            self._moments = np.tile(_EMPTY_MOMENTS[:, None, None], shape)
            self._moments[:, : old_moments.shape[1], : old_moments.shape[2]] = (
                old_moments
            )


def _merge_moments(acc: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of timestamps, combining within-group and between-group variation."""
    counts = acc[0] + other[0]
    delta = other[_MEANS] - acc[_MEANS]
    weight = acc[0] * other[0] / counts
    return np.vstack(
        [
            counts,
            acc[1] + other[1] + weight * delta.prod(axis=0),
            acc[_MEANS] + delta * (other[0] / counts),
            acc[_SQUARES] + other[_SQUARES] + weight * delta**2,
            np.minimum(acc[_LOWS], other[_LOWS]),
            np.maximum(acc[_HIGHS], other[_HIGHS]),
        ]
    )


def _block_moments(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices and moments for each distinct pair with shared timestamps, using matrix products per strip."""
    mask_b, mean_b, b = _centre_rows(right)
    squared_b = b * b
    for offset in range(0, len(left), _STRIP_POINTS):
        strip = left[offset : offset + _STRIP_POINTS]
        mask_a, mean_a, a = _centre_rows(strip)
        shared_counts = mask_a @ mask_b.T
        idx_a, idx_b = cells = np.nonzero(
            np.triu(shared_counts, offset) if left is right else shared_counts
        )
        counts = shared_counts[cells]

        sums = np.array([(a @ mask_b.T)[cells], (mask_a @ b.T)[cells]])
        raw_squares = np.array(
            [((a * a) @ mask_b.T)[cells], (mask_a @ squared_b.T)[cells]]
        )
        means = np.array([mean_a[idx_a], mean_b[idx_b]]) + sums / counts
        squares = raw_squares - sums * sums / counts
        # The min and max of a clearly non-constant series are not needed, so leave them unbounded.
        unbounded = np.full_like(sums, np.inf)
        moments = np.vstack(
            [
                counts,
                (a @ b.T)[cells] - sums.prod(axis=0) / counts,
                means,
                squares,
                -unbounded,
                unbounded,
            ]
        )

        unstable = np.flatnonzero(
            (
                squares <= _CANCELLATION_THRESHOLD * raw_squares + counts * TOLERANCE**2
            ).any(axis=0)
        )
        for start in range(0, unstable.size, _DIRECT_BATCH_SIZE):
            batch = unstable[start : start + _DIRECT_BATCH_SIZE]
            moments[:, batch] = _direct_moments(
                np.array([strip[idx_a[batch]], right[idx_b[batch]]])
            )
        yield offset + idx_a, idx_b, moments


def _centre_rows(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a 0/1 validity mask, the row means, and the mean-centred matrix with missing values set to 0."""
    is_missing = np.isnan(matrix)
    row_means = np.nanmean(matrix, axis=1)
    return (
        1.0 - is_missing,
        row_means,
        np.where(is_missing, 0, matrix - row_means[:, None]),
    )


def _direct_moments(series: np.ndarray) -> np.ndarray:
    """Compute moments from a (side, pair, time) array, centring each pair over its shared timestamps."""
    mask = ~np.isnan(series).any(axis=0)
    means = series.mean(axis=2, where=mask)
    deviations = np.where(mask, series - means[:, :, None], 0)
    mins = series.min(axis=2, where=mask, initial=np.inf)
    maxs = series.max(axis=2, where=mask, initial=-np.inf)
    products = deviations.prod(axis=0).sum(axis=1)
    squares = (deviations**2).sum(axis=2)
    return np.vstack([mask.sum(axis=1), products, means, squares, mins, maxs])
