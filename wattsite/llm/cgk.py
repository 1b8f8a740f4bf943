"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime", 2016) is a random walk over a sequence. Each
step emits the current symbol and advances if a random bit, derived from the step and the symbol,
is set. Two walks diverge after an edit until they realign, so a small edit distance maps to a
small Hamming distance. Each hash key samples a few coordinates of the embedding.
"""

from dataclasses import dataclass

import numpy as np

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import mix

# Padding symbol emitted once a walk passes the end of its window.
PAD = 0
_STEPS_PER_SYMBOL = 2
_KEYS_PER_WALK = 8
_MAX_WALKS = 256
_CALIBRATION_TRIALS = 2000
# Embedding batch size, measured as window symbols times the number of walks.
_SYMBOLS_PER_BATCH = 500_000


@dataclass(frozen=True)
class WindowHasher:
    """Computes LSH keys for windows of ``size`` symbols, with one independent embedding per id in ``walks``."""

    size: int
    walks: range

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, indexed by (step, walk, window). Each window is a row of 64-bit symbols."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PAD).ravel()
        positions = np.tile(
            np.arange(len(windows)) * (self.size + 1), (len(self.walks), 1)
        )
        embeddings = np.empty(
            (_STEPS_PER_SYMBOL * self.size, *positions.shape), np.uint64
        )
        for symbols, step_seeds in zip(embeddings, self._seeds()[:, 0].T):
            padded.take(positions, out=symbols)
            # PAD is 0, so its random bit is always 0 and the walk never advances past it.
            positions += (symbols * step_seeds[:, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window, ordered by walk."""
        key_seeds = self._seeds()[:, 1:]
        coordinates = np.argsort(key_seeds, axis=2)[
            :, :, : min(6, max(2, self.size // 2))
        ]
        weights = np.take_along_axis(key_seeds, coordinates, axis=2)
        walk_indices = np.arange(len(self.walks))[:, None, None]
        batches = np.array_split(
            windows,
            min(windows.size * len(self.walks) // _SYMBOLS_PER_BATCH, len(windows) - 1)
            + 1,
        )
        keys = [
            (self.embed(batch)[coordinates, walk_indices] * weights[..., None]).sum(
                axis=2
            )
            for batch in batches
        ]
        return np.concatenate(keys, axis=2).reshape(-1, len(windows)).T

    def _seeds(self) -> np.ndarray:
        """Return odd random seeds indexed by (walk, slot, step). Slot 0 drives the walk; the rest each seed a key."""
        counters = np.arange(
            (_KEYS_PER_WALK + 1) * _STEPS_PER_SYMBOL * self.size, dtype=np.uint64
        )
        walk_ids = np.array(self.walks, np.uint64)[:, None, None]
        return mix(counters.reshape(_KEYS_PER_WALK + 1, -1) + (walk_ids + 1 << 32)) | 1


def calibrate_hasher(window_size: int, num_edits: int, recall: float) -> WindowHasher:
    """Return the hasher with the fewest walks that reaches ``recall`` on windows with ``num_edits`` random edits."""
    rng = np.random.default_rng(window_size)
    originals = rng.integers(
        1, 2**64, (_CALIBRATION_TRIALS, window_size + num_edits), np.uint64
    )
    edited = originals
    for _ in range(num_edits):
        edited = _apply_random_edit(edited, rng)

    for walk_id in range(_MAX_WALKS):
        hasher = WindowHasher(window_size, range(walk_id, walk_id + 1))
        is_unmatched = (
            hasher.keys(originals[:, :window_size])
            != hasher.keys(edited[:, :window_size])
        ).all(axis=1)
        originals = originals[is_unmatched]
        edited = edited[is_unmatched]
        if len(originals) <= (1 - recall) * _CALIBRATION_TRIALS:
            return WindowHasher(window_size, range(walk_id + 1))
    raise InvalidOptionsError(
        f"A recall of {recall} is out of reach with {num_edits} edits in {window_size} words."
    )


def _apply_random_edit(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a random insertion, substitution or deletion to each row, truncating or padding to preserve its width."""
    num_rows, width = rows.shape
    edit_position = rng.integers(0, width, (num_rows, 1))
    shift = rng.integers(-1, 2, (num_rows, 1))
    columns = np.arange(width)
    shifted = np.take_along_axis(
        rows,
        np.clip(columns + shift * (columns >= edit_position), 0, width - 1),
        axis=1,
    )
    return np.where(
        (columns == edit_position) & (shift <= 0),
        rng.integers(1, 2**64, (num_rows, 1), np.uint64),
        shifted,
    )
