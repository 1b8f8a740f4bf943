"""Word shingle sets for a batch of texts, represented as sorted integer arrays.

Each set contains a text's distinct n-grams of ``width`` words, after ASCII lowercasing. A text with
fewer words produces a single shingle, and a text with no words produces none.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattsite.llm.batches import extend_hashes, run_start_mask, split_words


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as 64-bit hashes that are stable across batches."""
    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(words.hashes(), words.offsets, width, extend_hashes)


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as small, collision-free integer ids that are valid only within this batch."""

    def extend_ngrams(ngram_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        return (
            _dictionary_encode(pa.array(ngram_ids << 32 | next_word_ids)) * width
            + ngram_ids % width
            + 1
        )

    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        _dictionary_encode(words.flat) * width, words.offsets, width, extend_ngrams
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _build_shingle_sets(
    word_ids: np.ndarray, offsets: np.ndarray, width: int, extend_ngrams: Callable
) -> list[np.ndarray]:
    # ngram_ids[k][i] is the id of the (k + 1)-gram starting at word i.
    ngram_ids = [word_ids]
    for k in range(1, width):
        ngram_ids.append(extend_ngrams(ngram_ids[-1][:-1], word_ids[k:]))
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        k = max(min(end - start, width) - 1, 0)
        shingles = np.sort(ngram_ids[k][start : end - k])
        shingle_sets.append(shingles[run_start_mask(shingles)])
    return shingle_sets
