"""Detect exact and near-duplicate copies of benchmark items in documents.

Items are grouped by length. For each group, a window of roughly the item length slides over every
document one word at a time. Windows are embedded and hashed (see ``cgk``), and those that share a
key with an item are verified by exact edit distance. A cheap prefilter with no false negatives
skips windows that contain too few of the group's word bigrams and trigrams to match any item.

Long items are split into segments, at least one of which has no more than its proportional share
of the edits. Verification always uses the full item.

The benchmark is indexed in blocks of bounded size, each of which is broadcast for one pass over
the documents. The documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import (
    rows_to_columns,
    extend_hashes,
    map_batches,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    split_alphanumeric,
)
from wattsite.llm.cgk import PAD, calibrate_hasher
from wattsite.llm.corpus import select_texts, exclude_documents
from wattsite.operators.staging import broadcast_if_small, size_of, stage

_LEAK_SCHEMA = "doc_id long, item_id long, edits int, first_word long, last_word long"
# Maximum ratio of a group's longest item to its window size.
_MAX_GROUP_LENGTH_RATIO = 1.2
_MAX_PIECE_WORDS = 64
_WINDOWS_PER_BATCH = 2000
# Approximate upper bound on the index memory used by one item's keys.
_ITEM_KEY_BYTES = 4096


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a benchmark leak.

    A passage is a leak if its edit distance to an item is at most ``edit_percent`` of the item's
    word count. Items shorter than ``min_words`` are skipped because they can match by chance. Exact
    copies are always detected. A copy with the maximum allowed edits at random positions is
    detected with probability ``recall``.
    """

    edit_percent: int = 20
    min_words: int = 8
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent <= 30 and self.min_words >= 2 and 0 < self.recall < 1
        ):
            raise InvalidOptionsError(
                "Leaks need 0 to 30 percent of edits, two words, and a recall under 1."
            )

    def max_edits(self, num_words: int) -> int:
        return num_words * self.edit_percent // 100


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Return the closest passage for each document and each benchmark item (``item_id``, ``text``) it contains.

    The output has ``doc_id``, ``item_id``, the word-level edit distance ``edits``, and the passage's
    zero-based ``first_word`` and ``last_word``. Ties go to the earliest passage. Words are lowercase
    alphanumeric sequences. Each index block is limited to roughly ``block_bytes``.

    Null and empty texts never match. Benchmark rows are deduplicated. Each row of ``docs_df`` is
    searched in full and independently, including duplicates and rows with a null id. The result is
    empty if either input is empty, and extra columns are ignored.
    """
    items_df = stage(
        select_texts(
            benchmark_df.select(col("item_id").alias("doc_id"), "text")
        ).distinct()
    )
    size = size_of(items_df)
    num_blocks = max(
        1, math.ceil((size.rows * _ITEM_KEY_BYTES + 32 * size.bytes) / block_bytes)
    )

    def search_block(block_id: int) -> DataFrame:
        index = _BenchmarkIndex(
            items_df.filter(
                pmod(xxhash64("doc_id", "text"), lit(num_blocks)) == block_id
            ).collect(),
            rule,
        )
        return stage(
            map_batches(
                select_texts(docs_df),
                lambda batch: rows_to_columns(index.search(batch)),
                _LEAK_SCHEMA,
            )
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each input row's ``doc_id`` with the ``contaminated`` flag, ``n_leaks`` and ``leaks`` for that id."""
    leak = struct("item_id", "edits", "first_word", "last_word")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, rule)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(leak)).alias("leaks"))
    )
    return (
        docs_df.select("doc_id")
        .join(broadcast_if_small(leaks_df), "doc_id", "left")
        .withColumn("leaks", coalesce("leaks", array()))
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "bigint(size(leaks)) AS n_leaks",
            "leaks",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak, preserving all columns. Rows with a null id are kept."""
    return exclude_documents(docs_df, find_leaks(docs_df, benchmark_df, rule))


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the first span of ``words`` with the minimum distance to ``item``."""
    # Each DP cell stores distance * scale + start, so taking the minimum also propagates the alignment start.
    scale = len(words) + 1
    dp_row = np.arange(scale, dtype=np.int64)
    insertion_costs = dp_row * scale
    for word in item:
        next_row = dp_row + scale
        np.minimum(
            next_row[1:], dp_row[:-1] + scale * (words != word), out=next_row[1:]
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(dp_row // scale))
    return *divmod(int(dp_row[end]), scale), end


def _hash_ngrams(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word bigrams and trigrams."""
    bigram_hashes = extend_hashes(word_hashes[:-1], word_hashes[1:])
    return bigram_hashes, extend_hashes(bigram_hashes[:-1], word_hashes[2:])


class _LengthGroup:
    """N-gram filter and sorted LSH keys for items of similar length. The shortest item sets the window size."""

    def __init__(self, items: dict[int, np.ndarray], rule: LeakRule) -> None:
        lengths = [len(words) for words in items.values()]
        self.size = min(lengths)
        self._max_edits = rule.max_edits(max(lengths))
        windows = np.array([words[: self.size] for words in items.values()])
        self._shift = 64 - (32 * windows.size).bit_length()
        self._has_run = np.zeros(1 << (64 - self._shift), bool)
        self._has_run[np.vstack(_hash_ngrams(windows.T)) >> self._shift] = True

        self._hasher = calibrate_hasher(self.size, self._max_edits, rule.recall)
        keys = self._hasher.keys(windows)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = np.array(list(items), np.int32)[order // keys.shape[1]]

    def within_reach(
        self, ngram_hashes: tuple[np.ndarray, np.ndarray], num_words: int
    ) -> np.ndarray:
        """Return the start offsets of windows that share enough bigrams and trigrams with the group.

        A single edit changes at most two bigrams and three trigrams.
        """
        is_candidate = np.ones(num_words, bool)
        for n, hashes in enumerate(ngram_hashes, 2):
            cumulative_hits = lengths_to_offsets(
                self._has_run[(hashes >> self._shift).view(np.int64)]
            )
            ngrams_per_window = self.size - n + 1
            is_candidate &= (
                cumulative_hits[ngrams_per_window:][:num_words]
                - cumulative_hits[:num_words]
                >= ngrams_per_window - n * self._max_edits
            )
        return np.flatnonzero(is_candidate)

    def collisions(
        self, padded_hashes: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the distinct (item, window start) pairs that share an LSH key."""
        for offset in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            batch_starts = window_starts[offset : offset + _WINDOWS_PER_BATCH]
            keys = self._hasher.keys(
                padded_hashes[batch_starts[:, None] + np.arange(self.size)]
            )
            lower_bounds = self._keys.searchsorted(keys)
            is_match = self._keys.take(lower_bounds, mode="clip") == keys
            counts = (
                self._keys.searchsorted(keys[is_match], "right")
                - lower_bounds[is_match]
            )
            matched_starts = np.repeat(batch_starts[np.nonzero(is_match)[0]], counts)
            yield from set(
                zip(
                    self._items[concat_ranges(lower_bounds[is_match], counts)].tolist(),
                    matched_starts.tolist(),
                )
            )


class _BenchmarkIndex:
    """Index over one block of benchmark items, used to search batches of documents."""

    def __init__(self, rows: list, rule: LeakRule) -> None:
        words = split_alphanumeric(pa.array([text for _, text in rows], pa.string()))
        word_hashes = words.hashes()
        self._rule = rule
        self._ids = [item_id for item_id, _ in rows]
        self._items = np.split(word_hashes, words.offsets[1:-1])

        segments, self._origins = [], []
        for item_idx, item in enumerate(self._items):
            if len(item) >= rule.min_words:
                item_segments = np.array_split(
                    item, math.ceil(len(item) / _MAX_PIECE_WORDS)
                )
                segments += item_segments
                self._origins += [
                    (item_idx, offset)
                    for offset in lengths_to_offsets([*map(len, item_segments)])[
                        :-1
                    ].tolist()
                ]

        groups, window_size = [], 0
        for segment_idx, segment in sorted(
            enumerate(segments), key=lambda entry: len(entry[1])
        ):
            if len(segment) > window_size * _MAX_GROUP_LENGTH_RATIO:
                groups.append({})
                window_size = len(segment)
            groups[-1][segment_idx] = segment
        self._groups = [_LengthGroup(items, rule) for items in groups]

    def search(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        words = split_alphanumeric(batch["text"])
        word_hashes = words.hashes()
        doc_ids = batch["doc_id"].to_pylist()
        for (doc_idx, item_idx), starts in self._candidates(
            word_hashes, words.owners()
        ).items():
            item, (doc_start, doc_end) = (
                self._items[item_idx],
                words.offsets[doc_idx : doc_idx + 2].tolist(),
            )
            max_edits = self._rule.max_edits(len(item))
            # A colliding window may be offset from the actual passage, so widen the search range.
            search_ranges = (
                np.array(starts)
                - doc_start
                + [[-len(item)], [2 * len(item) + max_edits]]
            )
            passages = []
            for low, high in zip(
                *merge_ranges(*np.clip(search_ranges, 0, doc_end - doc_start))
            ):
                edits, start, end = find_closest_passage(
                    item, word_hashes[doc_start + low : doc_start + high]
                )
                passages.append((edits, int(low) + start, int(low) + end - 1))
            if min(passages)[0] <= max_edits:
                yield doc_ids[doc_idx], self._ids[item_idx], *min(passages)

    def _candidates(
        self, word_hashes: np.ndarray, doc_indices: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (document, item) pair to the candidate start offsets implied by its colliding windows."""
        max_window_size = max((group.size for group in self._groups), default=1)
        padded_hashes = np.pad(word_hashes, (0, max_window_size), constant_values=PAD)
        ngram_hashes = _hash_ngrams(padded_hashes)
        candidates = defaultdict(list)
        for group in self._groups:
            for segment_idx, start in group.collisions(
                padded_hashes, group.within_reach(ngram_hashes, len(word_hashes))
            ):
                item_idx, offset = self._origins[segment_idx]
                candidates[int(doc_indices[start]), item_idx].append(start - offset)
        return candidates
