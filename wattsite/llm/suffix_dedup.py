"""Exact substring deduplication: remove long byte strings that repeat in the corpus, using suffix arrays.

A single suffix array over the whole corpus would run in one task, so windows are sharded such
that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Adjacent
   windows usually share an anchor and form a *segment*. Identical windows have identical anchors.
2. A segment with a unique anchor contains no duplicates, so its bytes are never shuffled.
3. Identical segments are deduplicated by a 128-bit digest into one text and a copy count.
4. Distinct segments with the same anchor go to one shard. Anchors whose first occurrences are close
   are also co-located, so the overlapping segments of a copied passage are shuffled as one text.
5. Each shard is suffix-sorted (see ``induced_sort``). A window is a duplicate if its suffix shares
   a prefix of the full window length with an adjacent suffix.

A hot anchor with too many distinct segments, such as a line found in a third of all documents, would
skew its shard. Its segments are split again using longer anchors, which spreads them across shards.

A repeated passage of short words may be shorter than a byte window. The same steps find these
passages using words instead of bytes. Word shards are small and their windows are short, so they
are sorted by prefix doubling, which is much faster on such a large alphabet.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import (
    arrow_schema,
    rows_to_columns,
    map_batches,
    merge_ranges,
    record_batch,
    batch_to_rows,
    run_start_mask,
    split_words,
)
from wattsite.llm.corpus import WORD_PATTERN, select_unique_texts
from wattsite.llm.induced_sort import MAX_DEPTH, sort_suffixes
from wattsite.llm.spilling import MemoryBudget
from wattsite.operators.joins import skew_aware_join
from wattsite.operators.staging import broadcast_if_small, shuffles_released, stage
from wattsite.session import get_shuffle_parallelism, get_shared_dir

# A span represents the windows whose start offsets are in the half-open range [start, end).
_SPAN_SCHEMA = "doc_id long, start int, end int"
# Windows per chunk when computing anchors. Positions within a chunk are packed into the low bits of the hash.
_CHUNK_WINDOWS = 2**16
_POSITION_BITS = 17
_HASH_BASE = 0x9E3779B97F4A7C15
# Anchors share a shard if they first occur in the same range of at most 4 ** _RANGE_EXPONENT symbols.
_RANGE_EXPONENT = 7
# Shard alphabet: 0 is the terminator, followed by the segment separator and then the bytes or words.
_GAP, _FIRST_SYMBOL = 1, 2
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", np.int64), ("start", np.int64), ("size", np.int64)]
)


class _TextUnit(NamedTuple):
    """The unit (bytes or words) in which windows, offsets and sizes are measured.

    In tasks, ``symbols`` encodes each text as one integer per unit, stored with dtype ``kind``,
    and ``search`` flags the shard's suffixes that start with a repeated window.
    In SQL, ``split`` converts ``data`` to ``units``, and ``part`` converts a slice of them back to text.
    """

    symbols: Callable[[pa.Array], Iterable[np.ndarray]]
    kind: type
    search: Callable[[np.ndarray, int, MemoryBudget], np.ndarray]
    split: str
    part: str


def _byte_values(texts: pa.Array) -> Iterable[np.ndarray]:
    return (np.frombuffer(text, np.uint8) for text in texts.to_pylist())


def _word_hashes(texts: pa.Array) -> Iterable[np.ndarray]:
    words = split_words(texts.cast(pa.string()))
    # Drop one bit to leave room for the shard's reserved symbols.
    hashes = words.hashes() >> 1
    return (hashes[start:end] for start, end in pairwise(words.offsets.tolist()))


def _find_repeats_by_induced_sorting(
    text: np.ndarray, window: int, memory: MemoryBudget
) -> np.ndarray:
    suffix_array, lcp = sort_suffixes(text, _FIRST_SYMBOL + 256, window, memory)
    is_repeated = memory.zeros(len(text), bool)
    for block in memory.blocks(len(text)):
        match_ranks = block.start + np.flatnonzero(lcp[block] == window)
        is_repeated[suffix_array[match_ranks]] = is_repeated[
            suffix_array[match_ranks - 1]
        ] = True
    return is_repeated


def _find_repeats_by_prefix_doubling(
    text: np.ndarray, window: int, _: MemoryBudget
) -> np.ndarray:
    ranks = np.unique(text, return_inverse=True)[1]
    depth = 1
    while step := min(depth, window - depth):
        ranks = np.unique(
            ranks[:-step] * len(text) + ranks[step:], return_inverse=True
        )[1]
        depth = depth + step
    return np.pad((np.bincount(ranks) > 1)[ranks], (0, window - 1))


_BYTE_UNIT = _TextUnit(
    _byte_values,
    np.uint16,
    _find_repeats_by_induced_sorting,
    "data",
    "substring(units, {start}, {size})",
)
_WORD_UNIT = _TextUnit(
    _word_hashes,
    np.uint64,
    _find_repeats_by_prefix_doubling,
    f"regexp_extract_all(string(data), r'{WORD_PATTERN}', 0)",
    "binary(array_join(slice(units, {start}, {size}), ' '))",
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    shard_bytes: int = 8 * 1024 * 1024,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove every repeated substring of at least ``window`` UTF-8 bytes, including its first occurrence.

    Matches never cross document boundaries, but may occur within one document and overlap. Returns
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the remaining bytes as ``kept``.
    ``kept`` is binary because a range may end inside a multi-byte character.

    Tasks spill to ``memory.folder``, which defaults to ``spark.checkpoint.dir`` if that is a mounted path.
    If neither is available, they use about 30 times ``shard_bytes`` of memory instead.

    Texts are never truncated, and null text is treated as empty. Rows are deduplicated by id, keeping
    the text that sorts last. Rows with a null id are excluded from matching and returned intact.
    Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise InvalidOptionsError(f"The window must be 1 to {MAX_DEPTH} bytes.")
    texts = select_unique_texts(docs).selectExpr("doc_id", "binary(text) AS data")
    doc_spans = broadcast_if_small(
        _find_repeats_per_document(texts, _BYTE_UNIT, window, shard_bytes, memory)
    )
    return map_batches(
        texts.join(doc_spans, "doc_id", "left"),
        lambda batch: rows_to_columns(
            (doc_id, *_remove_spans(*fields, window))
            for doc_id, *fields in batch_to_rows(batch)
        ),
        "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary",
    )


def find_repeated_passages(
    docs: DataFrame,
    window: int = 51,
    shard_words: int = 1024 * 1024,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Find every repeated passage of at least ``window`` words, regardless of its length in bytes.

    Returns ``doc_id`` and the maximal zero-based word ranges as ``passages``. Documents without
    repeats are omitted. Words are compared by a case-sensitive 63-bit hash, ignoring the whitespace
    between them. Matching, ``memory`` and edge cases behave as in ``remove_repeated_bytes``.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise InvalidOptionsError(f"The window must be 1 to {MAX_DEPTH} words.")
    texts = select_unique_texts(docs).selectExpr("doc_id", "binary(text) AS data")
    return map_batches(
        _find_repeats_per_document(texts, _WORD_UNIT, window, shard_words, memory),
        lambda batch: rows_to_columns(
            (doc_id, list(zip(*_covered_ranges(*spans, window))))
            for doc_id, *spans in batch_to_rows(batch)
        ),
        "doc_id long, passages array<struct<start int, end int>>",
    )


def _find_repeats_per_document(
    texts: DataFrame,
    unit: _TextUnit,
    window: int,
    shard_size: int,
    memory: MemoryBudget,
) -> DataFrame:
    """Return a staged DataFrame of span ``start`` and ``end`` arrays for each document with repeated windows."""
    spark = texts.sparkSession
    shared_dir_url = urlsplit(get_shared_dir(spark))
    if (
        memory.folder is None
        and urlsplit(spark.sparkContext.getCheckpointDir()).scheme == "file"
    ):
        memory = replace(memory, folder=shared_dir_url.path)
    fragments = texts.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "0 AS start", "data"
    )
    with shuffles_released(spark):
        spans = _find_repeated_spans(
            texts,
            fragments,
            _Cutter(unit, window, math.ceil(window / 4)),
            shard_size,
            memory,
        )
        return stage(
            _merge_adjacent_spans(spans, lit(0)).select(
                "doc_id", "firsts.start", "lasts.end"
            )
        )


def _find_repeated_spans(
    texts: DataFrame,
    fragments: DataFrame,
    segmenter: "_Cutter",
    shard_size: int,
    memory: MemoryBudget,
) -> DataFrame:
    """Find spans of repeated windows in ``fragments``, each holding the ``data`` at offset ``start`` of a row in ``texts``."""
    spark = texts.sparkSession
    unit = segmenter.unit
    window = segmenter.window
    eligible_fragments = fragments.filter(length("data") >= window)
    segments = stage(
        map_batches(
            eligible_fragments, segmenter, f"{_SPAN_SCHEMA}, anchor long, digest binary"
        )
    )
    repeated_anchors = segments.groupBy("anchor").count().filter("count > 1")
    candidates = stage(
        skew_aware_join(segments, repeated_anchors, ["anchor"], "semi", "count")
    )

    first_occurrence = F.min(struct("doc_id", "start", "end")).alias("first")
    distinct_segments = stage(
        candidates.groupBy("anchor", "digest").agg(
            count("*").alias("copies"), first_occurrence
        )
    )
    spans = skew_aware_join(
        candidates,
        distinct_segments.filter("copies > 1").select("digest", "copies"),
        ["digest"],
        "semi",
        "copies",
    )
    spans = spans.select("doc_id", "start", "end")

    load = F.sum(col("first.end") - col("first.start") + window).alias("load")
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        count("*").alias("rivals"), load, F.min("first").alias("origin")
    )
    fits_shard = (col("load") <= shard_size // 8) | lit(segmenter.anchor == window)
    shard_key = when(fits_shard, _anchor_range(segmenter, shard_size))
    anchor_routes = anchor_stats.filter("rivals > 1").select(
        "anchor", "rivals", shard_key.alias("route")
    )
    routed_segments = skew_aware_join(
        distinct_segments, anchor_routes, ["anchor"], frequency="rivals"
    ).select("first.*", "route")
    merged_spans = stage(_merge_adjacent_spans(routed_segments, col("route")))

    size_expr = f"lasts[at].end - first.start + {window - 1}"
    sizes = merged_spans.selectExpr(
        f"inline(transform(firsts, (first, at) -> (isnull(first.route), {size_expr}))) (is_hot, size)"
    )
    size_by_hot_flag = dict(sizes.groupBy("is_hot").sum("size").collect())
    slice_expr = f"(first.start, {unit.part.format(start='first.start + 1', size=size_expr)} AS data, first.route)"
    slices = texts.join(broadcast_if_small(merged_spans), "doc_id").withColumn(
        "units", expr(unit.split)
    )
    slices = slices.selectExpr(
        "doc_id", f"inline(transform(firsts, (first, at) -> {slice_expr}))"
    )
    if False in size_by_hot_flag:
        num_shards = max(
            math.ceil(size_by_hot_flag[False] / shard_size),
            spark.sparkContext.defaultParallelism,
        )
        partitioned = slices.filter("route IS NOT NULL").repartition(
            num_shards, "route"
        )
        output_schema = arrow_schema(_SPAN_SCHEMA)
        spans = spans.union(
            partitioned.mapInArrow(
                lambda shard: _find_shard_repeats(
                    shard, unit, window, memory, output_schema
                ),
                _SPAN_SCHEMA,
            )
        )
    if True in size_by_hot_flag:
        hot_fragments = stage(
            slices.filter("route IS NULL")
            .drop("route")
            .repartition(get_shuffle_parallelism(spark), "doc_id")
        )
        finer_segmenter = _Cutter(
            unit, window, window - (window - segmenter.anchor) // 8
        )
        spans = spans.union(
            _find_repeated_spans(
                texts, hot_fragments, finer_segmenter, shard_size, memory
            )
        )
    return spans


def _anchor_range(segmenter: "_Cutter", shard_size: int) -> Column:
    """Build a shard key from the text range where an anchor first occurs. Anchors with more data get narrower ranges."""
    spacing = (segmenter.window - segmenter.anchor) / 2 + 1
    exponent_expr = f"greatest(0, least({_RANGE_EXPONENT}, floor(log(4, {spacing * shard_size / 16} / load))))"
    return expr(
        f"xxhash64(origin.doc_id, {exponent_expr}, shiftright(origin.start, int(2 * {exponent_expr})))"
    )


def _merge_adjacent_spans(spans: DataFrame, shard_key: Column) -> DataFrame:
    """Group each document's contiguous spans by shard key, returning the bounds of each run in ``firsts`` and ``lasts``."""
    span = struct(shard_key.alias("route"), "start", "end")
    sorted_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )

    def is_boundary(i: Column) -> Column:
        previous = get("spans", i - 1)
        current = get("spans", i)
        return ~(
            previous["route"].eqNullSafe(current["route"])
            & previous["end"].eqNullSafe(current["start"])
        )

    first_spans = F.filter("spans", lambda _, i: is_boundary(i))
    last_spans = F.filter("spans", lambda _, i: is_boundary(i + 1))
    return sorted_spans.select(
        "doc_id", first_spans.alias("firsts"), last_spans.alias("lasts")
    )


class _Cutter:
    """Splits fragments at least one window long into segments, so that each window belongs to exactly one segment."""

    def __init__(self, unit: _TextUnit, window: int, anchor_length: int) -> None:
        self.unit = unit
        self.window = window
        self.anchor = anchor_length
        self._powers = None

    def __call__(self, batch: pa.RecordBatch) -> list:
        if self._powers is None:
            bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
            self._powers = np.cumprod(
                bases.repeat(_CHUNK_WINDOWS + self.window, axis=1), axis=1
            )
        columns, digests = [], []
        for (doc_id, offset), data in zip(
            batch_to_rows(batch.select(["doc_id", "start"])),
            self.unit.symbols(batch["data"]),
        ):
            for chunk_start in range(0, len(data) - self.window + 1, _CHUNK_WINDOWS):
                chunk = data[
                    chunk_start : chunk_start + _CHUNK_WINDOWS + self.window - 1
                ]
                starts, ends, anchors = self._segments(chunk)
                columns.append(
                    (
                        np.full(len(starts), doc_id),
                        starts + offset + chunk_start,
                        ends + offset + chunk_start,
                        anchors,
                    )
                )
                view, bounds = memoryview(chunk), zip(
                    starts.tolist(), (ends + self.window - 1).tolist()
                )
                digests += [
                    xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds
                ]
        return [*map(np.concatenate, zip(*columns)), digests] if columns else []

    def _segments(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (powers, inverse_powers), num_candidates = (
            self._powers,
            self.window - self.anchor + 1,
        )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[self.anchor :] - prefix_sums[: -self.anchor]
        ) * inverse_powers[: len(prefix_sums) - self.anchor]

        # Compute the sliding-window minimum hash by doubling the width at each step. Ties go to the leftmost position.
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.flatnonzero(run_start_mask(minima))
        ends = np.append(starts[1:], len(minima))
        return starts, ends, hashes[minima[starts] % 2**_POSITION_BITS].view(np.int64)


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch],
    unit: _TextUnit,
    window: int,
    memory: MemoryBudget,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur more than once among a shard's segments."""
    with memory.spill_file() as text_file, memory.spill_file() as segment_file:
        for batch in batches:
            for (doc_id, start), data in zip(
                batch_to_rows(batch.select(["doc_id", "start"])),
                unit.symbols(batch["data"]),
            ):
                text_file.write(
                    np.append(data + unit.kind(_FIRST_SYMBOL), unit.kind(_GAP))
                )
                segment_file.write(
                    np.array((doc_id, start, len(data)), _SEGMENT_DTYPE).tobytes()
                )
        if not text_file.tell():
            return
        text_file.write(np.zeros(1, unit.kind))
        text = memory.content(text_file, unit.kind)
        segments = memory.content(segment_file, _SEGMENT_DTYPE)

    is_repeated = unit.search(text, window, memory)
    block_start = 0
    for block in np.array_split(
        segments, min(len(segments), len(text) // memory.block + 1)
    ):
        offsets = np.cumsum(block["size"] + 1) - block["size"] - 1
        block_length = int(offsets[-1] + block["size"][-1] + 1)
        positions = np.flatnonzero(
            is_repeated[block_start : block_start + block_length]
        )
        segment_indices = offsets.searchsorted(positions, "right") - 1
        # Discard matches that cross the separator into the next segment.
        positions = positions[
            positions + window <= (offsets + block["size"])[segment_indices]
        ]
        starts, ends = merge_ranges(positions, positions + 1)
        segment_indices = offsets.searchsorted(starts, "right") - 1
        shifts = (block["start"] - offsets)[segment_indices]
        yield record_batch(
            [block["doc_id"][segment_indices], starts + shifts, ends + shifts], schema
        )
        block_start += block_length


def _covered_ranges(starts: list[int], ends: list[int], window: int) -> list[list[int]]:
    """Return the starts and ends of the maximal ranges covered by the spans' windows."""
    return [
        bounds.tolist()
        for bounds in merge_ranges(np.array(starts), np.array(ends) + window - 1)
    ]


def _remove_spans(
    data: bytes, starts: list[int] | None, ends: list[int] | None, window: int
) -> tuple[int, list, bytes]:
    """Return the original byte count, the ranges covered by the spans' windows, and the remaining bytes."""
    if not starts:
        return len(data), [], data
    starts, ends = _covered_ranges(starts, ends, window)
    return (
        len(data),
        list(zip(starts, ends)),
        b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])),
    )
