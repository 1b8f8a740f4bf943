"""Corpus-wide deduplication of sentence spans.

Spans come from a sliding window over each document's sentences. Only their 128-bit hashes are
shuffled, and only once. To limit skew, duplicates within a batch are resolved before the shuffle,
so even a passage shared by a third of all documents sends just one row per batch to its task.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, row_number, sort_array

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import (
    rows_to_columns,
    map_batches,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    batch_to_rows,
    run_start_mask,
)
from wattsite.llm.corpus import select_unique_texts
from wattsite.operators.staging import broadcast_if_small, shuffles_released

# A sentence ends at a newline, a full-width terminator, or a terminator and optional closing quotes before whitespace.
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]{0,3}\s+|[\n。！？]\s*""")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds a sentence span must meet to be treated as a duplicate.

    A span needs at least ``sentences`` sentences and ``min_words`` words, since a few very short
    sentences can repeat by chance. A span of at least ``long_words`` words qualifies with fewer sentences.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise InvalidOptionsError(
                "A span needs at least one sentence and one word."
            )

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying spans that start or end at each sentence. Together they cover all longer ones."""
        count = len(word_counts)
        backward = (
            (count - end, count - start)
            for start, end in self._forward(word_counts[::-1])
        )
        return sorted({*self._forward(word_counts), *backward})

    def _forward(self, word_counts: list[int]) -> list[tuple[int, int]]:
        offsets = lengths_to_offsets(word_counts)
        candidate_ends = np.maximum(
            np.arange(len(offsets)) + self.sentences,
            offsets.searchsorted(offsets + self.min_words),
        )
        ends = np.minimum(
            candidate_ends, offsets.searchsorted(offsets + self.long_words)
        )
        return list(enumerate(ends[ends < len(offsets)].tolist()))


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate sentence spans that satisfy ``rule``, keeping the first by ``doc_id`` and then position.

    Returns ``doc_id``, the remaining ``text``, the sentence counts ``n_sentences`` and ``n_removed``,
    and the ``removed`` character ranges. Comparison ignores case and whitespace, and a sentence is
    removed together with its trailing whitespace. The remaining text is unchanged.

    Texts are processed in full, and null text is treated as empty. Rows with the same id are
    deduplicated, keeping the text that sorts last. Rows with a null id are excluded from comparison
    and returned intact. Empty input returns no rows, and other columns are ignored.
    """
    unique_docs = select_unique_texts(docs)
    schema = "high long, low long, doc_id long, number int, is_echo boolean"
    spans = map_batches(
        unique_docs.filter("doc_id IS NOT NULL"),
        lambda batch: _hash_spans(batch, rule),
        schema,
    )
    occurrence = row_number().over(Window.partitionBy("high", "low").orderBy("doc_id"))
    duplicates = spans.withColumn("occurrence", occurrence).filter(
        "is_echo OR occurrence > 1"
    )
    # A document's duplicate spans are usually consecutive, so store only the first and last index of each run.
    duplicate_runs = (
        duplicates.groupBy("doc_id")
        .agg(sort_array(collect_list("number")).alias("numbers"))
        .selectExpr(
            "doc_id",
            "filter(numbers, (number, at) -> NOT get(numbers, at - 1) <=> number - 1) AS firsts",
            "filter(numbers, (number, at) -> NOT get(numbers, at + 1) <=> number + 1) AS lasts",
        )
    )
    with shuffles_released(docs.sparkSession):
        runs_by_doc = broadcast_if_small(duplicate_runs)
    return map_batches(
        unique_docs.join(runs_by_doc, "doc_id", "left"),
        lambda batch: rows_to_columns(
            (doc_id, *_remove_spans(*fields, rule))
            for doc_id, *fields in batch_to_rows(batch)
        ),
        "doc_id long, text string, n_sentences long, n_removed long, removed array<struct<start int, end int>>",
    )


def sentence_bounds(text: str) -> list[int]:
    """Return each sentence's start offset, followed by the text length. Leading whitespace is skipped."""
    first_start = len(text) - len(text.lstrip())
    bounds = [
        first_start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, first_start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _tokenize_sentences(text: str, bounds: list[int]) -> list[list[str]]:
    return [
        text[start:end].casefold().split() for start, end in zip(bounds, bounds[1:])
    ]


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> list:
    """Hash the spans in a batch, producing one row per span.

    In-batch duplicates (``is_echo``) are keyed by document id and span index instead of by hash.
    """
    batch = batch.sort_by("doc_id")
    digests, counts = [], []
    for text in batch["text"].to_pylist():
        words = _tokenize_sentences(text, sentence_bounds(text))
        sentences, spans = [
            " ".join(sentence).encode() for sentence in words
        ], rule.spans([*map(len, words)])
        digests += [
            xxhash.xxh3_128_digest(b"\n".join(sentences[start:end]))
            for start, end in spans
        ]
        counts.append(len(spans))
    doc_ids = batch["doc_id"].to_numpy().repeat(counts)
    span_indices = concat_ranges(np.zeros(len(counts), np.int64), counts)
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    codes = pc.dictionary_encode(pa.array(digests, pa.binary())).indices.to_numpy()
    is_duplicate = ~run_start_mask(np.maximum.accumulate(codes))
    return [
        np.where(is_duplicate, doc_ids, high),
        np.where(is_duplicate, span_indices, low),
        doc_ids,
        span_indices,
        is_duplicate,
    ]


def _remove_spans(
    text: str,
    first_indices: list[int] | None,
    last_indices: list[int] | None,
    rule: SpanRule,
) -> tuple:
    """Remove the given runs of spans and return (text, sentence count, removed sentence count, removed ranges)."""
    bounds = sentence_bounds(text)
    if not first_indices:
        return text, len(bounds) - 1, 0, []
    spans = np.array(rule.spans([*map(len, _tokenize_sentences(text, bounds))]))
    starts, ends = merge_ranges(
        *spans[
            concat_ranges(
                np.array(first_indices), np.subtract(last_indices, first_indices) + 1
            )
        ].T
    )
    removed = [(bounds[start], bounds[end]) for start, end in zip(starts, ends)]
    offsets = [
        0,
        *(offset for char_range in removed for offset in char_range),
        len(text),
    ]
    remaining_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining_text, len(bounds) - 1, int((ends - starts).sum()), removed
