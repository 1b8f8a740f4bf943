"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of each order. The weights are bucketed by the frequency of each of the token's contexts, and are
learned by expectation-maximisation on leave-one-out counts. Each training document is held out in
turn by subtracting its own counts from the totals, so all training tokens contribute.

The model stays distributed and is never pruned. Documents are packed into blocks of token hashes,
and each block looks up the global counts of only its own n-grams (see ``shared_counts``).
N-grams are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import (
    extend_hashes,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)
from wattsite.llm.shared_counts import (
    CountTable,
    pack,
    pack_sorted,
    compute_total_counts,
    unpack,
    unpack_sorted,
)
from wattsite.operators.staging import shuffles_released, size_of, stage
from wattsite.session import get_shuffle_parallelism

# Sentinel hashes for the start-of-text and end-of-text markers.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# The minimum context count of each frequency class. Class 0 is for unseen contexts.
CONTEXT_COUNT_BOUNDS = np.array([1, 2, 3, 5, 9, 17, 65, 257, 4097, 65537])

_BLOCK_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths binary, vocabulary binary, tokens binary"
_EM_ITERATIONS = 200
_EM_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Mixture:
    """Interpolation parameters. ``weights[bucket]`` holds the uniform weight, then one weight per order from 1 up."""

    train_tokens: int
    vocabulary: int
    weights: np.ndarray


class ScoredCorpus(NamedTuple):
    scores: DataFrame
    mixture: Mixture


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 6 * 1024 * 1024,
    fan_out: int = 1024,
) -> ScoredCorpus:
    """Train on the documents for which ``held_out`` is not true, then score all documents.

    Tokens are the ASCII-lowercased words plus an end marker. The output columns are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10
    probability under add-one unigrams), ``score`` (the same under the model) and ``perplexity``.
    ``deleted_score`` is the score excluding the document's own counts, which makes training
    documents comparable with held-out ones.

    Every input row is a document, even if it is a duplicate or has no id. Texts are never
    truncated; a null text is treated as empty and has only the end marker. Without training data,
    every score is 0. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= order <= 4:
        raise InvalidOptionsError("The order of the language model must be 1 to 4.")
    texts = docs.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        coalesce("text", lit("")).alias("text"),
    )
    with shuffles_released(docs.sparkSession):
        # Staging materializes the blocks and their ids, so the totals still match them after a retry.
        packed = map_batches(texts, _pack_block, _BLOCK_SCHEMA, block_bytes)
        blocks = stage(
            packed.withColumns(
                {"scope": lit(0), "member": monotonically_increasing_id()}
            )
        )
        with_totals = blocks.repartition(
            get_shuffle_parallelism(docs.sparkSession), "member"
        )
        # Each order uses a separate shuffle, which is released before the next one is written.
        for n in range(1, order + 1):
            totals = compute_total_counts(
                blocks,
                lambda row, n=n: _TokenBlock(row, n).table(),
                size_of(blocks).rows,
                fan_out,
            )
            with_totals = with_totals.join(
                stage(totals.selectExpr("member", f"totals AS totals{n}")).hint(
                    "merge"
                ),
                "member",
            )
        mixture = _fit_mixture(with_totals, order)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scores = _map_blocks(
        with_totals,
        lambda block: block.scores(mixture),
        order,
        f"{schema}, deleted_score double",
    )
    return ScoredCorpus(
        scores.withColumn("perplexity", expr("power(10, -score / n_tokens)")), mixture
    )


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Fit the per-bucket mixture weights that maximise the likelihood of held-out tokens.

    Row ``i`` represents ``counts[i]`` tokens with component probabilities ``estimates[i]``. An
    order with an unseen context gets zero weight; the other components share a pseudocount of one.
    """
    num_classes = len(CONTEXT_COUNT_BOUNDS) + 1
    active_mask = np.ones((num_classes ** (order - 1), order + 1))
    for context_idx in range(order - 1):
        active_mask[:, 2 + context_idx] = (
            np.arange(len(active_mask)) // num_classes**context_idx % num_classes > 0
        )
    prior = weights = active_mask / active_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_ITERATIONS):
        joint = weights[buckets] * estimates
        soft_counts = joint * (counts / joint.sum(axis=1))[:, None]
        expected = prior + np.column_stack(
            [np.bincount(buckets, column, len(active_mask)) for column in soft_counts.T]
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_mixture(blocks: DataFrame, order: int) -> Mixture:
    """Collect held-out counts to the driver and fit the mixture. The cell count grows only with log corpus size."""
    sum_columns = ["tokens", "new_words", *(f"estimate{n}" for n in range(order))]
    schema = ", ".join(
        ["cell long, bucket long", *(f"{name} double" for name in sum_columns)]
    )
    partial_sums = _map_blocks(
        blocks, lambda block: block.held_out_counts(), order, schema
    )
    cells = (
        partial_sums.groupBy("cell", "bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .toArrow()
    )
    _, buckets, counts, new_words, *sums = (
        column.to_numpy() for column in cells.sort_by("cell").columns
    )

    num_tokens = round(counts.sum())
    vocab_size = round(new_words.sum())
    estimates = (
        np.column_stack(
            [counts / (vocab_size + 1), sums[0] / max(num_tokens, 1), *sums[1:]]
        )
        / counts[:, None]
    )
    return Mixture(
        num_tokens, vocab_size, fit_weights(buckets, estimates, counts, order)
    )


def _pack_block(batch: pa.RecordBatch) -> list:
    words = split_words(pc.ascii_lower(batch["text"]))
    vocabulary, token_ids = np.unique(
        np.insert(words.hashes(), words.offsets[1:], _END), return_inverse=True
    )
    packed = pack(np.diff(words.offsets) + 1), pack_sorted(vocabulary), pack(token_ids)
    return [
        [value]
        for value in (
            batch["doc_id"].to_pylist(),
            batch["held_out"].to_pylist(),
            *packed,
        )
    ]


def _map_blocks(blocks: DataFrame, func, order: int, schema: str) -> DataFrame:
    return map_batches(
        blocks,
        lambda batch: func(_TokenBlock(batch.to_pylist()[0], order)),
        schema,
        batch_bytes=0,
    )


def _assign_buckets(context_counts: list[np.ndarray], num_tokens: int) -> np.ndarray:
    buckets = np.zeros(num_tokens, np.int64)
    for counts in reversed(context_counts):
        buckets = buckets * (
            len(CONTEXT_COUNT_BOUNDS) + 1
        ) + CONTEXT_COUNT_BOUNDS.searchsorted(counts, "right")
    return buckets


class _TokenBlock:
    """Documents flattened into one array, each as a start marker followed by its tokens.

    N-grams are indexed by their end position and left-padded with start markers. The start marker
    itself counts as an n-gram of every order, so a context's count is found at the previous position.
    """

    def __init__(self, row: dict, order: int) -> None:
        self._row, self._order = row, order
        self._lengths = unpack(row["lengths"]).astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1]
        self._owners = np.repeat(
            np.arange(len(self._starts), dtype=np.int32), self._lengths + 1
        )
        self._trains = ~np.array(row["held_out"])[self._owners]
        self._tokens = np.delete(
            np.arange(len(self._owners), dtype=np.int32), self._starts
        )

    def _grams(self) -> np.ndarray:
        """Return the n-gram hashes, indexed by order and position."""
        ngrams = np.full((self._order, len(self._owners)), _START)
        ngrams[0, self._tokens] = unpack_sorted(self._row["vocabulary"])[
            unpack(self._row["tokens"])
        ]
        for lower_order, higher_order in zip(ngrams, ngrams[1:]):
            higher_order[1:] = extend_hashes(lower_order[:-1], ngrams[0, 1:])
            higher_order[self._starts] = extend_hashes(
                lower_order[self._starts], _START
            )
        return ngrams

    def table(self) -> CountTable:
        """Return the block's highest-order n-grams with their counts in its training documents."""
        ngrams = self._grams()[-1]
        keys, counts = np.unique(ngrams, return_counts=True)
        held_out_counts = np.bincount(
            keys.searchsorted(np.sort(ngrams[~self._trains])), minlength=len(keys)
        )
        return CountTable(keys, counts - held_out_counts)

    def _counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's total and leave-one-document-out training counts, indexed by order and position."""
        all_ngrams = self._grams()
        total = all_ngrams.view(np.int64)
        leave_one_out = np.empty(all_ngrams.shape, np.int64)
        for n, ngrams in enumerate(all_ngrams):
            sort_idx = ngrams.argsort()
            ranks = np.cumsum(run_start_mask(ngrams[sort_idx])) - 1
            # Break ties by position so that equal n-grams from the same document are adjacent.
            sort_idx = np.sort(ranks << 32 | sort_idx) & 0xFFFFFFFF
            group_ids = np.cumsum(
                run_start_mask(ranks) | run_start_mask(self._owners[sort_idx])
            )
            global_counts = unpack(self._row[f"totals{n + 1}"]).view(np.int64)[ranks]
            total[n, sort_idx] = global_counts
            leave_one_out[n, sort_idx] = (
                global_counts
                - np.bincount(group_ids)[group_ids] * self._trains[sort_idx]
            )
        return total, leave_one_out

    def _estimates(
        self, counts: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return buckets and per-order estimates for the tokens at ``positions``. Unigram estimates are raw counts."""
        context_counts = [lower_order[positions - 1] for lower_order in counts[:-1]]
        ngram_probs = [
            count[positions] / np.maximum(total, 1)
            for count, total in zip(counts[1:], context_counts)
        ]
        return _assign_buckets(context_counts, len(positions)), [
            counts[0, positions].astype(float),
            *ngram_probs,
        ]

    def held_out_counts(self) -> list:
        """Aggregate the training tokens into cells keyed by bucket and the binary exponent of each estimate."""
        total, leave_one_out = self._counts()
        positions = self._tokens[self._trains[self._tokens]]
        cells, estimates = self._estimates(leave_one_out, positions)
        for estimate in estimates:
            cells = cells << 7 | np.where(estimate > 0, np.frexp(estimate)[1] + 64, 0)
        encoded = pc.dictionary_encode(pa.array(cells))
        cells = encoded.dictionary.to_numpy()
        cell_idx = encoded.indices.to_numpy()
        # Weighting occurrences by 1 / count makes each distinct word add one to the vocabulary size.
        sums = [
            np.bincount(cell_idx, values)
            for values in (np.ones(len(positions)), 1 / total[0, positions], *estimates)
        ]
        return [cells, cells >> 7 * self._order, *sums]

    def scores(self, mixture: Mixture) -> list:
        total, leave_one_out = self._counts()

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(self._lengths)[:-1])

        def score(counts: np.ndarray) -> np.ndarray:
            buckets, (word_count, *ngram_probs) = self._estimates(counts, self._tokens)
            uniform = 1 / (mixture.vocabulary + 1)
            estimates = [
                uniform,
                word_count / mixture.train_tokens if mixture.train_tokens else uniform,
                *ngram_probs,
            ]
            return sum_by_document(
                np.log10(
                    sum(w[buckets] * p for w, p in zip(mixture.weights.T, estimates))
                )
            )

        unigram_counts = total[0, self._tokens]
        base_score = sum_by_document(
            np.log10(
                (unigram_counts + 1) / (mixture.train_tokens + mixture.vocabulary + 1)
            )
        )
        num_known = sum_by_document(np.sign(unigram_counts))
        return [
            self._row["doc_ids"],
            self._row["held_out"],
            self._lengths,
            num_known,
            base_score,
            score(total),
            score(leave_one_out),
        ]
