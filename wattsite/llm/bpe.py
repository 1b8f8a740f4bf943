"""Byte-pair encoding (BPE) and decoding using batched merge rounds.

The symbols of all uncached words in a batch are stored in one flat array. Each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys, and merges all its occurrences
in that word. Fully merged words are removed from the array. No shuffle is required.

Each input row produces one output row, including duplicates and rows with a null id. A null text or
token list is treated as empty. Texts are never truncated or padded. Special tokens are not added,
but any that appear literally in a text are encoded with their own id. When identical pairs overlap,
the leftmost is merged. Empty input produces no rows, and extra columns are ignored.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from wattsite.llm.batches import map_batches, lengths_to_offsets, run_start_mask
from wattsite.llm.corpus import select_texts
from wattsite.llm.tokenizer_file import BpeTokenizer, MergeTable

_NO_MERGE = np.iinfo(np.int32).max
# Per-task cache limit for encoded chunks. Frequent chunks appear early, so no eviction is needed.
_CACHE_BYTES = 24 * 1024 * 1024
_CACHE_ENTRY_BYTES = 160
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def encode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize the full text of each document and return ``doc_id`` and ``token_ids``."""
    encoder = _Encoder(tokenizer)
    return map_batches(
        select_texts(docs_df),
        lambda batch: [batch["doc_id"], encoder(batch["text"])],
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and the ``decoded`` text. Null and unknown token ids are skipped."""
    decoder = _Decoder(tokenizer)
    valid_ids = F.filter(
        "token_ids",
        lambda token_id: token_id.between(0, len(tokenizer.decoded_tokens) - 1),
    )
    tokens_df = encoded_df.select(
        col("doc_id").cast("long"),
        coalesce(valid_ids, array()).cast("array<int>").alias("ids"),
    )
    return map_batches(
        tokens_df,
        lambda batch: [batch["doc_id"], decoder(batch["ids"])],
        "doc_id long, decoded string",
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded`` (the text as a model sees it) in a single pass."""
    encoder = _Encoder(tokenizer)
    decoder = _Decoder(tokenizer)

    def round_trip(batch: pa.RecordBatch) -> list:
        token_ids = encoder(batch["text"])
        return [batch["doc_id"], token_ids, decoder(token_ids)]

    return map_batches(
        select_texts(docs_df),
        round_trip,
        "doc_id long, token_ids array<int>, decoded string",
    )


def merge_words(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words and return a flat array of token ids with per-word offsets."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    last_byte_positions = lengths_to_offsets(lengths)[1:] - 1
    symbols = table.byte_ids[data]
    symbols[last_byte_positions] = table.final_byte_ids[data[last_byte_positions]]
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    ranks = _pair_ranks(symbols, word_indices, np.arange(len(symbols)), table)

    finished = [(symbols[:0], word_indices[:0])]
    while len(symbols):
        word_starts = np.flatnonzero(run_start_mask(word_indices))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(ranks)),
        )
        is_active = min_ranks != _NO_MERGE
        finished.append((symbols[~is_active], word_indices[~is_active]))

        merge_positions = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_positions] = table.merged_ids[ranks[merge_positions]]
        is_active[merge_positions + 1] = False
        # Only the pairs on either side of a merged symbol need their ranks recomputed.
        changed = np.zeros(len(symbols), bool)
        changed[merge_positions] = changed[merge_positions - 1] = True
        symbols = symbols[is_active]
        word_indices = word_indices[is_active]
        ranks = ranks[is_active]
        changed = np.flatnonzero(changed[is_active])
        ranks[changed] = _pair_ranks(symbols, word_indices, changed, table)

    symbols, word_indices = (np.concatenate(arrays) for arrays in zip(*finished))
    return symbols[np.argsort(word_indices, kind="stable")], lengths_to_offsets(
        np.bincount(word_indices, minlength=len(words))
    )


def _pair_ranks(
    symbols: np.ndarray,
    word_indices: np.ndarray,
    positions: np.ndarray,
    table: MergeTable,
) -> np.ndarray:
    """Look up the merge rank of each symbol at ``positions`` paired with the next symbol in the same word."""
    next_positions = np.minimum(positions + 1, len(symbols) - 1)
    keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
    key_indices = np.minimum(
        np.searchsorted(table.pair_keys, keys), len(table.pair_keys) - 1
    )
    can_merge = (
        (next_positions > positions)
        & (word_indices[positions] == word_indices[next_positions])
        & (table.pair_keys[key_indices] == keys)
    )
    return np.where(can_merge, table.pair_ranks[key_indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaa", by keeping every other one starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _split_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space that precedes a word, since no token crosses that boundary.

    Return the chunks and the index of each text's first chunk.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    spaces = np.flatnonzero(data[:-1] == 32)
    precedes_word = (data[spaces + 1] > 32) & ~np.isin(
        data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[precedes_word]] = is_boundary[text_offsets - text_offsets[0]] = (
        True
    )
    chunk_offsets = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    ), np.searchsorted(chunk_offsets, text_offsets)


class _Encoder:
    """Encodes batches of texts, caching encoded chunks per task to avoid repeating merges."""

    def __init__(self, tokenizer: BpeTokenizer) -> None:
        self._split = tokenizer.split
        self._merges = tokenizer.merges
        self._special_ids = tokenizer.special_ids
        special_tokens = sorted(tokenizer.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, first_chunk_indices = _split_chunks(texts)
        dict_encoded = pc.dictionary_encode(chunks)
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        new_entries = self._merge(
            [chunk for chunk in unique_chunks if chunk not in self._known]
        )
        if self._known_bytes < _CACHE_BYTES:
            self._known |= new_entries
            self._known_bytes += 2 * sum(
                map(len, new_entries.values())
            ) + _CACHE_ENTRY_BYTES * len(new_entries)

        packed_ids = [
            new_entries[chunk] if chunk in new_entries else self._known[chunk]
            for chunk in unique_chunks
        ]
        packed_ids = pa.array(packed_ids, pa.binary()).take(dict_encoded.indices)
        offsets = lengths_to_offsets(pc.binary_length(packed_ids).to_numpy() // 4)
        token_ids = np.frombuffer(packed_ids.buffers()[2], np.int32, offsets[-1])
        return pa.ListArray.from_arrays(
            offsets[first_chunk_indices].astype(np.int32), token_ids
        )

    def _merge(self, chunks: list[str]) -> dict[str, bytes]:
        """Encode all chunks in one batch and map each chunk to its token ids, packed as 32-bit integers."""
        words, counts, special_tokens = [], [], []
        for chunk in chunks:
            previous_count = len(words) + len(special_tokens)
            for part in self._special.split(chunk):
                if part in self._special_ids:
                    special_tokens.append((len(words), self._special_ids[part]))
                else:
                    words += self._split(part)
            counts.append(len(words) + len(special_tokens) - previous_count)

        token_ids, offsets = merge_words(words, self._merges)
        special_positions, special_ids = (
            np.array(special_tokens, np.int64).reshape(-1, 2).T
        )
        packed_ids = np.insert(
            token_ids, offsets[special_positions], special_ids
        ).tobytes()
        byte_offsets = (
            4
            * lengths_to_offsets(np.insert(np.diff(offsets), special_positions, 1))[
                lengths_to_offsets(counts)
            ]
        ).tolist()
        return dict(
            zip(
                chunks,
                (
                    packed_ids[start:end]
                    for start, end in zip(byte_offsets, byte_offsets[1:])
                ),
            )
        )


class _Decoder:
    def __init__(self, tokenizer: BpeTokenizer) -> None:
        self._tokens = pa.array(
            [token or b"" for token in tokenizer.decoded_tokens], pa.binary()
        )
        self._separator = tokenizer.separator

    def __call__(self, token_ids: pa.ListArray) -> list[str]:
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy()).astype(
            np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(token_ids.flatten())),
            self._separator,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]
