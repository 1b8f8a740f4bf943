"""Running NumPy and Arrow code over a partition, a bounded batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattsite.session import limit_arrow_batch_size

BATCH_BYTES = 2 * 1024 * 1024


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy arrays or Arrow arrays as a batch of exactly this schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Turn batches of about ``batch_bytes`` into the columns of ``schema``.

    A row is never split, so a batch is larger if one row is. ``work`` gets no empty batch, and
    may return no columns at all for no rows.
    """
    target = arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _split_batch(batch, batch_bytes):
                if columns := work(part):
                    yield record_batch(columns, target)

    return _map_in_arrow(rows, run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """``map_batches`` after a shuffle that brings all rows with the same integer ``key`` into one batch.

    ``work`` also gets the ``offsets_of`` the batch's groups, which the caller must keep small.
    """
    target = arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _align_batches_to_groups(
            (part for batch in batches for part in _split_batch(batch, BATCH_BYTES)),
            key,
        ):
            bounds = np.append(
                np.flatnonzero(run_start_mask(groups[key].to_numpy())), len(groups)
            )
            if columns := work(groups, bounds):
                yield record_batch(columns, target)

    return _map_in_arrow(rows.repartition(key).sortWithinPartitions(key), run, schema)


def _map_in_arrow(
    rows: DataFrame, run: Callable, schema: StructType | str
) -> DataFrame:
    """A Python worker outlives its task, so it gives back to the system what its allocators would keep."""

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run_and_release, schema)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, with the last group of each batch held back until it is complete."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(keys.searchsorted(keys[-1]))
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def _split_batch(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > limit:
        half = len(batch) // 2
        yield from _split_batch(batch.slice(0, half), limit)
        yield from _split_batch(batch.slice(half), limit)
    elif len(batch):
        yield batch


def batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[Sequence]) -> list[list]:
    return [list(column) for column in zip(*rows)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before them."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as sorted ranges that neither overlap nor touch."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


class Words(NamedTuple):
    """The words of many texts in one flat array. Text ``i`` has those from ``offsets[i]`` on."""

    flat: pa.StringArray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        encoded = pc.dictionary_encode(self.flat)
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return Words(
        flat.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ],
    )


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lower-case runs of letters and digits, so that case and punctuation do not count."""
    lower = pc.utf8_lower(
        pc.replace_substring_regex(
            texts.cast(pa.string()), r"[^\pL\pM\pN\x00-\x7F]", " "
        )
    )
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    )
    _, offsets, data = lower.buffers()
    spaced = pa.py_buffer(data.to_pybytes().translate(table))
    return split_words(pa.StringArray.from_buffers(len(lower), offsets, spaced))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element is appended to each."""
    return mix(prefixes * 0x9E3779B97F4A7C15 + following)
