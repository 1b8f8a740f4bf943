"""Executor-side packing of basis values, so Spark shuffles a few bytes per value instead of a full row.

A *piece* holds partial sums and counts per timestamp for one point in one time chunk. A *block* holds
the mean basis of all of a tile's points in one chunk. A ``slot`` is a timestamp's index within its chunk.
Pieces delta-encode their slots as ``steps``, which are mostly 1 and compress very well.
A block is read once for every other tile, so it stays compressed until a task multiplies it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wattsite.market import POINT

PIECE_DTYPES = {
    "steps": np.dtype("<i4"),
    "counts": np.dtype("<i4"),
    "totals": np.dtype("<f8"),
}
BLOCK_COLUMN_TYPES = {"points": "ARRAY<STRING>", "present": "BINARY", "basis": "BINARY"}

_BATCH_ROWS = 200_000
_CODEC = "zstd"


def pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``slot`` and ``basis`` into pieces, grouping by all other columns within each coalesced batch."""
    for batch in _coalesce_batches(batches):
        keys = batch.drop_columns(["slot", "basis"])
        codes = np.array([batch["slot"].to_numpy(), *_codes(keys.columns)])
        sort_indices = np.lexsort(codes)
        has_changed = np.diff(codes[:, sort_indices], prepend=-1) != 0
        cell_starts = np.flatnonzero(has_changed.any(axis=0))
        piece_starts = np.flatnonzero(has_changed[1:].any(axis=0)[cell_starts])
        totals = np.add.reduceat(batch["basis"].to_numpy()[sort_indices], cell_starts)
        slots = codes[0, sort_indices[cell_starts]]
        deltas = np.diff(slots, prepend=0)
        deltas[piece_starts] = slots[piece_starts]
        arrays = deltas, np.diff(cell_starts, append=len(sort_indices)), totals

        pieces = keys.take(sort_indices[cell_starts[piece_starts]])
        for (name, dtype), values in zip(PIECE_DTYPES.items(), arrays):
            offsets = (
                np.append(piece_starts, len(cell_starts)) * dtype.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(dtype))]
            pieces = pieces.append_column(
                name, pa.Array.from_buffers(pa.binary(), len(piece_starts), buffers)
            )
        yield pieces


def pack_block(pieces: pa.Table, width: int) -> pa.Table:
    """Merge a tile's pieces for a chunk of ``width`` timestamps into one row. Pieces with a null point are empty."""
    block = pieces.drop_columns([POINT, *PIECE_DTYPES]).slice(0, 1)
    pieces = pieces.filter(pieces[POINT].is_valid())
    points = pieces[POINT].to_pylist()
    buffers = {name: pieces[name].to_pylist() for name in PIECE_DTYPES}
    deltas, counts, totals = (
        np.frombuffer(b"".join(buffers[name]), dtype)
        for name, dtype in PIECE_DTYPES.items()
    )
    point_offsets = {
        point: row * width for row, point in enumerate(sorted(set(points)))
    }
    lengths = np.array(
        [len(buffer) // deltas.itemsize for buffer in buffers["steps"]], int
    )
    prefix_sums = np.cumsum(deltas, dtype=int)
    slots = prefix_sums - np.repeat(
        (prefix_sums - deltas)[np.cumsum(lengths) - lengths], lengths
    )
    cell_indices = (
        np.repeat(np.array([point_offsets[point] for point in points], int), lengths)
        + slots
    )
    counts, totals = (
        np.bincount(cell_indices, values, len(point_offsets) * width)
        for values in (counts, totals)
    )
    is_present = counts > 0
    compressed_basis = pa.compress(
        (totals[is_present] / counts[is_present]).tobytes(), _CODEC, asbytes=True
    )
    return (
        block.append_column(
            "points", pa.array([list(point_offsets)], pa.list_(pa.string()))
        )
        .append_column("present", pa.array([np.packbits(is_present).tobytes()]))
        .append_column("basis", pa.array([compressed_basis]))
    )


def unpack_block(
    validity_bitmap: bytes, compressed_basis: bytes, shape: tuple[int, int]
) -> np.ndarray:
    """Decode a block into a point-by-slot basis matrix, with NaN for missing values."""
    matrix = np.full(shape, np.nan)
    mask = (
        np.unpackbits(
            np.frombuffer(validity_bitmap, np.uint8), count=matrix.size
        ).reshape(shape)
        > 0
    )
    matrix[mask] = np.frombuffer(
        pa.decompress(
            compressed_basis, np.count_nonzero(mask) * matrix.itemsize, _CODEC
        )
    )
    return matrix


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def _codes(columns: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Yield the dictionary-encoded indices of each column, flattening structs recursively."""
    for column in columns:
        if pa.types.is_struct(column.type):
            yield from _codes(column.flatten())
        else:
            yield column.dictionary_encode("encode").indices.to_numpy()
