"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files, private to one task and deleted when it ends, so a
retried task simply starts from scratch.
"""

import io
import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from wattsite.llm.batches import run_start_mask


@dataclass(frozen=True)
class MemoryBudget:
    """Block size and spill settings for a task.

    Data is processed ``block`` elements at a time. Arrays and queues larger than ``resident_bytes``
    spill to ``folder``, which must be mounted on every executor. Spilling is disabled if it is None.
    """

    block: int = 2**17
    resident_bytes: int = 2**24
    folder: str | None = None

    def holds(self, size: int) -> bool:
        return size <= self.resident_bytes or self.folder is None

    def spill_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def content(self, file: BinaryIO, dtype: np.dtype) -> np.ndarray:
        """Return the contents of a ``spill_file`` as an array that stays valid after the file is closed."""
        return (
            np.asarray(np.memmap(file, dtype, "r"))
            if self.folder
            else np.frombuffer(file.getvalue(), dtype)
        )

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        if self.holds(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with self.spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class SlotQueue:
    """A disk-backed priority queue whose keys are the slots ``0 .. size - 1``, each pushed once.

    Entries are non-negative 64-bit integers. Only the current block of slots is materialized in memory.
    Entries for later blocks are buffered, bucketed by block, and spilled in runs.
    """

    def __init__(self, size: int, memory: MemoryBudget) -> None:
        self._size, self._memory = size, memory
        self._start = self._next = 0
        self._front = np.empty(0, np.int64)
        self._buffer, self._buffered = [], 0
        self._resident = defaultdict(list)
        self._resident_bytes = 0
        self._spilled = defaultdict(list)
        self._file = None

    def push(self, slots: np.ndarray, entries: np.ndarray) -> None:
        in_current_block = slots < self._start + len(self._front)
        if in_current_block.any():
            self._front[slots[in_current_block] - self._start] = entries[
                in_current_block
            ]
            slots = slots[~in_current_block]
            entries = entries[~in_current_block]
        if len(slots):
            self._buffer.append((slots, entries))
            # Account for per-array overhead: even a nearly empty array uses as much memory as a few dozen entries.
            self._buffered += len(slots) + 16
        if self._buffered > self._memory.block:
            self._deal()

    def drain(self) -> Iterator[np.ndarray]:
        """Yield entries in slot order, in runs that stop at the next unfilled slot. The caller pushes between runs."""
        lookahead_size = 256
        while self._next < self._size:
            if self._next == self._start + len(self._front):
                self._advance()
            lookahead = self._front[self._next - self._start :][:lookahead_size]
            gap_index = int(lookahead.argmin())
            run = lookahead[:gap_index] if lookahead[gap_index] < 0 else lookahead
            if not len(run):
                raise LookupError(f"Slot {self._next} was never pushed.")
            self._next += len(run)
            lookahead_size = 8 * len(run) + 4096
            yield run
        if self._file:
            self._file.close()

    def _deal(self) -> None:
        if not self._buffer:
            return
        slots, entries = map(np.concatenate, zip(*self._buffer))
        self._buffer, self._buffered = [], 0
        block_ids, positions = np.divmod(slots, self._memory.block)
        block_ids = block_ids.astype(
            np.min_scalar_type(self._size // self._memory.block)
        )
        order = np.argsort(block_ids, kind="stable")
        block_ids = block_ids[order]
        positions = positions.astype(np.int32)[order]
        entries = entries[order]
        bounds = [*np.flatnonzero(run_start_mask(block_ids)).tolist(), len(block_ids)]
        for start, end in zip(bounds, bounds[1:]):
            self._resident[int(block_ids[start])].append(
                (positions[start:end].copy(), entries[start:end].copy())
            )
        self._resident_bytes += positions.nbytes + entries.nbytes
        if not self._memory.holds(self._resident_bytes):
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or self._memory.spill_file()
        self._file.seek(0, os.SEEK_END)
        for block_id, parts in self._resident.items():
            positions, entries = map(np.concatenate, zip(*parts))
            self._spilled[block_id].append((self._file.tell(), len(positions)))
            self._file.writelines([positions, entries])
        self._resident, self._resident_bytes = defaultdict(list), 0

    def _advance(self) -> None:
        self._deal()
        self._start = self._next
        self._front = np.full(min(self._memory.block, self._size - self._start), -1)
        block_id = self._start // self._memory.block
        for positions, entries in self._resident.pop(block_id, ()):
            self._front[positions] = entries
            self._resident_bytes -= positions.nbytes + entries.nbytes
        for offset, count in self._spilled.pop(block_id, ()):
            self._file.seek(offset)
            positions = np.frombuffer(self._file.read(4 * count), np.int32)
            self._front[positions] = np.frombuffer(self._file.read(8 * count), np.int64)
