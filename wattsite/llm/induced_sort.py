"""Suffix array and longest common prefix (LCP) array construction by induced sorting in bounded memory.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory" (2013). A suffix is *L-type* if it is larger than the next one and *S-type* otherwise; an
*LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. The LMS suffixes are
sorted by recursing on a text of at most half the length. Their order induces the order of the
L-type suffixes in an ascending scan, which in turn induces the S-type order in a descending scan.

Each scan pops (position, LCP) entries from a disk-backed priority queue and pushes each entry's
predecessor in the text, keyed by its final slot. Queues are read and written in batches. The
texts and tables of each level are memory-mapped files, paged by the operating system.
"""

import numpy as np

from wattsite.llm.batches import run_start_mask
from wattsite.llm.spilling import MemoryBudget, SlotQueue

# A queue entry packs the LCP into this many low bits and the position into the remaining high bits.
_PREFIX_BITS = 16
MAX_DEPTH = 2**_PREFIX_BITS - 2


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, memory: MemoryBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one, capped at ``max_lcp``.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if alphabet_size == len(text) and _is_permutation(text, memory):
        suffixes = memory.zeros(len(text), _index_type(len(text)))
        for block in memory.blocks(len(text)):
            suffixes[text[block]] = np.arange(block.start, block.stop)
        return suffixes, memory.zeros(len(text), np.uint16)
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint16)

    level = _RecursionLevel(text, alphabet_size, max_lcp, memory)
    lms_suffixes, lcp = sort_suffixes(*level.reduced_text(), max_lcp, memory)
    level.expand(lms_suffixes, lcp)
    return level.induce(lms_suffixes, lcp)


def _is_permutation(text: np.ndarray, memory: MemoryBudget) -> bool:
    seen = memory.zeros(len(text), bool)
    for block in memory.blocks(len(text)):
        seen[text[block]] = True
    return bool(seen.all())


def _index_type(size: int) -> type:
    return np.int32 if size < 2**30 else np.int64


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each non-empty range, using a sparse table."""
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        np.minimum(
            table[level, : -(1 << level)],
            table[level, 1 << level :],
            out=table[level + 1, : -(1 << level)],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


class _RecursionLevel:
    """The text at one recursion level. Each position is encoded as twice its symbol, plus one if it is S-type.

    Suffixes sort by code first, because L-type suffixes precede S-type suffixes with the same first symbol.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, memory: MemoryBudget
    ) -> None:
        self._depth = max_lcp
        self._memory = memory
        self._index = _index_type(len(text))
        self._codes = memory.zeros(
            len(text),
            np.uint16 if alphabet_size <= 2**15 else _index_type(alphabet_size),
        )
        self._counts = memory.zeros(2 * alphabet_size, self._index)
        self._longest_runs = memory.zeros(2 * alphabet_size, np.uint16)
        self._classify(text)

        lms_positions = memory.zeros(len(text) // 2, self._index)
        num_lms = 0
        self._valley_counts = memory.zeros(2 * alphabet_size, self._index)
        for block in memory.blocks(len(text)):
            positions = np.arange(block.start, block.stop)
            positions = positions[self._is_valley(positions)]
            np.add.at(self._valley_counts, self._codes[positions], self._index(1))
            lms_positions[num_lms : num_lms + len(positions)] = positions
            num_lms += len(positions)
        self._valleys = lms_positions[:num_lms]

    def _classify(self, text: np.ndarray) -> None:
        """Classify each run of equal symbols as L-type or S-type, from right to left. Runs may span blocks."""
        next_symbol = 0
        next_is_s_type = True
        next_length = 0
        for block in reversed(list(self._memory.blocks(len(text)))):
            starts = np.flatnonzero(run_start_mask(text[block]))
            symbols = text[block][starts].astype(np.int64)
            lengths = np.diff(starts, append=block.stop - block.start)
            is_s_type = symbols < np.append(symbols[1:], next_symbol)
            total_lengths = lengths.copy()
            if symbols[-1] == next_symbol:
                is_s_type[-1] = next_is_s_type
                total_lengths[-1] += next_length
            codes = 2 * symbols + is_s_type
            self._codes[block] = np.repeat(codes, lengths)
            np.add.at(self._counts, codes, lengths.astype(self._index))
            np.maximum.at(
                self._longest_runs,
                codes,
                np.minimum(total_lengths, self._depth).astype(np.uint16),
            )
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            next_length = total_lengths[0]

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        # Position 0 is never LMS: its predecessor wraps around to the last position, which is S-type.
        return (self._codes[positions] & ~self._codes[positions - 1] & 1).astype(bool)

    def reduced_text(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring, in text order, and the number of distinct ranks."""
        partially_sorted, _ = self.induce(self._valleys, None)
        ranks = self._memory.zeros(len(self._codes) // 2 + 1, self._index)
        max_rank = 0
        previous = len(self._codes) - 1
        for block in self._memory.blocks(len(partially_sorted) - 1):
            positions = partially_sorted[1:][block]
            positions = np.append(previous, positions[self._is_valley(positions)])
            is_new = self._stretches_differ(positions[:-1], positions[1:])
            ranks[positions[1:] // 2] = max_rank + np.cumsum(is_new)
            max_rank = max_rank + int(is_new.sum())
            previous = positions[-1]
        for block in self._memory.blocks(len(self._valleys)):
            ranks[block] = ranks[self._valleys[block] // 2]
        return ranks[: len(self._valleys)], max_rank + 1

    def _stretches_differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differs = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        after_l_type = np.zeros(len(left), bool)
        while len(pairs):
            codes = self._codes[left]
            is_equal = codes == self._codes[right]
            is_s_type = (codes & 1).astype(bool)
            differs[pairs[~is_equal]] = True
            active = np.flatnonzero(is_equal & ~(is_s_type & after_l_type))
            pairs = pairs[active]
            after_l_type = ~is_s_type[active]
            left = left[active] + 1
            right = right[active] + 1
        return differs

    def expand(self, lms_suffixes: np.ndarray, lcp: np.ndarray) -> None:
        """Map the reduced text's suffix and LCP arrays to LMS positions and LCPs in this text, in place."""
        previous = lms_suffixes[0]
        for block in self._memory.blocks(len(lms_suffixes) - 1):
            suffixes = lms_suffixes[1:][block]
            block_lcp = lcp[1:][block]
            prev_suffixes = np.append(previous, suffixes[:-1])
            previous = suffixes[-1]
            starts = self._valleys[suffixes]
            ends = self._valleys[suffixes + block_lcp]
            block_lcp[:] = self._extend(
                ends - starts, ends, self._valleys[prev_suffixes + block_lcp]
            )
            suffixes[:] = starts
        lms_suffixes[0] = self._valleys[-1]

    def _extend(
        self, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return ``lengths`` plus the LCP of the suffixes at ``left`` and ``right``, capped at the maximum LCP."""
        lengths = np.minimum(lengths, self._depth)
        pairs = np.arange(len(left))
        while len(pairs):
            active = np.flatnonzero(
                (self._codes[left] ^ self._codes[right] < 2)
                & (lengths[pairs] < self._depth)
            )
            pairs = pairs[active]
            left = left[active] + 1
            right = right[active] + 1
            lengths[pairs] += 1
        return lengths

    def induce(
        self, lms_suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Induce all suffixes from sorted LMS suffixes. Without ``lcp``, the order holds up to the next LMS position."""
        return self._sweep(*self._sweep(lms_suffixes, lcp, rising=False), rising=True)

    def _sweep(
        self, seeds: np.ndarray, seed_lcp: np.ndarray | None, rising: bool
    ) -> tuple:
        """Induce L-type suffixes from ascending seeds or, if ``rising``, S-type suffixes from descending seeds.

        The L-type scan returns only the induced suffixes, while the S-type scan returns all of them.
        Both return them in reverse scan order, as the next step expects.
        """
        memory, codes = self._memory, self._codes
        next_slots, size = self._first_slots(rising)
        queue = SlotQueue(size, memory)
        tracker = (
            None
            if seed_lcp is None
            else _PrefixTracker(len(next_slots), self._depth, self._index, memory)
        )
        if rising:
            # The last suffix, which is the smallest, has no successor to induce it.
            queue.push(np.array([size - 1]), np.array([len(codes) - 1 << _PREFIX_BITS]))

        for block in memory.blocks(len(seeds)):
            order, *_, slots = _assign_slots(codes[seeds[block]], next_slots)
            entries = seeds[block].astype(np.int64) << _PREFIX_BITS
            if tracker:
                entries |= self._seed_prefixes(seeds, seed_lcp, block)
            queue.push(slots, entries[order])

        remaining = size if rising else size - len(seeds)
        suffixes = memory.zeros(remaining, self._index)
        lcp = tracker and memory.zeros(remaining + 1, np.uint16)
        for entries in queue.drain():
            positions = entries >> _PREFIX_BITS
            output = entries if rising else entries[codes[positions] & 1 == 0]
            remaining -= len(output)
            suffixes[remaining : remaining + len(output)] = output[::-1] >> _PREFIX_BITS
            if tracker:
                lcp[remaining + 1 : remaining + 1 + len(output)] = output[::-1].astype(
                    np.uint16
                )

            prev_codes = codes[positions - 1]
            sources = np.flatnonzero((prev_codes & 1 == rising) & (positions > 0))
            if len(sources):
                order, unique_codes, group_starts, slots = _assign_slots(
                    prev_codes[sources], next_slots
                )
                sources = sources[order]
                induced = positions[sources] - 1 << _PREFIX_BITS
                if tracker:
                    induced |= tracker.induced_prefixes(
                        entries.astype(np.uint16), sources, unique_codes, group_starts
                    )
                queue.push(slots, induced)
            if tracker:
                tracker.advance(entries.astype(np.uint16))
        return suffixes, lcp if lcp is None else lcp[:-1]

    def _first_slots(self, rising: bool) -> tuple[np.ndarray, int]:
        """Return each code's first slot and the slot count. The ascending scan omits non-LMS S-type suffixes."""
        slots = self._memory.zeros(len(self._counts), self._index)
        size = 0
        step = -1 if rising else 1
        for block in self._memory.blocks(len(slots)):
            counts = self._counts[::step][block]
            if not rising:
                counts = np.where(
                    np.arange(block.start, block.stop) & 1,
                    self._valley_counts[block],
                    counts,
                )
            slots[::step][block] = size + np.cumsum(counts) - counts
            size += int(counts.sum())
        return slots, size

    def _seed_prefixes(
        self, seeds: np.ndarray, seed_lcp: np.ndarray, block: slice
    ) -> np.ndarray:
        """Return the LCPs for a block of seeds, recomputed for the first seed of each symbol.

        That seed follows the induced suffix with the symbol's longest run, so their LCP is the shorter of the two runs.
        """
        positions = seeds[block]
        lcp = seed_lcp[block].copy()
        is_first = run_start_mask(
            self._codes[seeds[max(block.start - 1, 0) : block.stop]]
        )[-len(positions) :]
        first_idx = np.flatnonzero(is_first & (positions < len(self._codes) - 1))
        run_lengths = self._extend(
            np.ones(len(first_idx), np.int64),
            positions[first_idx],
            positions[first_idx] + 1,
        )
        lcp[first_idx] = np.minimum(
            run_lengths, self._longest_runs[self._codes[positions[first_idx]] ^ 1]
        )
        return lcp


def _assign_slots(codes: np.ndarray, next_slots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stable-sort the codes and assign each its next free slot, advancing ``next_slots`` in place.

    Returns the sort order, the unique codes, the start of each code's group, and the assigned slots.
    """
    order = codes.argsort(kind="stable")
    codes = codes[order]
    bounds = np.append(np.flatnonzero(run_start_mask(codes)), len(codes))
    group_starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    unique_codes = codes[group_starts]
    free_slots = next_slots[unique_codes]
    next_slots[unique_codes] = free_slots + counts
    return (
        order,
        unique_codes,
        group_starts,
        (free_slots - group_starts).repeat(counts) + np.arange(len(codes)),
    )


class _PrefixTracker:
    """Computes the LCPs of induced suffixes during a scan.

    The LCP of two consecutively induced suffixes with the same code is one plus the minimum LCP popped between them.
    """

    def __init__(
        self, num_codes: int, max_lcp: int, index_dtype: type, memory: MemoryBudget
    ) -> None:
        self._depth, self._popped = max_lcp, 0
        # For each code, the number of entries popped up to and including its last source, or 0 if it had none.
        self._after_source = memory.zeros(num_codes, index_dtype)
        # For each length, the index of the last popped entry whose LCP was at most that length.
        self._last_at_most = np.full(max_lcp + 1, -1)

    def induced_prefixes(
        self,
        batch_lcp: np.ndarray,
        sources: np.ndarray,
        codes: np.ndarray,
        group_starts: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs induced by ``sources`` in a popped batch. ``group_starts`` marks each code's first source."""
        ends = sources + 1
        prev_ends = self._after_source[codes]
        starts = np.concatenate([ends[-1:], ends[:-1]])
        self._after_source[codes] = self._popped + np.append(
            starts[group_starts[1:]], ends[-1]
        )
        starts[group_starts] = 0
        min_lcp = _range_minima(batch_lcp, starts, ends)
        min_lcp[group_starts] = np.minimum(
            min_lcp[group_starts], self._last_at_most.searchsorted(prev_ends)
        )
        lcp = np.minimum(min_lcp + 1, self._depth)
        lcp[group_starts[prev_ends == 0]] = 0
        return lcp

    def advance(self, batch_lcp: np.ndarray) -> None:
        np.maximum.at(
            self._last_at_most,
            batch_lcp,
            np.arange(self._popped, self._popped + len(batch_lcp)),
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped += len(batch_lcp)
