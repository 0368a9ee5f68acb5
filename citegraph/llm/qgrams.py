"""Approximate string matching of short passages against a long text.

By the q-gram lemma, a passage of m characters that occurs with k edits shares at least
m - q + 1 - kq of its q-grams with the text, on at most k + 1 adjacent diagonals. Counting shared
q-grams in overlapping diagonal bands therefore filters out most of the text with no false
negatives (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over
a given length", 2006). The few remaining candidate bands are verified by alignment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Batch limits that bound memory use per search step; they do not affect the results.
SYMBOLS_PER_STEP = 1 << 16
HITS_PER_STEP = 1 << 20
BANDS_PER_STEP = 1 << 12

# Padding symbol that never appears in a passage.
GAP = 0

SLOTS_PER_QGRAM = 8
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Occurrence(NamedTuple):
    """A match between a passage, identified by its position in the index, and a span of the text."""

    passage: int
    edits: int
    start: int
    end: int


def edit_budget(length: np.ndarray | int, q: int, error_rate: float) -> np.ndarray:
    """Return the maximum edit distance allowed by ``error_rate``, capped so at least one q-gram stays intact."""
    return np.minimum(
        np.floor(length * error_rate + 1e-9).astype(np.int64), length // q - 1
    )


class QGramIndex:
    """An inverted q-gram index over passages, each an array of at least ``q`` symbols."""

    def __init__(self, passages: Sequence[np.ndarray], q: int, error_rate: float):
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = edit_budget(self.lengths, q, error_rate)
        self.least_shared = self.lengths - q + 1 - self.budgets * q
        # Group diagonals into bins wide enough that any two adjacent bins form a band.
        self.bin_bits = int(self.budgets.max()).bit_length()
        self.reach = int((self.lengths + self.budgets).max())

        self.symbols = np.full((len(passages), self.lengths.max()), GAP, np.uint32)
        self.symbols[np.arange(self.lengths.max()) < self.lengths[:, None]] = (
            np.concatenate(passages)
        )

        passage_ids, offsets = np.nonzero(
            np.arange(self.lengths.max()) <= (self.lengths - q)[:, None]
        )
        self.slot_bits = (SLOTS_PER_QGRAM * len(passage_ids)).bit_length()
        slots = self._slots(self.symbols.ravel())[
            passage_ids * self.symbols.shape[1] + offsets
        ]
        order = np.argsort(slots)
        # Adding a text position to a posting gives the passage ID in the high 32 bits and the diagonal in the low 32.
        self.postings = ((passage_ids << 32) + self.reach - offsets)[order]
        used_slots, list_starts, counts = np.unique(
            slots[order], return_index=True, return_counts=True
        )
        self.is_used = np.zeros(1 << self.slot_bits, bool)
        self.is_used[used_slots] = True
        self.list_of_slot = np.zeros(1 << self.slot_bits, np.int32)
        self.list_of_slot[used_slots] = np.arange(len(used_slots))
        self.list_firsts = list_starts
        self.list_sizes = counts

    def search(self, text: np.ndarray) -> Iterator[Occurrence]:
        """Yield each band's best alignment if it is within the edit budget. Adjacent bands may yield duplicates."""
        chunks = [
            (start, start + SYMBOLS_PER_STEP + self.reach)
            for start in range(0, len(text), SYMBOLS_PER_STEP)
        ]
        while chunks:
            start, end = chunks.pop()
            slots = self._slots(text[start:end])
            positions = np.flatnonzero(self.is_used.take(slots))
            list_ids = self.list_of_slot.take(slots.take(positions))
            list_sizes = self.list_sizes.take(list_ids)
            if list_sizes.sum() > HITS_PER_STEP and end - start > 4 * self.reach:
                midpoint = (start + end) // 2
                chunks += [(start, midpoint + self.reach), (midpoint, end)]
                continue
            passage_ids, diagonals = self._full_bands(
                positions, self.list_firsts.take(list_ids), list_sizes
            )
            for batch_start in range(0, len(passage_ids), BANDS_PER_STEP):
                batch = slice(batch_start, batch_start + BANDS_PER_STEP)
                yield from self._align(
                    text, passage_ids[batch], diagonals[batch] + start
                )

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate the counts, so they cannot cause false negatives."""
        hashes = np.zeros(max(len(text) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += text[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _full_bands(
        self, positions: np.ndarray, list_starts: np.ndarray, list_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage ID and first diagonal of each band that meets the shared q-gram threshold."""
        posting_indices = np.repeat(
            list_starts - np.cumsum(list_sizes) + list_sizes, list_sizes
        ) + np.arange(list_sizes.sum())
        hits = self.postings.take(posting_indices) + np.repeat(positions, list_sizes)
        bins, hit_counts = np.unique(hits >> self.bin_bits, return_counts=True)
        hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
        candidate_bands = (
            bins[hit_counts >= self.least_shared.take(bins >> (32 - self.bin_bits))]
            << self.bin_bits
        )
        return candidate_bands >> 32, (candidate_bands & 0xFFFFFFFF) - self.reach

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[Occurrence]:
        """Run a banded semi-global alignment of each passage against the text, vectorised across bands.

        An alignment may extend one bin below its lowest shared q-gram, so three bins are searched. Each cell
        stores ``edits * width`` plus the diagonal offset within the band at which its alignment started.
        """
        width = 3 << self.bin_bits
        lengths = self.lengths[passages]
        origins = diagonals - (1 << self.bin_bits)
        positions = origins + np.arange(lengths.max() + width)[:, None]
        window = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            GAP,
        )
        offsets = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        active_bands = np.arange(len(passages))
        cells = np.repeat(offsets, len(passages), axis=1)
        for row in range(lengths.max()):
            next_cells = cells + edit_cost * (
                window[row : row + width, active_bands]
                != self.symbols[passages[active_bands], row]
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - edit_cost * offsets)
                + edit_cost * offsets
            )
            in_budget = (
                cells.min(axis=0) // edit_cost <= self.budgets[passages[active_bands]]
            )
            is_complete = lengths[active_bands] == row + 1
            for column in np.flatnonzero(in_budget & is_complete):
                band = active_bands[column]
                end_offset = int(cells[:, column].argmin())
                edits, start_offset = divmod(int(cells[end_offset, column]), width)
                origin = int(origins[band])
                yield Occurrence(
                    int(passages[band]),
                    edits,
                    origin + start_offset,
                    origin + row + 1 + end_offset,
                )
            cells = cells[:, in_budget & ~is_complete]
            active_bands = active_bands[in_budget & ~is_complete]
            if not len(active_bands):
                return
