"""Recompression (Jeż, 2015): locally consistent parsing of text into progressively longer symbols.

Each phase has two steps. Block compression replaces each maximal run of a symbol with a new symbol. Pair compression
partitions the alphabet into left and right symbols and merges each adjacent left-right pair. Symbol ids are content
hashes and also determine the partition, so all tasks agree on both without a shared dictionary.

Whether a symbol is created depends on a few neighbouring words, its context. A symbol is interior to a window if its
context lies within it; every occurrence of that window then has the same symbol at the same offset. Low-level symbols
therefore identify candidate duplicate windows. Conversely, a high-level context contains many windows, so a
repeated high-level symbol proves that all of them are duplicates.
"""

from dataclasses import dataclass

import numpy as np

from clickrefine.llm.kernels.arrays import combine_hashes, run_offsets
from clickrefine.llm.kernels.text import Spans, window_hashes


@dataclass(frozen=True)
class Symbols:
    """One level of the parse. Symbol i is determined by the words in the range [`first[i]`, `end[i]`).

    `contexts[i]` is a hash of the symbol and those words. Both `first` and `end` are in ascending order.
    """

    names: np.ndarray
    contexts: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> "Symbols":
        positions = np.arange(len(hashes), dtype=np.int32)
        return cls(hashes, hashes, positions, positions + 1)

    def raised(self, phases: int) -> "Symbols":
        return (
            self.with_runs_named().with_pairs_named().raised(phases - 1)
            if phases
            else self
        )

    def with_runs_named(self) -> "Symbols":
        """Apply block compression. The first and last runs are dropped, as proving a run maximal needs both neighbours."""
        boundaries = run_offsets(self.names)[1:-1]
        before = boundaries[:-1] - 1
        after = boundaries[1:]
        symbol_ids = combine_hashes(self.names[before + 1], after - before)
        contexts = combine_hashes(
            combine_hashes(self.contexts[before], symbol_ids), self.contexts[after]
        )
        return Symbols(symbol_ids, contexts, self.first[before], self.end[after])

    def with_pairs_named(self) -> "Symbols":
        """Apply pair compression. Adjacent symbols emit a merged symbol for (left, right), the first symbol for
        (left, left), the second for (right, right), and nothing for (right, left).
        """
        is_left = self.names >> 63 == 0
        indices = np.flatnonzero(is_left[:-1] | ~is_left[1:])
        first_ids = self.names[indices]
        second_ids = self.names[indices + 1]
        symbol_ids = np.where(
            is_left[indices + 1],
            first_ids,
            np.where(
                is_left[indices], combine_hashes(first_ids, second_ids), second_ids
            ),
        )
        return Symbols(
            symbol_ids,
            combine_hashes(self.contexts[indices], self.contexts[indices + 1]),
            self.first[indices],
            self.end[indices + 1],
        )


def build_symbol_levels(words: Spans, window_size: int) -> tuple[Symbols, Symbols]:
    """Return the highest parse levels whose typical contexts fit in half a window and five windows, respectively."""
    low_level, high_level = (
        _max_phases_within(context_size)
        for context_size in (window_size / 2, 5 * window_size)
    )
    symbols = Symbols.of_words(words.hashes).raised(low_level)
    return symbols, symbols.raised(high_level - low_level)


def _max_phases_within(max_words: float) -> int:
    """Count the phases whose context fits in `max_words`. Each adds three symbols of context and lengthens symbols by a third."""
    phases, context_size = 0, 1.0
    while (context_size := context_size + 3 * (4 / 3) ** phases) <= max_words:
        phases += 1
    return phases


def extract_passages(
    words: Spans, symbols: Symbols, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return high-level contexts as the two halves of a 128-bit fingerprint, the first window and the window count.

    Adjacent contexts overlap heavily, so only those whose hash is a strict local minimum are selected.
    """
    hashes = symbols.contexts
    local_minima = 1 + np.flatnonzero(
        (hashes[1:-1] < hashes[:-2]) & (hashes[1:-1] < hashes[2:])
    )
    starts = symbols.first[local_minima]
    ends = symbols.end[local_minima]
    is_valid = (ends - starts >= window_size) & (
        words.owners[starts] == words.owners[ends - 1]
    )
    starts, ends = starts[is_valid], ends[is_valid]
    prefix_sums = np.cumsum(np.append(np.uint64(0), window_hashes(words.hashes, 2)))
    return (
        hashes[local_minima[is_valid]],
        prefix_sums[ends - 1] - prefix_sums[starts],
        starts,
        ends - starts - window_size + 1,
    )


def compute_anchors(
    words: Spans, symbols: Symbols, window_size: int
) -> tuple[np.ndarray, ...]:
    """Assign each window of `window_size` words a content-defined key that adjacent windows tend to share.

    The key is the minimum context hash of the window's interior `symbols`. A window with none, e.g. inside a long
    run, falls back to its own hash. Returns the key, first window and window count of each run sharing an anchor.
    """
    starts = words.window_starts(window_size)
    low = np.cumsum(np.bincount(symbols.first + 1, minlength=len(words) + 1))[starts]
    high = np.cumsum(np.bincount(symbols.end, minlength=len(words) + 1))[
        starts + window_size
    ]
    needs_fallback = low >= high
    anchor_indices = -1 - starts
    keys = np.zeros(len(starts), np.uint64)
    anchor_indices[~needs_fallback] = _range_argmin(
        symbols.contexts, low[~needs_fallback], high[~needs_fallback]
    )
    keys[~needs_fallback] = symbols.contexts[anchor_indices[~needs_fallback]]
    if needs_fallback.any():
        keys[needs_fallback] = window_hashes(words.hashes, window_size)[
            starts[needs_fallback]
        ]

    boundaries = run_offsets(anchor_indices)
    return keys[boundaries[:-1]], starts[boundaries[:-1]], np.diff(boundaries)


def _range_argmin(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each range [low, high), using sparse-table doubling."""
    result = np.zeros(len(low), np.int64)
    lengths = high - low
    min_indices = np.arange(len(values), dtype=np.int32)
    block_size = 1
    while True:
        queries = np.flatnonzero((lengths >= block_size) & (lengths < 2 * block_size))
        left = low[queries]
        right = high[queries] - block_size
        result[queries] = min_indices[
            np.where(values[right] < values[left], right, left)
        ]
        if 2 * block_size > lengths.max(initial=0):
            return result
        min_indices = np.where(
            values[block_size:] < values[:-block_size],
            min_indices[block_size:],
            min_indices[:-block_size],
        )
        values = np.minimum(values[block_size:], values[:-block_size])
        block_size *= 2
