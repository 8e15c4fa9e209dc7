"""Vectorized word splitting, line splitting and character classification over batches of UTF-8 text."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from clickrefine.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    coverage_mask,
    from_binary_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary_array,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class CharacterClasses:
    """Lookup table mapping characters to class IDs (0-254). `classify` is called once per character and cached."""

    _UNKNOWN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._known = np.full(0x110000, self._UNKNOWN, np.uint8)
        self._ascii = bytes(
            classify(chr(codepoint)) for codepoint in range(128)
        ) + bytes(128)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = code_points(data[non_ascii])
        for codepoint in np.unique(
            codepoints[self._known[codepoints] == self._UNKNOWN]
        ):
            self._known[codepoint] = self._classify(chr(codepoint))
        classes[non_ascii] = self._known[codepoints][
            np.cumsum(is_character_start(data[non_ascii])) - 1
        ]
        return classes


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of word separator bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


OTHER, SMALL_LETTER, CAPITAL, DIGIT, SYMBOL = range(5)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else SMALL_LETTER
    if category[0] == "N":
        return DIGIT
    return SYMBOL if character in "#*$%&|<>" else OTHER


CHARACTER_KINDS = CharacterClasses(_classify_character)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        return cls(*from_binary_array(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lowered(self) -> "Texts":
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.offsets, self.data + is_upper.view(np.uint8) * np.uint8(32))

    def words(self) -> "Spans":
        return self.runs(~is_whitespace(self.data))

    def lines(self) -> "Spans":
        """Return the spans of non-empty lines."""
        return self.runs(self.data != ord("\n"))

    def runs(self, classes: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes with the same nonzero class within each text."""
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        return Spans(self, boundaries[nonzero_runs], boundaries[nonzero_runs + 1])


@dataclass(frozen=True)
class Spans:
    """Text segments, such as words, stored as sorted, non-overlapping byte ranges."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit content hash of each span, computed in 8-byte blocks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        positions = np.repeat(self.starts[long_spans], tail_counts) + 8 * concat_ranges(
            np.ones_like(long_spans), tail_counts
        )
        tail_hashes = hash_blocks(
            positions, np.repeat(self.ends[long_spans], tail_counts) - positions
        )
        hashes[long_spans] += list_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return hashes

    def strings(self) -> pa.StringArray:
        with_gaps = to_binary_array(
            np.append(0, np.column_stack([self.starts, self.ends])), self.texts.data
        )
        return with_gaps.take(np.arange(1, 2 * len(self), 2)).view(pa.string())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` spans that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the spans covered by a `width`-span window that occurs more than once in the same text."""
        starts = self.window_starts(width)
        keys = combine_hashes(
            window_hashes(self.hashes, width)[starts], self.owners[starts]
        )
        duplicate_starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        return coverage_mask(duplicate_starts, duplicate_starts + width, len(self))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by combining two subwindows of at least half the width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
