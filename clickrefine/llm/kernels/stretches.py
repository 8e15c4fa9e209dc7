"""Per-row position sets for a batch, stored as intervals so that cost is independent of interval length."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickrefine.llm.kernels.arrays import (
    from_list_array,
    parent_indices,
    to_list_array,
)

_POSITION_BITS = 32


@dataclass(frozen=True)
class Stretches:
    """Half-open intervals that may overlap. The row index is packed into the upper bits of each endpoint."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> "Stretches":
        """Build intervals from lists of (start, end) structs or lists of single positions."""
        offsets, entries = from_list_array(column)
        row_bases = parent_indices(offsets) << _POSITION_BITS
        if pa.types.is_struct(entries.type):
            return cls(
                row_bases + entries.field("start").to_numpy(),
                row_bases + entries.field("end").to_numpy(),
            )
        return cls(row_bases + entries.to_numpy(), row_bases + entries.to_numpy() + 1)

    def __or__(self, other: "Stretches") -> "Stretches":
        return self._where_positive(other, 1)

    def __sub__(self, other: "Stretches") -> "Stretches":
        return self._where_positive(other, -len(self.starts))

    def merged(self) -> "Stretches":
        return self | Stretches(self.starts[:0], self.ends[:0])

    def lengthened(self, extra_length: int) -> "Stretches":
        return Stretches(self.starts, self.ends + extra_length).merged()

    def to_column(self, num_rows: int) -> pa.ListArray:
        row_bases = self.starts >> _POSITION_BITS << _POSITION_BITS
        offsets = np.searchsorted(
            self.starts, np.arange(num_rows + 1) << _POSITION_BITS
        )
        return to_list_array(
            offsets, {"start": self.starts - row_bases, "end": self.ends - row_bases}
        )

    def _where_positive(self, other: "Stretches", weight: int) -> "Stretches":
        """Return sorted intervals with positive coverage using a sweep line, weighting `self` by 1 and `other` by `weight`."""
        endpoints = np.concatenate([self.starts, self.ends, other.starts, other.ends])
        deltas = np.repeat(
            [1, -1, weight, -weight], [len(self.starts)] * 2 + [len(other.starts)] * 2
        )
        points, point_indices = np.unique(endpoints, return_inverse=True)
        is_covered = np.cumsum(np.bincount(point_indices, deltas)) > 0
        boundaries = points[np.diff(is_covered, prepend=False)]
        return Stretches(boundaries[0::2], boundaries[1::2])
