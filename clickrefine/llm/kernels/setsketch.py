"""SetSketch (Ertl, VLDB 2021): a compact sketch for estimating set similarity.

Each element seeds an ascending sequence of points with exponentially distributed gaps, and each point is assigned to
a random register. A register stores the truncated negative logarithm of its minimum point. The sketch of a union is
therefore the element-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

import numpy as np

from clickrefine.llm.kernels.arrays import GOLDEN_GAMMA, mix64, parent_indices

# With these values, 16-bit registers cover cardinalities of 1 to 10^18, and disjoint sets collide in 1 of 4000 registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.uint16
_MAX_POINTS_PER_BATCH = 64


def build_sketches(
    offsets: np.ndarray, elements: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per list of hashes. An element is dropped once its points cannot lower any minimum."""
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_indices = parent_indices(offsets)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = min(max(num_drawn // 2, 1), _MAX_POINTS_PER_BATCH)
        random_bits = mix64(
            elements
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        gaps = -np.log1p(((random_bits >> 24).view(np.int64) + 0.5) * -(2.0**-40))
        points = last_points + (gaps.cumsum(axis=0) if batch_size > 1 else gaps)
        flat_indices = set_indices * num_registers + (
            (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        num_drawn = num_drawn + batch_size
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sets, given their cardinalities and sketches.

    It depends on how many registers of the left sketch are greater than, less than and equal to those of the right.
    """

    def __init__(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self.greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimates(self, steps: int = 8) -> np.ndarray:
        """Return maximum-likelihood similarities by bisecting on the derivative of the concave log-likelihood."""
        estimates = self.greatest / 2
        for step in range(2, steps + 2):
            estimates += np.sign(self._slope(estimates)) * self.greatest / 2**step
        return estimates

    def _slope(self, similarity: np.ndarray) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        base_factor = 1 - 1 / BASE
        left_term = 1 - base_factor * (left - right * similarity)
        right_term = 1 - base_factor * (right - left * similarity)
        above = -np.log(left_term)
        below = -np.log(right_term)
        equal_term = self._equal / (np.log(BASE) - above - below)
        return right / left_term * (
            equal_term - self._above / above
        ) + left / right_term * (equal_term - self._below / below)
