"""Hashed word shingle sets and their pairwise intersection sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa

from clickrefine.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from clickrefine.llm.kernels.text import Texts, window_hashes

_MAX_CHUNK_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words = Texts.of(texts).ascii_lowered().words()
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(words) + len(texts) * shingle_size, np.uint64)
    padded[np.arange(len(words)) + words.owners * shingle_size] = words.hashes
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = window_hashes(padded, shingle_size)[
        concat_ranges(words.offsets[:-1] + np.arange(len(texts)) * shingle_size, counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(parent_indices(offsets), shingles)[:-1]
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def intersection_sizes(
    offsets: np.ndarray, elements: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each query set with every other set by multiplying incidence matrices."""
    codes, _ = pd.factorize(elements)
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    set_indices = parent_indices(offsets)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    num_sets = len(offsets) - 1
    sizes = np.zeros((len(query_indices), num_sets), np.int64)
    chunk_width = min(_MAX_CHUNK_CELLS // num_sets, is_shared.sum()) + 1
    chunk_ids = columns // chunk_width
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((num_sets, chunk_width), np.float32)
        chunk_entries = np.flatnonzero(chunk_ids == chunk_id)
        incidence[set_indices[chunk_entries], columns[chunk_entries] % chunk_width] = 1
        sizes += (incidence[query_indices] @ incidence.T).astype(np.int64)
    return sizes
