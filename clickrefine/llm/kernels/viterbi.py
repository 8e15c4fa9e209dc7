"""Batched Viterbi decoding with a constant penalty for switching labels.

No label can trail the best by more than one switch penalty, so the recurrence quickly becomes independent of its
initial state. Long sequences are therefore split into chunks that are processed in parallel, and each chunk is
recomputed until its initial state matches the previous chunk's final state (Maleki, Musuvathi and Mytkowicz, 2014).
The result is the same as that of a single sequential pass.
"""

import numpy as np

from clickrefine.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

PIECE_LENGTH = 256
_SPECULATIVE_SWEEPS = 3


def decode_best_paths(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-position labels that maximise the sum of `scores[label, position]` minus `penalty` per switch.

    Ties are broken by keeping the current label, then by choosing the lowest label.
    """
    path_scores = _totals(scores, offsets, penalty)
    # Backpointers: for each label and position, the latest position so far where switching from another label is better.
    last_switch = np.maximum.accumulate(
        np.where(path_scores < -penalty, np.arange(offsets[-1], dtype=np.int32), -1),
        axis=1,
    )
    segment_labels = np.full(offsets[-1], -1)
    starts, ends = offsets[:-1], offsets[1:]
    while (is_active := starts < ends).any():
        starts = starts[is_active]
        last = ends[is_active] - 1
        labels = path_scores[:, last].argmax(axis=0)
        ends = np.maximum(last_switch[labels, last] + 1, starts)
        segment_labels[ends] = labels
    segment_starts = np.flatnonzero(segment_labels >= 0)
    return np.repeat(
        segment_labels[segment_starts], np.diff(segment_starts, append=offsets[-1])
    )


def _totals(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the score of the best path ending at each label and position, relative to that position's maximum."""
    chunk_counts = -(-np.diff(offsets) // PIECE_LENGTH)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = np.repeat(offsets[:-1], chunk_counts) + chunk_indices * PIECE_LENGTH
    has_predecessor = chunk_indices > 0
    lengths = np.diff(starts, append=offsets[-1])
    path_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    is_pending = np.ones(len(starts), bool)
    num_sweeps = 0
    while is_pending.any():
        positions, chunk_scores = _run_forward_pass(
            scores,
            starts[is_pending],
            lengths[is_pending],
            initial_scores[:, is_pending],
            penalty,
        )
        path_scores[:, positions] = chunk_scores
        boundary_scores = np.where(
            has_predecessor, np.maximum(path_scores[:, starts - 1], -penalty), 0
        )
        is_pending = (np.abs(boundary_scores - initial_scores) > 0).any(axis=0)
        num_sweeps = num_sweeps + 1
        if num_sweeps >= _SPECULATIVE_SWEEPS:
            # These chunks still depend on their initial state, so defer each until its predecessor has converged.
            is_pending &= ~(has_predecessor & np.roll(is_pending, 1))
        initial_scores[:, is_pending] = boundary_scores[:, is_pending]
    return path_scores


def _run_forward_pass(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    prev_scores: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' positions and path scores. Chunks are sorted longest first so the active ones form a prefix."""
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    positions = starts[longest_first][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + parent_indices(step_offsets)
    path_scores = scores.take(positions, axis=1)
    prev_scores = prev_scores.take(longest_first, axis=1)
    for start, count in zip(step_offsets.tolist(), active_counts.tolist()):
        step_scores = path_scores[:, start : start + count]
        step_scores += prev_scores[:, :count]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)
    return positions, path_scores
