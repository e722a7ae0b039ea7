"""Per-task routines for repeat detection: splitting texts into segments and scanning their suffix array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerfold.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, is_run_start

# Windows are hashed in tiles that fit in the CPU cache.
TILE = 1 << 14
POSITION_MASK = (1 << 24) - 1


def split_segments(
    text: np.ndarray, bounds: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Split the texts delimited by `bounds` into segments, and return each one's start, end, anchor and text index.

    A window's anchor is its minimizer: the smallest hash among its substrings of `seed` bytes (Roberts et al.,
    "Reducing storage requirements for biological sequence comparison", 2004). A segment is a run of windows whose
    anchor is at the same position. Every window therefore belongs to one segment, and equal windows have equal anchors.
    """
    minimizers = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(text) - window + 1, TILE):
        hashes = _seed_hashes(text[offset : offset + TILE + window - 1], seed)
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes))
        span = seed
        while span < window:
            step = min(span - seed + 1, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = np.flatnonzero(is_run_start(minima))
        positions = minima[run_starts] & POSITION_MASK
        minimizers.append(
            np.stack(
                [offset + run_starts, offset + positions, hashes[positions] + seed]
            )
        )
    minimizers = np.concatenate(minimizers, axis=1)
    run_starts, positions, anchors = minimizers[:, is_run_start(minimizers[1])]
    text_indices = np.searchsorted(bounds, positions, side="right") - 1
    starts = np.maximum(run_starts, bounds[text_indices])
    ends = np.minimum(
        np.append(run_starts[1:] + window - 1, len(text))[: len(run_starts)],
        bounds[text_indices + 1],
    )
    has_full_window = ends - starts >= window
    return (
        starts[has_full_window],
        ends[has_full_window],
        anchors[has_full_window],
        text_indices[has_full_window],
    )


def _seed_hashes(text: np.ndarray, seed: int) -> np.ndarray:
    span = min(seed, 8)
    hashes = (
        sliding_uint64(text)[: len(text) - span + 1] << (64 - 8 * span)
    ) * GOLDEN_RATIO_64
    hashes ^= hashes >> 29
    while span < seed:
        step = min(span, seed - span)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        span = span + step
    return hashes


def build_substring_matrix(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one substring per row plus at least one extra byte, and a mask of the substring cells."""
    width = int(lengths.max(initial=0)) + 1
    rows = sliding_window_view(np.pad(text, (0, width)), width)[starts]
    return (
        rows,
        sliding_window_view(np.arange(2 * width) < width, width)[width - lengths],
    )


def build_enhanced_suffix_array(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given suffixes, and each one's longest common prefix (LCP) length with the previous."""
    length_order = np.argsort(lengths, kind="stable")
    rows, mask = build_substring_matrix(
        text, starts[length_order], lengths[length_order]
    )
    rows *= mask
    content_order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    order = length_order[content_order]
    rows = rows[content_order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    )
    return order, lcp


def find_maximal_intervals(
    lcp: np.ndarray, preceding: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the first row, stop row and length of each maximal repeat of at least `min_length` in a suffix array.

    Traverses the LCP interval tree bottom-up with a stack (Abouelhoda et al., "Replacing suffix trees with enhanced
    suffix arrays", 2004). An interval contains all occurrences of a right-maximal string. The string is also
    left-maximal if the symbols `preceding` its suffixes are not all equal.
    """
    lcp = np.where(lcp < min_length, 0, lcp)
    symbol_changes = is_run_start(preceding)
    subtree_ids = np.cumsum(lcp == 0)
    # Skip subtrees whose preceding symbols are all equal, as most are: they cannot contain a maximal repeat.
    is_left_diverse = (
        np.bincount(subtree_ids, symbol_changes & (lcp > 0), minlength=1) > 0
    )
    rows = np.flatnonzero(is_left_diverse[subtree_ids])
    intervals, stack = [], [(0, 0)]
    for row, next_lcp in zip(rows.tolist(), np.append(lcp, 0)[rows + 1].tolist()):
        first = row
        while stack[-1][1] > next_lcp:
            first, length = stack.pop()
            intervals += first, row + 1, length
        if stack[-1][1] < next_lcp:
            stack.append((first, next_lcp))
    intervals = np.array(intervals, np.int64).reshape(-1, 3).T
    cumulative_changes = np.cumsum(symbol_changes)
    return intervals[
        :, cumulative_changes[intervals[1] - 1] > cumulative_changes[intervals[0]]
    ]
