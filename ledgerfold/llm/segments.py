"""Find all maximal scoring segments in sequences of scores, in linear time.

Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999). The result
is equivalent to taking the highest-scoring segment and then recursing to its left and right.
"""

import numpy as np

from ledgerfold.llm.arrays import lengths_to_offsets


def condense_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of non-positive scores into its sum, preserving the segments. Return start indices and scores."""
    is_group_start = scores > 0
    is_group_start[1:] |= scores[:-1] > 0
    is_group_start[:1] = True
    indices = np.flatnonzero(is_group_start)
    return indices, np.add.reduceat(scores, indices, dtype=np.int64)


def find_maximal_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and sum of each maximal segment, in order, for integer sequences delimited by `bounds`.

    Every proper prefix and suffix of a segment has a positive sum. The scan iterates over positive scores only.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    sequence_starts = bounds[
        np.searchsorted(bounds, positive_indices, side="right") - 1
    ]
    # For each candidate segment, track the prefix sums at both ends and the nearest earlier segment with a lower `low`.
    starts = []
    stops = []
    lows = []
    highs = []
    prev_lower = []
    scan_columns = (
        positive_indices,
        sequence_starts,
        prefix_sums[positive_indices],
        prefix_sums[positive_indices + 1],
    )
    for index, sequence_start, low, high in zip(
        *(column.tolist() for column in scan_columns)
    ):
        start = index
        prev = len(starts) - 1 if starts and starts[-1] >= sequence_start else -1
        while prev >= 0 and (lows[prev] >= low or highs[prev] < high):
            current, prev = prev, prev_lower[prev]
            if lows[current] < low:
                start, low = starts[current], lows[current]
                del (
                    starts[current:],
                    stops[current:],
                    lows[current:],
                    highs[current:],
                    prev_lower[current:],
                )
        for column, value in zip(
            (starts, stops, lows, highs, prev_lower),
            (start, index + 1, low, high, prev),
        ):
            column.append(value)
    starts = np.array(starts, np.int64)
    stops = np.array(stops, np.int64)
    return starts, stops, prefix_sums[stops] - prefix_sums[starts]
