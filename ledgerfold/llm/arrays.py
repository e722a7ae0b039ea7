"""Vectorized NumPy helpers that tasks apply to whole blocks of documents. Hashes and keys are always `int64`."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Word hashing needs 15x the input size in memory, so text is processed in chunks of about this size.
HASH_CHUNK_BYTES = 1 << 18


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    combined = 0
    for column in columns:
        combined = (column + combined) * GOLDEN_RATIO_64
    return scramble(combined)


def scale_hashes(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map each hash to an integer in `[0, size)`, preserving hash order."""
    return (((hashes >> 32) + (1 << 31)) * size) >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's run, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian `int64`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<i8", padded, strides=(1,))


def lexical_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows lexicographically by unsigned columns.

    NumPy's `sort` is several times faster than `argsort`, so this is an LSD radix sort: each pass packs as many key
    bits as fit above the row index and sorts the packed values.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    digits, used_bits = [], 64
    for column in reversed(columns):
        column = column.astype(np.uint64)
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits > 0:
            if used_bits == 64:
                digits.append(np.zeros_like(row_indices))
                used_bits = index_bits
            n_bits = min(remaining_bits, 64 - used_bits)
            digits[-1] |= column << used_bits
            column >>= n_bits
            remaining_bits = remaining_bits - n_bits
            used_bits = used_bits + n_bits
    order = row_indices.view(np.int64)
    for digit in digits:
        order = order[
            (np.sort(digit[order] | row_indices) & ((1 << index_bits) - 1)).view(
                np.int64
            )
        ]
    return order


def lookup_indices(table: Sequence[int], keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a table of distinct keys, or -1 if it is missing."""
    return pd.Index(table, np.int64).get_indexer(keys)


def merge_counts(
    partial_counts: Iterable[dict[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Sum `count` across batches of rows, grouped and sorted by the remaining columns."""
    totals = None
    for batch in partial_counts:
        rows = {
            name: np.append(totals[name], column) if totals else column
            for name, column in batch.items()
        }
        counts = rows.pop("count")
        order = lexical_argsort(list(rows.values()))
        rows = {name: column[order] for name, column in rows.items()}
        starts = np.flatnonzero(is_run_start(*rows.values()))
        totals = {name: column[starts] for name, column in rows.items()}
        totals["count"] = np.diff(
            lengths_to_offsets(counts[order])[np.append(starts, len(order))]
        )
    return totals


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each ASCII-lowercased word and the word count of each text delimited by `offsets`."""
    splits = [
        *np.flatnonzero(is_run_start(offsets[:-1] // HASH_CHUNK_BYTES)),
        len(offsets) - 1,
    ]
    results = [
        _hash_words_chunk(
            data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        )
        for a, b in pairwise(splits)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _hash_words_chunk(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    n_limbs = (lengths + 7) >> 3
    limb_offsets = positions_in_run(n_limbs) << 3
    remaining_bytes = np.repeat(lengths, n_limbs) - limb_offsets
    lowercase_windows = sliding_uint64(np.frombuffer(data.tobytes().lower(), np.uint8))
    limbs = lowercase_windows[np.repeat(starts, n_limbs) + limb_offsets] << (
        np.maximum(8 - remaining_bytes, 0) << 3
    )
    prefix_sums = lengths_to_offsets(
        scramble(limbs + remaining_bytes * GOLDEN_RATIO_64)
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_limbs)]), np.diff(
        np.searchsorted(starts, offsets)
    )
