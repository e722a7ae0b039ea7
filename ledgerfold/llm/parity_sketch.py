"""Task-local logic for the Jaccard similarity join: shingle sets, parity sketches and matching within a tile.

Each shingle flips the sketch bit indexed by its hash. Shared shingles cancel out, so the Hamming distance between two
sketches is at most the size of the sets' symmetric difference. The full sketch has one bit per 64-bit value and is
stored sparsely as a list of set bits. XOR-folding it to fewer bits preserves the bound.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ledgerfold.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    is_run_start,
    run_indices,
    scale_hashes,
    scramble,
    positions_in_run,
    hash_words,
)

FIRST_BAND = 16
BAND_RATIO = 1.5
# Using more parts than the pigeonhole principle requires lets a set skip its empty and high-frequency parts.
PARTS_PER_DIFFERENCE = 1.5
SPARE_PARTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is not a similarity")

    def max_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the maximum symmetric difference between matching sets of the given sizes.

        If `other_sizes` is omitted, the bound holds for a match of any size.
        """
        other_sizes = (
            sizes * 100 // self.percent if other_sizes is None else other_sizes
        )
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def band_tops(self, size: int) -> np.ndarray:
        """Return the upper bound of each size band, up to the band containing `size`.

        Matching sets always fall in the same band or in adjacent bands.
        """
        upper_bounds = [FIRST_BAND]
        while upper_bounds[-1] < size:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * max(BAND_RATIO, 100 / self.percent))
            )
        return np.array(upper_bounds)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


class Sketches:
    """Sparse parity sketches of the texts delimited by `bounds`.

    `sizes` holds each text's shingle set size, and `bits` holds each text's sorted set bits, concatenated.
    """

    def __init__(
        self, text: np.ndarray, bounds: np.ndarray, similarity: SimilarityConfig
    ) -> None:
        words, n_words = hash_words(text, bounds)
        padding = similarity.shingle_words - 1
        padded = np.insert(words, np.repeat(np.cumsum(n_words), padding), 0)
        hashes = hash_rows(
            padded[offset : len(padded) - padding + offset]
            for offset in range(padding + 1)
        )
        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        bits = np.concatenate(
            [
                np.sort(hashes[start : start + n])
                for start, n in zip(lengths_to_offsets(n_words + padding), counts)
            ]
        )
        text_indices = run_indices(counts)
        is_distinct = is_run_start(text_indices, bits)
        self.similarity = similarity
        self.bits = bits[is_distinct]
        self.sizes = np.bincount(text_indices[is_distinct], minlength=len(counts))

    def folded(self) -> np.ndarray:
        """Fold each sketch into a row of 64-bit words, wide enough that few differing bits of a near miss cancel."""
        width = int(self.similarity.max_difference(self.sizes.max())) + 1
        sketches = np.zeros((len(self.sizes), width), np.uint64)
        flat_indices = run_indices(self.sizes) * width + scale_hashes(self.bits, width)
        starts = np.flatnonzero(is_run_start(flat_indices))
        sketches.flat[flat_indices[starts]] = np.bitwise_xor.reduceat(
            1 << (self.bits.view(np.uint64) & 63), starts
        )
        return sketches


class SketchParts:
    """Sketches split into equal parts, once for their own size band and again for the band below if they can match there.

    `keys` holds a hash of each part's band, position and content. Within a band, two matching sets differ in no more
    parts than shingles, so they agree on at least one of any `max_difference` + 1 parts.
    """

    def __init__(self, sketches: Sketches) -> None:
        similarity = sketches.similarity
        sizes = sketches.sizes
        upper_bounds = similarity.band_tops(sizes.max(initial=0))
        primary_band = np.searchsorted(upper_bounds, sizes)
        nonempty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(
            (primary_band > 0)
            & (sizes * similarity.percent <= 100 * upper_bounds[primary_band - 1])
        )
        self._text = np.append(nonempty, cross_band)
        band = np.append(primary_band[nonempty], primary_band[cross_band] - 1)
        self._needed = 1 + np.append(
            similarity.max_difference(sizes[nonempty]),
            similarity.max_difference(
                sizes[cross_band], upper_bounds[primary_band[cross_band] - 1]
            ),
        )
        n_parts = (
            PARTS_PER_DIFFERENCE * similarity.max_difference(upper_bounds[band])
        ).astype(np.int64) + SPARE_PARTS
        self._cutting = run_indices(n_parts)

        n_bits = sizes[self._text]
        bits = sketches.bits[
            np.repeat(lengths_to_offsets(sizes)[self._text], n_bits)
            + positions_in_run(n_bits)
        ]
        part_indices = np.repeat(
            lengths_to_offsets(n_parts)[:-1], n_bits
        ) + scale_hashes(bits, np.repeat(n_parts, n_bits))
        starts = np.flatnonzero(is_run_start(part_indices))
        self.keys = scramble(
            (np.repeat(band, n_parts) << 32) + positions_in_run(n_parts)
        )
        self.keys[part_indices[starts]] ^= np.bitwise_xor.reduceat(bits, starts)

    def rarest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the join keys and their text indices, given each key's corpus frequency.

        This is prefix filtering: all sets order their parts the same way, rarest first. Two matching sets join on their
        first shared part, since each has fewer than `_needed` parts before it. Parts that are unique in the corpus
        count towards the prefix but are left out of the join.
        """
        quota = self._needed - np.bincount(
            self._cutting[counts == 1], minlength=len(self._needed)
        )
        shared = np.flatnonzero((counts > 1) & (quota[self._cutting] > 0))
        shared = shared[
            np.lexsort((self.keys[shared], counts[shared], self._cutting[shared]))
        ]
        selected = shared[
            positions_in_run(np.bincount(self._cutting[shared]))
            < quota[self._cutting[shared]]
        ]
        return self.keys[selected], self._text[self._cutting[selected]]


class Tile:
    """A group of candidate texts. Pairs are filtered by the Hamming bound, then verified on their shingle sets."""

    def __init__(self, texts: Sequence[bytes], similarity: SimilarityConfig) -> None:
        lengths = np.array([len(text) for text in texts])
        sketches = Sketches(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets(lengths),
            similarity,
        )
        self._similarity = similarity
        self._folded = sketches.folded()
        self._sizes = sketches.sizes
        self._shingles = lru_cache(64)(lambda index: similarity.shingles(texts[index]))

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return enough edges to connect the components in `labels` as the full set of matches would.

        Pairs that are already in the same component are not compared.
        """
        components = labels.copy()
        for i in range(1, len(components)):
            candidates = self._close_to(
                i, np.flatnonzero(components[:i] != components[i])
            )
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self._verify(i, j):
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]
        _, roots, component_ids = np.unique(
            components, return_index=True, return_inverse=True
        )
        _, initial_roots = np.unique(labels, return_index=True)
        return (
            (node, roots[component_ids[node]])
            for node in initial_roots
            if node != roots[component_ids[node]]
        )

    def all_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every matching pair of texts with different component `labels`, higher index first."""
        for i in range(1, len(labels)):
            candidates = self._close_to(i, np.flatnonzero(labels[:i] != labels[i]))
            yield from ((i, j) for j in candidates if self._verify(i, j))

    def _close_to(self, index: int, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            self._folded[candidates] ^ self._folded[index]
        ).sum(axis=1, dtype=np.int64)
        excess = distances - self._similarity.max_difference(
            self._sizes[candidates], self._sizes[index]
        )
        return candidates[excess <= 0][np.argsort(excess[excess <= 0])]

    def _verify(self, i: int, j: int) -> bool:
        return self._similarity.holds(self._shingles(int(i)), self._shingles(int(j)))
