"""Per-task logic for sampled SentencePiece encoding: build and sample the piece lattice over a block of texts.

A segmentation is sampled with probability proportional to the product of its piece probabilities raised to `alpha`
(Kudo, "Subword Regularization", 2018). The forward pass sums that weight over all paths to each byte; the backward pass
samples the last piece in proportion to its share of the sum, then repeats from the start of that piece.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lexical_argsort,
    scramble,
    positions_in_run,
)
from ledgerfold.llm.batches import flatten_texts, unflatten_texts

SPACE_MARK = "▁"
# Log weight of a byte-fallback piece, low enough that in practice it is sampled only where no piece covers a character.
BYTE_WEIGHT = -60.0
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF
DEAD, ROOT = 0, 1
SLICE_BYTES = 4 << 20
# A span with no natural split point, such as a run of one letter, is split on a character boundary at this length.
CHUNK_BYTES = 1 << 13


@dataclass(frozen=True)
class Pieces:
    """A byte-level SentencePiece vocabulary. Texts are not normalized, so decoding is lossless.

    `trie` has 16 transitions per state, one per nibble value; `piece_at` is -1 for states where no piece ends.
    """

    spellings: pa.Array
    weights: np.ndarray
    trie: np.ndarray
    piece_at: np.ndarray
    joinable: np.ndarray
    leading_space: bool

    @classmethod
    def parse(cls, model: bytes, alpha: float = 1.0) -> "Pieces":
        """Parse a serialized model. Unigram scores are log probabilities; BPE ranks are converted using Zipf's law."""
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        is_byte = np.array([processor.is_byte(piece) for piece in ids])
        if is_byte.sum() != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        piece_bytes = [_piece_to_bytes(processor, piece) for piece in ids]
        scores = np.array([processor.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            ranks = 1 + np.argsort(
                np.argsort(np.where(is_byte, np.inf, -scores), kind="stable")
            )
            scores = -np.log(ranks * (1 / ranks).sum())

        states = {"": ROOT}
        terminal_pieces = {}
        joinable = np.zeros((256, 256), bool)
        for piece in sorted(
            filter(piece_bytes.__getitem__, ids), key=lambda piece: not is_byte[piece]
        ):
            path = piece_bytes[piece].hex()
            terminal_pieces[
                [
                    states.setdefault(path[: n + 1], len(states) + 1)
                    for n in range(len(path))
                ][-1]
            ] = piece
        joinable[
            tuple(zip(*{pair for encoded in piece_bytes for pair in pairwise(encoded)}))
        ] = True
        trie = np.full((len(states) + 1) * 16, DEAD, np.int32)
        piece_at = np.full(len(states) + 1, -1, np.int32)
        trie[
            [states[path[:-1]] * 16 + int(path[-1], 16) for path in states if path]
        ] = list(states.values())[1:]
        piece_at[list(terminal_pieces)] = list(terminal_pieces.values())
        leading_space = processor.encode("a", out_type=str)[0].startswith(SPACE_MARK)
        weights = np.where(is_byte, BYTE_WEIGHT * max(alpha, 1), alpha * scores)
        return cls(
            pa.array(piece_bytes, pa.binary()),
            weights,
            trie,
            piece_at,
            joinable,
            leading_space,
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text, as piece IDs. Each result depends only on the text and its seed."""
        text, bounds = flatten_texts(texts)
        if self.leading_space:
            has_text = np.diff(bounds) > 0
            text = np.insert(text, bounds[:-1][has_text], ord(" "))
            bounds = bounds + lengths_to_offsets(has_text)
        text_seeds = seeds - bounds[:-1] * GOLDEN_RATIO_64
        piece_offsets = np.zeros(len(bounds), np.int32)
        piece_chunks = []
        for split_points in self._cuts(text, bounds):
            span_seeds = np.repeat(
                text_seeds, np.diff(np.searchsorted(split_points[:-1], bounds))
            )
            starts, pieces = self._draw(
                text[split_points[0] : split_points[-1]], split_points, span_seeds
            )
            piece_offsets += np.searchsorted(starts, bounds)
            piece_chunks.append(pieces)
        return pa.ListArray.from_arrays(
            piece_offsets, pa.chunked_array(piece_chunks, pa.int32()).combine_chunks()
        )

    def spell(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece IDs to bytes. Control pieces and nulls decode to empty bytes."""
        _, offsets, data = self.spellings.take(piece_ids.flatten()).buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ]
        text = np.frombuffer(data or b"", np.uint8)[: bounds[-1]]
        has_dummy_prefix = (
            self.leading_space
            & (np.diff(bounds) > 0)
            & (np.pad(text, (0, 1))[bounds[:-1]] == ord(" "))
        )
        return unflatten_texts(
            np.delete(text, bounds[:-1][has_dummy_prefix]),
            bounds - lengths_to_offsets(has_dummy_prefix),
        )

    def _cuts(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each slice's split points, which divide the lattice into spans between bytes adjacent in no piece."""
        start = 0
        while start < len(text):
            part = text[start : start + SLICE_BYTES]
            is_split = np.zeros(len(part) + 1, bool)
            is_split[1:-1] = ~self.joinable.ravel()[
                part[:-1].astype(np.uint16) << 8 | part[1:]
            ]
            is_split[np.maximum(bounds[bounds <= start + len(part)] - start, 0)] = True
            split_points = np.append(np.flatnonzero(is_split), len(part))
            for long_span in np.flatnonzero(np.diff(split_points) > CHUNK_BYTES):
                offset = split_points[long_span]
                while (offset := offset + CHUNK_BYTES) < split_points[long_span + 1]:
                    offset -= np.argmax(part[offset : offset - 4 : -1] >> 6 != 2)
                    is_split[offset] = True
            yield (split_points := start + np.flatnonzero(is_split))
            start = split_points[-1]

    def _draw(
        self, part: np.ndarray, split_points: np.ndarray, span_seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample pieces for each span and return their start offsets and IDs. Identical spans share a forward pass."""
        spans = unflatten_texts(
            part, split_points - split_points[0]
        ).dictionary_encode()
        lattice = _Lattice(self, *flatten_texts(spans.dictionary))
        piece_lengths = np.diff(flatten_texts(self.spellings)[1])
        node = lattice.last_nodes[spans.indices.to_numpy()]
        position = split_points[1:]
        sampled_ids = np.full(len(part), -1, np.int32)
        while len(node):
            edge = lattice.draw(
                node, scramble(span_seeds + position * GOLDEN_RATIO_64) * 2.0**-64 + 0.5
            )
            piece = lattice.piece[edge]
            node = lattice.source[edge]
            position = position - piece_lengths[piece]
            sampled_ids[position - split_points[0]] = piece
            active = np.flatnonzero(node >= len(lattice.last_nodes))
            node = node[active]
            position = position[active]
            span_seeds = span_seeds[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return starts + split_points[0], sampled_ids[starts]


def _piece_to_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    name = processor.id_to_piece(piece)
    if processor.is_byte(piece):
        return bytes([int(name.strip("<>"), 16)])
    if (
        processor.is_control(piece)
        or processor.is_unknown(piece)
        or processor.is_unused(piece)
    ):
        return b""
    return name.replace(SPACE_MARK, " ").encode()


class _Lattice:
    """The forward pass, vectorized over many spans. Nodes are numbered by depth within their span, start nodes first."""

    def __init__(self, pieces: Pieces, text: np.ndarray, bounds: np.ndarray) -> None:
        text = np.insert(text, bounds[1:], SEPARATOR)
        depths = positions_in_run(np.diff(bounds) + 1)
        node_at = np.empty(len(text), np.int32)
        node_at[lexical_argsort([depths])] = np.arange(len(text))
        self.last_nodes = node_at[lengths_to_offsets(np.diff(bounds) + 1)[1:] - 1]
        in_degrees = self._add_edges(pieces, text, node_at, np.roll(depths, -1) > 0)

        forward_scores = np.zeros(len(text))
        self._below = np.empty(len(self.piece))
        for start, stop in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            edges = slice(self._first_edge[start], self._first_edge[stop])
            self._below[edges] = edge_scores = (
                forward_scores[self.source[edges]] + pieces.weights[self.piece[edges]]
            )
            forward_scores[start:stop] = np.logaddexp.reduceat(
                edge_scores, self._first_edge[start:stop] - edges.start
            )
        self._below -= np.repeat(forward_scores, in_degrees)
        np.exp(self._below, out=self._below)
        for slot in range(1, in_degrees.max(initial=0)):
            edges = self._first_edge[:-1][in_degrees > slot] + slot
            self._below[edges] += self._below[edges - 1]
        self._below[self._first_edge[1:][in_degrees > 0] - 1] = np.inf

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Select an incoming edge for each node by inverse CDF sampling, given uniform values between 0 and 1."""
        edges = self._first_edge[nodes]
        active = np.flatnonzero(uniforms >= self._below[edges])
        while len(active):
            edges[active] += 1
            active = active[uniforms[active] >= self._below[edges[active]]]
        return edges

    def _add_edges(
        self,
        pieces: Pieces,
        text: np.ndarray,
        node_at: np.ndarray,
        is_inner: np.ndarray,
    ) -> np.ndarray:
        """Add edges by walking the trie from every byte at once. A node's incoming edges are contiguous, longest first."""
        matches = []
        in_degrees = np.zeros(len(text), np.int16)
        ends = np.flatnonzero(is_inner)
        sources = node_at[ends]
        states = np.full(len(ends), ROOT, np.int32)
        while len(ends):
            byte, ends = text[ends], ends + 1
            states = pieces.trie[
                pieces.trie[states * 16 + (byte >> 4)] * 16 + (byte & 15)
            ]
            piece = pieces.piece_at[states]
            matched = np.flatnonzero(piece >= 0)
            matches.append((sources[matched], node_at[ends[matched]], piece[matched]))
            in_degrees[matches[-1][1]] += 1
            active = np.flatnonzero((states != DEAD) & is_inner[ends])
            ends = ends[active]
            sources = sources[active]
            states = states[active]
        self._first_edge = lengths_to_offsets(in_degrees)
        self.source, self.piece = np.empty((2, self._first_edge[-1]), np.int32)
        next_slot = self._first_edge.astype(np.int32)
        while matches:
            sources, targets, piece = matches.pop()
            slots = next_slot[targets]
            self.source[slots], self.piece[slots], next_slot[targets] = (
                sources,
                piece,
                slots + 1,
            )
        return in_degrees
