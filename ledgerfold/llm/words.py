"""Tokenize and dictionary-encode a batch of texts without creating a Python object per word."""

import re
from collections.abc import Container, Iterator

import numpy as np

from ledgerfold.llm.arrays import lengths_to_offsets
from ledgerfold.llm.batches import unflatten_texts


def build_byte_table(byte_values: Container[int]) -> bytes:
    """Build a lookup table for `match_byte_table` from a set of byte values."""
    return bytes(value in byte_values for value in range(256))


def match_byte_table(text: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `text` that match a table from `build_byte_table`."""
    return np.frombuffer(text.translate(table), bool)


def split_byte_ranges(
    data: np.ndarray, min_size: int, delimiter: re.Pattern[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges of `data`, splitting at the first `delimiter` after at least `min_size` bytes."""
    start = 0
    while start < len(data):
        match = delimiter.search(data, start + min_size)
        stop = match.start() if match else len(data)
        yield start, stop
        start = stop


class WordIndex:
    """A dictionary-encoded index of the words in a batch of concatenated texts.

    A word is a run of bytes selected by `word_mask` that does not cross the text offsets in `bounds`. Word i is
    `text[starts[i] : ends[i]]`, which equals `distinct[codes[i]]`. `firsts` holds the index of each text's first word,
    followed by the total word count.
    """

    def __init__(self, text: bytes, bounds: np.ndarray, word_mask: np.ndarray) -> None:
        continues_word = np.zeros(len(text) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[bounds] = False
        self.starts = np.flatnonzero(word_mask > continues_word[:-1])
        self.ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, bounds)
        encoded = unflatten_texts(
            np.frombuffer(text, np.uint8)[word_mask],
            lengths_to_offsets(self.ends - self.starts),
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)
