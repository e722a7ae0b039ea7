"""A common interface to `tokenizers` and `sentencepiece` for counting tokens and finding safe split points."""

import json
import os
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerfold.llm.arrays import lengths_to_offsets
from ledgerfold.llm.batches import flatten_texts, unflatten_texts
from ledgerfold.llm.lattice import SPACE_MARK

# Conservative bound, in characters, on the context a pre-tokenizer's regex inspects around a boundary.
PATTERN_CONTEXT_CHARS = 16
WORD_CACHE_SIZE = 1 << 19
TEXTS_PER_CALL = 64
# UTF-8 lead bytes of all Unicode whitespace characters.
WHITE_SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoding(NamedTuple):
    """Token IDs, and a map from character offset to token index for each boundary that no merge can cross."""

    ids: Sequence[int]
    boundaries: dict[int, int]


class JsonEncoder:
    """Encoder for a `tokenizers` file. Pre-tokens are encoded independently, so tokens never cross their boundaries.

    `reach` is the distance from a split point beyond which these boundaries match those of the unsplit text.
    """

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = PATTERN_CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer_config = (
            json.loads(self._tokenizer.pre_tokenizer.__getstate__())
            if self._tokenizer.pre_tokenizer
            else {}
        )
        self._splits_at_spaces = (
            self._tokenizer.normalizer is None
            and {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            <= pre_tokenizer_config.items()
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )
        self._known: dict[bytes, int] = {}

    def encode(self, text: str) -> Encoding:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        return Encoding(
            encoding.ids,
            {
                offsets[i][0]: i
                for i in range(1, len(word_ids))
                if word_ids[i] != word_ids[i - 1]
            },
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        The byte-level regex always starts a pre-token at a space followed by non-whitespace, so with that
        pre-tokenizer each distinct word only needs to be tokenized once.
        """
        if not self._splits_at_spaces:
            return np.array(self._lengths(texts.to_pylist()), np.int64)
        data, offsets = flatten_texts(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~np.isin(data[spaces + 1], WHITE_SPACE_LEAD_BYTES)]] = (
            is_boundary[offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = unflatten_texts(data, word_offsets).dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        uncached = np.flatnonzero(counts < 0)
        counts[uncached] = self._lengths(words[uncached])
        if len(self._known) < WORD_CACHE_SIZE:
            self._known.update(
                (word, n)
                for word, n in zip(words[uncached], counts[uncached].tolist())
                if len(word) < 32
            )
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    def _lengths(self, texts: Sequence[bytes]) -> list[int]:
        return [
            len(encoding)
            for batch in batched(map(bytes.decode, texts), TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


class SentencePieceEncoder:
    """Encoder for a `sentencepiece` model. Tokens never cross a word start unless the model has multi-word pieces."""

    reach = PATTERN_CONTEXT_CHARS

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self._splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )

    def encode(self, text: str) -> Encoding:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        word_starts = (
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == SPACE_MARK != pieces[i - 1][-1]
        )
        return Encoding(
            encoding["ids"],
            {offsets[i][0]: i for i in word_starts if self._splits_at_spaces},
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text.decode())) for text in texts.to_pylist()],
            np.int64,
        )


ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}
