"""Collocation mining: frequent n-grams, scored by the Dice coefficient of their weakest split.

Counting takes two passes over the corpus. The first finds candidate frequent n-grams using Misra-Gries summaries of
their hashes. The second selects these candidates with a size-bounded Bloom filter and counts them exactly by their
text, so hash collisions never affect a count. Above about 30 million candidates the filter also admits rare n-grams,
which increases shuffle volume but does not change the result.

Text is ASCII-lowercased and split into *clauses* at sentence punctuation and line breaks, then into words at spaces
and tabs. Phrases never cross a clause boundary, may overlap, and are counted per language.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import GOLDEN_RATIO_64, scramble, hash_words
from ledgerfold.llm.batches import iter_blocks, flatten_texts
from ledgerfold.llm.expressions import to_utf8
from ledgerfold.llm.misra_gries import HeavyHitters, might_contain, build_bloom_filter
from ledgerfold.llm.tables import materialize
from ledgerfold.llm.words import (
    WordIndex,
    build_byte_table,
    match_byte_table,
    split_byte_ranges,
)
from ledgerfold.operators.skew import number_rows

CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

BLOCK_BYTES = 3 << 20
SLICE_WORDS = 1 << 19

_IS_CLAUSE_DELIMITER = build_byte_table(CLAUSE_DELIMITERS)
_IS_WORD_BYTE = build_byte_table(
    set(range(256)) - {*CLAUSE_DELIMITERS, *WORD_SEPARATORS}
)
# Never split inside a run of separators, since the preceding chunk would have to read to the end of the run anyway.
_WORD_BOUNDARY_PATTERN = re.compile(
    b"[%b]|(?<![%b])[%b]" % (CLAUSE_DELIMITERS, WORD_SEPARATORS, WORD_SEPARATORS)
)
_NEXT_WORD_PATTERN = b"[%b]*+[^%b]++" % (
    WORD_SEPARATORS,
    CLAUSE_DELIMITERS + WORD_SEPARATORS,
)
_COUNTS_SCHEMA = "lang binary, phrase binary, n_words long, count long"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to `max_words` words and at least `min_count` occurrences.

    A candidate is dropped as a fragment if one longer candidate covers at least `fragment_percent` of its occurrences.
    """

    min_count: int = 30
    max_words: int = 4
    fragment_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(f"{self} allows no phrase")


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    top: int | None = None,
) -> DataFrame:
    """Return all or the `top` collocations per `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count and `n` is the language's total word count. `l` and `r` are the counts of the left and right
    parts of a split, and `score` is their Dice coefficient in millionths, rounded down. The lowest-scoring split is
    used, with ties going to the first. Phrases are ranked by descending score, then descending `a`, then byte order.
    See `frequent_phrases` for the handling of nulls and long texts.
    """
    counts = frequent_phrases(docs, config)
    candidates = counts.filter(F.col("n_words") > 1).withColumnRenamed("count", "a")
    scored = _select_weakest_split(
        _drop_fragments(candidates, config.fragment_percent), counts
    )
    with_sort_keys = scored.withColumns(
        {"looseness": -F.col("score"), "rarity": -F.col("a")}
    )
    ranked = number_rows(
        with_sort_keys, ["lang"], ["looseness", "rarity", "phrase"], "rank"
    )
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    word_totals = materialize(
        counts.filter(F.col("n_words") == 0).select("lang", F.col("count").alias("n")),
        "language-sizes",
    )
    return ranked.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def frequent_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return `lang`, `phrase`, `n_words` and the exact `count` of all frequent words and phrases.

    The empty phrase holds its language's total word count. Null text is treated as empty, a null or missing `lang`
    defaults to 'und', and duplicate rows are all counted. A very long text is read by a single task, which tokenizes
    it in chunks of `BLOCK_BYTES`.
    """
    spark = docs.sparkSession
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    lang = F.coalesce(lang.cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast("binary")
    texts = docs.select(
        lang.alias("lang"),
        F.xxhash64(lang).alias("seed"),
        to_utf8("text").alias("text"),
    )
    max_total_words = (
        texts.agg(F.sum(F.shiftright(F.length("text") + 1, 1))).first()[0] or 0
    )
    heavy_hitters = HeavyHitters.for_mass(
        spark, config.min_count, max_total_words * config.max_words
    )
    candidates = materialize(
        heavy_hitters.survivors(
            texts, partial(_iter_ngram_hashes, max_words=config.max_words)
        ),
        "survivors",
    )
    bloom_filter = spark.sparkContext.broadcast(build_bloom_filter(candidates))

    def might_be_frequent(hashes: np.ndarray) -> np.ndarray:
        return might_contain(bloom_filter.value, heavy_hitters.keys_of(hashes))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_ngram_chunks(batches, config.max_words):
            yield from chunk.counts(might_be_frequent)

    counts = (
        texts.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy(
            F.col("lang").cast("string").alias("lang"),
            F.col("phrase").cast("string").alias("phrase"),
            "n_words",
        )
        .agg(F.sum("count").alias("count"))
    )
    return materialize(
        counts.filter(F.col("count") >= config.min_count), "frequent-phrases"
    )


class _NgramChunk:
    """The n-grams that start within a byte range of a block, extended one word at a time in vectorized slices.

    Reads ahead past `stop` far enough to complete these n-grams, so every n-gram belongs to exactly one chunk.
    """

    def __init__(
        self, texts: pa.RecordBatch, start: int, stop: int, max_words: int
    ) -> None:
        data, offsets = flatten_texts(texts["text"])
        end = (
            re.compile(b"(?:%b){0,%d}" % (_NEXT_WORD_PATTERN, max_words - 1))
            .match(data, stop)
            .end()
        )
        text = data[start:end].tobytes().lower()
        words = WordIndex(
            text,
            offsets.clip(start, end) - start,
            match_byte_table(text, _IS_WORD_BYTE),
        )
        self._max_words = max_words
        self._own_words = int(np.searchsorted(words.starts, stop - start))
        self._distinct = words.distinct
        self._codes = words.codes
        self._hashes = (
            hash_words(*flatten_texts(words.distinct))[0] if len(words) else None
        )
        self._continues = np.ones(len(words) + 1, bool)
        self._continues[
            np.searchsorted(
                words.starts,
                np.flatnonzero(match_byte_table(text, _IS_CLAUSE_DELIMITER)),
            )
        ] = False
        self._continues[words.firsts] = False
        langs = texts["lang"].dictionary_encode()
        self._langs = langs.dictionary
        self._lang_codes = np.repeat(langs.indices.to_numpy(), np.diff(words.firsts))
        self._seeds = np.empty(len(self._langs), np.int64)
        self._seeds[langs.indices.to_numpy()] = texts["seed"].to_numpy()

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield arrays with one hash per n-gram occurrence."""
        for last in self._slices():
            hashes = self._seeds[self._lang_codes[last]]
            hashes_by_length = []
            for _ in range(self._max_words):
                hashes_by_length.append(self._extended(hashes, last))
                extendable = np.flatnonzero(self._continues[last + 1])
                hashes = hashes_by_length[-1][extendable]
                last = last[extendable] + 1
            yield np.concatenate(hashes_by_length)

    def counts(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the text and count of the n-grams whose hashes satisfy `predicate`.

        Rejected n-grams are not extended, since a frequent n-gram always has a frequent prefix.
        """
        for last in self._slices():
            phrase_ids = self._lang_codes[last]
            langs = self._langs
            hashes = self._seeds[phrase_ids]
            phrases = pa.repeat(b"", len(langs))
            yield _build_count_batch(langs, phrases, 0, phrase_ids)
            for n_words in range(1, self._max_words + 1):
                hashes = self._extended(hashes, last)
                selected = np.flatnonzero(predicate(hashes))
                hashes, last = hashes[selected], last[selected]
                encoded = pa.array(
                    phrase_ids[selected].astype(np.int64) << 32 | self._codes[last]
                ).dictionary_encode()
                phrase_ids, (prefixes, words) = encoded.indices.to_numpy(), np.divmod(
                    encoded.dictionary.to_numpy(), 1 << 32
                )
                langs = langs.take(prefixes)
                separator = b" " if n_words > 1 else b""
                phrases = pc.binary_join_element_wise(
                    phrases.take(prefixes), self._distinct.take(words), separator
                )
                yield _build_count_batch(langs, phrases, n_words, phrase_ids)
                extendable = np.flatnonzero(self._continues[last + 1])
                hashes = hashes[extendable]
                phrase_ids = phrase_ids[extendable]
                last = last[extendable] + 1

    def _slices(self) -> Iterator[np.ndarray]:
        size = self._own_words
        return (
            np.arange(first, min(first + SLICE_WORDS, size))
            for first in range(0, size, SLICE_WORDS)
        )

    def _extended(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        return scramble(hashes * GOLDEN_RATIO_64 + self._hashes[self._codes[last]])


def _build_count_batch(
    langs: pa.Array, phrases: pa.Array, n_words: int, phrase_ids: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(phrase_ids, minlength=len(phrases))
    lengths = np.full(len(phrases), n_words)
    return pa.record_batch(
        {"lang": langs, "phrase": phrases, "n_words": lengths, "count": counts}
    )


def _iter_ngram_chunks(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_NgramChunk]:
    for texts in iter_blocks(batches, BLOCK_BYTES):
        data, _ = flatten_texts(texts["text"])
        for start, stop in split_byte_ranges(data, BLOCK_BYTES, _WORD_BOUNDARY_PATTERN):
            yield _NgramChunk(texts, start, stop, max_words)


def _iter_ngram_hashes(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[np.ndarray]:
    for chunk in _iter_ngram_chunks(batches, max_words):
        yield from chunk.hashes()


def _slice_phrase(count: Column) -> Column:
    """Return the first `count` words of the phrase, or the last `-count` words if `count` is negative."""
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), count.cast("int")
    )


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _drop_fragments(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates that have at least `percent` percent of their occurrences inside a single longer candidate.

    A phrase is never more frequent than its subphrases, so only candidates one word longer need to be checked.
    """
    subphrase_length = F.col("n_words") - 1
    subphrases = F.explode(
        F.array(_slice_phrase(subphrase_length), _slice_phrase(-subphrase_length))
    ).alias("phrase")
    parent_counts = candidates.filter(subphrase_length > 1).select(
        "lang", subphrases, "a"
    )
    max_parent_counts = parent_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_standalone = F.isnull("longer") | (
        100 * _to_decimal("longer") < percent * _to_decimal("a")
    )
    return (
        candidates.join(max_parent_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("longer")
    )


def _select_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for name, n_words in (("l", F.col("cut")), ("r", F.col("cut") - F.col("n_words"))):
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits = splits.withColumn("part", _slice_phrase(n_words)).join(
            part_counts, ["lang", "part"]
        )
    score = F.call_function(
        "div", 2 * SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select("lang", "phrase", "a", "weakest.*")
        .drop("cut")
    )
