"""Test collocation mining against brute-force counts, and the Misra-Gries error bound. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.frames import create_literal_df
from ledgerfold.llm import collocations, misra_gries
from ledgerfold.llm.arrays import scramble
from ledgerfold.llm.collocations import (
    CollocationConfig,
    frequent_phrases,
    mine_collocations,
)
from ledgerfold.llm.misra_gries import HeavyHitters, Summary
from tests.llm.corpora import (
    lower_words,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    table,
)
from tests.support import collect_tuples

SCHEMA = "doc_id long, text string, lang string"


def count_phrases(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for words in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            spans = [
                (i, j)
                for i in range(len(words))
                for j in range(i, min(i + max_words, len(words)) + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, tuple(words[i:j])) for i, j in spans
            )
    return counts


def brute_force_collocations(rows, config, top_k=None):
    counts = count_phrases(rows, config.max_words)
    candidates = {
        key
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    fragments = {
        (lang, words[i:j])
        for lang, words in candidates
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words)
        and 100 * counts[lang, words]
        >= config.fragment_percent * counts[lang, words[i:j]]
    }
    by_lang = {}
    for lang, words in candidates - fragments:
        phrase_count, splits = counts[lang, words], [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * phrase_count // (left + right), k, left, right)
            for k, left, right in splits
        )
        by_lang.setdefault(lang, []).append(
            (" ".join(words), phrase_count, left, right, counts[lang, ()], score)
        )
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :top_k
            ],
            1,
        )
    )


def make_corpus():
    rng = random.Random(1)
    separators = [" "] * 12 + list(".,;:!?\n\v\f\r\t ")
    phrases = [
        "New York",
        "new york stock exchange",
        "É bom é",
        "ha ha ha ha ha",
        "\U0001f600 ￮",
        "a b.c d",
    ]
    rows = [
        (
            n,
            re.sub(" ", lambda _: rng.choice(separators), generate_text(n, 80, 25))
            + " "
            + rng.choice(phrases),
            lang,
        )
        for n, lang in enumerate(rng.choices(["en", "pt", "", "und", None], k=150))
    ]
    return rows + [(*row, None) for row in make_edge_case_rows()] * 3


@pytest.mark.parametrize(
    ("phrasing", "top"),
    [
        (CollocationConfig(3), None),
        (CollocationConfig(1, 2, 100), 7),
        (CollocationConfig(5, 6, 50), 40),
    ],
)
def test_collocations_match_brute_force(spark, monkeypatch, phrasing, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(collocations, "SLICE_WORDS", 101)
    result_df = mine_collocations(table(spark, make_corpus(), SCHEMA), phrasing, top)
    assert (
        sorted(collect_tuples(result_df))
        == brute_force_collocations(make_corpus(), phrasing, top)
        != []
    )
    assert {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}


def test_counts_are_exact_with_hash_collisions_and_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(collocations, "scramble", lambda values: scramble(values & 255))
    monkeypatch.setattr(misra_gries, "MAX_SIEVE_WORDS", 1)
    counts = count_phrases(make_corpus(), 3).items()
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts if n >= 4
    ]
    assert sorted(
        collect_tuples(
            frequent_phrases(
                table(spark, make_corpus(), SCHEMA), CollocationConfig(4, 3)
            )
        )
    ) == sorted(expected)


def test_counts_all_phrases_in_large_text_without_punctuation(spark):
    docs_df = table(
        spark, [(1, "to and fro " * 700_000), (2, "x" * 3_000_000), (3, "., ")]
    )
    counts = dict(collect_tuples(frequent_phrases(docs_df), "phrase", "count"))
    assert (
        counts[""],
        counts["to and fro"],
        counts["fro to and fro"],
        len(counts),
    ) == (2_100_001, 700_000, 699_999, 13)


def count_phrases_by_segment(rows, max_words):
    langs = [("und" if lang is None else lang).encode() for *_, lang in rows]
    text_batch = pa.record_batch(
        {
            "lang": langs,
            "seed": [0] * len(rows),
            "text": [(row[1] or "").encode() for row in rows],
        }
    )
    counts = Counter()
    for chunk in collocations._iter_ngram_chunks([text_batch], max_words):
        for batch in chunk.counts(lambda hashes: np.ones(len(hashes), bool)):
            for lang, phrase, _, count in zip(*batch.to_pydict().values()):
                counts[
                    lang.decode(), tuple(word.decode() for word in phrase.split())
                ] += count
    return counts


@pytest.mark.parametrize("size", [1, 7, 150, 1000])
def test_phrases_are_counted_once_across_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", size)
    edge_case_texts = [
        "a" + " " * 300 + "b\tc d e",
        "." * 300 + "f g",
        "h" * 300 + " i",
        " ",
        "",
        None,
        "j k ",
        "l",
    ]
    rows = make_corpus()[:12] + [
        (0, text, "en")
        for text in (*edge_case_texts, generate_text("long", 900, 25), "m n")
    ]
    assert count_phrases_by_segment(rows, 4) == count_phrases(rows, 4)


def test_hashing_long_text_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 1 << 15)
    text_batch = pa.record_batch(
        {"lang": [b"en"], "seed": [0], "text": [b"a b c " * 1_000_000]}
    )
    num_hashes, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, collocations._iter_ngram_hashes([text_batch], 2)))
    )
    assert num_hashes == 2 * 3_000_000 - 1 and peak_bytes < text_batch.nbytes


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 3 * 10**18 + 1
    left = 9 * 10**18
    right = 9 * 10**18 + 7
    rows = [
        ("en", "", 0, right),
        ("en", "p", 1, left),
        ("en", "q", 1, right),
        ("en", "p q", 2, phrase_count),
    ]
    counts_df = create_literal_df(
        spark, "lang string, phrase string, n_words long, count long", rows
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert collect_tuples(mine_collocations(None)) == [
        (
            "en",
            1,
            "p q",
            phrase_count,
            left,
            right,
            right,
            2_000_000 * phrase_count // (left + right),
        )
    ]


@pytest.mark.parametrize("seed", range(5))
def test_summary_respects_capacity_and_error_bound(seed):
    stream = np.random.default_rng(seed).zipf(1.2, 20_000).astype(np.uint32)
    capacity = 200
    partial_summaries = [
        Summary(*np.unique(chunk, return_counts=True))
        for chunk in np.array_split(stream, 97)
    ]
    summary = Summary.merged(
        [
            Summary.of_stream(group, capacity)
            for group in (partial_summaries[:30], partial_summaries[30:])
        ],
        capacity,
    )
    estimates = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(estimates) <= capacity and 0 < summary.error <= len(stream) / (
        capacity + 1
    )
    assert all(
        0 <= count - estimates.get(key, 0) <= summary.error
        for key, count in Counter(stream.tolist()).items()
    )


def test_finds_heavy_hitter_that_occurs_at_most_once_per_block(spark):
    def generate_hashes(batches):
        for block_id in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            yield scramble(
                np.append(
                    np.arange(1000) + 1000 * (block_id + 1), [7] * (block_id < 30)
                ).astype(np.int64)
            )

    heavy_hitters = HeavyHitters(threshold=30, partitions=3)
    candidate_keys = {
        key
        for (key,) in collect_tuples(
            heavy_hitters.survivors(spark.range(0, 90, 1, 9), generate_hashes)
        )
    }
    assert (
        heavy_hitters.keys_of(scramble(np.array([7])))[0] in candidate_keys
        and len(candidate_keys) <= 90_030 // 30 + 3
    )
