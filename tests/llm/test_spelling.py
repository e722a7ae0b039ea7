"""Test spelling variant grouping against a brute-force all-pairs comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.llm import spelling
from ledgerfold.llm.spelling import (
    GroupingConfig,
    group_variants,
    extract_words,
    find_near_pairs,
)
from tests.llm.corpora import make_edge_case_rows, table
from tests.support import collect_tuples


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([shorter, longer]))
    length_diff = len(longer) - len(shorter)
    return (
        shorter != longer
        and length_diff < 2
        and longer[prefix_length + 1 :] == shorter[prefix_length + 1 - length_diff :]
    )


def brute_force_spelling_groups(counts, config=GroupingConfig()):
    vocab = {
        word: count for word, count in counts.items() if len(word) >= config.min_length
    }
    vocab = {word: count for word, count in vocab.items() if count >= config.min_count}
    neighbors = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if vocab[form] >= config.dominance * vocab[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        (
            word,
            forms.get(word),
            find_root(word),
            vocab[word],
            len(neighbors[word]),
            vocab.get(forms.get(word)),
        )
        for word in vocab
    }


def make_occurrences_df(spark, counts):
    counts_df = table(spark, counts.items(), "word string, n int")
    return counts_df.withColumn("form", F.explode(F.sequence(F.lit(1), "n")))


@pytest.mark.parametrize("bucket_words", [2, 10_000])
def test_each_near_pair_is_found_once_regardless_of_bucket_size(
    spark, monkeypatch, bucket_words
):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("aé", repeat=length)
    ]
    words += {
        "".join(random.Random(n).choices("ab😀", k=6 + n % 4)) for n in range(500)
    } - {*words}
    pairs_df = find_near_pairs(
        create_literal_df(spark, "word string, n long", [(word, 1) for word in words])
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_within_one_edit(*pair)
    ]
    assert (
        sorted(
            tuple(sorted(pair)) for pair in collect_tuples(pairs_df, "word", "other")
        )
        == expected
    )


def test_forms_and_roots_match_brute_force(spark):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("abÉ", k=5 + n % 3)): rng.choice([1, 5, 5, 24, 25, 125])
        for n in range(900)
    }
    chain = {"chain" + "x" * step: 5**step for step in range(1, 8)}
    ties = {
        "ketter": 5,
        "kettér": 25,
        "letter": 25,
        "kettÀr": 25,
        "swapped": 5,
        "swpaped": 100,
    }
    actual = collect_tuples(
        group_variants(make_occurrences_df(spark, counts | chain | ties | {None: 9}))
    )
    assert len(actual) == len(set(actual)) and set(
        actual
    ) == brute_force_spelling_groups(counts | chain | ties)
    assert ("chainx", "chainxx", "chainxxxxxxx", 5, 1, 25) in actual
    assert ("ketter", "kettÀr", "kettÀr", 5, 3, 25) in actual
    assert ("swapped", None, "swapped", 5, 0, None) in actual


def test_common_prefix_does_not_cause_bucket_skew(spark):
    words = [
        "counterfactual" + "".join(letters) for letters in product("abcdefgh", repeat=4)
    ]
    buckets_df = spelling._build_candidate_buckets(
        create_literal_df(spark, "word string, n long", [(word, 1) for word in words])
    )
    assert (
        buckets_df.groupBy("chunk", "start", "width")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= spelling.BUCKET_WORDS
    )


def test_long_words_and_texts_are_not_truncated(spark):
    long_word = "a" * 20_000
    docs = table(
        spark,
        [
            (1, f"{long_word} " * 200),
            (2, f"{long_word}a {long_word[:777]}B{long_word[778:]}," * 5),
        ],
    )
    result_df = group_variants(extract_words(docs)).select(
        F.col("root") == long_word, "n", "n_near"
    )
    assert sorted(collect_tuples(result_df)) == [
        (True, 5, 1),
        (True, 5, 1),
        (True, 200, 2),
    ]


def test_extract_words_matches_maximal_runs_and_lowercases_only_ascii(spark):
    docs = table(
        spark,
        [
            (1, "ÉCOLE d'Été×2 naïve_Ÿx ÿß"),
            (None, "Ab"),
            (None, "Ab"),
            *make_edge_case_rows()[:3],
        ],
    )
    expected = [(1, word) for word in ("École", "d", "Été×", "naïve", "x", "ÿß")] + [
        (None, "ab")
    ] * 2
    assert Counter(collect_tuples(extract_words(docs))) == Counter(expected)
    assert sorted(collect_tuples(extract_words(docs, 5), "word")) == [
        ("naïve",),
        ("École",),
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = group_variants(extract_words(table(spark, [])))
    assert result_df.isEmpty() and result_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
