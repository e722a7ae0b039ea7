import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import numbered_corpus, queries, shards, tables
from ledgerfold.llm.katz import (
    FALLBACK_DISCOUNT,
    MAX_DISCOUNTED_COUNT,
    RESERVED_COUNT,
    KatzModel,
)
from ledgerfold.llm.numbered_corpus import Corpus
from tests.llm.corpora import (
    lower_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_tuples

END_TOKEN = " "


def compute_reference_scores(
    train_texts: list, texts: list, min_counts: tuple
) -> list[tuple]:
    """Score texts with a pure-Python Katz backoff model that sums each backoff weight explicitly over words."""
    counts = [Counter() for _ in range(len(min_counts) + 1)]
    for text in train_texts:
        tokens = (END_TOKEN, *lower_words(text), END_TOKEN)
        for n in range(1, len(counts)):
            counts[n].update(
                tokens[end - n : end] for end in range(max(n, 2), len(tokens) + 1)
            )
    count_of_counts = [Counter(ngrams.values()) for ngrams in counts]
    context_totals = Counter()
    continuations = defaultdict(dict)
    for n, min_count in enumerate(min_counts, 1):
        for ngram, count in counts[n].items():
            context_totals[ngram[:-1]] += count
            if count >= min_count:
                continuations[ngram[:-1]][ngram[-1]] = count

    def discount_count(count, n):
        if count > MAX_DISCOUNTED_COUNT:
            return count
        try:
            correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * count_of_counts[n][MAX_DISCOUNTED_COUNT + 1]
                / count_of_counts[n][1]
            )
            ratio = (
                (count + 1)
                * count_of_counts[n][count + 1]
                / count_of_counts[n][count]
                / count
                - correction
            ) / (1 - correction)
        except ZeroDivisionError:
            ratio = 0
        return count * ratio if 0 < ratio < 1 else count - FALLBACK_DISCOUNT

    @cache
    def remaining_mass(context, observed_context):
        return 1 - math.fsum(
            probability(word, context) for word in continuations[observed_context]
        )

    def probability(word, context):
        if word in continuations[context]:
            return discount_count(continuations[context][word], len(context) + 1) / (
                context_totals[context] + RESERVED_COUNT
            )
        if not context:
            return remaining_mass((), ())
        return (
            remaining_mass(context, context)
            / remaining_mass(context[1:], context)
            * probability(word, context[1:])
        )

    def score_text(text):
        tokens = (END_TOKEN, *lower_words(text), END_TOKEN)
        unigram_counts = [counts[1][word,] for word in tokens[1:]]
        base_score = sum(
            math.log10((count + 1) / (context_totals[()] + len(counts[1]) + 1))
            for count in unigram_counts
        )
        contexts = (
            tokens[max(i + 1 - len(min_counts), 0) : i] for i in range(1, len(tokens))
        )
        score = sum(
            math.log10(probability(*pair)) for pair in zip(tokens[1:], contexts)
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            context_totals[()],
            base_score,
            score,
        )

    return list(map(score_text, texts))


def assert_scores(actual, rows, train_texts, min_counts):
    def sort_by_doc_id(scored_rows):
        return sorted(
            (math.inf if doc_id is None else doc_id, *scores)
            for doc_id, *scores in scored_rows
        )

    expected = compute_reference_scores(
        train_texts, [text for _, text in rows], min_counts
    )
    expected = sort_by_doc_id(
        (doc_id, *scores) for (doc_id, _), scores in zip(rows, expected)
    )
    actual = sort_by_doc_id(
        collect_tuples(
            actual,
            "doc_id",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )
    assert actual == [pytest.approx(row, rel=1e-6) for row in expected]


@pytest.fixture
def tiny_shards(monkeypatch):
    """Reduce size limits so that a small corpus has many blocks and shards, split contexts, and multi-batch groups."""
    monkeypatch.setattr(numbered_corpus, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(shards, "SHARD_RECORDS", 2000)
    monkeypatch.setattr(shards, "PORTION_BYTES", 0)
    monkeypatch.setitem(
        tables.STEP_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"
    )


@pytest.mark.parametrize("min_counts", [(1, 1, 1), (1, 2, 3)])
def test_scores_match_reference_for_edge_cases_across_blocks(
    spark, tiny_shards, min_counts
):
    rows = [
        *((n, generate_text(n % 70, n, vocabulary=60)) for n in range(90)),
        *make_edge_case_rows(),
        (5000, "again " * 50_000),
    ]
    corpus = Corpus.of(table(spark, rows), trains=F.col("doc_id") >= 20)
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id >= 20]
    model = KatzModel.fit(corpus, min_counts)
    assert all(order.split for order in model.orders)
    assert_scores(model.score(corpus), rows, train_texts, min_counts)


def test_skewed_context_is_balanced_across_spark_readable_shards(spark):
    texts = [" ".join(f"the w{n}" for n in range(300_000))]
    corpus = Corpus.of(table(spark, enumerate(texts)))
    model = KatzModel.fit(corpus, (1, 1))
    bigrams_df = (
        model.orders[1]
        .counts.table(spark)
        .select("shard", F.inline(F.arrays_zip("w0", "w1", "count")))
    )
    shard_sizes = [
        size for _, size in collect_tuples(bigrams_df.groupBy("shard").sum("count"))
    ]
    assert sum(shard_sizes) == 600_001 and max(shard_sizes) < 1.1 * min(shard_sizes)
    assert_scores(model.score(corpus), list(enumerate(texts)), texts, (1, 1))


def test_singleton_trigrams_are_kept_unless_cutoff_is_set(spark):
    texts = [generate_text(n, 40, vocabulary=20) for n in range(12)]
    assert compute_reference_scores(
        texts, texts, (1, 1, 1)
    ) != compute_reference_scores(texts, texts, (1, 1, 2))
    rows = list(enumerate(texts))
    corpus = Corpus.of(table(spark, rows))
    assert_scores(KatzModel.fit(corpus).score(corpus), rows, texts, (1, 1, 1))
    assert_scores(
        KatzModel.fit(corpus, (1, 1, 2)).score(corpus), rows, texts, (1, 1, 2)
    )


def test_reloaded_model_probabilities_sum_to_one(spark, tmp_path):
    train_texts = ["", "", "a", "a", "a", "b", "b", "a b", "a b", "b a", "a a"] * 7 + [
        "b b",
        "a b a",
    ]
    KatzModel.fit(Corpus.of(table(spark, enumerate(train_texts))), (1, 1, 1, 2)).save(
        spark, str(tmp_path)
    )
    model = KatzModel.load(spark, str(tmp_path))
    texts, longest_texts = [""], [""]
    for _ in range(9):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts += longest_texts
    scores_df = model.score(
        Corpus.of(table(spark, enumerate(texts)), vocabulary=model.vocabulary)
    )
    assert 1 - 1e-5 < scores_df.agg(F.sum(F.pow(10.0, "score"))).first()[0] < 1 + 1e-7


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    corpus = Corpus.of(table(spark, rows), trains=False)
    assert_scores(KatzModel.fit(corpus, (1, 1)).score(corpus), rows, [], (1, 1))


def test_language_model_query_holds_out_one_fold(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    result_df = queries.language_model_scores(spark, sample_dir)
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    assert {
        doc_id for (doc_id,) in collect_tuples(result_df.filter("held_out"), "doc_id")
    } == held_out_ids
    assert_scores(
        result_df,
        rows,
        [text for doc_id, text in rows if doc_id not in held_out_ids],
        (1, 1, 1),
    )
    score, base_score = (
        result_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
