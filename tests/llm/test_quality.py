import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import queries
from ledgerfold.llm.quality import LikelihoodRatio, evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    words,
)
from tests.support import collect_tuples

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_on_edge_cases_with_empty_target_corpus(spark):
    random_texts = [
        "".join(
            random.Random(n).choices(["a ", "b ", "\n", "\r\n", "#<", " ", "😀"], k=n)
        )
        for n in range(200)
    ]
    rows = [
        *enumerate([*random_texts, "x " * 100_000, generate_text("long", 250_000) * 2]),
        *make_edge_case_rows(),
    ]
    docs = table(spark, rows)
    evaluated_df = evaluate_quality(docs, LikelihoodRatio.fit(docs, docs.limit(0)))
    assert Counter(collect_tuples(evaluated_df, *METRIC_COLUMNS)) == Counter(
        compute_reference_metrics(*row) for row in rows
    )
    assert all(
        kept != base_failed and score == 0
        for kept, base_failed, score in collect_tuples(
            evaluated_df, "kept", "base_failed", "score"
        )
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = [generate_text(n, 60, vocabulary=5) for n in range(20)] + [
        generate_text(n, 60, vocabulary=3).upper() for n in range(5)
    ]
    ngrams_by_doc = [
        [*words(text), *zip(words(text), words(text)[1:])] for text in texts
    ]
    target_counts, raw_counts = (
        Counter(ngram for ngrams in corpus for ngram in ngrams)
        for corpus in (ngrams_by_doc[:10], ngrams_by_doc)
    )

    def log_ratio(ngram):
        return math.log(
            (target_counts[ngram] + 4)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 4)
        )

    docs = table(spark, enumerate(texts))
    evaluated_df = evaluate_quality(
        docs, LikelihoodRatio.fit(docs, docs.filter("doc_id < 10"))
    )
    expected_scores = {
        n: sum(map(log_ratio, ngrams)) / len(ngrams)
        for n, ngrams in enumerate(ngrams_by_doc)
    }
    assert dict(collect_tuples(evaluated_df, "doc_id", "score")) == pytest.approx(
        expected_scores, abs=1e-4
    )
    expected_kept = {
        n: expected_scores[n] >= -0.2 and not compute_reference_metrics(n, text)[-1]
        for n, text in enumerate(texts)
    }
    assert (
        dict(collect_tuples(evaluated_df, "doc_id", "kept")) == expected_kept
        and len(set(expected_kept.values())) == 2
    )


def test_filter_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, sample_dir
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    filtered_df = filter_by_quality(
        docs,
        LikelihoodRatio.fit(docs, labels.filter("quality = 1").filter(~is_held_out)),
    )
    assert filtered_df.columns == docs.columns
    kept_ids = {doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")}
    base_passed_ids = {
        row[0]
        for row in read_sample_rows(sample_dir)
        if not compute_reference_metrics(*row)[-1]
    }
    eval_labels = collect_tuples(
        labels.filter(is_held_out | (F.col("quality") == 0)), "doc_id", "quality"
    )
    confusion_matrix = Counter(
        (quality, doc_id in kept_ids)
        for doc_id, quality in eval_labels
        if doc_id in base_passed_ids
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_quality_verdicts_query(spark, sample_dir):
    actual = collect_tuples(
        queries.quality_verdicts(spark, sample_dir).filter(
            "NOT (kept AND base_failed)"
        ),
        *METRIC_COLUMNS,
    )
    assert sorted(actual) == sorted(
        compute_reference_metrics(*row) for row in read_sample_rows(sample_dir)
    )
