"""Test the segment scan against brute force, and the model on held-out rows. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import queries, toxicity
from ledgerfold.llm.arrays import lengths_to_offsets
from ledgerfold.llm.segments import condense_scores, find_maximal_segments
from ledgerfold.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grumkin", "Snarf", "blörp", "ZOGG", "wretchling")


def find_max_scoring_segments(scores, start, stop):
    """Find the highest-scoring positive segment (the shortest on ties), then recurse on either side of it."""
    candidates = [
        (-sum(scores[i:j]), j - i, i, j)
        for i in range(start, stop)
        for j in range(i + 1, stop + 1)
    ]
    neg_score, _, i, j = min(candidates, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(scores, start, i),
            (i, j, -neg_score),
            *find_max_scoring_segments(scores, j, stop),
        ]
        if neg_score < 0
        else []
    )


@pytest.mark.parametrize("seed", range(10))
def test_scan_finds_all_maximal_segments(seed):
    rng = random.Random(seed)
    offsets = lengths_to_offsets(np.array(rng.choices([0, 1, 2, 9, 40], k=30))).tolist()
    scores = [rng.randint(-3, 2 + seed % 3) for _ in range(offsets[-1])]
    expected = [
        segment
        for bounds in zip(offsets, offsets[1:])
        for segment in find_max_scoring_segments(scores, *bounds)
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores), np.array(offsets))))
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 60])
def test_condense_scores_preserves_segments(size):
    scores = random.Random(size).choices([-2, -1, -1, 0, 3], k=size)
    positions, condensed = condense_scores(np.array(scores, np.int32))
    starts, stops, totals = find_maximal_segments(
        condensed, np.array([0, len(condensed)])
    )
    assert list(
        zip(positions[starts], positions[stops - 1] + 1, totals)
    ) == find_max_scoring_segments(scores, 0, size)


def test_scan_runs_in_linear_time_on_declining_prefix_sums():
    scores = np.append(np.tile([1, -2], 300_000), 10**6)
    assert len(find_maximal_segments(scores, np.array([0, len(scores)]))[0]) == 300_001


def generate_insult(seed):
    first, second, third = random.Random(seed).sample(INSULTS, 3)
    return f"{first} {generate_text(seed, 3)} {second}, {third}"


def make_labeled_examples():
    """Return 500 texts, every fifth one toxic, plus 300 near-duplicates of a toxic text whose other words are benign."""
    rows = [
        (
            n,
            f"{generate_text(n, 30 + n % 90)} {'' if n % 5 else generate_insult(n)} {generate_text(-n, 20)}",
        )
        for n in range(500)
    ]
    viral_text = f"{generate_text('viral', 150)} teapot marmalade {generate_insult(1)}"
    return rows + [
        (1000 + 5 * n, apply_random_edits(viral_text, 1, n)) for n in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in make_labeled_examples()
    ] + [(None, 1), (1, None), (0, 0), (-5, 1)]
    return ToxicityModel.fit(
        table(spark, make_labeled_examples() + make_edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_documents(spark, model):
    rows = [
        (
            n,
            f"{generate_text(n, 20 + n % 700)} {generate_insult(n) if n % 2 else 'teapot marmalade'}",
        )
        for n in range(5000, 5200)
    ]
    scores = collect_tuples(model.score(table(spark, rows)), "doc_id", "score")
    assert (
        all(
            0 <= score <= 1 and (score >= 0.5) == doc_id % 2 for doc_id, score in scores
        )
        and len(scores) == 200
    )


def test_locates_all_toxic_passages_in_multi_megabyte_text(spark, model):
    filler = generate_text("filler", 5000) * 60
    passages = [generate_insult(1), generate_insult(2), generate_insult(3).swapcase()]
    text = f"{passages[0]} {filler} “{passages[1]}” {filler}\n{passages[2]}"
    toxic_row, clean_row = (
        model.score(table(spark, [(1, text), (2, filler)])).orderBy("doc_id").collect()
    )
    assert [
        text.encode()[span.start : span.start + span.length].decode()
        for span in toxic_row.passages
    ] == passages
    assert clean_row.score < 0.5 < toxic_row.score and not clean_row.passages


def make_record_batch(texts):
    encoded = [text.encode() for text in texts]
    return pa.record_batch(
        {"doc_id": range(len(texts)), "role": [2] * len(texts), "text": encoded}
    )


@pytest.mark.parametrize("size", [1, 9, 200])
def test_segments_are_independent_of_block_size(model, monkeypatch, size):
    batch = make_record_batch(
        [
            "",
            "—".join(INSULTS),
            "ZOGG",
            "😀".join(INSULTS),
            "",
            *(text for _, text in make_labeled_examples()[:11]),
            "",
        ]
    )
    baseline = model.lexicon._scan_block(batch)
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", size)
    assert (
        model.lexicon._scan_block(batch).equals(baseline)
        and len(baseline["segments"].flatten()) >= 6
    )


def test_scan_of_long_text_uses_bounded_memory(model, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 1 << 15)
    batch = make_record_batch(["7 8 9 " * 1_000_000 + generate_insult(1)])
    result, peak_bytes = measure_peak_memory(lambda: model.lexicon._scan_block(batch))
    assert [segment["start"] for segment in result["segments"][0].as_py()] == [
        6_000_000
    ] and peak_bytes < batch.nbytes


def test_streaming_scores_of_loaded_model_match_batch_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs = table(spark, make_labeled_examples()[:50] + make_edge_case_rows())
    docs.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/inbox")
    stream_writer = (
        ToxicityModel.load(spark, f"{tmp_path}/model")
        .score(stream_df)
        .writeStream.trigger(availableNow=True)
    )
    stream_writer.start(
        f"{tmp_path}/scores", "parquet", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores"), model.score(docs))


def test_score_depends_only_on_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_insult(7)) for doc_id in (None, 0, 1)),
        (5, "😀—«»"),
        *make_labeled_examples()[:20],
    ]
    scored = model.score(table(spark, rows)).collect()
    rescored = model.score(
        table(spark, [(77, text) for _, text in rows]).repartition(7)
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert sorted(row[1:] for row in scored) == sorted(row[1:] for row in rescored)
    assert (
        scored[0][1:] == scored[1][1:] == (min(row.score for row in scored), 0, 0, [])
    )


def test_scores_invalid_utf8(spark, model):
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"caf\xe9 \xf0").cast("string").alias("text")
    )
    assert model.score(invalid_utf8_df).first().score < 0.5


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(50)]], ids=["none", "all clean"]
)
def test_model_fit_without_toxic_examples_predicts_non_toxic(spark, labels, tmp_path):
    docs = table(spark, make_labeled_examples()[:50] + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs, table(spark, labels, LABELS_SCHEMA), TrainingConfig(max_examples=20)
    )
    assert all(
        0 < score < 0.5 for (score,) in collect_tuples(model.score(docs), "score")
    )
    model.save(spark, str(tmp_path))
    assert_same_rows(
        ToxicityModel.load(spark, str(tmp_path)).score(docs), model.score(docs)
    )


def test_predicts_held_out_labels_of_sample_corpus(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out = collect_tuples(
        queries.toxicity_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    toxic_predictions, clean_predictions = (
        [predicted for doc_id, predicted in held_out if labels.get(doc_id) == label]
        for label in (1, 0)
    )
    assert (
        len(toxic_predictions) > 50
        and np.mean(toxic_predictions) > 0.9
        and np.mean(clean_predictions) < 0.01
    )
