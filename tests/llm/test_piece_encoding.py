import base64
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm import lattice, queries
from ledgerfold.llm.lattice import Pieces
from ledgerfold.llm.piece_encoding import decode_pieces, encode_pieces
from ledgerfold.llm.tokenizer_files import read_tokenizer_file, get_tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


def test_encode_decode_round_trip(spark, model_path):
    rows = [
        *make_edge_case_rows(),
        (1, "  two  spaces "),
        (2, "<s></s><0x41>"),
        (3, "a" * 20_000),
        (4, generate_text("long", 100_000)),
    ]
    encoded_df = encode_pieces(table(spark, rows), model_path, alpha=0.3)
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    processor = SentencePieceProcessor(model_file=model_path)
    actual = collect_tuples(encoded_df)
    assert (
        Counter(
            (doc_id, processor.decode(ids) if ids else "")
            for doc_id, ids, _, _ in actual
        )
        == expected
    )
    assert all(
        lossless and n_pieces == len(ids) for _, ids, n_pieces, lossless in actual
    )
    assert Counter(collect_tuples(decode_pieces(encoded_df, model_path))) == expected


def test_sampling_depends_only_on_key_and_seed(spark, model_path):
    rows = [(n, generate_text(n % 2, 80)) for n in range(20)]

    def sample_piece_ids(docs, seed):
        return dict(
            collect_tuples(
                encode_pieces(docs, model_path, seed=seed), "doc_id", "piece_ids"
            )
        )

    baseline = sample_piece_ids(table(spark, rows), 0)
    assert len({tuple(ids) for ids in baseline.values()}) == len(rows)
    assert (
        sample_piece_ids(table(spark, rows[:4:-1]).repartition(5), 0).items()
        <= baseline.items()
    )
    assert sample_piece_ids(table(spark, rows), 1) != baseline


@pytest.mark.parametrize("alpha", [0.1, 0.5])
def test_segmentations_are_sampled_in_proportion_to_weight(model_path, alpha):
    pieces = Pieces.parse(read_tokenizer_file(model_path), alpha)
    n_samples = 200_000
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(pieces.spellings.to_pylist())
    }

    def enumerate_segmentations(text):
        prefix_lengths = [n for n in range(1, len(text) + 1) if text[:n] in piece_to_id]
        return (
            [
                (piece_to_id[text[:n]], *rest)
                for n in prefix_lengths
                for rest in enumerate_segmentations(text[n:])
            ]
            if text
            else [()]
        )

    weights = {
        segmentation: math.exp(pieces.weights[list(segmentation)].sum())
        for segmentation in enumerate_segmentations(b" there it")
    }
    observed = Counter(
        map(
            tuple,
            pieces.sample(
                pa.array([b"there it"] * n_samples), np.arange(n_samples)
            ).to_pylist(),
        )
    )
    assert set(observed) <= set(weights)
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 5 * math.sqrt(expected) + 3


def test_sampling_is_independent_of_slice_size(model_path, monkeypatch):
    pieces = Pieces.parse(read_tokenizer_file(model_path), 0.3)
    texts = pa.array(
        ["", generate_text("long", 30_000), "a" * 50_001, "é█" * 9000 + "█" * 9000, ""]
    ).cast(pa.binary())
    baseline = pieces.sample(texts, np.arange(5))
    monkeypatch.setattr(lattice, "SLICE_BYTES", 2 * lattice.CHUNK_BYTES + 1)
    assert (
        pieces.sample(texts, np.arange(5)) == baseline
        and pieces.spell(baseline) == texts
    )


def test_peak_memory_for_30_mb_text_is_under_500_mb(model_path):
    pieces = Pieces.parse(read_tokenizer_file(model_path))
    texts = pa.array([base64.b64encode(random.Random(1).randbytes(22_500_000))])
    tracemalloc.start()
    try:
        assert pieces.spell(pieces.sample(texts, np.arange(1))) == texts
        assert tracemalloc.get_traced_memory()[1] < 500e6
    finally:
        tracemalloc.stop()


def test_decode_handles_nulls_control_pieces_and_invalid_utf8(spark, model_path):
    rows = [(1, None), (2, [1, None, 264, 2]), (3, [3 + 0xE9])]
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id long, piece_ids array<int>"), model_path
    )
    assert sorted(collect_tuples(decoded_df)) == [(1, ""), (2, "a"), (3, "\ufffd")]


def test_sampled_pieces_query(spark, sample_dir, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    actual = collect_tuples(
        queries.sampled_pieces(spark, sample_dir).filter("lossless"),
        "doc_id",
        "piece_ids",
    )
    assert sorted((doc_id, processor.decode(ids)) for doc_id, ids in actual) == sorted(
        read_sample_rows(sample_dir)
    )
