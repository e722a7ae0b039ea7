import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerfold.llm import queries
from ledgerfold.llm.token_counts import count_tokens
from ledgerfold.llm.tokenizer_files import get_tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("tokenizer_files")

EDGE_CASE_FRAGMENTS = [
    *"'s 'll ' ! 1 23 é e\u0301 漢 😀 ab <|endoftext|> <|end".split(),
    *" \n\t\u00a0\u2003\u3000\x85\x1c",
    "  ",
    " ",
]


def compute_reference_counts(rows: list, path: str) -> Counter:
    if path.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(
            [text or "" for _, text in rows]
        )
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    return Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    )


def make_tokenizer_edge_case_rows() -> list[tuple]:
    random_texts = [
        "".join(random.Random(n).choices(EDGE_CASE_FRAGMENTS, k=3 * n))
        for n in range(300)
    ]
    long_runs = [
        "a" * 3001,
        " " * 2500 + "x",
        f"{generate_text(1, 99)}{'漢字' * 700}{generate_text(2, 99)}",
        "<|endoftext|>" * 90,
    ]
    return [
        *enumerate([*random_texts, *long_runs, generate_text("long", 20_000)]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = make_tokenizer_edge_case_rows()
    path = get_tokenizer_path(name)
    result_df = count_tokens(
        table(spark, rows), path, chunk_chars=200, overlap_chars=40
    )
    assert Counter(collect_tuples(result_df)) == compute_reference_counts(rows, path)


def test_per_word_counts_match_full_text_counts(spark):
    rows = make_tokenizer_edge_case_rows()
    path = get_tokenizer_path(queries.COUNTING_TOKENIZER)
    assert Counter(
        collect_tuples(count_tokens(table(spark, rows), path))
    ) == compute_reference_counts(rows, path)


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="ends in"):
        count_tokens(table(spark, []), "ranks.tiktoken")


def test_token_counts_query(spark, sample_dir):
    expected = compute_reference_counts(
        read_sample_rows(sample_dir), get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert sorted(collect_tuples(queries.token_counts(spark, sample_dir))) == sorted(
        (*row, row[2] > 512) for row in expected
    )
