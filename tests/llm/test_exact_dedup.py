import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ledgerfold.llm import exact_dedup
from tests.llm.corpora import make_edge_case_rows, generate_text, table, words
from tests.support import collect_tuples


def brute_force_groups(rows: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(words(text))].append(doc_id)
    return [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, doc_ids in groups.items()
        for rank, doc_id in enumerate(doc_ids)
    ]


def make_rows_with_duplicates(long_words: int) -> list[tuple]:
    long_text = generate_text("long", long_words)
    short_texts = [
        "".join(random.Random(n).choices("aé\0 \n", k=n % 9)) for n in range(300)
    ]
    padded_text = "a" + " " * 70_000 + "é"
    return [
        *enumerate(
            [
                *short_texts,
                long_text,
                long_text.replace(" ", "\r\n"),
                f"{long_text}.",
                f".{long_text}",
                padded_text,
            ]
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("long_words", "options"),
    [(60_000, {}), (200, {"chunk_bytes": 3, "prime": 7})],
    ids=["as in production", "with many chunks and collisions"],
)
def test_duplicate_groups_match_brute_force(spark, long_words, options):
    rows = make_rows_with_duplicates(long_words)
    result_df = exact_dedup.find_exact_duplicates(table(spark, rows), **options).drop(
        "row_key"
    )
    assert Counter(collect_tuples(result_df)) == Counter(brute_force_groups(rows))


def test_chunk_hashes_sum_to_full_text_hash():
    text = random.Random(1).randbytes(1000)
    chunk_hashes = [
        exact_dedup.shifted_hash(text[offset : offset + 64], len(text[offset + 64 :]))
        for offset in range(0, len(text), 64)
    ]
    assert sum(chunk_hashes) % exact_dedup.PRIME == exact_dedup.shifted_hash(text, 0)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_rows_with_duplicates(50)
    deduped_df = exact_dedup.drop_exact_duplicates(table(spark, rows))
    assert deduped_df.columns == table(spark, rows).columns
    assert Counter(collect_tuples(deduped_df, "doc_id")) == Counter(
        row[:1] for row in brute_force_groups(rows) if row[3]
    )
