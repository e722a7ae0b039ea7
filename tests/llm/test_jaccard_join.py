from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgerfold.llm import jaccard_join, queries
from ledgerfold.llm.arrays import lengths_to_offsets
from ledgerfold.llm.parity_sketch import SketchParts, SimilarityConfig, Sketches
from tests.llm.corpora import (
    apply_random_edits,
    lower_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_tuples


def build_shingle_set(text: str | None, shingle_size: int) -> set:
    words = lower_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def all_links(shingle_sets: list[set], threshold_percent: int) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    return [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def brute_force_groups(rows: list, similarity: SimilarityConfig) -> Counter:
    shingle_sets = [
        build_shingle_set(text, similarity.shingle_words) for _, text in rows
    ]
    components = [{doc_index} for doc_index in range(len(rows))]
    for left, right in all_links(shingle_sets, similarity.percent):
        for member in (merged := components[left] | components[right]):
            components[member] = merged
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, components),
        )
    )


def collect_groups(result_df) -> Counter:
    return Counter(
        collect_tuples(
            result_df, "doc_id", "n_shingles", "component_id", "component_size"
        )
    )


def make_borderline_texts() -> list[str]:
    """Return growing prefixes that span the size bands, and edited variants on both sides of any threshold."""
    source_words = generate_text("story", 400).split()
    original = generate_text("original", 150)
    edit_chain = [original]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    prefixes = [" ".join(source_words[: int(1.13**n)]) for n in range(48)]
    return [
        *prefixes,
        *edit_chain,
        *(apply_random_edits(original, n % 6, -n) for n in range(70)),
    ]


@pytest.mark.parametrize("few_tiles", [0, 1000])
def test_finds_all_links_when_buckets_exceed_tile_size(
    spark, tiny_blocks, monkeypatch, few_tiles
):
    monkeypatch.setattr(jaccard_join, "FEW_TILES", few_tiles)
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 4)
    long_text = generate_text("long", 40_000)
    rows = [
        *enumerate(
            [
                *make_borderline_texts(),
                long_text,
                apply_random_edits(long_text, 300, 1),
                long_text.upper(),
            ]
        ),
        *make_edge_case_rows(),
    ]
    result_df = jaccard_join.find_near_duplicates(table(spark, rows))
    assert collect_groups(result_df) == brute_force_groups(
        rows, SimilarityConfig(5, 80)
    )
    assert sum(
        size for (size,) in collect_tuples(result_df.filter("kept"), "component_size")
    ) == len(rows)


def test_templated_pages_avoid_all_pairs_comparison_without_losing_links(
    spark, monkeypatch
):
    def make_page(n, num_unique_words):
        return " ".join(
            [
                *(f"shared{i}" for i in range(300)),
                *(f"own{n}x{i}" for i in range(num_unique_words)),
            ]
        )

    def spy_on_candidates(members):
        candidate_counts.append((candidates_df := original_func(members)).count())
        return candidates_df

    candidate_counts = []
    original_func = jaccard_join._remaining_meetings
    monkeypatch.setattr(jaccard_join, "_remaining_meetings", spy_on_candidates)
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 4)
    # No two long pages are linked, but the short page is linked to those with at most 23 unique words.
    rows = [(n, make_page(n, 22 + n % 5)) for n in range(200)] + [
        (200, make_page(200, 10))
    ]
    expected = brute_force_groups(rows, SimilarityConfig(3, 90))
    assert {size for *_, size in expected} == {1, 81}
    assert (
        collect_groups(
            jaccard_join.find_near_duplicates(
                table(spark, rows), SimilarityConfig(3, 90)
            )
        )
        == expected
    )
    assert 0 < candidate_counts[0] < 10 * len(rows)


def test_find_links_returns_all_links_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 16)
    texts = sorted(set(make_borderline_texts()))
    members_df, links_df = jaccard_join.find_links(
        table(spark, [*enumerate(texts), (-1, texts[0]), (-2, None)])
    )
    expected = all_links([build_shingle_set(text, 5) for text in texts], 80)
    doc_id_by_text_id = {
        bytes(text_id): doc_id
        for doc_id, text_id, _ in sorted(collect_tuples(members_df))
    }
    assert sorted(
        sorted(doc_id_by_text_id[bytes(endpoint)] for endpoint in link)
        for link in collect_tuples(links_df)
    ) == sorted(map(list, expected))
    degrees = Counter(endpoint for link in expected for endpoint in link)
    assert Counter(
        dict(collect_tuples(members_df, "doc_id", "n_links"))
    ) == degrees + Counter({-1: degrees[0]})


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(5, 80),
        SimilarityConfig(3, 90),
        SimilarityConfig(1, 50),
        SimilarityConfig(2, 100),
    ],
)
def test_sketch_distance_is_lower_bound_and_linked_sets_share_a_key(similarity):
    texts = [text.encode() for text in make_borderline_texts()]
    shingle_sets = [
        build_shingle_set(text.decode(), similarity.shingle_words) for text in texts
    ]
    sketches = Sketches(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        similarity,
    )
    folded = sketches.folded()
    parts = SketchParts(sketches)
    for left, right in combinations(range(len(texts)), 2):
        assert np.bitwise_count(folded[left] ^ folded[right]).sum() <= len(
            shingle_sets[left] ^ shingle_sets[right]
        )
    _, inverse_indices, counts = np.unique(
        parts.keys, return_inverse=True, return_counts=True
    )
    keys, doc_indices = parts.rarest(counts[inverse_indices])
    links = all_links(shingle_sets, similarity.percent)
    assert links and all(
        set(keys[doc_indices == left]) & set(keys[doc_indices == right])
        for left, right in links
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    docs_df = table(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (2, apply_random_edits(text, 1, 1)),
            (1, generate_text(1, 200)),
            (4, None),
        ],
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        collect_tuples(deduped_df, "doc_id")
    ) == [(1,), (2,), (4,)]


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(read_sample_rows(sample_dir), SimilarityConfig(3, 90))
    assert collect_groups(queries.near_duplicates(spark, sample_dir)) == expected
