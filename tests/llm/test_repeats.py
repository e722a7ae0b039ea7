import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerfold.llm import queries, repeats
from ledgerfold.llm.suffix_array import (
    build_enhanced_suffix_array,
    find_maximal_intervals,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import collect_tuples


def brute_force_remove_repeats(rows: list, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_repeats_removed(spark, rows, window):
    actual = collect_tuples(
        repeats.remove_repeats(table(spark, rows), window),
        "doc_id",
        "n_bytes",
        "spans",
        "kept_bytes",
    )
    actual = Counter(
        (doc_id, n_bytes, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in actual
    )
    assert actual == Counter(brute_force_remove_repeats(rows, window))


def test_remove_repeats_handles_duplicates_shared_passages_and_skewed_anchors(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 4)
    passage = generate_text("passage", 60)
    line = generate_text("line", 16)
    original = generate_text("original", 300)
    rows = [
        *(
            (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 20)}")
            for n in range(30)
        ),
        *((100 + n, f"{line}\n{generate_text(n + 0.5, 30)}") for n in range(30)),
        *((200 - n, apply_random_edits(original, n, n)) for n in range(8)),
        *((300 + n, "é" * n) for n in (49, 50, 51)),
        (400, "a" * 3000 + "\0" * 150),
        (401, "\0" * 120),
        (402, generate_text("long", 9000) * 3),
        *make_edge_case_rows(),
    ]
    assert_repeats_removed(spark, rows, 100)


def test_remove_repeats_with_short_window_on_binary_alphabet(spark):
    rng = random.Random(3)
    assert_repeats_removed(
        spark,
        [(n, "".join(rng.choices("a\0", k=rng.randrange(60)))) for n in range(200)],
        13,
    )


@pytest.mark.parametrize("rows", [[], [(1, "no repeat here"), (2, None)]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_repeats_removed(spark, rows, 100)


def test_group_contains_all_occurrences_of_its_substring(spark):
    passage = generate_text("shared", 40)
    texts = {
        n: f"{generate_text(n, n)}<{n % 3}{passage}>{generate_text(-n, 9)}{passage * (n == 4)}".encode()
        for n in range(12)
    }
    repeats_df = repeats.find_maximal_repeats(
        table(spark, [(n, text.decode()) for n, text in texts.items()])
    )
    groups = defaultdict(list)
    for *group_key, doc_id, start, length in collect_tuples(repeats_df):
        groups[*group_key, length].append((doc_id, start))
    assert max(map(len, groups.values())) == 13
    for (
        _,
        n_occurrences,
        first_doc_id,
        first_start,
        length,
    ), occurrences in groups.items():
        assert (
            len(
                {texts[doc_id][start : start + length] for doc_id, start in occurrences}
            )
            == 1
        )
        assert (len(set(occurrences)), min(occurrences)) == (
            n_occurrences,
            (first_doc_id, first_start),
        )
        pattern = re.escape(texts[first_doc_id][first_start : first_start + length])
        assert n_occurrences == sum(
            len(re.findall(b"(?=%s)" % pattern, text)) for text in texts.values()
        )


def brute_force_extend_repeat(texts: dict, occurrences: list, length: int) -> tuple:
    """Extend a repeat left and right while all occurrences match, and return its new length and occurrences."""

    def all_match_at(offset):
        distinct_bytes = {
            (
                texts[doc_id][start + offset : start + offset + 1]
                if start + offset >= 0
                else b""
            )
            for doc_id, start in occurrences
        }
        return len(distinct_bytes) == 1 and distinct_bytes != {b""}

    left_offset = 0
    while all_match_at(left_offset - 1):
        left_offset -= 1
    while all_match_at(length):
        length += 1
    return length - left_offset, tuple(
        sorted((doc_id, start + left_offset) for doc_id, start in occurrences)
    )


def brute_force_repeats(texts: dict, window: int, nested: bool) -> set:
    """Return the maximal repeat containing each repeated window and, if `nested`, each longer repeated substring."""
    occurrences_by_window = defaultdict(list)
    maximal_repeats = set()
    for doc_id, text in texts.items():
        for start in range(len(text) - window + 1):
            occurrences_by_window[text[start : start + window]].append((doc_id, start))
    # Skip windows whose occurrences are exactly another window's shifted by one byte: both extend to the same repeat.
    shifted_occurrences = {
        tuple((doc_id, start + 1) for doc_id, start in occurrences)
        for occurrences in occurrences_by_window.values()
    }
    candidates = [
        (occurrences, window)
        for occurrences in occurrences_by_window.values()
        if tuple(occurrences) not in shifted_occurrences
    ]
    while candidates:
        occurrences, length = candidates.pop()
        if (
            len(occurrences) > 1
            and (repeat := brute_force_extend_repeat(texts, occurrences, length))
            not in maximal_repeats
        ):
            maximal_repeats.add(repeat)
            (length, occurrences), by_next_byte = repeat, defaultdict(list)
            for doc_id, start in occurrences:
                by_next_byte[texts[doc_id][start + length : start + length + 1]].append(
                    (doc_id, start)
                )
            candidates += [
                (subset, length + 1)
                for byte, subset in by_next_byte.items()
                if byte and nested
            ]
    return maximal_repeats


def assert_maximal_repeats(spark, rows, window, nested=True):
    repeats_df = repeats.find_maximal_repeats(table(spark, rows), window, nested)
    groups = defaultdict(list)
    for *group_key, doc_id, start, length in collect_tuples(repeats_df):
        groups[*group_key, length].append((doc_id, start))
    assert all(
        (len(occurrences), *min(occurrences)) == group_key[1:4]
        for group_key, occurrences in groups.items()
    )
    actual = sorted(
        (group_key[-1], tuple(sorted(occurrences)))
        for group_key, occurrences in groups.items()
    )
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    assert len(actual) == len(set(actual))
    assert (
        brute_force_repeats(texts, window, nested)
        <= set(actual)
        <= brute_force_repeats(texts, window, True)
    )
    return actual


@pytest.mark.parametrize("nested", [True, False])
def test_repeat_covered_by_shorter_repeats_is_reported_only_if_nested(
    spark, tiny_blocks, nested
):
    full_text = generate_text("whole", 700)
    excerpts = [
        (3, f"3{full_text[:3000]}3"),
        (4, f"4{full_text[2800:]}4"),
        (5, f"5{full_text[:150]}5"),
    ]
    near_duplicates = [
        (10 + n, apply_random_edits(generate_text("original", 200), 2, n))
        for n in range(8)
    ]
    actual = assert_maximal_repeats(
        spark,
        [(1, f"1{full_text}1"), (2, full_text), *excerpts, *near_duplicates],
        100,
        nested,
    )
    assert ((len(full_text.encode()), ((1, 1), (2, 0))) in actual) == nested


def test_null_ids_and_duplicate_rows_count_as_occurrences(spark):
    repeats_df = repeats.find_maximal_repeats(table(spark, make_edge_case_rows()))
    actual = Counter(
        collect_tuples(repeats_df, "doc_id", "start", "first_doc_id", "n_occurrences")
    )
    assert actual == {
        (9001, 0, 9001, 2): 2,
        (9002, 0, 9002, 3): 1,
        (None, 0, 9002, 3): 2,
    }


def test_long_passage_is_not_split_when_a_substring_occurs_elsewhere(
    spark, tiny_blocks
):
    quoted = generate_text("quoted", 120)
    passage = f"{generate_text('head', 50)} {quoted} {generate_text('tail', 50)}"
    rows = [
        (1, f"({passage})"),
        (2, passage),
        (3, f"<{quoted}>"),
        (4, f"[[{passage}]"),
        (5, None),
        (6, "é" * 130),
    ]
    actual = assert_maximal_repeats(spark, rows, 100)
    assert (len(passage.encode()), ((1, 1), (2, 0), (4, 2))) in actual
    assert sum(occurrences[0][0] == 1 for _, occurrences in actual) == 2


def test_groups_are_maximal_on_binary_alphabet(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 40)
    rng = random.Random(5)
    assert_maximal_repeats(
        spark,
        [(n, "".join(rng.choices("a\0", k=rng.randrange(60)))) for n in range(200)],
        13,
    )


def test_empty_table_returns_no_groups(spark):
    assert not assert_maximal_repeats(spark, [], 100)


def test_lcp_interval_scan_finds_exactly_the_maximal_repeats():
    text = b"xabcyabcwabcyzab"
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = build_enhanced_suffix_array(data, starts, len(text) - starts)
    intervals = find_maximal_intervals(
        lcp, np.append(256, data[:-1])[suffix_array], 2
    ).T
    actual = {
        text[suffix_array[start] :][:length]: sorted(suffix_array[start:stop])
        for start, stop, length in intervals
    }
    assert actual == {b"ab": [1, 5, 9, 14], b"abc": [1, 5, 9], b"abcy": [1, 9]}


def test_later_occurrences_cover_exactly_the_removed_spans(spark, sample_dir):
    repeats_df = repeats.find_maximal_repeats(
        queries.read_table(spark, sample_dir, "documents")
    )
    later_occurrences_df = repeats_df.filter(
        "doc_id != first_doc_id OR start != first_start"
    )
    expected = brute_force_remove_repeats(read_sample_rows(sample_dir), 100)
    coverage_masks = {doc_id: bytearray(n_bytes) for doc_id, n_bytes, _, _ in expected}
    for doc_id, start, length in collect_tuples(
        later_occurrences_df, "doc_id", "start", "length"
    ):
        coverage_masks[doc_id][start : start + length] = b"\1" * length
    for doc_id, _, spans, _ in expected:
        assert spans == tuple(
            (run.start(), len(run[0]))
            for run in re.finditer(b"\1+", coverage_masks[doc_id])
        )


def test_repeated_passages_query(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(
            read_sample_rows(sample_dir), 100
        )
    ]
    assert (
        sorted(collect_tuples(queries.repeated_passages(spark, sample_dir))) == expected
    )
