"""Test the fuzzy join and connected components against brute-force implementations."""

import random

import pytest

from ledgerfold.frames import create_literal_df
from ledgerfold.operators.graph import connected_components
from ledgerfold.operators.matching import fuzzy_join, suggest_holders
from tests.support import make_df, shuffled_rows, collect_tuples


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(row[-1] + 1, previous[j] + 1, previous[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowd", [1000, 40, 3])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, crowd):
    rng, alphabet = random.Random(7), "ab ñ字😀"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    references = {
        (rng.randrange(2), "".join(rng.choices(alphabet, k=length)))
        for length in [*range(24)] * 6
    }
    references |= {
        (0, f"pessoa {rng.randrange(10**4)}; rever cadastro") for _ in range(30)
    }
    probes = {
        (rng.randrange(2), apply_random_edits(text))
        for _, text in sorted(references)
        for _ in range(6)
    }
    pairs = [
        (scope, probe, ref)
        for scope, probe in probes
        for ref_scope, ref in references
        if scope == ref_scope and abs(len(probe) - len(ref)) <= 2
    ]
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= 2
    ]
    matches_df = fuzzy_join(
        create_literal_df(spark, "scope int, probe string", probes),
        create_literal_df(spark, "scope int, known string", references),
        ["scope"],
        crowd,
    )
    assert {distance for *_, ref, distance in expected if len(ref) > 15} == {0, 1, 2}
    assert sorted(
        collect_tuples(matches_df, "scope", "probe", "known", "distance")
    ) == sorted(expected)


def test_fuzzy_join_does_not_explode_small_groups_by_blocking_key(spark):
    # Synthetic names, plus null and empty values that must not match.
    references = [
        *[(scope, f"pessoa numero {scope}") for scope in range(20)],
        (None, "ana"),
        (0, None),
    ]
    probes = [
        *[(scope, f"pesoa numero {scope}") for scope in range(20)],
        (None, "ana"),
        (0, None),
        (1, ""),
    ]
    input_dfs = create_literal_df(
        spark, "scope int, probe string", probes
    ), create_literal_df(spark, "scope int, known string", references)
    with shuffled_rows(spark) as shuffle_sizes:
        matches = collect_tuples(fuzzy_join(*input_dfs, ["scope"]), "scope", "distance")
    assert sorted(matches) == [(scope, 1) for scope in range(20)]
    assert max(shuffle_sizes) <= len(probes)


def test_suggest_holders_uses_earliest_name_and_shuffles_ledger_once(spark):
    # Synthetic data. The first person has a different name in the later workbook and one duplicate row.
    ana_id, num_months = "1" * 11, 40
    rows = [(2, sheet, 0, "Ana Souza", ana_id) for sheet in range(num_months)]
    rows += [
        (1, 3, 5, "Ana Lima", ana_id),
        (1, 3, 5, "Ana Lima", ana_id),
        (1, 4, 0, "Outra", ana_id),
        (2, 0, 1, "Ana Lim", None),
    ]
    fields = ("workbook_id", "sheet_idx", "row_idx", "name", "tax_id")
    ledger_df = make_df(
        spark,
        "health_ledger",
        [dict(zip(fields, row), family_code="1") for row in rows],
    )
    register_df = make_df(
        spark, "workbooks", [{"workbook_id": 2, "sponsor_id": 7}, {"workbook_id": 1}]
    )
    markers = [
        (2, "ANA LIMA", ana_id),
        (2, "ANA LÍMA", ""),
        (2, "ANA SOUZA", ""),
        (2, None, None),
        (1, "ANA LIMA", ""),
    ]
    lines_df = create_literal_df(
        spark, "workbook_id bigint, section_name string, section_id string", markers
    )
    with shuffled_rows(spark) as shuffle_sizes:
        suggestions = collect_tuples(suggest_holders(register_df, ledger_df, lines_df))
    assert suggestions == [(7, "ANA LÍMA", "", ana_id, 0, 1)]
    assert len([size for size in shuffle_sizes if size >= num_months]) == 1


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *[(n, n + 1) for n in range(70)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, n) for n in range(2000, 3000)],
        *[(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(200)],
        (9000, 9000),
    ]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(create_literal_df(spark, "a int, b int", edges))
    assert sorted(collect_tuples(actual_df)) == sorted(
        (node, min(component)) for node, component in components.items()
    )
