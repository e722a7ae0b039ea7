"""Test that yearly member totals are computed in one pass and reused after corrections. All names and IDs are synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F

from ledgerfold.jobs.archive import StatementArchive
from ledgerfold.operators import health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from tests.long_ledgers import NUM_ROWS, make_large_ledger_run, count_full_shuffles
from tests.support import assert_same_rows, make_df, shuffled_rows, collect_tuples
from tests.worked_example import (
    CPF,
    HEALTH_FIELDS,
    ID,
    PROVIDER_ROWS,
    build_ledger_rows,
)


def test_reissue_reaggregates_only_corrected_workbooks(spark, tmp_path):
    original_run = make_large_ledger_run(spark, RunSettings(2025), tmp_path)
    providers_df = make_df(spark, "providers", PROVIDER_ROWS)
    correction_rows = build_ledger_rows(
        HEALTH_FIELDS, {"S": [("Ana", ID[1], "Titular", "2", "", 7)]}, 2
    )
    archive = StatementArchive(spark, str(tmp_path))
    with shuffled_rows(spark) as shuffle_sizes:
        archive.issue(original_run.statements(providers_df))
        corrected_run = original_run.corrected(
            make_df(
                spark,
                "health_reissues",
                [row | {"revision": 1} for row in correction_rows],
            )
        )
        edition = archive.issue(corrected_run.statements(providers_df))
    changes = sorted(
        collect_tuples(edition.changes, "holder_id", "change", "grand_total")
    )
    assert changes == [
        (ID[1], "replaced", 3 * NUM_ROWS + 7),
        (ID[2], "withdrawn", None),
    ]
    assert sorted(collect_tuples(archive.sources())) == [
        (ID[1], 1),
        (ID[1], 2),
        (ID[1], 3),
    ]
    assert count_full_shuffles(shuffle_sizes) == len(original_run.ledgers)

    health_ledgers = {"health": corrected_run.ledgers["health"]}
    result_store = RunResultStore(spark, str(tmp_path))
    health_only_run = replace(
        corrected_run, ledgers=health_ledgers, record=result_store
    )
    assert collect_tuples(
        health_only_run.statements(providers_df).due, "grand_total"
    ) == [(NUM_ROWS + 7,)]


def test_family_spanning_row_buckets_or_with_null_position_has_one_holder(spark):
    members_by_position = {
        (0, 1): ("Bia", ID[2], None, "1", "b", 1, 2),
        (0, 9_000): ("Caio", ID[3], "Titular", "2", "c", 4),
        (0, 9_001): (" Ana ", CPF[1], "titular", " 1", "a", 8, -1),
        (0, 10**12): ("Davi", ID[4], "Titular", "1", "d", 16),
        (1, 0): ("Bia", ID[2], None, "1", "b", 32),
        (1, 9_000): ("Eva", "123", "Titular", "1", "e", 64),
        (2, None): ("Bia ", ID[2], None, "1", "b", 128),
        (2, 5): ("ANA", ID[1], "Titular", "1", "a", 256),
        (None, 0): ("Gil", ID[5], None, "2", "g", 512),
        (None, 9_000): ("Caio", ID[3], "Titular", "2", "c", 1024),
    }
    fields = ("workbook_id", "sheet_idx", "row_idx", *HEALTH_FIELDS)
    ledger_df = make_df(
        spark,
        "health_ledger",
        [
            dict(zip(fields, (1, *position, *row)))
            for position, row in members_by_position.items()
        ],
    )
    billing = Billing.from_ledgers(ledger_df)
    holders_df, lines_df = billing.holders_and_lines()
    assert_same_rows(holders_df, billing.holders())
    key_cols = ["holder_id", "category", "name", "ref"]
    expected_df = (
        health.build_charge_lines(health.filter_counted_rows(ledger_df))
        .groupBy(key_cols)
        .agg(F.sum("amount"))
    )
    assert sorted(collect_tuples(lines_df, *key_cols, "amount")) == sorted(
        collect_tuples(expected_df)
    )
    premiums_df = lines_df.filter(
        (F.col("holder_id") == ID[1]) & (F.col("category") == "premium")
    )
    assert sorted(collect_tuples(premiums_df, "line_no", "name")) == [
        (1, "Bia"),
        (2, "Ana"),
        (3, "Davi"),
        (4, "ANA"),
    ]
