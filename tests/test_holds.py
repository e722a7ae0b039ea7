"""Test the shuffle cost of putting incomplete statements on hold."""

from ledgerfold.settings import RunSettings
from tests.long_ledgers import make_large_ledger_run, count_full_shuffles
from tests.support import make_df, shuffled_rows, collect_tuples
from tests.worked_example import ID, PROVIDER_ROWS


def test_hold_incomplete_adds_no_full_ledger_shuffle(spark, tmp_path):
    ledger_run = make_large_ledger_run(
        spark, RunSettings(2025, hold_incomplete=True), tmp_path
    )
    with shuffled_rows(spark) as shuffle_sizes:
        statement_run = ledger_run.statements(
            make_df(spark, "providers", PROVIDER_ROWS)
        )
    assert collect_tuples(statement_run.held) == [(ID[2], 2, "sheet_missing")]
    assert collect_tuples(statement_run.due, "holder_id") == [(ID[1],)]
    assert count_full_shuffles(shuffle_sizes) == len(ledger_run.ledgers)
