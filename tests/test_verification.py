"""Shuffle and query plan checks for writing and verifying annual statements. All people and IDs are synthetic."""

from ledgerfold.jobs.statement_run import StatementRun
from ledgerfold.jobs.verification import verify_statements
from ledgerfold.operators.consolidation import Billing
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from tests.support import make_df, shuffled_rows, collect_tuples
from tests.worked_example import HEALTH_FIELDS, ID, PROVIDER_ROWS, build_ledger_rows


def test_run_shuffles_ledger_once_and_verification_reads_files_while_listing(
    spark, tmp_path, capsys
):
    families = [
        ("Ana", ID[1 + code % 2], "Titular", str(code), "", 1) for code in range(30)
    ]
    rows = build_ledger_rows(
        HEALTH_FIELDS, {str(month): families for month in range(12)}
    )
    billing = Billing.from_ledgers(make_df(spark, "health_ledger", rows))
    providers_df = make_df(spark, "providers", PROVIDER_ROWS)
    settings = RunSettings(2025, subfolder_levels=2)
    with shuffled_rows(spark) as shuffle_sizes:
        StatementRun.of_billing(billing, providers_df, settings).write(
            RunResultStore(spark, str(tmp_path))
        )
    assert [size for size in shuffle_sizes if size >= len(rows)] == [len(rows)]

    findings_df = verify_statements(spark, str(tmp_path))
    findings_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 2
    assert sorted(collect_tuples(findings_df, "holder_id", "finding")) == [
        (ID[1], "intact"),
        (ID[2], "intact"),
    ]
