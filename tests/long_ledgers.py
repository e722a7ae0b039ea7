"""Synthetic ledgers with many rows and few holders, so that only a full ledger scan produces a large shuffle."""

from pathlib import Path

from pyspark.sql import SparkSession

from ledgerfold.jobs.ledger_runs import LedgerRun
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from tests.support import make_df
from tests.worked_example import DENTAL_FIELDS, HEALTH_FIELDS, ID, build_ledger_rows

NUM_ROWS = 300


def make_large_ledger_run(
    spark: SparkSession, settings: RunSettings, output_dir: Path
) -> LedgerRun:
    """Build a run with `NUM_ROWS` rows for Ana in each of workbooks 1 and 3, and one for Bia in workbook 2, which lacks a sheet."""
    health_rows = build_ledger_rows(
        HEALTH_FIELDS, {"S": [("Ana", ID[1], "Titular", "1", "", 1)] * NUM_ROWS}, 1
    )
    health_rows += build_ledger_rows(
        HEALTH_FIELDS, {"S": [("Bia", ID[2], "Titular", "2", "", 5)]}, 2
    )
    dental_section = [(f"Usuário Responsável: Ana - CPF: {ID[1]}",)] + [
        ("1", "Ana", "TITULAR", ID[1], 2)
    ] * NUM_ROWS
    rows_by_kind = {
        "health": health_rows,
        "dental": build_ledger_rows(DENTAL_FIELDS, {"S": dental_section}, 3),
    }
    register = [
        {"workbook_id": 1, "sponsor_id": 1, "plan_kind": "health", "sheet_list": ["S"]},
        {
            "workbook_id": 2,
            "sponsor_id": 2,
            "plan_kind": "health",
            "sheet_list": ["S", "T"],
        },
        {"workbook_id": 3, "sponsor_id": 1, "plan_kind": "dental", "sheet_list": ["S"]},
    ]
    ledgers = {
        kind: make_df(spark, f"{kind}_ledger", rows)
        for kind, rows in rows_by_kind.items()
    }
    return LedgerRun(
        ledgers,
        settings,
        RunResultStore(spark, str(output_dir)),
        make_df(spark, "workbooks", register),
    )


def count_full_shuffles(shuffle_row_counts: list[int]) -> int:
    return sum(row_count >= NUM_ROWS for row_count in shuffle_row_counts)
