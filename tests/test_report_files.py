"""Round-trip tests for exported dental reports."""

import csv
import io
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.jobs.ledger_runs import LedgerRun
from ledgerfold.operators import reports
from ledgerfold.settings import RunSettings
from ledgerfold.sinks import report_files
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sources import xlsx
from ledgerfold.sources.tables import read_ledgers, read_table
from tests.support import collect_tuples

EXPECTED_HEADER = [
    "Nome",
    "Cpf",
    "JAN",
    "FEV",
    "MAR",
    "ABR",
    "MAI",
    "JUN",
    "JUL",
    "AGO",
    "SET",
    "OUT",
    "NOV",
    "DEZ",
    "TOTAL",
]


def collect_as_strings(report_df):
    return [
        ["" if value is None else str(value) for value in row]
        for row in collect_tuples(report_df, *report_files.REPORT_HEADERS)
    ]


def read_csv(path):
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_ledger_report_part_files_preserve_row_order(spark, odd_dir, tmp_path, caplog):
    caplog.set_level("INFO", "ledgerfold")
    result_store = RunResultStore(spark, str(tmp_path))
    report_df = LedgerRun(
        read_ledgers(spark, odd_dir, "dental"), RunSettings(2025), result_store
    ).dental_report()
    parts = [
        read_csv(path) for path in sorted(tmp_path.glob("runs/*/dental_report/*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == EXPECTED_HEADER for part in parts)
    rows = [row for part in parts for row in part[1:]]
    assert rows == collect_as_strings(report_df.orderBy("family_key", "pos"))
    assert f"of {sum(map(any, rows))} beneficiaries" in caplog.text
    assert collect_tuples(
        spark.read.parquet(f"{result_store.folder}/monthless_workbooks")
    ) == [(3, "JANEIRO 2025")]


@pytest.fixture(scope="module")
def per_workbook(spark, odd_dir):
    ledger_df = read_table(spark, odd_dir, "dental_ledger")
    return reports.build_dental_report_per_workbook(
        ledger_df.filter("workbook_id IN (1, 5)")
    )


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_exports_one_file_per_workbook_even_when_empty(
    spark, per_workbook, tmp_path, file_format
):
    accepted_df = create_literal_df(spark, "workbook_id bigint", [[1], [5], [8]])
    report_files.export_reports(
        per_workbook, accepted_df, str(tmp_path / "reports"), 2025, file_format
    )
    for workbook_id in (1, 5, 8):
        path = tmp_path / "reports" / f"{workbook_id}_dental_report_2025.{file_format}"
        expected = collect_as_strings(
            per_workbook.filter(F.col("workbook_id") == workbook_id).orderBy("row_no")
        )
        if file_format == "csv":
            assert read_csv(path) == [EXPECTED_HEADER, *expected]
        else:
            actual = {
                row_idx: cells
                for _, row_idx, _, cells in xlsx.sheet_rows(
                    path, null_texts=frozenset()
                )
            }
            assert actual.pop(0) == EXPECTED_HEADER
            expected_non_empty = {
                row_idx: row
                for row_idx, row in enumerate(expected, start=1)
                if any(row)
            }
            assert parse_amounts(actual) == parse_amounts(expected_non_empty)


def parse_amounts(rows):
    return {
        row_idx: [*row[:2], *map(Decimal, row[2:])] for row_idx, row in rows.items()
    }


@pytest.mark.parametrize(("n_rows", "tab_sizes"), [(4, [3, 3]), (5, [3, 3, 2])])
def test_report_exceeding_row_limit_is_split_across_sheets(n_rows, tab_sizes):
    buffer = io.BytesIO()
    report_files.assemble_xlsx(
        [f"<row><c><v>{n}</v></c></row>" for n in range(n_rows)], buffer, rows_per_tab=2
    )
    rows = list(xlsx.sheet_rows(buffer))
    assert list(Counter(sheet for _, _, sheet, _ in rows).values()) == tab_sizes
    assert [cells for *_, cells in rows if cells != EXPECTED_HEADER] == [
        [str(n)] for n in range(n_rows)
    ]
