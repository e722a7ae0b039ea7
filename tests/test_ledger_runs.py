"""Test that every ledger run reports missing months and workbooks. All names and IDs are synthetic."""

from dataclasses import replace

import pytest

from ledgerfold.jobs import report_run
from ledgerfold.jobs.workbook_runs import WorkbookRejectedError
from ledgerfold.plans import common, printing, reporting
from ledgerfold.sinks import documents
from ledgerfold.sinks.findings import RunResultStore
from tests.support import collect_tuples, write_tables
from tests.worked_example import (
    CPF,
    HEALTH_FIELDS,
    ID,
    PROVIDER_ROWS,
    build_ledger_rows,
)

JAN, FEB, MAR = "JAN 2025", "FEV 2025", "MAR 2025"
HEALTH_ERROR = (1, "health", "sheet_missing", [FEB])
DENTAL_ERRORS = [
    (2, "dental", "sheet_missing", [FEB, MAR]),
    (3, "dental", "absent", [JAN, FEB, MAR]),
]
ANNUAL_ERROR = (4, "annual", "absent", [])


def make_family_rows(holder_no, premium):
    return [
        (f"Holder {holder_no}", ID[holder_no], "Titular", str(holder_no), "", premium)
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the input tables. Workbook 5 is complete; workbook 1 lacks February, which arrives late as a correction."""
    plan_kinds = dict(
        enumerate(["health", "dental", "dental", "annual", "health"], start=1)
    )
    workbook_defaults = {
        "sponsor_id": 1,
        "sent_as": "ledger",
        "sheet_list": [JAN, FEB, MAR],
    }
    incomplete_rows = build_ledger_rows(
        HEALTH_FIELDS,
        {
            JAN: make_family_rows(1, 10) + make_family_rows(2, 7),
            MAR: make_family_rows(1, 20),
        },
    )
    complete_rows = build_ledger_rows(
        HEALTH_FIELDS, dict.fromkeys([JAN, FEB, MAR], make_family_rows(3, 5))
    )
    late_rows = build_ledger_rows(HEALTH_FIELDS, {FEB: make_family_rows(1, 15)})
    section_rows = [
        {"user_id": f"Usuário Responsável: Holder 1 - CPF: {CPF[1]}"},
        {"name": "Child", "amount": 4},
    ]
    dental_sheet = {"workbook_id": 2, "sheet_idx": 0, "sheet": JAN}
    tables = {
        "workbooks": [
            workbook_defaults | {"workbook_id": n, "plan_kind": kind}
            for n, kind in plan_kinds.items()
        ],
        "health_ledger": incomplete_rows
        + [row | {"workbook_id": 5} for row in complete_rows],
        "dental_ledger": [
            row | dental_sheet | {"row_idx": n} for n, row in enumerate(section_rows)
        ],
        "health_reissues": [row | {"sheet_idx": 2, "revision": 1} for row in late_rows],
        "providers": PROVIDER_ROWS,
    }
    return write_tables(tmp_path_factory.mktemp("ledgers"), tables)


@pytest.fixture
def faults(spark, tmp_path, monkeypatch):
    """Redirect run output to `tmp_path` and return a function that reads the `faulty_workbooks` table."""
    monkeypatch.setattr(
        common, "new_record", lambda *_: RunResultStore(spark, str(tmp_path))
    )
    return lambda: sorted(
        collect_tuples(
            spark.read.parquet(*map(str, tmp_path.glob("runs/*/faulty_workbooks")))
        )
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (printing.annual_statements, [HEALTH_ERROR, *DENTAL_ERRORS, ANNUAL_ERROR]),
        (printing.resume_statement_run, [HEALTH_ERROR, *DENTAL_ERRORS, ANNUAL_ERROR]),
        (printing.reissue_statements, [*DENTAL_ERRORS, ANNUAL_ERROR]),
        (reporting.dental_report, DENTAL_ERRORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_workbook_errors_are_saved_before_output_is_written(
    spark, data_dir, faults, monkeypatch, query, expected
):
    errors_at_write_time = []

    def spy_on(module, name):
        original_fn = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args: errors_at_write_time.append(faults()) or original_fn(*args),
        )

    spy_on(documents, "claim_folder")
    spy_on(report_run, "export_report")
    assert not query(spark, data_dir).isEmpty()
    assert errors_at_write_time[0] == expected


@pytest.mark.parametrize(
    ("query", "complaint"),
    [
        (
            printing.annual_statements,
            f"health workbook 1 was rejected: sheet_missing, {FEB}",
        ),
        (
            reporting.dental_report,
            f"dental workbook 2 was rejected: sheet_missing, {FEB}, {MAR}",
        ),
    ],
    ids=["statements", "report"],
)
def test_strict_run_raises_and_writes_only_workbook_errors(
    spark, data_dir, faults, tmp_path, query, complaint
):
    with pytest.raises(WorkbookRejectedError, match=complaint):
        query(spark, data_dir, replace(common.CURRENT_YEAR_SETTINGS, strict=True))
    assert {
        path.name for path in (*tmp_path.glob("*"), *tmp_path.glob("runs/*/*"))
    } == {"runs", "faulty_workbooks"}


def test_validates_only_selected_sheets_and_sources(spark, data_dir, faults):
    manifest_df = printing.statements_for_chosen_sheets(
        spark, data_dir, replace(common.CURRENT_YEAR_SETTINGS, sheets=(JAN,))
    )
    assert faults() == [(3, "dental", "absent", [JAN])]
    assert sorted(collect_tuples(manifest_df, "holder_id", "grand_total")) == [
        (ID[1], 14),
        (ID[2], 7),
        (ID[3], 5),
    ]


@pytest.mark.parametrize(
    ("sheets", "reported"), [((JAN,), [("Child", 4)]), ((JAN, FEB), [])]
)
def test_hold_incomplete_excludes_workbooks_with_missing_months_from_report(
    spark, data_dir, sheets, reported
):
    settings = replace(
        common.CURRENT_YEAR_SETTINGS, sheets=sheets, hold_incomplete=True
    )
    assert (
        collect_tuples(
            reporting.dental_report(spark, data_dir, settings), "name", "total"
        )
        == reported
    )


def test_lists_holders_affected_by_missing_months(spark, data_dir):
    assert sorted(
        collect_tuples(
            printing.short_statements(spark, data_dir, common.CURRENT_YEAR_SETTINGS)
        )
    ) == [
        (ID[1], 1, "health", [FEB], 2, 30),
        (ID[1], 2, "dental", [FEB, MAR], 1, 4),
        (ID[2], 1, "health", [FEB], 1, 7),
    ]
