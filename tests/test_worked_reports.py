"""Check reports and audit controls against hand-calculated results. All people and IDs are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from ledgerfold.plans import auditing, printing, reporting, sheets, updates
from tests.support import collect_tuples, write_tables
from tests.worked_example import (
    ANNUAL_FIELDS,
    ANNUAL_SHEET_ROWS,
    CPF,
    DENTAL_FIELDS,
    DENTAL_SHEET_ROWS,
    HEALTH_FIELDS,
    HEALTH_SHEETS,
    ID,
    PROVIDER_ROWS,
    build_example_cell_rows,
    build_ledger_rows,
)

TWO_MONTHS = ["JAN 2025", "FEV 2025"]
LATER_MONTHS = "MAR,ABR,MAI,JUN,JUL,AGO,SET,OUT,NOV,DEZ"


def make_register_row(workbook_id, plan_kind, sheet_list=None, sent_as="ledger"):
    return dict(
        workbook_id=workbook_id,
        sponsor_id=7,
        plan_kind=plan_kind,
        sheet_list=sheet_list,
        sent_as=sent_as,
    )


REISSUED_FEBRUARY_ROWS = [
    ("Ana Lima", CPF[1], "Titular", "10", "101", 1000),
    ("Rui Sá", CPF[8], "Titular", "70", "701", 5),
]
TABLES = {
    "example": {
        "workbooks": [
            make_register_row(1, "health", TWO_MONTHS),
            make_register_row(2, "dental", ["MAR 2025", "JAN 2025", None, "fev 2025"]),
            make_register_row(3, "annual"),
            make_register_row(4, "health", TWO_MONTHS, "cells"),
            make_register_row(5, "dental", ["JAN 2025"]),
        ],
        "health_ledger": build_ledger_rows(HEALTH_FIELDS, HEALTH_SHEETS, 1),
        "dental_ledger": build_ledger_rows(DENTAL_FIELDS, DENTAL_SHEET_ROWS, 2),
        "annual_ledger": build_ledger_rows(ANNUAL_FIELDS, ANNUAL_SHEET_ROWS, 3),
        # In the February sheet, the header is one row higher and the last column is dropped.
        "sheet_rows": [
            row | {"cells": row["cells"][: 9 - row["sheet_no"]]}
            for row in build_example_cell_rows("health", 4)
        ],
        "health_reissues": [
            row | {"sheet_idx": 1, "revision": 1}
            for row in build_ledger_rows(
                HEALTH_FIELDS, {"FEV 2025": REISSUED_FEBRUARY_ROWS}
            )
        ],
        "prior_records": [
            {"holder_id": ID[1], "total_premium": 1200, "total_retro": 15},
            {"holder_id": ID[3], "total_consult": -5},
            {"holder_id": CPF[7], "total_annual": 9},
        ],
        "providers": PROVIDER_ROWS,
    },
    "changing": {
        "workbooks": [make_register_row(1, "health", ["JAN 2025", "JAN 2025"])],
        "health_ledger": build_ledger_rows(
            HEALTH_FIELDS,
            {
                "JAN 2025": [
                    ("Ana", "12345678901", "Titular", "1", "7", 10, 2),
                    (" ANA ", "123.456.789-01", None, " 1", "7 ", 10, 2, 0),
                    ("Ana", "12345678901", None, "1", "7", 10, 3),
                ],
                "fev/25": [
                    ("Ana", "12345678901", None, "1", "7", 20),
                    ("Eva", "malformed", "Titular", "1", "8", 1),
                ],
                "MAR 2025": [
                    ("Bia", ID[2], None, "1", "9", 5),
                    ("Ana", "12345678901", None, "1", "7", 0),
                ],
                "OUT 2025": [("Ana", "12345678901", "Titular", "1", "7", 40)],
            },
        ),
    },
}

EXPECTED = {
    (auditing.money_trail, "example"): [
        ("health", "counted", 8, 2250),
        ("health", "unidentified", 1, 40),
        ("health", "bad_holder_id", 2, 105),
        ("health", "no_family", 1, 60),
        ("dental", "marker", 5, 0),
        ("dental", "no_section", 2, 198),
        ("dental", "no_name", 1, 191),
        ("dental", "guest", 1, 18),
        ("dental", "unmatched", 2, 34),
        ("dental", "counted", 4, 60),
        ("annual", "bad_id", 1, 550.5),
        ("annual", "not_positive", 1, 0),
        ("annual", "counted", 3, 550.5),
    ],
    (reporting.billing_rollup, "example"): [
        (7, "consult", 1, 2, 50),
        (7, "consult", 2, 2, 5),
        (7, "consult", None, 4, 55),
        (7, "premium", 1, 4, 1165),
        (7, "premium", 2, 3, 1030),
        (7, "premium", None, 7, 2195),
        (7, "dental", 1, 4, 74),
        (7, "dental", 2, 2, 20),
        (7, "dental", None, 6, 94),
        (7, None, None, 17, 2344),
        (None, None, None, 17, 2344),
    ],
    (reporting.top_spenders, "example"): [
        (7, 1, ID[1], 2170, 2170 / 2250),
        (7, 2, ID[3], 80, 80 / 2250),
    ],
    (reporting.year_over_year, "example"): [
        (ID[1], "both", 1215, 2430, 1215, 1.0),
        (ID[3], "both", -5, 80, 85, None),
        (ID[6], "new", None, 0, 0, None),
        (ID[7], "new", None, 350.5, 350.5, None),
        (ID[9], "new", None, 0, 0, None),
        (CPF[7], "gone", 9, None, -9, None),
    ],
    (reporting.provider_totals, "example"): [
        ("dental", "Sorriso", "00.000.001/0001-01", 1, 60, 0),
        ("consult", "Saúde Consultas", "00.000.002/0001-02", 1, 55, 0),
        ("premium", "Saúde Plano", "00.000.002/0001-02", 2, 2195, 0),
        ("annual", "Amparo", "", 2, 550.5, 0),
    ],
    (reporting.coverage_spells, "changing"): [
        ("12345678901", 1, 2, 50),
        ("12345678901", 10, 10, 40),
    ],
    (auditing.month_coverage, "example"): [
        ("health", 1, 2, 0, LATER_MONTHS, ""),
        ("dental", 2, 2, 0, LATER_MONTHS, ""),
    ],
    (auditing.repeated_charges, "changing"): [(1, 0, 0, "ANA", "12345678901", 2, 12)],
    (auditing.holder_changes, "changing"): [
        (1, "1", 2, 0, "12345678901", ID[2], False),
        (1, "1", 3, 2, ID[2], "12345678901", True),
    ],
    (auditing.name_variants, "changing"): [("12345678901", 2, 1, 1, "Ana", 5, 6)],
    (auditing.check_dental_footers, "example"): [(2, 0, 191, 191, 0, True)],
    (auditing.compare_dental_outputs, "example"): [(ID[1], 60, 65, 5)],
    (sheets.detect_layout_changes, "example"): [
        (4, 1, "header", "moved", 1, 0),
        (4, 1, "retro_rn", "removed", 8, None),
    ],
    (updates.restated_holders, "example"): [
        (ID[1], "changed", 55, 50, 2115, 2065),
        (ID[8], "added", None, 0, None, 5),
        (ID[9], "changed", 0, 0, 0, 20),
    ],
    (printing.check_ledger_sheets, "example"): [
        ("configured", 1, "health", "ok", [], False),
        (
            "configured",
            2,
            "dental",
            "sheet_missing",
            ["MAR 2025", None, "fev 2025"],
            False,
        ),
        ("configured", 3, "annual", "ok", [], False),
        ("configured", 5, "dental", "absent", ["JAN 2025"], False),
        ("override", 1, "health", "sheet_missing", ["OUT 2025"], False),
        ("override", 2, "dental", "sheet_missing", ["OUT 2025"], False),
        ("override", 3, "annual", "ok", [], False),
        ("override", 5, "dental", "absent", ["OUT 2025"], False),
    ],
    (printing.check_ledger_sheets, "changing"): [
        ("configured", 1, "health", "sheet_twice", [], False),
        ("override", 1, "health", "ok", [], True),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {
        dataset: write_tables(tmp_path_factory.mktemp(dataset), tables)
        for dataset, tables in TABLES.items()
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(
                lambda query, dataset: collect_tuples(query(spark, data_dirs[dataset])),
                *case,
            )
            for case in EXPECTED
        }


def normalize_and_sort_rows(rows):
    def normalize_value(value):
        return (
            round(float(value), 9)
            if isinstance(value, (int, float, Decimal))
            else value
        )

    return sorted((list(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize(
    "case", EXPECTED, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_returns_expected_rows(results, case):
    assert normalize_and_sort_rows(results[case].result()) == normalize_and_sort_rows(
        EXPECTED[case]
    )
