"""CLI tests using the workbooks from the worked example."""

import pytest

from ledgerfold.cli import main
from ledgerfold.model import PLAN_KINDS
from ledgerfold.plans import auditing_sql
from ledgerfold.streaming.workbook_stream import WorkbookIntake
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
    build_xlsx_from_cells,
)
from tests.worked_example import (
    DENTAL_FIELDS,
    DENTAL_SHEET_ROWS,
    build_example_cell_rows,
    build_ledger_rows,
)

CONFIG = """
year = 2025
sheets = ["JAN 2025", "FEV 2025"]
statement_format = "pdf"
output = "{folder}/out"
health = "{folder}/health (final).xlsx"
dental = "{folder}/dental (final).xlsx"
annual = "{folder}/annual (final).xlsx"

[template]
letterhead = ["Associação"]

[template.sections.dental]
closing = ["Secretaria"]

[providers.premium]
label = "Saúde Plano"
heading = "Parcelas Saúde"
"""


@pytest.fixture
def run(spark, tmp_path, caplog):
    caplog.set_level("INFO", "ledgerfold")
    for kind in PLAN_KINDS:
        (tmp_path / f"{kind} (final).xlsx").write_bytes(
            build_xlsx_from_cells(build_example_cell_rows(kind))
        )
    config = tmp_path / "run.toml"
    config.write_text(CONFIG.format(folder=tmp_path), encoding="utf-8")
    return lambda command, *arguments: main(
        [command, "--config", str(config), *arguments], spark
    )


def test_cli_arguments_override_config(run, tmp_path):
    overrides = [
        "--year",
        "2026",
        "--without",
        "annual",
        "--no-ids-in-names",
        "--format",
        "txt",
    ]
    assert run("statements", "--sheets", "JAN 2025", *overrides) == 0
    output_files = {
        path.name: path.read_text(encoding="utf-8")
        for path in tmp_path.glob("out/statements/*")
    }
    assert set(output_files) == {
        "Ana_Lima_IR2026.txt",
        "Davi_Reis_IR2026.txt",
        "Lia_Vaz_IR2026.txt",
    }
    assert all(
        text in output_files["Ana_Lima_IR2026.txt"]
        for text in ("ANO BASE 2026", "SAÚDE PLANO", "1.155,00")
    )


def test_run_fails_when_holder_has_lines_but_no_pages(run, tmp_path):
    assert run("statements", "--without", "dental", "annual") == 1
    assert len(list(tmp_path.glob("out/statements/*_IR2025.pdf"))) == 2


def test_verify_checks_statements_in_subfolders(run, tmp_path, caplog):
    assert (
        run(
            "statements",
            "--sheets",
            "JAN 2025",
            "--without",
            "dental",
            "annual",
            "--subfolder-levels",
            "2",
        )
        == 0
    )
    assert run("verify") == 0
    next(tmp_path.glob("out/statements/??/??/*.pdf")).write_bytes(b"made-up damage")
    assert run("verify") == 1 and "faulty_files: 1" in caplog.text


def test_dry_run_logs_summary_without_writing_statements(run, tmp_path, caplog):
    assert run("statements", "--dry-run") == 0
    assert "5 holders" in caplog.text and "issues: 2" in caplog.text
    assert not (tmp_path / "out" / "statements").exists()


def test_ledger_run_can_be_stopped_and_resumed(spark, run, odd_dir, tmp_path):
    assert run("statements", "--ledgers", odd_dir, "--stop-after", "0") == 130
    assert not list(tmp_path.glob("out/statements/*"))
    faulty_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/runs/*/faulty_workbooks"))
    )
    expected_sheets_sql = "SELECT workbook_id, unnest(['JAN 2025', 'FEV 2025']) AS sheet FROM workbooks WHERE sent_as = 'ledger'"
    missing_sheets = run_reference_sql(
        odd_dir,
        f"{expected_sheets_sql} EXCEPT SELECT workbook_id, sheet FROM health_ledger",
    )
    assert_same_rows(
        faulty_df.selectExpr("workbook_id", "explode(missing_sheets) AS sheet"),
        missing_sheets,
    )
    assert run("statements", "--ledgers", odd_dir, "--resume") == 0
    assert len(list(tmp_path.glob("out/statements/*.pdf"))) > 10


@pytest.mark.parametrize("command", ["statements", "dental-report"])
def test_strict_ledger_run_fails_on_misspelled_sheet_name(
    spark, run, tmp_path, caplog, command
):
    ledgers_dir = write_tables(
        tmp_path, {"dental_ledger": build_ledger_rows(DENTAL_FIELDS, DENTAL_SHEET_ROWS)}
    )
    (tmp_path / "workbooks.parquet").unlink()
    assert (
        run(
            command,
            "--ledgers",
            ledgers_dir,
            "--strict",
            "--sheets",
            "JAN 2025",
            "FEB 2025",
        )
        == 1
    )
    assert "dental workbook 1 was rejected: sheet_missing, FEB 2025" in caplog.text
    output_paths = [*tmp_path.glob("out/*"), *tmp_path.glob("out/runs/*/*")]
    assert {path.name for path in output_paths} == {"runs", "faulty_workbooks"}


def test_dental_report_processes_workbook_folder(spark, run, tmp_path):
    input_dir = tmp_path / "arrived"
    input_dir.mkdir()
    for name, kind in {
        "7_good": "dental",
        "8_wrong kind": "health",
        "9_unexpected": "dental",
    }.items():
        (input_dir / f"{name}.xlsx").write_bytes(
            build_xlsx_from_cells(build_example_cell_rows(kind))
        )
    register = [
        {"workbook_id": n, "plan_kind": "dental", "sent_as": "file"} for n in (7, 8)
    ]
    write_tables(tmp_path, {"workbooks": register})

    assert (
        run(
            "dental-report",
            "--workbooks",
            str(input_dir),
            "--register",
            str(tmp_path / "workbooks.parquet"),
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("out/reports/*")] == [
        "7_dental_report_2025.csv"
    ]
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in tmp_path.glob("out/runs/*/*")
    }
    assert collect_tuples(tables["beneficiaries"]) == [(7, 4)]
    rejected = collect_tuples(
        tables["rejected_workbooks"], "workbook_id", "status", "path"
    )
    assert rejected == [(8, "columns_missing", f"file://{input_dir}/8_wrong kind.xlsx")]
    assert collect_tuples(tables["unusable_files"], "workbook_id", "error") == [
        (9, "not in the register")
    ]


def test_inbox_polling_replaces_corrupt_workbook_before_report(
    spark, run, tmp_path, monkeypatch, caplog
):
    (inbox := tmp_path / "inbox").mkdir()
    payloads = [
        b"made-up damage",
        build_xlsx_from_cells(build_example_cell_rows("dental")),
    ]
    original_take_in = WorkbookIntake.take_in

    def write_and_ingest_next_payload(intake, folder):
        if not payloads:
            raise KeyboardInterrupt
        (inbox / "7.xlsx").write_bytes(payloads.pop(0))
        original_take_in(intake, folder)

    monkeypatch.setattr(WorkbookIntake, "take_in", write_and_ingest_next_payload)
    intake_args = "--intake", str(tmp_path / "intake")
    assert (
        run("intake", *intake_args, "--inbox", str(inbox), "--every", "0") == 0
        and "quarantine: none" in caplog.text
    )

    write_tables(
        tmp_path,
        {"workbooks": [{"workbook_id": 7, "plan_kind": "dental", "sent_as": "file"}]},
    )
    assert (
        run(
            "dental-report",
            *intake_args,
            "--register",
            str(tmp_path / "workbooks.parquet"),
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("out/reports/*")] == [
        "7_dental_report_2025.csv"
    ]
    assert collect_tuples(
        spark.read.parquet(*map(str, tmp_path.glob("out/runs/*/beneficiaries")))
    ) == [(7, 4)]


def test_runs_predefined_query_by_name(spark, run, odd_dir, tmp_path):
    assert run("query", "month_coverage", "--tables", odd_dir) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_sql(odd_dir, auditing_sql.MONTH_COVERAGE),
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--sheets"], "sheet list is empty"),
        (["--sheets", "JAN 2025", "JAN 2025"], "listed twice"),
        (
            ["--sheets", "MAR 2025"],
            "health workbook 1 was rejected: sheet_missing, MAR 2025",
        ),
        (["--dental", "/no/such/file.xlsx"], "does not exist"),
        (["--workbooks", "a"], "--register is required"),
        (["--workbooks", "a", "--ledgers", "b"], "exactly one form"),
    ],
)
def test_rejects_invalid_options(run, caplog, arguments, complaint):
    assert run("statements", *arguments) == 1
    assert complaint in caplog.text


def test_rejects_unknown_config_key(run, tmp_path, caplog):
    (tmp_path / "run.toml").write_text("ids_in_name = false")
    assert run("statements") == 1
    assert "Unknown options" in caplog.text and "ids_in_name" in caplog.text
