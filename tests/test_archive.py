"""Tests for issuing statements in incremental editions and placing them on hold. All people, IDs and sponsors are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from ledgerfold.cli import main
from ledgerfold.frames import create_literal_df
from ledgerfold.jobs.archive import StatementArchive
from ledgerfold.jobs.ledger_runs import LedgerRun
from ledgerfold.jobs.statement_run import RunStoppedError, StatementRun
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.holds import find_held_holders
from ledgerfold.plans import issuing, workbooks
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    write_tables,
    build_xlsx_from_cells,
)
from tests.worked_example import (
    HEALTH_FIELDS,
    ID,
    PROVIDER_ROWS,
    build_example_cell_rows,
    build_ledger_rows,
)

SETTINGS = RunSettings(2025, ids_in_names=False, subfolder_levels=1)


def make_holder(n, name, **amounts):
    lines = {
        f"{c}_lines": [{"name": name, "ref": "1", "amount": amount}]
        for c, amount in amounts.items()
    }
    return (
        {"holder_id": ID[n], "holder_name": name}
        | {f"total_{c}": amount for c, amount in amounts.items()}
        | lines
    )


@pytest.fixture
def plan(spark):
    def make_run(*holders, providers=PROVIDER_ROWS, settings=SETTINGS):
        tables = make_df(spark, "prior_records", holders), make_df(
            spark, "providers", providers
        )
        return StatementRun.of_records(*tables, settings)

    return make_run


@pytest.fixture
def archive(spark, tmp_path):
    return StatementArchive(spark, str(tmp_path / "archive"))


def collect_changes(edition):
    return dict(collect_tuples(edition.changes, "holder_id", "change"))


def read_file_contents(base_dir, manifest_df):
    """Return the bytes of each file in the manifest, keyed by its path relative to the statements directory."""
    paths = [path for (path,) in collect_tuples(manifest_df, "path") if path]
    return {
        path.partition("statements/")[2]: Path(
            base_dir.removeprefix("file://"), path
        ).read_bytes()
        for path in paths
    }


def test_incremental_edition_writes_only_changes_and_matches_full_run(
    spark, plan, archive, tmp_path
):
    unchanged_holders = [
        make_holder(1, "Same", premium=10),
        make_holder(2, "Dental", dental=5),
        make_holder(3, "Namesake", premium=3),
    ]
    archive.issue(
        plan(
            *unchanged_holders,
            make_holder(4, "More", premium=1),
            make_holder(5, "Gone", premium=1),
            make_holder(6, "Nil", premium=1),
        )
    )
    first_edition_files = read_file_contents(archive.folder, archive.current())

    renamed_providers = [
        row | {"label": "Riso"} if row["category"] == "dental" else row
        for row in PROVIDER_ROWS
    ]
    changed_holders = (
        make_holder(4, "More", premium=2),
        make_holder(6, "Nil"),
        make_holder(7, "Namesake", premium=7),
    )
    run = plan(
        *unchanged_holders,
        *changed_holders,
        providers=renamed_providers,
        settings=replace(SETTINGS, sheets=("JAN 2025",)),
    )
    expected = {
        2: "replaced",
        3: "replaced",
        4: "replaced",
        5: "withdrawn",
        6: "withdrawn",
        7: "new",
    }
    assert collect_changes(archive.issue(run)) == {
        ID[n]: change for n, change in expected.items()
    }
    assert len(list(tmp_path.glob("archive/editions/0002/statements/*/*"))) == 4

    full_run_store = RunResultStore(spark, str(tmp_path / "whole"))
    assert read_file_contents(archive.folder, archive.current()) == read_file_contents(
        full_run_store.output, run.write(full_run_store).manifest
    )
    assert (
        read_file_contents(archive.folder, archive.current(as_of=1))
        == first_edition_files
    )
    assert collect_changes(archive.issue(run)) == {}


def test_template_change_replaces_only_affected_statements(spark, plan, archive):
    holders = (
        make_holder(1, "A", premium=1),
        make_holder(2, "B", dental=1),
        make_holder(3, "C", dental=1),
    )
    sponsors_df = make_df(
        spark,
        "record_sponsors",
        [{"holder_id": ID[n], "sponsor_id": n // 3} for n in (1, 2, 3)],
    )
    run = plan(*holders, settings=replace(SETTINGS, statement_format="pdf"))
    for letterhead in ("Old", "New"):
        template = {"sponsor_id": 0, "section": "dental", "letterhead": letterhead}
        edition = archive.issue(
            run.on_stationery(
                sponsors_df, make_df(spark, "statement_templates", [template])
            )
        )
    assert collect_changes(edition) == {ID[2]: "replaced"}


def test_interrupted_edition_is_not_visible_until_completed(plan, archive):
    abandoned_run, run = (
        plan(make_holder(1, "A", premium=amount), make_holder(2, "B", premium=amount))
        for amount in (1, 2)
    )
    for interrupted_run in (abandoned_run, run):
        with pytest.raises(RunStoppedError):
            archive.issue(
                interrupted_run, stop_before=lambda name: name.startswith("B")
            )
    assert archive.current().isEmpty() and archive.history().isEmpty()
    assert archive.issue(run).number == 2
    assert collect_tuples(archive.verify(), "finding") == [("intact",)] * 2


def test_detects_and_repairs_altered_and_missing_files(plan, archive, tmp_path):
    run = plan(
        *[make_holder(n, name, premium=n) for n, name in enumerate("ABC", start=1)]
    )
    archive.issue(run)
    next(tmp_path.rglob("A_IR2025.txt")).write_text("made-up damage")
    next(tmp_path.rglob("B_IR2025.txt")).unlink()
    findings = dict(collect_tuples(archive.verify(), "holder_id", "finding"))
    assert findings == {ID[1]: "altered", ID[2]: "missing", ID[3]: "intact"}
    assert collect_changes(archive.issue(run, repair=True)) == {
        ID[1]: "replaced",
        ID[2]: "replaced",
    }
    assert collect_tuples(archive.verify(), "finding") == [("intact",)] * 3


def test_invalid_workbook_puts_only_its_sponsors_holders_on_hold(spark):
    holders_by_workbook = {1: [1, 2], 4: [2, 4], 5: [5], 6: [6]}
    rows_by_workbook = {
        workbook_id: [("Name", ID[n], "Titular", str(n), "", 1) for n in holders]
        for workbook_id, holders in holders_by_workbook.items()
    }
    rows = [
        row
        for workbook_id, holder_rows in rows_by_workbook.items()
        for row in build_ledger_rows(HEALTH_FIELDS, {"S": holder_rows}, workbook_id)
    ]
    billing = Billing.from_ledgers(make_df(spark, "health_ledger", rows))
    register_df = create_literal_df(
        spark,
        "workbook_id long, sponsor_id long",
        enumerate([1, 1, 1, 2, None, None], start=1),
    )
    invalid_df = create_literal_df(
        spark,
        "workbook_id long, status string",
        [(3, "absent"), (2, "bad_amount"), (5, "absent")],
    )
    held_holders = sorted(
        collect_tuples(find_held_holders(billing, register_df, invalid_df))
    )
    assert held_holders == [
        (ID[1], 2, "bad_amount"),
        (ID[2], 2, "bad_amount"),
        (ID[5], 5, "absent"),
    ]
    assert (
        find_held_holders(billing, register_df.drop("sponsor_id"), invalid_df).count()
        == 5
    )


def test_multi_sponsor_holder_gets_no_partial_statement_when_one_workbook_is_missing(
    spark, archive, tmp_path
):
    register_fields = {"plan_kind": "health", "sheet_list": ["S"]}
    register_df = make_df(
        spark,
        "workbooks",
        [register_fields | {"workbook_id": n, "sponsor_id": n} for n in (1, 2)],
    )
    settings = replace(SETTINGS, hold_incomplete=True)
    providers_df = make_df(spark, "providers", PROVIDER_ROWS)

    def build_health_rows(workbook_id, premiums):
        holder_rows = [
            (f"H{n}", ID[n], "Titular", str(n), "", premium)
            for n, premium in premiums.items()
        ]
        return build_ledger_rows(HEALTH_FIELDS, {"S": holder_rows}, workbook_id)

    def issue_and_get_totals(rows, repair=False):
        ledgers = {"health": make_df(spark, "health_ledger", rows)}
        result_store = RunResultStore(spark, archive.folder)
        archive.issue(
            LedgerRun(ledgers, settings, result_store, register_df).statements(
                providers_df
            ),
            repair,
        )
        return dict(collect_tuples(archive.current(), "holder_id", "grand_total"))

    workbook1_rows = build_health_rows(1, {1: 10, 2: 25})
    workbook2_rows = build_health_rows(2, {1: 5, 3: 30})
    assert issue_and_get_totals(
        build_health_rows(1, {1: 10, 2: 20}) + workbook2_rows
    ) == {ID[1]: 15, ID[2]: 20, ID[3]: 30}
    assert issue_and_get_totals(workbook1_rows) == {ID[1]: 15, ID[2]: 25, ID[3]: 30}

    next(tmp_path.rglob("H1_IR2025.txt")).write_text("made-up damage")
    assert issue_and_get_totals(workbook1_rows, repair=True) == {ID[2]: 25, ID[3]: 30}
    assert sorted(collect_tuples(archive.waiting())) == [
        (ID[1], 2, "absent"),
        (ID[3], 2, "absent"),
    ]

    assert issue_and_get_totals(workbook1_rows + build_health_rows(2, {1: 6})) == {
        ID[1]: 16,
        ID[2]: 25,
    }
    assert (
        sorted(collect_tuples(archive.sources()))
        == [(ID[1], 1), (ID[1], 2), (ID[2], 1)]
        and archive.waiting().isEmpty()
    )


def test_statements_are_held_for_late_workbook_and_retained_after_corrupt_one(
    spark, archive, tmp_path
):
    register_fields = {"sponsor_id": 1, "sent_as": "file", "sheet_list": ["JAN 2025"]}
    plan_kinds = {1: "health", 2: "dental"}
    write_tables(
        tmp_path,
        {
            "workbooks": [
                register_fields | {"workbook_id": n, "plan_kind": kind}
                for n, kind in plan_kinds.items()
            ]
        },
    )
    (inbox := tmp_path / "inbox").mkdir()
    intake_args = ["--intake", str(tmp_path / "intake")]
    output_args = ["--output", archive.folder]
    statements_args = [
        "statements",
        *intake_args,
        *output_args,
        "--register",
        str(tmp_path / "workbooks.parquet"),
        "--year",
        "2025",
    ]
    assert main(statements_args, spark) == 1

    def ingest_and_get_totals(file_name, content):
        (inbox / file_name).write_bytes(content)
        assert main(["intake", *intake_args, "--inbox", str(inbox)], spark) == 0
        assert main([*statements_args, "--archive", "--hold-incomplete"], spark) == 0
        return dict(collect_tuples(archive.current(), "holder_id", "grand_total"))

    assert (
        ingest_and_get_totals(
            "1.xlsx", build_xlsx_from_cells(build_example_cell_rows("health"))
        )
        == {}
    )
    complete_totals = ingest_and_get_totals(
        "2.xlsx", build_xlsx_from_cells(build_example_cell_rows("dental"))
    )
    assert complete_totals == {ID[1]: 1155, ID[3]: 80, ID[9]: 20}
    assert ingest_and_get_totals("1.xlsx", b"made-up damage") == complete_totals
    assert main(["verify", *output_args], spark) == 0


def test_incremental_ingestion_matches_single_batch_run(spark, sample_dir):
    batch_df = workbooks.statements_from_workbooks(
        spark, sample_dir, issuing.COMPLETE_SPONSORS_SETTINGS
    )
    assert {("generated",), ("held",)} <= set(collect_tuples(batch_df, "status"))
    incremental_df = issuing.statements_as_workbooks_arrive(spark, sample_dir).drop(
        "edition"
    )
    assert_same_rows(
        incremental_df,
        batch_df.filter("status = 'generated'").select(incremental_df.columns),
    )
