"""Tests for statement file content and the output directory's state after reruns, failures and interruptions."""

import hashlib
import os
import re
import shutil
import zlib
from dataclasses import replace
from decimal import Decimal
from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerfold.frames import map_rows, create_literal_df
from ledgerfold.jobs.statement_run import RunStoppedError, StatementRun, reissue
from ledgerfold.jobs.verification import verify_statements
from ledgerfold.operators import statement_tables
from ledgerfold.operators.consolidation import Billing
from ledgerfold.plans import printing, printing_sql
from ledgerfold.settings import RunSettings, Template
from ledgerfold.sinks import documents, statement_pdf
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sinks.statement_text import read_statements
from ledgerfold.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    shuffled_rows,
    run_reference_sql,
    collect_tuples,
)
from tests.worked_example import (
    CPF,
    HEALTH_FIELDS,
    ID,
    PROVIDER_ROWS,
    build_example_billing,
    build_ledger_rows,
)

SETTINGS = RunSettings(2025, ids_in_names=False)
ANA = "Ana_Lima_IR2025.txt"
DAVI = "Davi_Reis_IR2025.txt"
JOAO = "João_DÁvila_IR2025.txt"
# Stub with no image data: only the markers of a 300x200 RGB JPEG.
JPEG = (
    b"\xff\xd8\xff\xe0\x00\x04ab\xff\xc0\x00\x11\x08\x00\xc8\x01\x2c\x03"
    + bytes(9)
    + b"\xff\xd9"
)


@pytest.fixture(scope="module")
def providers(spark):
    return make_df(spark, "providers", PROVIDER_ROWS)


@pytest.fixture(scope="module")
def run(spark, providers):
    return StatementRun.of_billing(build_example_billing(spark), providers, SETTINGS)


def read_statement_files(output_dir):
    return {
        path.name: path.read_bytes() for path in (output_dir / "statements").iterdir()
    }


def parse_text_pages(content):
    """Parse a text statement into pages of lines split into cells, skipping horizontal rules."""
    pages = content.decode().split("\f")[1:]
    return [
        [re.split(r" {2,}", line) for line in page.splitlines() if line.strip("-")]
        for page in pages
    ]


def make_adversarial_record(spark, num_lines):
    """Build a synthetic record with path traversal in the holder name and page markup injected into its lines."""
    name_template = "Pessoa ({})\\\n\f[1] PÁGINA 9: ő"
    premium_lines = [
        {"name": name_template.format(n), "ref": str(n), "amount": Decimal(n)}
        for n in range(num_lines)
    ]
    record = {
        "holder_id": ID[1],
        "holder_name": "../../Joa\u0303o)",
        "total_premium": 5,
        "premium_lines": premium_lines,
    }
    return make_df(spark, "prior_records", [record])


def make_run_from_records(providers, holders, settings=SETTINGS):
    """Build a run over synthetic records from a mapping of holder ID to (name, premium)."""
    rows = [
        {"holder_id": holder_id, "holder_name": name, "total_premium": total}
        for holder_id, (name, total) in holders.items()
    ]
    return StatementRun.of_records(
        make_df(providers.sparkSession, "prior_records", rows), providers, settings
    )


def test_statement_has_expected_pages_and_rerun_is_idempotent(spark, run, tmp_path):
    output_dir = tmp_path / "new" / "folder"
    result = run.write(RunResultStore(spark, str(output_dir)))
    written_files = read_statement_files(output_dir)
    assert set(written_files) == {ANA, DAVI, JOAO}
    summary_page, consult_page, *other_pages = parse_text_pages(written_files[ANA])
    assert summary_page == [
        [f"[{ID[1]}] PÁGINA 1: RESUMO"],
        ["RENDA - ANO BASE 2025"],
        ["NOME: Ana Lima"],
        ["CPF: 111.111.111-11"],
        ["NOME DO CONVÊNIO", "C N P J / C P F", "VALOR"],
        ["SORRISO", "00.000.001/0001-01", "60,00"],
        ["SAÚDE CONSULTAS", "00.000.002/0001-02", "55,00"],
        ["SAÚDE PLANO", "00.000.002/0001-02", "2.115,00"],
        ["AMPARO", "200,00"],
        ["TOTAL DE GASTOS", "2.430,00"],
    ]
    assert consult_page[4:] == [
        ["ATENDIMENTOS", "CÓDIGO FAMÍLIA", "VALOR R$"],
        ["BIA LIMA", "10", "35,00"],
        ["ANA LIMA", "10", "30,00"],
        ["TOTAL DE GASTOS", "55,00"],
    ]
    assert [page[4][0] for page in other_pages] == [
        "PARCELAS SAÚDE",
        "PARCELAS SORRISO",
        "PARCELAS AMPARO",
    ]
    assert tuple(result.counts) == (5, 3, 1, 1, 2, False, 1)

    (output_dir / "statements" / DAVI).write_text("out of date")
    run.write(RunResultStore(spark, str(output_dir)))
    assert read_statement_files(output_dir) == written_files
    assert {path.name for path in output_dir.iterdir()} == {
        "statements",
        "statements.digest",
        "runs",
    }
    table_names = sorted(path.name for path in output_dir.glob("runs/*/*"))
    assert table_names == sorted(["counts", "files", "issues", "manifest"] * 2)


def test_manifest_page_and_row_counts_match_files(spark, odd_dir, tmp_path):
    records_df, providers = (
        read_table(spark, odd_dir, table) for table in ("prior_records", "providers")
    )
    manifest_df = (
        StatementRun.of_records(records_df, providers, SETTINGS)
        .write(RunResultStore(spark, str(tmp_path)))
        .manifest
    )
    pages_by_file = {
        name: parse_text_pages(content)
        for name, content in read_statement_files(tmp_path).items()
    }
    actual = [
        (name, len(pages), sum(len(page) - 4 for page in pages))
        for name, pages in pages_by_file.items()
    ]
    assert sorted(actual) == sorted(
        collect_tuples(
            manifest_df.filter("status = 'generated'"),
            "file_name",
            "pages",
            "table_rows",
        )
    )


def test_write_failure_does_not_block_other_files(spark, run, tmp_path):
    (tmp_path / "statements" / ANA / "in the way").mkdir(parents=True)
    store = RunResultStore(spark, str(tmp_path))
    result = run.write(store)
    assert (ID[1], "error_write", None, 0) in collect_tuples(
        result.manifest, "holder_id", "status", "file_name", "pages"
    )
    assert (result.counts.generated, result.counts.errors) == (2, 2)
    assert {path.name for path in tmp_path.glob("statements*/*") if path.is_file()} == {
        DAVI,
        JOAO,
    }
    assert collect_tuples(
        spark.read.parquet(f"{store.folder}/failures"), "file_name"
    ) == [(ANA,)]


def test_resume_completes_stopped_run(spark, run, tmp_path):
    with pytest.raises(RunStoppedError, match="2 statements"):
        run.write(
            RunResultStore(spark, str(tmp_path)), stop_before=lambda name: name > "B"
        )
    assert set(read_statement_files(tmp_path)) == {ANA}
    assert not list(tmp_path.glob("runs/*/manifest"))

    result = run.write(RunResultStore(spark, str(tmp_path)), resume=True)
    assert dict(collect_tuples(result.outcomes, "file_name", "outcome")) == {
        ANA: "kept",
        DAVI: "written",
        JOAO: "written",
    }
    actual = sorted(collect_tuples(read_statements(spark, result.folder)))
    assert actual == [(ID[1], ANA, 5), (ID[3], DAVI, 2), (ID[7], JOAO, 2)]


def test_resume_renders_only_missing_files(spark, providers, tmp_path, monkeypatch):
    def spy_write_documents(pieces_df, *args):
        rendered_names.update(
            name for (name,) in collect_tuples(pieces_df, "file_name")
        )
        return original_write_documents(pieces_df, *args)

    rendered_names = set()
    original_write_documents = documents.write_documents
    short_records = [
        {"holder_id": ID[n], "holder_name": name, "total_premium": 1}
        for n, name in ((2, "Bia"), (3, "Zeca"))
    ]
    records_df = make_adversarial_record(spark, 300).unionByName(
        make_df(spark, "prior_records", short_records)
    )
    run = StatementRun.of_records(records_df, providers, SETTINGS)
    with pytest.raises(RunStoppedError):
        run.write(
            RunResultStore(spark, str(tmp_path)), stop_before=lambda name: name > "Z"
        )
    (tmp_path / "statements" / "Bia_IR2025.txt").unlink()
    (tmp_path / "statements" / "Joao_IR2025.txt").write_text("made-up damage")
    monkeypatch.setattr(documents, "write_documents", spy_write_documents)
    result = replace(run).write(RunResultStore(spark, str(tmp_path)), resume=True)
    outcomes = dict(collect_tuples(result.outcomes, "file_name", "outcome"))
    assert outcomes == {
        "Bia_IR2025.txt": "written",
        "Joao_IR2025.txt": "kept",
        "Zeca_IR2025.txt": "written",
    }
    findings = dict(
        collect_tuples(verify_statements(spark, str(tmp_path)), "holder_id", "finding")
    )
    assert findings == {ID[1]: "altered", ID[2]: "intact", ID[3]: "intact"}
    assert rendered_names == {"Bia_IR2025.txt", "Zeca_IR2025.txt"}


@pytest.mark.parametrize("resume", [False, True])
def test_run_with_changed_input_rejects_existing_output(
    spark, providers, tmp_path, resume
):
    holders = {ID[1]: ("Ana", 10), ID[2]: ("Bia", 5)}
    first_run = make_run_from_records(providers, holders)
    first_run.write(RunResultStore(spark, str(tmp_path)))
    written_files = read_statement_files(tmp_path)
    changed_runs = [
        make_run_from_records(providers, holders | {ID[1]: ("Ana", 99)}),
        make_run_from_records(providers, {ID[1]: ("Ana", 10)}),
        replace(first_run, providers=providers.limit(1)),
    ]
    for run in changed_runs:
        with pytest.raises(documents.OutputConflictError):
            run.write(RunResultStore(spark, str(tmp_path)), resume)
    (tmp_path / "statements.digest").unlink()
    with pytest.raises(documents.OutputConflictError):
        first_run.write(RunResultStore(spark, str(tmp_path)), resume)
    assert read_statement_files(tmp_path) == written_files


def test_ids_differing_only_in_punctuation_get_distinct_files(
    spark, providers, tmp_path
):
    max_length_name = "x" * (255 - len("_7_IR2025.txt"))
    holders = {
        ID[1]: ("Ana", 1),
        CPF[1]: ("Ana", 2),
        f"{ID[1]}.": ("Ana", 3),
        f"-{ID[1]}": ("Ana", 0),
    }
    run = make_run_from_records(
        providers,
        holders | {"7": (max_length_name, 1), "7.": (max_length_name, 1)},
        RunSettings(2025),
    )
    manifest_df = run.write(RunResultStore(spark, str(tmp_path))).manifest
    assert sorted(collect_tuples(manifest_df, "holder_id", "status", "file_name")) == [
        (f"-{ID[1]}", "skipped", None),
        (CPF[1], "generated", f"Ana_{ID[1]}_IR2025.txt"),
        (ID[1], "generated", f"Ana_{ID[1]}_IR2025.2.txt"),
        (f"{ID[1]}.", "generated", f"Ana_{ID[1]}_IR2025.3.txt"),
        ("7", "generated", f"{max_length_name}_7_IR2025.txt"),
        ("7.", "error_write", None),
    ]
    actual_df = read_statements(spark, str(tmp_path / "statements"))
    assert_same_rows(
        actual_df, manifest_df.filter("status = 'generated'").select(actual_df.columns)
    )


def test_custom_file_names_are_suffixed_until_unique(spark, providers):
    names = ["a.txt", "a.txt", "a.2.txt", "b", "b"]
    records_df = make_df(
        spark,
        "prior_records",
        [{"holder_id": str(n), "total_premium": 1} for n in range(len(names))],
    )
    records_df = records_df.withColumn(
        "own_file_name", F.lit(names)[F.col("holder_id").cast("int")]
    )
    actual = sorted(
        collect_tuples(
            StatementRun.of_records(records_df, providers, RunSettings(2025)).due,
            "holder_id",
            "file_name",
        )
    )
    assert [name for _, name in actual] == ["a.txt", "a.2.txt", "a.2.2.txt", "b", "b.2"]


def test_plain_file_name_gets_id_suffix_on_collision_with_suffixed_name(providers):
    names = ["Ana", "Ana", "Ana 1", "Ana 1 3", "Bia", "Bia 5"]
    run = make_run_from_records(
        providers, {str(n): (name, 1) for n, name in enumerate(names, start=1)}
    )
    stems = [
        name.removesuffix("_IR2025.txt")
        for _, name in sorted(collect_tuples(run.due, "holder_id", "file_name"))
    ]
    assert stems == ["Ana_1", "Ana_2", "Ana_1_3", "Ana_1_3_4", "Bia", "Bia_5"]


def test_reissue_writes_changed_statements_and_lists_withdrawn_files(
    spark, providers, tmp_path
):
    def build_sheet_rows(sheet_idx, holders):
        holder_rows = [
            (name, ID[n], "Titular", str(n), "", premium)
            for n, (name, premium) in holders.items()
        ]
        return [
            row | {"sheet_idx": sheet_idx, "revision": 1}
            for row in build_ledger_rows(HEALTH_FIELDS, {"S": holder_rows})
        ]

    original = {
        1: ("Same", 10),
        2: ("Changed", 10),
        3: ("Old Name", 10),
        4: ("Zero", 10),
        5: ("Gone", 10),
        6: ("Never", 0),
    }
    corrected = {
        1: ("Same", 10),
        2: ("Changed", 99),
        3: ("New Name", 10),
        4: ("Zero", 0),
        7: ("Joined", 7),
    }
    ledger_df = make_df(
        spark,
        "health_reissues",
        build_sheet_rows(0, original)
        + build_sheet_rows(1, {2: ("Changed", 1), 8: ("Untouched", 1)}),
    )
    billing = Billing.from_ledgers(ledger_df)
    settings = RunSettings(2025, subfolder_levels=1)
    StatementRun.of_billing(billing, providers, settings).write(
        RunResultStore(spark, str(tmp_path / "first"))
    )
    store = RunResultStore(spark, str(tmp_path / "second"))
    actual_df = reissue(
        billing,
        make_df(spark, "health_reissues", build_sheet_rows(0, corrected)),
        providers,
        settings,
        store,
    )
    totals_by_file = {
        f"Changed_{ID[2]}_IR2025.txt": 100,
        f"New_Name_{ID[3]}_IR2025.txt": 10,
        f"Joined_{ID[7]}_IR2025.txt": 7,
    }
    withdrawn_names = [
        f"Old_Name_{ID[3]}_IR2025.txt",
        f"Zero_{ID[4]}_IR2025.txt",
        f"Gone_{ID[5]}_IR2025.txt",
    ]
    expected = [("generated", *item) for item in totals_by_file.items()] + [
        ("withdrawn", name, 10) for name in withdrawn_names
    ]
    assert sorted(
        collect_tuples(actual_df, "status", "file_name", "grand_total")
    ) == sorted(expected)
    assert {path.name for path in tmp_path.glob("second/statements/*/*")} == set(
        totals_by_file
    )

    assert verify_holder_files(
        spark, f"{store.folder}/manifest", tmp_path / "second"
    ) == [ID[2], ID[3], ID[7]]
    assert verify_holder_files(
        spark, f"{store.folder}/withdrawn", tmp_path / "first"
    ) == [ID[3], ID[4], ID[5]]
    assert (
        tmp_path / "first" / actual_df.filter(F.col("holder_id") == ID[2]).first().path
    ).exists()


def verify_holder_files(spark, table_path, output_dir):
    """Assert that each file listed in a Parquet table belongs to its holder, and return the sorted holder IDs."""
    holder_paths = sorted(
        collect_tuples(
            spark.read.parquet(table_path).dropna(subset="path"), "holder_id", "path"
        )
    )
    assert all(
        (output_dir / path).read_bytes().startswith(f"\f[{holder_id}]".encode())
        for holder_id, path in holder_paths
    )
    return [holder_id for holder_id, _ in holder_paths]


@pytest.mark.parametrize("levels", [0, 2])
def test_file_path_is_independent_of_file_count(spark, providers, tmp_path, levels):
    digest = hashlib.md5(b"0").hexdigest()
    expected_dir = f"statements/{digest[:2]}/{digest[2:4]}" if levels else "statements"
    for count in (1, 400):
        holders = {str(n): ("Ana", 1) for n in range(count)}
        store = RunResultStore(spark, str(tmp_path / str(count)))
        make_run_from_records(
            providers, holders, RunSettings(2025, subfolder_levels=levels)
        ).write(store)
        assert verify_holder_files(
            spark, f"{store.folder}/manifest", tmp_path / str(count)
        ) == sorted(holders)
        assert (tmp_path / str(count) / expected_dir / "Ana_0_IR2025.txt").exists()


def test_files_in_subfolders_are_discovered_and_layout_change_is_rejected(
    spark, run, tmp_path
):
    subfolder_run = replace(run, settings=replace(SETTINGS, subfolder_levels=1))
    subfolder_run.write(RunResultStore(spark, str(tmp_path)))
    result = subfolder_run.write(RunResultStore(spark, str(tmp_path)), resume=True)
    assert collect_tuples(result.outcomes, "outcome") == [("kept",)] * 3
    assert {path.name for path in tmp_path.glob("statements/??/*")} == {ANA, DAVI, JOAO}
    assert sorted(
        collect_tuples(read_statements(spark, result.folder), "file_name")
    ) == [(ANA,), (DAVI,), (JOAO,)]
    assert (
        collect_tuples(verify_statements(spark, str(tmp_path)), "finding")
        == [("intact",)] * 3
    )
    with pytest.raises(documents.OutputConflictError):
        run.write(RunResultStore(spark, str(tmp_path)))


def test_verification_detects_altered_missing_and_unexpected_files(
    spark, run, tmp_path
):
    with pytest.raises(FileNotFoundError, match="manifest"):
        verify_statements(spark, str(tmp_path / "out"))
    run.write(RunResultStore(spark, str(tmp_path / "out")))
    copy_dir = shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns(DAVI)
    )
    (copy_dir / "statements" / ANA).write_bytes(
        read_statement_files(copy_dir)[ANA].replace(b"2.430,00", b"9.430,00")
    )
    (copy_dir / "statements" / "notes.txt").write_bytes(b"")
    assert set(collect_tuples(verify_statements(spark, str(copy_dir)))) == {
        (ID[1], f"statements/{ANA}", "altered"),
        (ID[3], f"statements/{DAVI}", "missing"),
        (ID[7], f"statements/{JOAO}", "intact"),
        (None, "statements/notes.txt", "stray"),
    }


def test_unrendered_lines_are_filtered_before_any_shuffle(spark, providers):
    def build_family_rows(n, name, consult_amount):
        members = [
            (f"{name} {card}", ID[n], None, str(n), str(card), 1, 1)
            for card in range(50)
        ]
        return [*members, (name, ID[n], "Titular", str(n), "", 0, consult_amount)]

    sheet_rows = build_family_rows(1, "Refunded", -60) + build_family_rows(
        2, "Too long" * 40, 0
    )
    billing = Billing.from_ledgers(
        make_df(
            spark, "health_ledger", build_ledger_rows(HEALTH_FIELDS, {"S": sheet_rows})
        )
    )
    run = StatementRun.of_billing(billing, providers, RunSettings(2025))
    with shuffled_rows(spark) as shuffle_row_counts:
        rows = collect_tuples(
            statement_tables.table_rows(run.plan, run.lines, providers)
        )
    assert run.lines.count() == 200 and not shuffle_row_counts
    assert sorted(row[-1] for row in rows) == ["premium"] * 52 + ["summary"] * 3


def test_transient_storage_error_is_retried(spark, tmp_path):
    def fail_on_first_attempt(pieces, file):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up throttling")
        documents.concatenate(pieces, file)

    pieces_df = create_literal_df(spark, "file_name string, piece string", [("a", "x")])
    outcomes = documents.write_documents(
        pieces_df, [], str(tmp_path / "out"), fail_on_first_attempt
    )
    assert (
        collect_tuples(outcomes.files, "outcome") == [("written",)]
        and (tmp_path / "out" / "a").read_text() == "x"
    )


def test_resumed_annual_run_matches_uninterrupted_run(spark, odd_dir):
    actual = printing.resume_statement_run(spark, odd_dir).toArrow()
    expected_sql = f"SELECT holder_id, file_name, pages FROM ({printing_sql.ANNUAL_STATEMENTS}) WHERE status = 'generated'"
    assert_same_rows(
        actual.drop_columns("attempt"), run_reference_sql(odd_dir, expected_sql)
    )
    assert set(actual["attempt"].to_pylist()) == {1, 2}


def test_exception_mid_write_leaves_no_partial_file(spark, tmp_path):
    def fail_mid_write(pieces, file):
        file.write(b"x" * 1_000_000)
        raise RuntimeError("made-up crash")

    pieces_df = create_literal_df(spark, "file_name string, piece string", [("a", "x")])
    with pytest.raises(Exception, match="made-up crash"):
        documents.write_documents(pieces_df, [], str(tmp_path / "out"), fail_mid_write)
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]


def test_task_is_retried_cleanly_after_worker_crashes_mid_write(spark, tmp_path):
    def exit_on_first_attempt(pieces, file):
        for piece in pieces:
            file.write(piece.encode())
            file.flush()
            if piece == "b1" and TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    rows = [(name, n, f"{name}{n}") for name in "abcdefgh" for n in (2, 1)]
    pieces_df = create_literal_df(
        spark, "file_name string, place int, piece string", rows
    )
    documents.raise_on_write_failure(
        documents.write_documents(
            pieces_df, ["place"], str(tmp_path / "out"), exit_on_first_attempt
        )
    )
    actual = {
        path.name: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert actual == {name: f"{name}1{name}2" for name in "abcdefgh"}


def test_silently_truncated_input_raises_and_leaves_no_partial_file(
    spark, tmp_path, monkeypatch
):
    def map_truncated_rows(df, convert, columns):
        return map_rows(df, lambda rows: convert(islice(rows, 2)), columns)

    monkeypatch.setattr(documents, "map_rows", map_truncated_rows)
    pieces_df = create_literal_df(
        spark, "file_name string, piece string", [("a", piece) for piece in "123"]
    )
    with pytest.raises(Exception, match="ended within a file"):
        documents.write_documents(pieces_df, ["piece"], str(tmp_path / "out"))
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]


def test_path_traversal_in_file_name_is_rejected(spark, tmp_path):
    pieces_df = create_literal_df(
        spark,
        "file_name string, piece string",
        [(name, "x") for name in ("../a", "..", "b\0", "c")],
    )
    outcomes = documents.write_documents(pieces_df, [], str(tmp_path / "out"))
    assert collect_tuples(
        outcomes.files.filter("outcome = 'written'"), "file_name"
    ) == [("c",)]
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["c", "out"]


def test_long_statement_is_assembled_from_chunks_in_order(spark, providers, tmp_path):
    StatementRun.of_records(
        make_adversarial_record(spark, 1200), providers, SETTINGS
    ).write(RunResultStore(spark, str(tmp_path)))
    _, premium_page = parse_text_pages(
        read_statement_files(tmp_path)["Joao_IR2025.txt"]
    )
    assert [row[-2] for row in premium_page[5:-1]] == [str(n) for n in range(1200)]
    assert premium_page[-1] == ["TOTAL DE GASTOS", "5,00"]


def parse_pdf_objects(content):
    """Return a PDF's objects by number, locating them through the xref table as a viewer would."""
    xref = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", content)[1]) :]
    assert content.startswith(b"%PDF-1.4") and xref.startswith(b"xref\n")
    objects = {}
    for number, offset in enumerate(re.findall(rb"(\d{10}) 00000 n \n", xref), start=1):
        objects[number] = re.match(
            rb"%d 0 obj\n(.*?)\nendobj\n" % number, content[int(offset) :], re.DOTALL
        )[1]
    assert b"/Size %d/" % (len(objects) + 1) in xref
    assert b"/Catalog/Pages 1 0 R" in objects[int(re.search(rb"/Root (\d+)", xref)[1])]
    return objects


def pdf_pages(objects):
    """Yield a list of (x, y, text) tuples for each page."""
    for page_ref in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids\[(.*?)\]", objects[1])[1]
    ):
        stream = objects[int(re.search(rb"/Contents (\d+)", objects[int(page_ref)])[1])]
        length, data = re.search(
            rb"/Length (\d+)>>\nstream\n(.*)\nendstream", stream, re.DOTALL
        ).groups()
        assert len(data) == int(length)
        commands = zlib.decompress(data).decode("cp1252")
        texts = re.findall(
            r"BT/F[12] \d+ Tf \d+ Tz ([\d.]+) (\d+) Td\(((?:\\.|[^\\()])*)\)Tj ET\n",
            commands,
        )
        assert len(texts) == commands.count("BT/")
        yield [
            (float(x), int(y), re.sub(r"\\(.)", r"\1", text)) for x, y, text in texts
        ]


def test_pdf_applies_template_and_paginates_long_sections(spark, providers, tmp_path):
    template = Template(
        letterhead=("Associação (Exemplo)",), closing=("Tesouraria",), background=JPEG
    )
    settings = replace(SETTINGS, statement_format="pdf", template=template)
    StatementRun.of_records(
        make_adversarial_record(spark, 45), providers, settings
    ).write(RunResultStore(spark, str(tmp_path)))

    objects = parse_pdf_objects(read_statement_files(tmp_path)["Joao_IR2025.pdf"])
    assert (
        b"/Width 300/Height 200/ColorSpace/DeviceRGB" in objects[2]
        and b"/Paper2 2 0 R" in objects[1]
    )
    pages = list(pdf_pages(objects))
    assert [page[-1][2] for page in pages] == [
        "RESUMO (1/1)",
        *[f"MENSALIDADES ({n}/3)" for n in (1, 2, 3)],
    ]
    for page in pages:
        assert {"Associação (Exemplo)", "NOME: ../../João)", "Tesouraria"} <= {
            text for _, _, text in page
        }
        assert all(0 < x < 595 and 0 < y < 842 for x, y, _ in page)
        assert len({(x, y) for x, y, _ in page}) == len(page)
    names = [text for page in pages for _, _, text in page if text.startswith("PESSOA")]
    assert names == [f"PESSOA ({n})\\  [1] PÁGINA 9: O" for n in range(45)]


def read_pdf_page_texts(output_dir, file_name):
    return [
        [text for _, _, text in page]
        for page in pdf_pages(
            parse_pdf_objects(read_statement_files(output_dir)[file_name])
        )
    ]


def test_characters_missing_from_fonts_are_transliterated_and_reported(
    spark, providers, tmp_path
):
    holders = {
        "1": ("Łukasz Nguyễn Şahin ⑴", 1),
        "2": ("Иван Đorđe", 1),
        "3": ("João", 1),
    }
    run = make_run_from_records(
        providers, holders, replace(SETTINGS, statement_format="pdf")
    )
    for resume in (False, True):
        run.write(store := RunResultStore(spark, str(tmp_path)), resume)
        altered_chars = collect_tuples(
            spark.read.parquet(f"{store.folder}/altered_text"),
            "holder_id",
            "characters",
        )
        assert sorted(altered_chars) == [("1", "ŁŞễ⑴"), ("2", "ĐđИавн")]
    assert (
        "NOME: Lukasz Nguyen Sahin (1)"
        in read_pdf_page_texts(tmp_path, "Łukasz_Nguyễn_Şahin_⑴_IR2025.pdf")[0]
    )
    assert (
        "NOME: ???? Dorde" in read_pdf_page_texts(tmp_path, "Иван_Đorđe_IR2025.pdf")[0]
    )


def test_each_page_uses_template_for_its_sponsor_and_section(
    spark, providers, tmp_path
):
    closing = " ".join(f"palavra{n}" for n in range(60))
    templates = [
        {
            "sponsor_id": 1,
            "section": "summary",
            "letterhead": "Clube\nRua 1",
            "closing": closing,
            "background": JPEG,
        },
        {
            "sponsor_id": 2,
            "section": "premium",
            "background": b"made-up bytes that are no picture",
        },
    ]
    sponsors = [
        {"holder_id": "1", "sponsor_id": 1},
        {"holder_id": "3", "sponsor_id": 2},
    ]
    default_template = Template(
        letterhead=("Geral",), sections={"premium": Template(letterhead=("Parcelas",))}
    )
    settings = replace(SETTINGS, statement_format="pdf", template=default_template)
    run = make_run_from_records(
        providers, {"1": ("Ana", 1), "2": ("Bia", 1), "3": ("Caio", 1)}, settings
    )
    run = run.on_stationery(
        make_df(spark, "record_sponsors", sponsors),
        make_df(spark, "statement_templates", templates),
    )
    manifest_df = run.write(RunResultStore(spark, str(tmp_path))).manifest
    assert collect_tuples(manifest_df, "status") == [("generated",)] * 3
    summary_page, premium_page = read_pdf_page_texts(tmp_path, "Ana_IR2025.pdf")
    assert (summary_page[:2], premium_page[0]) == (["Clube", "Rua 1"], "Parcelas")
    wrapped_lines = [text for text in summary_page if text.startswith("palavra")]
    assert len(wrapped_lines) > 5 and " ".join(wrapped_lines) == closing
    assert [page[0] for page in read_pdf_page_texts(tmp_path, "Bia_IR2025.pdf")] == [
        "Geral",
        "Parcelas",
    ]
    assert [
        JPEG in content for _, content in sorted(read_statement_files(tmp_path).items())
    ] == [True, False, False]
    assert b"/Image" not in read_statement_files(tmp_path)["Caio_IR2025.pdf"]


def make_run_with_required_templates(providers, sponsors, templates):
    """Build a PDF run with one holder per ``sponsors`` entry and sponsor templates required.

    The run's default letterhead and background must never appear in the output.
    """
    settings = RunSettings(
        2025,
        statement_format="pdf",
        template=Template(("Geral",), "TÍTULO", background=JPEG),
    )
    run = make_run_from_records(
        providers, {str(n): ("Ana", 1) for n in range(len(sponsors))}, settings
    )
    sponsors = [
        {"holder_id": str(n), "sponsor_id": sponsor_id}
        for n, sponsor_id in enumerate(sponsors)
        if sponsor_id is not None
    ]
    spark = providers.sparkSession
    tables = make_df(spark, "record_sponsors", sponsors), make_df(
        spark, "statement_templates", templates
    )
    return run.on_stationery(*tables, required=True)


def test_required_template_has_no_fallback_and_fails_statement_if_missing(
    spark, providers, tmp_path
):
    templates = [
        {
            "sponsor_id": 1,
            "section": "summary",
            "letterhead": "Clube",
            "background": JPEG[:-2],
        },
        {"sponsor_id": 1, "section": "premium", "closing": "Tesouraria"},
        {"sponsor_id": 2, "section": "summary"},
    ]
    result = make_run_with_required_templates(
        providers, [1, 2, 3, None], templates
    ).write(RunResultStore(spark, str(tmp_path)))
    expected_errors = [(holder_id, "error_no_template", None, 0) for holder_id in "123"]
    actual = sorted(
        collect_tuples(result.manifest, "holder_id", "status", "path", "pages")
    )
    assert actual == [
        ("0", "generated", "statements/Ana_0_IR2025.pdf", 2),
        *expected_errors,
    ]
    assert (result.counts.generated, result.counts.errors) == (1, 3)
    first_and_last_texts = [
        (page[0], page[-2])
        for page in read_pdf_page_texts(tmp_path, "Ana_0_IR2025.pdf")
    ]
    assert first_and_last_texts == [("Clube", "1,00"), ("TÍTULO", "Tesouraria")]
    assert [
        b"/Image" in content for content in read_statement_files(tmp_path).values()
    ] == [False]


def test_sponsor_image_is_shuffled_once_per_batch_and_embedded_only_in_its_files(
    spark, providers, tmp_path, monkeypatch
):
    monkeypatch.setattr(statement_pdf, "FILES_PER_LOT", 20)
    images = [JPEG.replace(b"ab", b"s%d" % sponsor_id) for sponsor_id in range(3)]
    templates = [
        {"sponsor_id": sponsor_id, "section": section, "background": image}
        for sponsor_id, image in enumerate(images)
        for section in ("summary", "premium")
    ]
    run = make_run_with_required_templates(providers, [0, 1, 2] * 40, templates)
    table_rows_df = statement_tables.table_rows(run.plan, run.lines, providers)
    pieces_df = statement_pdf.build_pdf_renderer(
        run.settings.template, run.stationery
    ).pieces(run.due, table_rows_df, 2025)
    assert (
        pieces_df.filter("piece.background IS NOT NULL").count() == len(templates) * 2
    )
    run.write(RunResultStore(spark, str(tmp_path)))
    written_files = read_statement_files(tmp_path)
    for n in range(120):
        assert [
            written_files[f"Ana_{n}_IR2025.pdf"].count(image) for image in images
        ] == [i == n % 3 for i in range(3)]


def test_widest_glyphs_stay_within_right_margin(spark, providers, tmp_path):
    # Helvetica Bold glyph widths, in ems.
    glyph_widths = {
        "W": 0.944,
        "@": 0.975,
        "Æ": 1,
        "m": 0.889,
        "O": 0.778,
        "n": 0.611,
        "?": 0.611,
        "MHz": 2.055,
    }
    letterhead = "\n".join(char * 300 for char in "W@ÆmOnⅧ㎒")
    templates = [
        {"sponsor_id": 1, "section": section, "letterhead": letterhead}
        for section in ("summary", "premium")
    ]
    make_run_with_required_templates(providers, [1], templates).write(
        RunResultStore(spark, str(tmp_path))
    )
    page_stream = zlib.decompress(
        parse_pdf_objects(read_statement_files(tmp_path)["Ana_0_IR2025.pdf"])[2].split(
            b"stream\n", 1
        )[1]
    )
    lines = re.findall(
        r"F2 11 Tf (\d+) Tz 40 \d+ Td\(((MHz|.)\3*)\)", page_stream.decode("cp1252")
    )
    right_edges = [
        40 + int(scale_pct) / 100 * 11 * glyph_widths[glyph] * text.count(glyph)
        for scale_pct, text, glyph in lines
    ]
    assert {glyph for *_, glyph in lines} == set(glyph_widths) and max(
        right_edges
    ) <= statement_pdf.RIGHT


def test_non_jpeg_background_is_rejected():
    with pytest.raises(ValueError, match="JPEG"):
        statement_pdf.build_image_object(b"\x89PNG" + bytes(40))


def test_every_due_record_gets_pdf_matching_manifest_page_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        printing, "new_record", lambda *_: RunResultStore(spark, str(tmp_path))
    )
    manifest_df = printing.typeset_statement_pdfs(spark, odd_dir)
    assert_same_rows(
        manifest_df, run_reference_sql(odd_dir, printing_sql.TYPESET_STATEMENT_PDFS)
    )
    assert {("generated",), ("error_no_template",)} <= set(
        collect_tuples(manifest_df, "status")
    )
    page_counts = {
        name: len(list(pdf_pages(parse_pdf_objects(content))))
        for name, content in read_statement_files(tmp_path).items()
    }
    assert page_counts == dict(
        collect_tuples(manifest_df.dropna(subset="file_name"), "file_name", "pdf_pages")
    )


def test_statement_is_shuffled_once_for_all_pages(spark, providers):
    num_holders = 30
    num_pages = 3
    rows_per_statement = 4 + 2 + 2
    records = [
        {"holder_id": str(n), "total_premium": 1, "total_dental": 2}
        for n in range(num_holders)
    ]
    run = StatementRun.of_records(
        make_df(spark, "prior_records", records), providers, RunSettings(2025)
    )
    table_rows_df = statement_tables.table_rows(run.plan, run.lines, providers)
    with shuffled_rows(spark) as shuffle_row_counts:
        chunks = statement_tables.build_page_chunks(
            run.due.hint("merge"), table_rows_df, F.col("col3"), 2025, 20
        ).collect()
    assert len(chunks) == num_holders * num_pages
    assert sorted(shuffle_row_counts) == [num_holders, num_holders * rows_per_statement]


def test_full_account_rows_are_shuffled_once_when_joining_templates(
    spark, providers, capsys, monkeypatch
):
    df_class = type(providers)
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, "-1")
    try:
        run = make_run_with_required_templates(
            providers, [1, 2], [{"sponsor_id": 1, "section": "summary"}]
        )
        statement_pdf.build_pdf_renderer(run.settings.template, run.stationery).in_lots(
            run.due
        )
    finally:
        spark.conf.unset(threshold_key)
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("lines_hash" in columns for columns in exchange_inputs) == 1


def test_pages_of_different_lengths_are_chunked_independently(spark, providers):
    # Synthetic lines, named by category initial and index.
    lines = {
        f"{category}_lines": [
            {"name": f"{category[0]}{n}", "amount": Decimal(1)} for n in range(count)
        ]
        for category, count in (("consult", 5), ("dental", 1))
    }
    record = {"holder_id": "1", "total_consult": 5, "total_dental": 1, **lines}
    run = StatementRun.of_records(
        make_df(spark, "prior_records", [record]), providers, RunSettings(2025)
    )
    table_rows_df = statement_tables.table_rows(run.plan, run.lines, providers)
    text_col = F.when(F.col("kind") == "line", F.substring("col1", 1, 2)).otherwise("-")
    chunks_df = statement_tables.build_page_chunks(
        run.due, table_rows_df.filter("section != 'summary'"), text_col, 2025, 3
    )
    assert sorted(
        collect_tuples(chunks_df, "page_no", "section", "leaf_no", "n_leaves", "table")
    ) == [
        (2, "consult", 1, 3, "-C0C1"),
        (2, "consult", 2, 3, "C2C3C4"),
        (2, "consult", 3, 3, "-"),
        (3, "dental", 1, 1, "-D0-"),
    ]


def test_plan_drops_null_ids_and_gives_duplicate_ids_distinct_files(spark, providers):
    records_df = make_df(
        spark,
        "prior_records",
        [
            {"holder_id": holder_id, "total_premium": 1}
            for holder_id in (None, "1", "1", "2")
        ],
    )
    sponsors_df = make_df(
        spark,
        "record_sponsors",
        [{"holder_id": "1", "sponsor_id": 7}, {"holder_id": "2"}],
    )
    templates = [
        {"sponsor_id": sponsor_id, "section": section}
        for sponsor_id in (7, None)
        for section in ("summary", "premium")
    ]
    run = StatementRun.of_records(records_df, providers, RunSettings(2025))
    plan_df = run.on_stationery(
        sponsors_df, make_df(spark, "statement_templates", templates), required=True
    ).plan
    assert sorted(collect_tuples(plan_df, "file_name", "sponsor_id", "status")) == [
        ("Titular_1_IR2025.2.txt", 7, "generated"),
        ("Titular_1_IR2025.txt", 7, "generated"),
        ("Titular_2_IR2025.txt", None, "error_no_template"),
    ]
    unique_ids_run = StatementRun.of_records(
        records_df.filter("holder_id IS DISTINCT FROM '1'"),
        providers,
        RunSettings(2025),
    )
    assert collect_tuples(unique_ids_run.plan, "holder_id") == [("2",)]
