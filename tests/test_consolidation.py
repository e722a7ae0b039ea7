"""Test the consolidation rules against hand-computed results. All names and IDs are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfold.frames import MissingColumnsError, create_literal_df
from ledgerfold.operators import dental, records, reports, statements, validation
from ledgerfold.operators.consolidation import Billing
from ledgerfold.settings import RunSettings
from ledgerfold.workspace import checkpoint
from tests.support import make_df, collect_tuples
from tests.worked_example import (
    CPF,
    DENTAL_FIELDS,
    HEALTH_FIELDS,
    ID,
    build_example_billing,
    build_example_ledger,
    build_ledger_rows,
)


@pytest.fixture(scope="module")
def consolidated(spark):
    holders_df, lines_df = build_example_billing(spark).holders_and_lines()
    return checkpoint(holders_df), lines_df


def test_holder_totals(consolidated):
    assert sorted(collect_tuples(consolidated[0])) == [
        (ID[1], "Ana Lima", 55, 2115, 0, 60, 200, 2430),
        (ID[3], "Davi Reis", 0, 80, 0, 0, 0, 80),
        (ID[6], "Iara Luz", 0, 0, 0, 0, 0, 0),
        (ID[7], "João D'Ávila", 0, 0, 0, 0, 350.5, 350.5),
        (ID[9], "Lia Vaz", 0, 0, 0, 0, 0, 0),
    ]


def test_detail_lines(consolidated):
    assert sorted(collect_tuples(consolidated[1])) == [
        (ID[1], "annual", 1, "Ana L.", ID[1], 200),
        (ID[1], "consult", 1, "Bia Lima", "10", 35),
        (ID[1], "consult", 2, "Ana Lima", "10", 30),
        (ID[1], "dental", 1, "Ana Lima", ID[1], 25),
        (ID[1], "dental", 2, "Caio Lima", "", 10),
        (ID[1], "dental", 3, "ANA LIMA", ID[1], 25),
        (ID[1], "premium", 1, "Bia Lima", "102", 100),
        (ID[1], "premium", 2, "Ana Lima", "101", 1015),
        (ID[1], "premium", 3, "ANA LIMA", "101", 1000),
        (ID[3], "premium", 1, "Davi Reis", "201", 80),
        (ID[7], "annual", 1, "João D'Ávila", ID[7], 350.5),
        (ID[9], "premium", 1, "Lia Vaz", "601", 20),
    ]


def test_refunds_are_flagged_as_mismatches_in_flat_and_nested_records(consolidated):
    expected = [(ID[1], "consult", 55, 65), (ID[9], "premium", 0, 20)]
    nested_df = records.build_nested_records(*consolidated)
    for accounts_df in (
        records.build_accounts_from_lines(*consolidated),
        records.build_accounts_from_records(nested_df),
    ):
        assert (
            sorted(
                collect_tuples(validation.find_mismatches(accounts_df).drop("message"))
            )
            == expected
        )


def test_manifest_statuses_and_file_names(consolidated):
    settings = RunSettings(2025, ids_in_names=False)
    plan = statements.plan_statements(
        records.build_accounts_from_lines(*consolidated), settings
    )
    assert sorted(
        collect_tuples(
            statements.manifest(plan, settings).drop(
                "holder_name", "grand_total", "path"
            )
        )
    ) == [
        (ID[1], "generated", "Ana_Lima_IR2025.txt", 5, 23),
        (ID[3], "generated", "Davi_Reis_IR2025.txt", 2, 6),
        (ID[6], "skipped", None, 0, 0),
        (ID[7], "generated", "João_DÁvila_IR2025.txt", 2, 6),
        (ID[9], "error_no_pages", None, 0, 0),
    ]


def test_statement_file_names_are_unique(spark):
    holders = {
        1: ("Ana", None),
        2: ("Ana", None),
        3: (f"Ana {ID[1]}", None),
        4: ("Bia", "own.txt"),
        5: ("Eva", None),
    }
    holders |= {6: ("Gil", "Ivo_IR2025.txt"), 7: ("Ivo", None)}
    prior_df = make_df(
        spark,
        "prior_records",
        [{"holder_id": ID[n], "total_annual": 1} for n in holders],
    )
    schema = "holder_id string, holder_name string, own_file_name string"
    names_df = create_literal_df(
        spark, schema, [(ID[n], *name_fields) for n, name_fields in holders.items()]
    )
    accounts_df = records.build_accounts_from_records(
        prior_df.drop("holder_name").join(names_df, "holder_id")
    )
    settings = RunSettings(2025, ids_in_names=False)
    plan = statements.plan_statements(accounts_df, settings)
    assert sorted(
        collect_tuples(
            statements.manifest(plan, settings), "holder_id", "status", "file_name"
        )
    ) == [
        (ID[1], "generated", f"Ana_{ID[1]}_IR2025.txt"),
        (ID[2], "generated", f"Ana_{ID[2]}_IR2025.txt"),
        (ID[3], "generated", f"Ana_{ID[1]}_{ID[3]}_IR2025.txt"),
        (ID[4], "generated", "own.txt"),
        (ID[5], "generated", "Eva_IR2025.txt"),
        (ID[6], "generated", "Ivo_IR2025.txt"),
        (ID[7], "generated", "Ivo_IR2025.2.txt"),
    ]


def test_annual_only_holders_sort_last(spark):
    sorted_holders = sorted(
        collect_tuples(build_example_billing(spark).holder_order(), "seq", "holder_id")
    )
    assert sorted_holders == list(
        enumerate([ID[1], ID[3], ID[6], ID[9], ID[7]], start=1)
    )


def test_dental_report_keeps_separator_row_for_empty_section(spark):
    report_df = reports.dental_report(build_example_ledger(spark, "dental")).orderBy(
        "family_key", "pos"
    )
    separator_row = (None,) * 6
    assert collect_tuples(
        report_df, "name", "tax_id", "m01", "m02", "m03", "total"
    ) == [
        ("Ana Lima", ID[1], 25, 25, 0, 50),
        ("Caio Lima", "", 15, 0, 0, 15),
        separator_row,
        separator_row,
        ("Davi Reis", ID[3], 22, 0, 0, 22),
        separator_row,
        ("João D'Ávila", ID[7], 12, 0, 0, 12),
    ]


def test_interleaved_lines_are_ordered_by_family(spark):
    rows = [
        (name, ID[1], None, family, None, 1) for name, family in zip("pqrs", "ABAB")
    ]
    billing = Billing.from_ledgers(
        make_df(
            spark, "health_ledger", build_ledger_rows(HEALTH_FIELDS, {"JAN 2025": rows})
        )
    )
    assert sorted(collect_tuples(billing.lines(), "line_no", "name")) == list(
        enumerate("prqs", start=1)
    )


def test_marker_text_is_trimmed_before_splitting(spark):
    cases = {
        f"7 Usuário Responsável:\xa0 Ana  Sá  - CPF: {CPF[1]}": ("ANA  SÁ", ID[1]),
        f"Usuário Responsável: Ana - CPF: 1 - CPF: {ID[1][1:]}": ("ANA", ID[1]),
        f"Usuário Responsável: - CPF: {ID[1]}": (f"- CPF: {ID[1]}", ""),
        "Usuário Responsável:": ("", ""),
    }
    rows = build_ledger_rows(
        DENTAL_FIELDS,
        {"JAN 2025": [(text,) for text in (*cases, "Usuario Responsavel: Bia")]},
    )
    markers_df = dental.extract_markers(make_df(spark, "dental_ledger", rows)).orderBy(
        "row_idx"
    )
    assert collect_tuples(markers_df, *dental.FAMILY_KEY) == list(cases.values())


def test_one_cent_difference_is_within_tolerance(spark):
    prior_rows = [
        {
            "holder_id": line_amount,
            "total_retro": 100,
            "retro_lines": [{"amount": Decimal(line_amount)}],
        }
        for line_amount in ("100.01", "99.99", "100.010001")
    ]
    accounts_df = records.build_accounts_from_records(
        make_df(spark, "prior_records", prior_rows)
    )
    assert collect_tuples(validation.find_mismatches(accounts_df), "holder_id") == [
        ("100.010001",)
    ]


def test_accepts_dataframe_with_only_required_columns(spark):
    schema = "row_idx int, name string, tax_id double, relationship string, premium double, consult int"
    rows = [
        (0, "Ana", 11122233344, "Titular", 1.5, 2),
        (1, "Bia", 22233344455, None, 3, 0),
    ]
    ledger_df = create_literal_df(spark, schema, rows)
    no_family_df = Billing.from_ledgers(ledger_df).holders()
    assert sorted(collect_tuples(no_family_df, "holder_id", "grand_total")) == [
        ("11122233344", 3.5),
        ("22233344455", 3),
    ]
    single_family_df = Billing.from_ledgers(
        ledger_df.withColumn("family_code", 12 + F.col("row_idx") / 2)
    ).holders()
    assert collect_tuples(single_family_df, "holder_id", "grand_total") == [
        ("11122233344", 6.5)
    ]


def test_error_message_lists_missing_columns(spark):
    health_df = build_example_ledger(spark, "health")
    with pytest.raises(
        MissingColumnsError, match="health ledger .* relationship, consult"
    ):
        Billing.from_ledgers(health_df.drop("consult", "relationship", "card"))
    with pytest.raises(MissingColumnsError, match="dental ledger .* user_id, amount"):
        Billing.from_ledgers(health_df, health_df)
