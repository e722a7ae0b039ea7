"""Two months of billing test data with hand-calculated results. All people and IDs are synthetic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.tax_ids import extract_digits
from ledgerfold.operators.consolidation import Billing
from tests.support import make_df

ID = {n: str(n) * 11 for n in range(10)}
CPF = {
    n: f"{digits[:3]}.{digits[:3]}.{digits[:3]}-{digits[:2]}"
    for n, digits in ID.items()
}

HEALTH_FIELDS = (
    "name",
    "tax_id",
    "relationship",
    "family_code",
    "card",
    "premium",
    "consult",
    "retro",
    "retro_rn",
)
HEALTH_SHEETS = {
    "JAN 2025": [
        ("Bia Lima", CPF[2], "Dependente", "10", "102", 50, 20),
        ("Ana Lima", CPF[1], "titular", "10", "101", 1000, 30, 10, 5),
        ("Caio Lima", None, "Dependente", "10", "103", 40, 0),
        ("Davi Reis", CPF[3], "Dependente", "20", "201", 80),
        ("Eva Melo", "123", "Titular", "30", "301", 70),
        ("Gil Melo", CPF[4], "Dependente", "30", "302", 35),
        ("Hugo Paz", CPF[5], "Titular", None, "401", 60),
        ("Iara Luz", CPF[6], "Titular", "50", "501", 0, 0),
        ("Lia Vaz", CPF[9], "Titular", "60", "601", 20),
    ],
    "FEV 2025": [
        ("ANA LIMA", CPF[1], "Titular", "10", "101", 1000, -10),
        ("Bia Lima", CPF[2], "Dependente", "10", "102", 50, 15),
        ("Lia Vaz", CPF[9], "Titular", "60", "601", -20),
    ],
}

DENTAL_FIELDS = ("user_id", "name", "relationship", "tax_id", "amount")
DENTAL_SHEET_ROWS = {
    "JAN 2025": [
        ("1", "Solto", "TITULAR", None, 99),
        (f"Usuário Responsável: Ana Lima - CPF: {CPF[1]}",),
        ("2", "Ana Lima", "TITULAR", CPF[1], 25),
        ("3", "Caio Lima", None, None, 15),
        ("4", "Téo Lima", "Agregado(a)", None, 18),
        ("Usuário Responsável: Davi Reis",),
        ("5", "Davi Reis", "TITULAR", CPF[3], 22),
        (f"Usuário Responsável: João D'Ávila - CPF: {CPF[7]}",),
        ("6", "João D'Ávila", "TITULAR", CPF[7], 12),
        ("Total", None, None, None, 191),
    ],
    "FEV 2025": [
        ("7", "Solto", "TITULAR", None, 99),
        (f"Usuário Responsável: ANA LIMA - CPF: {CPF[1]}",),
        ("2", "ANA LIMA", "TITULAR", CPF[1], 25),
        ("3", "Caio Lima", "FILHO(A)", None, -5),
        (f"Usuário Responsável: Bruno Sá - CPF: {CPF[8]}",),
    ],
}

ANNUAL_FIELDS = ("name", "tax_id", "amount")
ANNUAL_SHEET_ROWS = {
    "Plan1": [
        ("Ana L.", CPF[1], 200),
        ("João D'Ávila", CPF[7], 300),
        ("João D'Ávila", CPF[7], 50.5),
        ("Nina Rey", CPF[0], 0),
        ("TOTAL", None, 550.5),
    ]
}

PROVIDER_ROWS = [
    {
        "category": "dental",
        "label": "Sorriso",
        "heading": "Parcelas Sorriso",
        "company_id": "00.000.001/0001-01",
    },
    {
        "category": "consult",
        "label": "Saúde Consultas",
        "heading": "Atendimentos",
        "company_id": "00.000.002/0001-02",
    },
    {
        "category": "premium",
        "label": "Saúde Plano",
        "heading": "Parcelas Saúde",
        "company_id": "00.000.002/0001-02",
    },
    {
        "category": "annual",
        "label": "Amparo",
        "heading": "Parcelas Amparo",
        "company_id": None,
    },
]

_SOURCES = {
    "health": (HEALTH_FIELDS, HEALTH_SHEETS),
    "dental": (DENTAL_FIELDS, DENTAL_SHEET_ROWS),
    "annual": (ANNUAL_FIELDS, ANNUAL_SHEET_ROWS),
}
_HEADERS = {
    "health": "NOME;CPF;DEPENDENCIA;CÓD DA FAMÍLIA;CARTEIRA;MENSALIDADE;CONSULTA;RETROATIVO;RETROATIVO RN",
    "dental": "ID do Usuário;Nome do Usuário;Parentesco;Cpf;Mensalidade",
    "annual": "NOME;CPF;TOTAL",
}
_HEADER_ROW_INDICES = {"health": (1, 0), "dental": (18, 0), "annual": (1,)}


def build_ledger_rows(
    fields: Sequence[str], sheets: dict[str, list[tuple]], workbook_id: int = 1
) -> list[dict]:
    return [
        {
            "workbook_id": workbook_id,
            "sheet": sheet,
            "sheet_idx": sheet_idx,
            "row_idx": row_idx,
        }
        | dict(zip(fields, row))
        for sheet_idx, (sheet, rows) in enumerate(sheets.items())
        for row_idx, row in enumerate(rows)
    ]


def build_example_ledger(spark: SparkSession, plan_kind: str) -> DataFrame:
    return make_df(
        spark, f"{plan_kind}_ledger", build_ledger_rows(*_SOURCES[plan_kind])
    )


def build_example_billing(spark: SparkSession) -> Billing:
    return Billing.from_ledgers(
        *[build_example_ledger(spark, plan_kind) for plan_kind in _SOURCES]
    )


def build_example_cell_rows(plan_kind: str, workbook_id: int = 1) -> list[dict]:
    """Return one plan kind's example data as cell rows, with the header at a different row index each month."""
    return [
        {
            "workbook_id": workbook_id,
            "sheet": sheet,
            "sheet_no": sheet_no,
            "row_idx": row_idx,
            "cells": [None if value is None else str(value) for value in row],
        }
        for sheet_no, (sheet, rows) in enumerate(_SOURCES[plan_kind][1].items())
        for row_idx, row in enumerate(
            [_HEADERS[plan_kind].split(";"), *rows],
            start=_HEADER_ROW_INDICES[plan_kind][sheet_no],
        )
    ]
