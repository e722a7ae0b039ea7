"""Small billing tables in which nearly every value is an edge case. All people and IDs are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from ledgerfold.model import CATEGORIES, HEALTH_AMOUNT_COLUMNS

PEOPLE = {
    "01234567890": "Ana Lima",
    "12345678901": "Ana Lima",
    "23456789012": "João D'Ávila",
    "34567890123": "Érica | Sá",
    "45678901234": "Zoé Straße",
    "56789012345": '../Bia, "B" <Reis>',
    "67890123456": "***",
    "78901234567": "Çá " * 90,
    "89012345678": "Ana Lia",
    "90123456789": "Ana",
    "00000000000": "Fulano",
    "٠١٢٣٤٥٦٧٨٩٠": "Nádia",
} | {f"{n * 7919:011d}": f"Pessoa {n}" for n in range(1, 25)}
LARGEST = "999999999999.999999"
AMOUNTS = [
    None,
    None,
    "0",
    "10",
    "99.99",
    "-5",
    "-0.004",
    "0.005",
    "0.01",
    "-0.01",
    "2.675",
    "1234.565",
    LARGEST,
]
AMOUNT_CELLS = [
    None,
    "10",
    "0",
    " 7.5 ",
    "1e2",
    "-3.25",
    "+.5",
    "12.",
    "0.1234565",
    "33.330000000000005",
]
BAD_CELLS = ["1,50", " ", "isento", "1e12", "１２", "1d", "Infinity"]
SHEETS = ["JAN 2025", "OUT 2025", " fev. 2025", "out/25", "DEZ 2024", "OUT 2025"]
HEADERS = {
    "health": "NOME; cpf ;Dependencia;MENSALIDADE;CONSULTA;Cód da Família;CARTEIRA;RETROATIVO;RETROATIVO RN",
    "dental": "ID  do USUÁRIO;Nome do Usua\u0301rio;Parentesco;Cpf;Mensalidade",
    "annual": "Nome;CPF;Total",
}
FIELDS = {
    "health": [
        "name",
        "tax_id",
        "relationship",
        "premium",
        "consult",
        "family_code",
        "card",
        "retro",
        "retro_rn",
    ],
    "dental": ["user_id", "name", "relationship", "tax_id", "amount"],
    "annual": ["name", "tax_id", "amount"],
}
HEADER_ROWS = {"health": [0, 1, 1, 4], "dental": [18, 18, 0, 15], "annual": [1]}


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def any(self, *values: object) -> object:
        return self.random.choice(values)

    def seldom(self, probability: float) -> bool:
        return self.random.random() < probability

    def person(self) -> dict:
        tax_id, name = self.any(*PEOPLE.items())
        punctuated_id = f"{tax_id[:3]}.{tax_id[3:9]}-{tax_id[9:]}"
        name_variants = (
            name.upper(),
            f"\t{name}\xa0\x1f",
            name.replace("a", "a\u0301"),
            name[1:],
        )
        return {
            "name": self.any(*[name] * 6, *name_variants, " ", None),
            "tax_id": self.any(
                *[tax_id] * 6, punctuated_id, f" {tax_id}\n", tax_id[1:], "?", None
            ),
        }

    def health(self) -> dict:
        return self.person() | {
            "relationship": self.any(
                "Titular",
                " titular\xa0",
                "Filho do titular",
                "Cônjuge",
                "Cônjuge",
                " ",
                None,
            ),
            "family_code": self.any(
                "1",
                " 1",
                "01",
                "a",
                "A",
                "2",
                "3",
                "4",
                "too-long-to-be-printed",
                " ",
                None,
            ),
            "card": self.any("7", "7 ", "0000.0000.0000000008.ab", None),
            **{column: self.any(*AMOUNTS) for column in HEALTH_AMOUNT_COLUMNS},
        }

    def dental(self) -> dict:
        name, tax_id = (value or "" for value in self.person().values())
        section_marker = self.any(
            *[f"Usuário Responsável: {name} - CPF: {tax_id}"] * 5,
            f"1 Usuário Responsável:{name}",
            f"Usuário Responsável: - CPF: {tax_id}",
            f"Usuário Responsável: {name} - CPF: {tax_id} - CPF: x Usuário Responsável: y",
            f"USUÁRIO RESPONSÁVEL: {name}",
        )
        return self.person() | {
            "user_id": self.any(
                section_marker,
                section_marker,
                "1",
                "2",
                "3",
                "4",
                None,
                self.any(" total ", "5"),
            ),
            "relationship": self.any(
                "TITULAR", "FILHO(A)", "FILHO(A)", " Agregado(a)", None
            ),
            "amount": self.any(*AMOUNTS),
        }

    def annual(self) -> dict:
        return self.person() | {"amount": self.any(*AMOUNTS)}

    def sheet(self, kind: str, workbook_id: int, sheet_idx: int) -> list[dict]:
        """Generate one sheet's rows, with some duplicates and with `row_idx` gaps that cross block boundaries."""
        sheet_name = (
            "JANEIRO 2025" if (workbook_id, sheet_idx) == (3, 1) else self.any(*SHEETS)
        )
        rows = []
        row_idx = self.any(-2, 0, 19)
        values = None
        for _ in range(self.any(1, 6, 25)):
            values = values if values and self.seldom(0.1) else getattr(self, kind)()
            row_idx += self.any(1, 1, 1, 1, 3, 20_000, 2**40)
            received_at = datetime(2025, 3, 1, 23, tzinfo=UTC) + timedelta(
                hours=self.any(0, 1, 2, 30, 700, 701)
            )
            position = {
                "workbook_id": workbook_id,
                "sheet_idx": sheet_idx,
                "row_idx": row_idx,
                "sheet": sheet_name,
            }
            rows.append(position | values | {"received_at": received_at})
        return rows

    def ledger(self, kind: str, num_sheets: int) -> list[dict]:
        rows = [
            row
            for workbook_id in (-4, 1, 2, 3, 5, 2**40)
            for n in range(num_sheets)
            for row in self.sheet(kind, workbook_id, n)
        ]
        return self.random.sample(rows, len(rows))

    def reissues(self) -> list[dict]:
        revisions = [(1, 0, 1), (1, 0, 3), (2, 1, 2), (2, 9, 1), (77, 0, 1), (77, 0, 2)]
        rows = [
            row | {"revision": n}
            for workbook_id, sheet_idx, n in revisions
            for row in self.sheet("health", workbook_id, sheet_idx)
        ]
        return rows + rows[::3]

    def cell_rows(self, kind: str, has_family_code: bool) -> dict[int, list]:
        """Generate one raw sheet: a title, a shuffled header that may omit or duplicate a column, and ragged rows."""
        drop_rates = {
            "family_code": 0.2 if has_family_code else 1,
            "card": 0.3,
            "retro": 0.3,
            "retro_rn": 0.3,
        }
        field_headers = zip(FIELDS[kind], HEADERS[kind].split(";"))
        columns = [
            (field, header)
            for field, header in field_headers
            if not self.seldom(drop_rates.get(field, 0.01))
        ]
        self.random.shuffle(columns)
        columns += [("other", self.any("OBS", None, columns[0][1]))]
        header_row = 7 if self.seldom(0.03) else self.any(*HEADER_ROWS[kind])
        rows = {
            0: ["Usuário Responsável: Título", "CPF"],
            header_row: [header for _, header in columns],
        }
        for row_idx in range(header_row + 1, header_row + self.any(1, 8, 16)):
            values = getattr(self, kind)()
            for amount_column in (*HEALTH_AMOUNT_COLUMNS, "amount"):
                values[amount_column] = (
                    self.any(*BAD_CELLS)
                    if self.seldom(0.015)
                    else self.any(*AMOUNT_CELLS)
                )
            rows[row_idx] = [values.get(field) for field, _ in columns][
                : self.any(0, 3, *[20] * 8)
            ]
        if self.seldom(0.05):
            rows[header_row + 1] = rows[header_row][::-1]
        return rows

    def workbooks(self) -> tuple[list[dict], list[dict]]:
        ledger_fields = {"plan_kind": "health", "sent_as": "ledger"}
        register = [
            ledger_fields | {"workbook_id": workbook_id, "sponsor_id": workbook_id % 2}
            for workbook_id in (-4, 1, 2, 3)
        ]
        cells = []
        for workbook_id in range(100, 160):
            kind = ("health", "dental", "annual")[workbook_id % 3]
            sheet_names = self.random.sample(["JAN 2025", "fev/25", "JANEIRO"], 3)
            default_sheets = ["fev/25", "JAN 2025"]
            sheet_list = self.any(
                *[default_sheets] * 12,
                sheet_names,
                sheet_names,
                None,
                [],
                [*default_sheets, "fev/25"],
                [None, None],
                ["jan 2025"],
            )
            register_fields = {
                "plan_kind": "vision" if workbook_id == 100 else kind,
                "sheet_list": sheet_list,
            }
            if workbook_id != 101:
                register.append(
                    {
                        "workbook_id": workbook_id,
                        "sponsor_id": workbook_id // 3,
                        "sent_as": "cells",
                    }
                    | register_fields
                )
            has_family_code = not self.seldom(0.3)
            for sheet_no, sheet_name in enumerate(
                [] if workbook_id in (102, 104) else sheet_names
            ):
                position = {
                    "workbook_id": workbook_id,
                    "sheet": sheet_name,
                    "sheet_no": sheet_no // 2,
                }
                rows = self.cell_rows(kind, has_family_code)
                cells += [
                    position | {"row_idx": row_idx, "cells": row}
                    for row_idx, row in rows.items()
                ]
        return register, cells

    def record(self, holder_id: str) -> dict:
        record = {"holder_id": holder_id, "holder_name": self.person()["name"]}
        for category in CATEGORIES:
            amounts = [
                amount and Decimal(amount)
                for amount in self.random.sample(AMOUNTS[:-1], self.any(0, 0, 1, 3))
            ]
            lines = [
                dict(zip(("name", "ref", "amount"), (*self.person().values(), amount)))
                for amount in amounts
            ]
            lines_total = sum(amount or 0 for amount in amounts)
            record[f"{category}_lines"] = self.any(
                lines, lines, lines, [None, *lines], None
            )
            record[f"total_{category}"] = self.any(
                lines_total,
                lines_total,
                lines_total + Decimal("0.01"),
                self.any(*AMOUNTS),
                None,
            )
        return record

    def tables(self) -> dict[str, list[dict]]:
        register, cells = self.workbooks()
        unmatched_rows = [
            {"name": name, "tax_id": "98765432100", "amount": 1}
            for name in ("Rui", "Eva", "RUI", "Rui")
        ]
        position = {
            "workbook_id": 9,
            "sheet_idx": 0,
            "sheet": "Plan1",
            "received_at": datetime(2026, 1, 1, tzinfo=UTC),
        }
        annual_only_rows = [
            position | row | {"row_idx": row_idx}
            for row_idx, row in enumerate(unmatched_rows)
        ]
        return {
            "workbooks": register,
            "sheet_rows": cells,
            "health_ledger": self.ledger("health", 4),
            "dental_ledger": self.ledger("dental", 5),
            "annual_ledger": self.ledger("annual", 1) + annual_only_rows,
            "health_reissues": self.reissues(),
            "prior_records": [
                *(
                    self.record(holder_id)
                    for holder_id in (*PEOPLE, "123", "12.345/6-7", "abcdefghijk")
                ),
                *(
                    {"holder_id": f"8{separator}9", "total_dental": total}
                    for separator, total in zip("-./", (0, 1, 2))
                ),
            ],
            "record_sponsors": [
                {"holder_id": holder_id, "sponsor_id": n % 3}
                for n, holder_id in enumerate(PEOPLE)
            ],
            "statement_templates": [
                {
                    "sponsor_id": 0,
                    "section": "summary",
                    "letterhead": "Clube (Ő)\\\n\nRua 1",
                    "closing": "",
                },
                {
                    "sponsor_id": 1,
                    "section": "premium",
                    "letterhead": None,
                    "closing": "Assinado. " * 80,
                },
                *(
                    {"sponsor_id": 0, "section": section}
                    for section in ("consult", "premium", "dental", "annual")
                ),
                *(
                    {"sponsor_id": 1, "section": section}
                    for section in ("summary", "consult", "dental")
                ),
            ],
            "providers": [
                {
                    "category": "dental",
                    "label": "Clínica " * 8,
                    "heading": "Parcelas Straße",
                    "company_id": "1/a",
                },
                {
                    "category": "consult",
                    "label": "Saúde",
                    "heading": "Atendimentos",
                    "company_id": None,
                },
                {
                    "category": "retro",
                    "label": "Unused",
                    "heading": "Unused",
                    "company_id": "2",
                },
            ],
        }
