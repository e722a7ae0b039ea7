"""Definitions shared by all operators: row ordering keys, billing categories and input table schemas."""

PLAN_KINDS = ("health", "dental", "annual")

SHEET_KEY = ("workbook_id", "sheet_idx")
LEDGER_ORDER = (*SHEET_KEY, "row_idx")

CATEGORIES = ("consult", "premium", "retro", "dental", "annual")
# Categories printed on their own statement page, in page order. Retroactive adjustments have no page.
PRINTED_CATEGORIES = ("consult", "premium", "dental", "annual")

TOTAL_COLUMNS = tuple(f"total_{category}" for category in CATEGORIES)
HOLDER_COLUMNS = ("holder_id", "holder_name", *TOTAL_COLUMNS, "grand_total")

HEALTH_TEXT_COLUMNS = ("name", "tax_id", "relationship", "family_code", "card")
HEALTH_AMOUNT_COLUMNS = ("premium", "consult", "retro", "retro_rn")

ColumnTypes = dict[str, str]

_MONEY_TYPE = "decimal(18,6)"
_POSITION_SCHEMA = {
    "workbook_id": "bigint",
    "sheet_idx": "int",
    "row_idx": "bigint",
    "sheet": "string",
}
_LINES_TYPE = f"array<struct<name:string,ref:string,amount:{_MONEY_TYPE}>>"

REGISTER_SCHEMA: ColumnTypes = {
    "workbook_id": "bigint",
    "plan_kind": "string",
    "sheet_list": "array<string>",
}
CELL_ROWS_SCHEMA: ColumnTypes = {
    "workbook_id": "bigint",
    "sheet_no": "int",
    "row_idx": "bigint",
    "sheet": "string",
    "cells": "array<string>",
}
HEALTH_LEDGER_SCHEMA: ColumnTypes = {
    **_POSITION_SCHEMA,
    **dict.fromkeys(HEALTH_TEXT_COLUMNS, "string"),
    **dict.fromkeys(HEALTH_AMOUNT_COLUMNS, _MONEY_TYPE),
}
DENTAL_LEDGER_SCHEMA: ColumnTypes = {
    **_POSITION_SCHEMA,
    **dict.fromkeys(("user_id", "name", "relationship", "tax_id"), "string"),
    "amount": _MONEY_TYPE,
}
DENTAL_LINES_SCHEMA: ColumnTypes = {
    **_POSITION_SCHEMA,
    **dict.fromkeys(("section_name", "section_id", "name", "tax_id"), "string"),
    "amount": _MONEY_TYPE,
}
ANNUAL_LEDGER_SCHEMA: ColumnTypes = {
    **_POSITION_SCHEMA,
    "name": "string",
    "tax_id": "string",
    "amount": _MONEY_TYPE,
}
HEALTH_REISSUES_SCHEMA: ColumnTypes = {**HEALTH_LEDGER_SCHEMA, "revision": "int"}
HOLDER_RECORDS_SCHEMA: ColumnTypes = {
    "holder_id": "string",
    "holder_name": "string",
    **dict.fromkeys(TOTAL_COLUMNS, _MONEY_TYPE),
    **{f"{category}_lines": _LINES_TYPE for category in CATEGORIES},
}
PROVIDERS_SCHEMA: ColumnTypes = dict.fromkeys(
    ("category", "label", "heading", "company_id"), "string"
)
HOLDER_SPONSORS_SCHEMA: ColumnTypes = {"holder_id": "string", "sponsor_id": "bigint"}
TEMPLATES_SCHEMA: ColumnTypes = {
    "sponsor_id": "bigint",
    **dict.fromkeys(("section", "letterhead", "closing"), "string"),
    "background": "binary",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
