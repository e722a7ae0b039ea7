"""Export the dental report as CSV or .xlsx, with a blank row between families."""

from collections.abc import Iterable, Sequence
from itertools import chain, islice
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.months import MONTHS
from ledgerfold.operators.reports import MONTH_COLUMNS
from ledgerfold.sinks.documents import (
    concatenate,
    raise_on_write_failure,
    write_documents,
)

TEXT_HEADERS = {"name": "Nome", "tax_id": "Cpf"}
AMOUNT_HEADERS = {**dict(zip(MONTH_COLUMNS, MONTHS)), "total": "TOTAL"}
REPORT_HEADERS = TEXT_HEADERS | AMOUNT_HEADERS

CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Worksheet row limit, excluding the header row. Longer reports continue on the next sheet.
MAX_ROWS_PER_SHEET = 1_048_575

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"


def export_report(
    report_df: DataFrame, sort_columns: Sequence[str], folder: str
) -> None:
    """Write a report of any size as CSV part files with headers. Reading them in file name order preserves row order."""
    output_df = report_df.orderBy(*sort_columns).select(
        *[F.col(column).alias(header) for column, header in REPORT_HEADERS.items()]
    )
    output_df.write.options(**CSV_OPTIONS).csv(folder, header=True)


def export_reports(
    reports_df: DataFrame,
    workbooks_df: DataFrame,
    folder: str,
    year: int,
    file_format: str,
) -> None:
    """Write `<workbook_id>_dental_report_<year>.<format>` for each workbook, including those with no report rows."""
    row_expr, assemble = (
        (_format_xlsx_row(), assemble_xlsx)
        if file_format == "xlsx"
        else (_format_csv_row(), assemble_csv)
    )
    chunks_df = reports_df.select(
        "workbook_id", "row_no", row_expr.alias("piece")
    ).unionByName(workbooks_df.select("workbook_id"), allowMissingColumns=True)
    file_chunks_df = chunks_df.withColumn(
        "file_name",
        F.format_string(f"%d_dental_report_{year}.{file_format}", "workbook_id"),
    )
    raise_on_write_failure(
        write_documents(file_chunks_df, ["row_no"], folder, assemble)
    )


def _format_csv_row() -> Column:
    return F.concat(F.to_csv(F.struct(*REPORT_HEADERS), CSV_OPTIONS), F.lit("\n"))


def assemble_csv(rows: Iterable[str | None], file: BinaryIO) -> None:
    concatenate(
        chain([",".join(REPORT_HEADERS.values()) + "\n"], filter(None, rows)), file
    )


_TEXT_CELL_TEMPLATE = '<c t="inlineStr"><is><t xml:space="preserve">%s</t></is></c>'


def _format_xlsx_row() -> Column:
    def escape_xml(column: str) -> Column:
        text = F.regexp_replace(
            column, r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]", " "
        )
        for raw, escaped in (
            ("&", "&amp;"),
            ("<", "&lt;"),
            (">", "&gt;"),
            ("\r", "&#13;"),
            ("_x", "_x005F_x"),
        ):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    row_template = _TEXT_CELL_TEMPLATE * len(TEXT_HEADERS) + "<c><v>%s</v></c>" * len(
        AMOUNT_HEADERS
    )
    cells = F.format_string(
        row_template,
        *map(escape_xml, TEXT_HEADERS),
        *[F.col(c).cast("string") for c in AMOUNT_HEADERS],
    )
    return F.when(F.col("is_separator"), "<row/>").otherwise(
        F.format_string("<row>%s</row>", cells)
    )


def assemble_xlsx(
    rows: Iterable[str | None], file: BinaryIO, rows_per_tab: int = MAX_ROWS_PER_SHEET
) -> None:
    """Write pre-rendered worksheet XML rows as a minimal valid .xlsx package."""
    header_cells = "".join(
        _TEXT_CELL_TEMPLATE % header for header in REPORT_HEADERS.values()
    )
    rows = filter(None, rows)
    sheet_ids, first_row = [], next(rows, "")
    with ZipFile(file, "w", ZIP_DEFLATED) as archive:

        def write_part(path: str, *chunks: Iterable[str]) -> None:
            with archive.open(path, "w") as part:
                concatenate(chain(*chunks), part)

        while first_row is not None:
            sheet_ids.append(len(sheet_ids) + 1)
            opening_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row>{header_cells}</row>{first_row}'
            write_part(
                f"xl/sheet{sheet_ids[-1]}.xml",
                [opening_xml],
                islice(rows, rows_per_tab - 1),
                ["</sheetData></worksheet>"],
            )
            first_row = next(rows, None)
        for path, content in _build_package_parts(sheet_ids).items():
            write_part(path, [content])


def _build_package_parts(sheet_ids: Sequence[int]) -> dict[str, str]:
    def build_relationships(kind: str, *paths: str) -> str:
        entries = [
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{p}"/>'
            for n, p in enumerate(paths, 1)
        ]
        return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(entries)}</Relationships>'

    def build_content_type(path: str, kind: str) -> str:
        return f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{kind}+xml"/>'

    sheet_paths = [f"sheet{n}.xml" for n in sheet_ids]
    sheets_xml = "".join(
        f'<sheet name="Relatório {n}" sheetId="{n}" r:id="r{n}"/>' for n in sheet_ids
    )
    content_types_xml = build_content_type("workbook.xml", "sheet.main") + "".join(
        build_content_type(path, "worksheet") for path in sheet_paths
    )
    return {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", *sheet_paths),
        "_rels/.rels": build_relationships("officeDocument", "xl/workbook.xml"),
        "[Content_Types].xml": (
            f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>{content_types_xml}</Types>'
        ),
    }
