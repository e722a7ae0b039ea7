"""Tests for decoding .xlsx files. The corrupt files used here are synthetic."""

import html
import io
import re
import zipfile
from contextlib import suppress
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from ledgerfold.plans import workbooks
from ledgerfold.sources import workbook_files, xlsx
from tests.support import run_reference_sql, collect_tuples, build_xlsx_from_xml


def decode_rows(rows_xml, shared_strings=""):
    content = build_xlsx_from_xml({"tab": rows_xml}, shared_strings)
    return [
        (row_idx, cells)
        for _, row_idx, _, cells in xlsx.sheet_rows(io.BytesIO(content))
    ]


def text_row(text):
    return f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>'


def test_decodes_text_consistently_across_cell_types():
    shared_strings = "<si><t> a </t></si><si><r><t>b</t></r><r><rPr/><t>c</t></r><rPh><t>hint</t></rPh></si>"
    cells_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>d</t></r><r><t>&amp;</t></r></is></c>'
        '<c t="str"><f>A1</f><v>e_x000D__x005F_x0041_</v></c><c t="b"><v>1</v></c>'
        '<c t="inlineStr"><is><t>007</t></is></c>'
    )
    assert decode_rows(f"<row>{cells_xml}</row>", shared_strings) == [
        (0, [" a ", "bc", "d&", "e\r_x0041_", "TRUE", "007"])
    ]


@pytest.mark.parametrize(
    ("stored", "text"),
    [("1.2345678901E+10", "12345678901"), ("-5.0", "-5"), ("-0.0", "0")]
    + [(unchanged, unchanged) for unchanged in ("1.50", "1E-3", "1e999999")],
)
def test_normalizes_only_whole_numbers(stored, text):
    assert decode_rows(f"<row><c><f>1+1</f><v>{stored}</v></c></row>") == [(0, [text])]


def test_empty_cells_errors_and_missing_value_markers_are_null():
    rows_xml = (
        '<row r="3"><c r="B3"><v>1</v></c><c t="e"><v>#DIV/0!</v></c><c><v>2</v></c><c r="Z3"/></row>'
        f'{text_row("N/A")}{text_row(" N/A")}<row r="9"><c r="AA9"><v>3</v></c><c><f>A1</f></c></row>'
    )
    assert decode_rows(rows_xml) == [
        (2, [None, "1", None, "2"]),
        (4, [" N/A"]),
        (8, [None] * 26 + ["3"]),
    ]


def test_reads_multi_megabyte_sheet_without_truncation():
    texts = [f"row {n}" for n in range(50_000)]
    assert decode_rows("".join(map(text_row, texts))) == [
        (n, [text]) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("bytes_per_share", [workbook_files.BYTES_PER_SHARE, 400])
def test_workbook_decoding_is_all_or_nothing(
    spark, tmp_path, monkeypatch, bytes_per_share
):
    monkeypatch.setattr(workbook_files, "BYTES_PER_SHARE", bytes_per_share)
    sheets = {name: text_row(name.lower()) for name in "ABCDEFG"}
    valid_xlsx = build_xlsx_from_xml({"empty": ""} | sheets)
    (tmp_path / "late" / "[2]").mkdir(parents=True)
    files = {
        "late/[2]/1_saúde 100% (final).XLSX": valid_xlsx,
        "2.xlsx": valid_xlsx[:-40],
        "3.xlsx": b"<html></html>",
        "4.xlsx": build_xlsx_from_xml(sheets | {"damaged": "<row><c>"}),
        "5_a.xlsx": valid_xlsx,
        "5_b.xlsx": valid_xlsx,
        "unnumbered.xlsx": valid_xlsx,
        "1_notes.txt": b"sent late",
        "6.xls": b"\xd0\xcf\x11\xe0",
        "7.xlsx": b"",
        "8.xlsx": build_xlsx_from_xml(
            {"A": f'<row r="{10**30}"><c><v>1</v></c></row>'}
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    result = workbook_files.decode_workbooks(
        workbook_files.list_folder(spark, str(tmp_path))
    )
    assert sorted(collect_tuples(result.cells)) == [
        (1, n, 0, name, [name.lower()]) for n, name in enumerate(sheets, start=1)
    ]
    assert {row.workbook_id for row in result.unreadable.collect()} == {
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    }
    assert result.log.count() == 10


def read_reference_cells(archive):
    """Yield a workbook's values by sheet and cell position, using a naive regex parser as an independent reference."""

    def read_part(path):
        return archive.read(path).decode() if path in archive.namelist() else ""

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    columns = [
        first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
    ]
    shared_strings = [
        extract_text(item)
        for item in read_part("xl/sharedStrings.xml").split("<si>")[1:]
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]*)"',
            read_part("xl/_rels/workbook.xml.rels"),
        )
    )
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', read_part("xl/workbook.xml")
    )
    for sheet_no, (sheet, rel_id) in enumerate(sheets):
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>',
            read_part(f"xl/{targets[rel_id]}"),
            re.DOTALL,
        )
        for column_letters, row_no, cell_type, content in cells:
            value = html.unescape(
                "".join(re.findall("<v>([^<]*)</v>", content))
            ) or extract_text(content)
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif not cell_type and value and float(value).is_integer():
                value = str(int(float(value)))
            if cell_type != "e" and value not in xlsx.NULL_TEXTS:
                yield sheet_no, html.unescape(sheet), int(row_no) - 1, columns.index(
                    column_letters
                ), value


def test_decoded_sample_files_match_reference_parser(spark, sample_dir):
    expected = []
    for file in run_reference_sql(sample_dir, "FROM workbook_files").to_pylist():
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(file["content"])
        ) as archive:
            expected += [
                (file["workbook_id"], *cell) for cell in read_reference_cells(archive)
            ]
    rows_df = workbooks.read_workbook_cells(spark, sample_dir)
    cells_df = rows_df.select(
        "workbook_id", "sheet_no", "sheet", "row_idx", F.posexplode("cells")
    ).dropna()
    assert len(expected) > 1000
    assert sorted(collect_tuples(cells_df)) == sorted(expected)
