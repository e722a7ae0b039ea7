"""Render statements as UTF-8 text using Spark expressions."""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.text import concat_text, to_single_line
from ledgerfold.operators.statements import section_title
from ledgerfold.sinks.statement_files import StatementRenderer
from ledgerfold.sources.folders import map_files
from ledgerfold.workspace import resolve_filesystem

ROWS_PER_CHUNK = 500

_INVENTORY_SCHEMA = {"holder_id": "string", "file_name": "string", "pages": "int"}
_READ_BUFFER_BYTES = 1 << 16
_NAME_WIDTH = 45
_CODE_WIDTH = 20
_AMOUNT_WIDTH = 18
_COLUMN_SEPARATOR = "  "
_HORIZONTAL_RULE = "-" * (
    _NAME_WIDTH + _CODE_WIDTH + _AMOUNT_WIDTH + 2 * len(_COLUMN_SEPARATOR)
)


def build_text_renderer() -> StatementRenderer:
    return StatementRenderer(ROWS_PER_CHUNK, _render_row(), _render_chunk())


def _render_row() -> Column:
    def padding(cell: Column, width: int) -> Column:
        return F.repeat(F.lit(" "), width - F.length(cell))

    name = F.col("col1")
    code = F.col("col2")
    amount = F.col("col3")
    left_cells = concat_text(
        name,
        padding(name, _NAME_WIDTH),
        _COLUMN_SEPARATOR,
        code,
        padding(code, _CODE_WIDTH),
        _COLUMN_SEPARATOR,
    )
    row_text = concat_text(
        to_single_line(left_cells), padding(amount, _AMOUNT_WIDTH), amount, "\n"
    )
    border = F.when(F.col("kind") != "line", f"{_HORIZONTAL_RULE}\n")
    return F.concat_ws("", border, row_text, border)


def _render_chunk() -> Column:
    """Render one chunk of a page. Only the first gets the form feed and header, so long pages are never broken up."""
    header = F.concat(
        concat_text(
            "\f[",
            to_single_line("holder_id"),
            "] PÁGINA ",
            F.col("page_no"),
            ": ",
            section_title(),
            "\n",
        ),
        concat_text(F.col("header_year"), "\n"),
        concat_text("NOME: ", to_single_line("header_name"), "\n"),
        concat_text("CPF: ", to_single_line("header_id"), "\n"),
    )
    return F.concat_ws("", F.when(F.col("leaf_no") == 1, header), "table")


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holder ID, file name and page count of each text statement in a folder."""
    return map_files(spark, folder, _read_statement_metadata, _INVENTORY_SCHEMA)


def _read_statement_metadata(path: str) -> Iterator[tuple[str | None, str, int]]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None) as file:
        first_block = file.read(_READ_BUFFER_BYTES)
        n_pages = first_block.count(b"\f") + sum(
            block.count(b"\f")
            for block in iter(partial(file.read, _READ_BUFFER_BYTES), b"")
        )
    holder_match = re.match(rb"\f\[(.*)\] ", first_block)
    yield holder_match and holder_match[1].decode(), fs_path.rpartition("/")[2], n_pages
