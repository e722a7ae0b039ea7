"""Tests for range reads of large workbooks, using synthetic cell values and simulated corruption."""

import io
import random

import pyarrow as pa
import pytest

from ledgerfold.sources import workbook_files, xlsx
from ledgerfold.sources.stored_file import FETCH_BYTES, RangeReader, StorageError
from tests.support import collect_tuples, build_xlsx_from_cells


class FaultInjectingStorage:
    """Storage stub that counts fetched bytes and raises OSError once they exceed a limit."""

    def __init__(self, content, fails_after=float("inf")):
        self._file = pa.BufferReader(content)
        self._fails_after = fails_after
        self.fetched = 0

    def size(self):
        return self._file.size()

    def read_at(self, length, offset):
        self.fetched += length
        if self.fetched > self._fails_after:
            raise OSError("connection reset")
        return self._file.read_at(length, offset)


@pytest.fixture(scope="module")
def cell_rows():
    rng = random.Random(1)
    return [
        {
            "sheet_no": sheet_no,
            "row_idx": row_idx,
            "sheet": f"tab {sheet_no}",
            "cells": [rng.randbytes(2000).hex()],
        }
        for sheet_no in range(8)
        for row_idx in range(150)
    ]


@pytest.fixture(scope="module")
def content(cell_rows):
    return build_xlsx_from_cells(cell_rows)


def test_reads_one_sheet_without_fetching_others(content):
    storage = FaultInjectingStorage(content)
    rows = list(xlsx.sheet_rows(io.BufferedReader(RangeReader(storage)), slice(3, 4)))
    assert len(rows) == 150
    assert storage.fetched < len(content) / 6


@pytest.mark.parametrize("fails_after", [0, 100_000])
def test_storage_failure_is_not_reported_as_corrupt_file(content, fails_after):
    with pytest.raises(StorageError):
        list(
            xlsx.sheet_rows(
                io.BufferedReader(
                    RangeReader(FaultInjectingStorage(content, fails_after))
                )
            )
        )


def test_large_files_are_fully_decoded_or_marked_unreadable(
    spark, tmp_path, cell_rows, content
):
    assert len(content) > 2 * FETCH_BYTES
    bytes_by_workbook_id = {
        1: content,
        2: content[:-40],
        3: content[500_000:],
        4: bytes(len(content)),
    }
    for workbook_id, file_bytes in bytes_by_workbook_id.items():
        (tmp_path / f"{workbook_id}.xlsx").write_bytes(file_bytes)

    decoded = workbook_files.decode_workbooks(
        workbook_files.list_folder(spark, str(tmp_path))
    )
    assert sorted(collect_tuples(decoded.cells)) == [
        (1, *row.values()) for row in cell_rows
    ]
    assert sorted(collect_tuples(decoded.unreadable, "workbook_id")) == [
        (2,),
        (3,),
        (4,),
    ]
