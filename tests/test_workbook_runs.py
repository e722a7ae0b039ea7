"""Check that queries over .xlsx files match the reference SQL over the same workbooks stored as cell rows."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from ledgerfold.plans import updates, workbooks, workbooks_sql
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    write_tables,
    build_xlsx_from_cells,
)


@pytest.fixture(scope="module")
def as_cells():
    """Return the edge-case tables, excluding cell rows and sheet positions that an .xlsx file cannot represent."""
    tables = EdgeCaseTableGenerator(seed=2).tables()
    non_empty_rows = [row for row in tables["sheet_rows"] if any(row["cells"])]
    return tables | {"sheet_rows": non_empty_rows}


@pytest.fixture(scope="module")
def cells_dir(spark, as_cells, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("cells"), as_cells)


@pytest.fixture(scope="module")
def files_dir(spark, as_cells, tmp_path_factory):
    rows_by_workbook = defaultdict(list)
    for row in as_cells["sheet_rows"]:
        rows_by_workbook[row["workbook_id"]].append(row)
    # Two workbooks that have no cell rows are supplied as deliberately corrupt files.
    contents = {
        workbook_id: build_xlsx_from_cells(rows)
        for workbook_id, rows in rows_by_workbook.items()
    } | {102: b"", 104: b"PK\x03\x04"}
    base_time = datetime(2026, 1, 1, tzinfo=UTC)
    file_rows = [
        {
            "workbook_id": workbook_id,
            "file_name": "../same.xlsx",
            "content": content,
            "received_at": base_time - timedelta(workbook_id),
        }
        for workbook_id, content in contents.items()
    ]
    register_rows = [
        row | {"sent_as": row["sent_as"].replace("cells", "file")}
        for row in as_cells["workbooks"]
    ]
    tables = as_cells | {
        "workbooks": register_rows,
        "workbook_files": file_rows,
        "sheet_rows": [],
    }
    return write_tables(tmp_path_factory.mktemp("files"), tables)


SQL_BY_QUERY = {
    workbooks.statements_from_workbooks: workbooks_sql.STATEMENTS_FROM_CELLS,
    workbooks.statement_pdfs_from_workbooks: workbooks_sql.STATEMENT_PDFS_FROM_CELLS,
    workbooks.audit_workbooks: workbooks_sql.AUDIT_FROM_CELLS,
    workbooks.dental_reports_from_workbooks: workbooks_sql.DENTAL_REPORTS_FROM_CELLS,
    workbooks.consolidate_all_sources: workbooks_sql.HOLDERS_FROM_LEDGERS_AND_CELLS,
}


@pytest.mark.parametrize("run", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_on_files_matches_reference_sql_on_cells(
    spark, files_dir, cells_dir, run
):
    expected = run_reference_sql(cells_dir, SQL_BY_QUERY[run])
    assert expected.num_rows > 10
    assert_same_rows(run(spark, files_dir), expected)


def test_streamed_files_are_ingested_exactly_once(spark, files_dir, cells_dir):
    expected_sql = """
        SELECT workbook_id, true AS readable, count(DISTINCT sheet) AS sheets, count(*) AS n_rows,
            sum(list_count(cells)) AS n_cells
        FROM sheet_rows GROUP BY ALL
        UNION ALL VALUES (102, false, 0, 0, 0), (104, false, 0, 0, 0)"""
    assert_same_rows(
        updates.stream_workbook_intake(spark, files_dir),
        run_reference_sql(cells_dir, expected_sql),
    )


@pytest.mark.parametrize(
    "run", [workbooks.statements_from_workbooks, updates.stream_workbook_intake]
)
def test_empty_input_returns_no_rows(spark, empty_dir, run):
    assert run(spark, empty_dir).isEmpty()
