"""DuckDB SQL equivalents of the `workbooks` queries, starting from decoded cells.

SQL cannot open .xlsx files, so these read the workbooks that were delivered as cell rows. Each query must return
the same result when the same workbooks are delivered as files.
"""

from ledgerfold.plans.shared_sql import (
    MONTH_COLUMNS,
    build_consolidation_ctes,
    manifest,
    query,
    build_report_ctes,
)
from ledgerfold.plans.sheets_sql import (
    ACCEPTED_ROWS_BY_KIND,
    VALIDATED_SHEETS_CTES,
    CONSOLIDATED_SHEETS_CTES,
)

STATEMENTS_FROM_CELLS = query(
    CONSOLIDATED_SHEETS_CTES, manifest(2025), "SELECT * FROM manifest"
)

AUDIT_FROM_CELLS = query(
    CONSOLIDATED_SHEETS_CTES,
    """
    SELECT 'holder' AS kind, holder_id AS subject, category AS finding, expected, actual FROM issues
    UNION ALL SELECT 'workbook', workbook_id::VARCHAR, status, NULL, NULL FROM verdicts WHERE status <> 'ok'""",
)

DENTAL_REPORTS_FROM_CELLS = query(
    CONSOLIDATED_SHEETS_CTES,
    build_report_ctes("requests", scope="workbook_id"),
    f"""
    SELECT scope AS workbook_id,
        row_number() OVER (PARTITION BY scope ORDER BY family_key, is_separator, name_key, tax_id) AS row_no,
        is_separator, name, tax_id, {MONTH_COLUMNS}, total
    FROM report""",
)

STATEMENT_PDFS_FROM_CELLS = query(
    CONSOLIDATED_SHEETS_CTES,
    manifest(2025, ids_in_names=False),
    "SELECT * REPLACE (replace(file_name, '.txt', '.pdf') AS file_name) FROM manifest",
)

HOLDERS_FROM_LEDGERS_AND_CELLS = query(
    VALIDATED_SHEETS_CTES,
    build_consolidation_ctes(
        *[
            f"(FROM {kind}_ledger UNION ALL BY NAME {rows_sql})"
            for kind, rows_sql in ACCEPTED_ROWS_BY_KIND.items()
        ]
    ),
    "SELECT * FROM holders",
)
