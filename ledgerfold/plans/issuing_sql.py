"""DuckDB SQL equivalents of the `issuing` queries."""

from ledgerfold.plans.printing_sql import STATEMENT_CONTENT, FULL_YEAR_SHEETS
from ledgerfold.plans.reporting_sql import NUMBERED_REPORT
from ledgerfold.plans.shared_sql import (
    build_consolidation_ctes,
    build_dental_ctes,
    manifest,
    query,
    build_report_ctes,
)
from ledgerfold.plans.updates_sql import CORRECTED_LEDGER_CTES

STATEMENTS_OF_COMPLETE_SPONSORS = query(
    f"year_health AS (FROM health_ledger WHERE list_contains({FULL_YEAR_SHEETS}, sheet))",
    f"year_dental AS (FROM dental_ledger WHERE list_contains({FULL_YEAR_SHEETS}, sheet))",
    build_consolidation_ctes("year_health", "year_dental"),
    manifest(2025),
    f"""
    present AS (
        SELECT plan_kind, workbook_id, count(*) FILTER (list_contains({FULL_YEAR_SHEETS}, sheet)) AS months
        FROM (
            SELECT 'health' AS plan_kind, workbook_id, sheet FROM health_ledger
            UNION SELECT 'dental', workbook_id, sheet FROM dental_ledger
            UNION SELECT 'annual', workbook_id, sheet FROM annual_ledger
        ) GROUP BY ALL
    ), expected AS (
        SELECT workbook_id, sponsor_id, CASE WHEN plan_kind IN ('health', 'dental', 'annual') THEN
            CASE WHEN months IS NULL THEN 'absent' WHEN months < 12 AND plan_kind <> 'annual' THEN 'sheet_missing' END
        END AS fault
        FROM workbooks LEFT JOIN present USING (plan_kind, workbook_id) WHERE sent_as = 'ledger'
    ), holds AS (
        SELECT holder_id, min(f.workbook_id) AS waits_for, arg_min(f.fault, f.workbook_id) AS fault
        FROM (
            SELECT holder_id, workbook_id FROM counted
            UNION SELECT section_id, workbook_id FROM dental_lines
            UNION SELECT tax_id, workbook_id FROM annual_rows
        ) JOIN expected own USING (workbook_id)
        JOIN expected f ON f.sponsor_id = own.sponsor_id OR f.workbook_id = own.workbook_id
        WHERE f.fault IS NOT NULL GROUP BY holder_id
    )""",
    """
    SELECT * REPLACE (
        if(fault IS NULL, status, 'held') AS status, if(fault IS NULL, file_name, NULL) AS file_name,
        if(fault IS NULL, pages, 0) AS pages, if(fault IS NULL, table_rows, 0) AS table_rows
    ) FROM manifest LEFT JOIN holds USING (holder_id)""",
)

DENTAL_REPORT_OF_COMPLETE_WORKBOOKS = query(
    f"""
    year_dental AS (
        FROM dental_ledger WHERE list_contains({FULL_YEAR_SHEETS}, sheet)
    ), incomplete AS (
        SELECT workbook_id FROM workbooks JOIN year_dental USING (workbook_id)
        WHERE sent_as = 'ledger' AND plan_kind = 'dental' GROUP BY workbook_id HAVING count(DISTINCT sheet) < 12
    ), complete AS (
        FROM year_dental ANTI JOIN incomplete USING (workbook_id)
    )""",
    build_dental_ctes("complete"),
    build_report_ctes("complete"),
    NUMBERED_REPORT,
)


def _issued_statements_sql(edition: int, health_table: str) -> str:
    return f"""
        SELECT holder_id, 'editions/{edition:04d}/statements/' || file_name AS path, grand_total, content
        FROM ({query(build_consolidation_ctes(health_table), manifest(2025), STATEMENT_CONTENT)}) WHERE status = 'generated'"""


STATEMENT_EDITIONS = query(
    CORRECTED_LEDGER_CTES,
    f"earlier AS ({_issued_statements_sql(1, 'health_ledger')})",
    f"later AS ({_issued_statements_sql(2, 'merged')})",
    """
    SELECT 1 AS edition, holder_id, 'new' AS change, path, grand_total, NULL AS void_path, NULL AS void_total
    FROM earlier
    UNION ALL
    SELECT 2, holder_id, CASE WHEN e.path IS NULL THEN 'new' WHEN l.path IS NULL THEN 'withdrawn' ELSE 'replaced' END,
        l.path, l.grand_total, e.path, e.grand_total
    FROM earlier e FULL JOIN later l USING (holder_id) WHERE e.content IS DISTINCT FROM l.content""",
)
