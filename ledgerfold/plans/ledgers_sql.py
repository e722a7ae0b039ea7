"""DuckDB SQL equivalents of the `ledgers` queries."""

from ledgerfold.plans.shared_sql import (
    BILLED_AMOUNT,
    CHARGES_CTE,
    POSITION_COLUMNS,
    build_annual_ctes,
    clean_tax_id,
    build_consolidation_ctes,
    build_dental_ctes,
    folded,
    build_health_ctes,
    normalize_name,
    query,
    format_tax_id,
    strip_whitespace,
    total,
)

CLEAN_MEMBER_KEYS = f"""
    SELECT {POSITION_COLUMNS}, {strip_whitespace("h.name")} AS name, {normalize_name("h.name")} AS name_key,
        coalesce({folded("h.name")}, '') AS name_folded, id AS tax_id, {format_tax_id("id")} AS tax_id_shown,
        {strip_whitespace("family_code")} AS family_code, {strip_whitespace("card")} AS card,
        name_key || '|' || id AS person_key
    FROM (SELECT *, {clean_tax_id("tax_id")} AS id FROM health_ledger) h"""

FAMILY_MONTH_TOTALS = query(
    build_health_ctes(), "SELECT * EXCLUDE (first_row) FROM family_months"
)

TRACE_HEALTH_ROWS = query(
    build_health_ctes(),
    f"""
    SELECT {POSITION_COLUMNS},
        CASE WHEN name IS NULL OR tax_id IS NULL THEN 'unidentified'
            WHEN {strip_whitespace("family_code")} = '' THEN 'no_family'
            WHEN holder_id IS NULL THEN 'bad_holder_id' ELSE 'counted' END AS fate,
        holder_id, {BILLED_AMOUNT}::DECIMAL(28,6) AS amount
    FROM health_ledger LEFT JOIN (SELECT {POSITION_COLUMNS}, holder_id FROM counted) USING ({POSITION_COLUMNS})""",
)

HEALTH_CHARGE_LINES = query(
    build_health_ctes(), CHARGES_CTE, "SELECT * EXCLUDE (first_row) FROM charges"
)

HEALTH_HOLDER_TOTALS = query(build_health_ctes(), "SELECT * FROM health_holders")

DENTAL_SECTIONS = query(
    build_dental_ctes(),
    f"""
    SELECT workbook_id, sheet_idx, marker_row AS row_idx, section_name, section_id,
        count(*) FILTER (fate IS NULL) AS members, {total("amount", "fate IS NULL")} AS amount
    FROM dental_rows WHERE marker_row IS NOT NULL GROUP BY ALL""",
)

DENTAL_MEMBER_LINES = query(
    build_dental_ctes(), "SELECT * EXCLUDE (sheet, marker_row) FROM dental_lines"
)

ANNUAL_HOLDER_TOTALS = query(build_annual_ctes(), "SELECT * FROM annual_holders")

CONSOLIDATE_HOLDERS = query(build_consolidation_ctes(), "SELECT * FROM holders")

CONSOLIDATE_LINES = query(build_consolidation_ctes(), "SELECT * FROM lines")

_LINE_LISTS_SQL = ", ".join(
    f"""(
        SELECT coalesce(list({{'name': name, 'ref': ref, 'amount': amount}} ORDER BY line_no), [])
        FROM lines WHERE lines.holder_id = holders.holder_id AND category = '{category}'
    ) AS {category}_lines"""
    for category in ("consult", "premium", "retro", "dental", "annual")
)

HOLDER_RECORDS = query(
    build_consolidation_ctes(), f"SELECT *, {_LINE_LISTS_SQL} FROM holders"
)

HOLDER_ORDER = query(
    build_health_ctes(),
    build_annual_ctes(),
    f"""
    SELECT holder_id, row_number() OVER (ORDER BY annual_only, seen) AS seq, annual_only
    FROM (
        SELECT holder_id, false AS annual_only, min([{POSITION_COLUMNS}]) AS seen FROM counted GROUP BY holder_id
        UNION ALL
        SELECT tax_id, true, min([{POSITION_COLUMNS}]) FROM annual_rows
        WHERE tax_id NOT IN (SELECT holder_id FROM counted) GROUP BY tax_id
    )""",
)
