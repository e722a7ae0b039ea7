"""DuckDB SQL equivalents of the `auditing` queries, with exact counts for checking approximate results."""

from ledgerfold.plans.shared_sql import (
    BILLED_AMOUNT,
    ISSUES_CTE,
    MATCHED_LINES_CTE,
    MONTHS,
    POSITION_COLUMNS,
    build_annual_ctes,
    clean_tax_id,
    build_dental_ctes,
    folded,
    build_health_ctes,
    is_personal_tax_id,
    parse_month,
    normalize_name,
    query,
    build_report_ctes,
    strip_whitespace,
    total,
    upper,
)

_UNMATCHED_LINES_CTE = f"{MATCHED_LINES_CTE}, lost_lines AS (FROM dental_lines ANTI JOIN matched_lines USING ({POSITION_COLUMNS}))"

MONEY_TRAIL = query(
    build_health_ctes(),
    build_dental_ctes(),
    MATCHED_LINES_CTE,
    f"""
    SELECT ledger, fate, count(*) AS n_rows, {total("amount")} AS amount
    FROM (
        SELECT 'health' AS ledger, {BILLED_AMOUNT} AS amount,
            CASE WHEN name IS NULL OR tax_id IS NULL THEN 'unidentified'
                WHEN holder_id IS NULL THEN 'no_family'
                WHEN holder_id = '' THEN 'bad_holder_id' ELSE 'counted' END AS fate
        FROM health_ledger LEFT JOIN (SELECT {POSITION_COLUMNS}, holder_id FROM elected) USING ({POSITION_COLUMNS})
        UNION ALL
        SELECT 'dental', amount, coalesce(fate, if(holder_id IS NULL, 'unmatched', 'counted'))
        FROM dental_rows LEFT JOIN (SELECT {POSITION_COLUMNS}, holder_id FROM matched_lines) USING ({POSITION_COLUMNS})
        UNION ALL
        SELECT 'annual', amount,
            CASE WHEN {strip_whitespace("name")} = '' THEN 'no_name' WHEN {clean_tax_id("tax_id")} = '' THEN 'bad_id'
                WHEN amount > 0 THEN 'counted' ELSE 'not_positive' END
        FROM annual_ledger
    ) GROUP BY ALL""",
)

UNMATCHED_DENTAL_SECTIONS = query(
    build_health_ctes(),
    build_dental_ctes(),
    build_annual_ctes(),
    _UNMATCHED_LINES_CTE,
    f"""
    SELECT section_name, section_id,
        CASE WHEN section_id = '' THEN 'no_id' WHEN h.holder_id IS NOT NULL THEN 'name_differs'
            WHEN a.holder_id IS NOT NULL THEN 'annual_only' ELSE 'unknown_id' END AS reason,
        h.holder_name, count(*) AS n_lines, {total("amount")} AS amount
    FROM lost_lines
    LEFT JOIN health_holders h ON h.holder_id = section_id
    LEFT JOIN annual_holders a ON a.holder_id = section_id
    GROUP BY ALL""",
)

SUGGEST_DENTAL_MATCHES = query(
    build_health_ctes(),
    build_dental_ctes(),
    _UNMATCHED_LINES_CTE,
    f"""
    SELECT sponsor_id, section_name, section_id,
        first(holder_id ORDER BY edits, holder_id <> section_id, holder_id) AS holder_id,
        min(edits)::INT AS distance, count(*) AS candidates
    FROM (
        SELECT *, levenshtein(lost_name, known_name) AS edits
        FROM (
            SELECT DISTINCT sponsor_id, section_name, section_id, {folded("section_name")} AS lost_name
            FROM lost_lines JOIN workbooks USING (workbook_id) WHERE section_name <> ''
        ) JOIN (
            SELECT DISTINCT sponsor_id, holder_id, {folded("h.holder_name")} AS known_name
            FROM family_months JOIN workbooks USING (workbook_id) JOIN health_holders h USING (holder_id)
        ) USING (sponsor_id)
    ) WHERE edits <= 2 GROUP BY sponsor_id, section_name, section_id""",
)

COMPARE_DENTAL_OUTPUTS = query(
    build_health_ctes(),
    build_dental_ctes(),
    MATCHED_LINES_CTE,
    build_report_ctes(),
    f"""
    SELECT *, (report_total - statement_total)::DECIMAL(28,6) AS difference
    FROM (
        SELECT holder_id,
            (SELECT {total("amount")} FROM matched_lines m WHERE m.holder_id = h.holder_id) AS statement_total,
            (
                SELECT {total("total")} FROM beneficiaries
                WHERE family_key = {upper("h.holder_name")} || '|' || h.holder_id
            ) AS report_total
        FROM health_holders h
    ) WHERE abs(report_total - statement_total) > 0.01""",
)

CHECK_DENTAL_FOOTERS = f"""
    SELECT workbook_id, sheet_idx, {total("amount", "footer")} AS printed,
        {total("amount", "NOT footer")} AS listed, (printed - listed)::DECIMAL(28,6) AS difference,
        abs(difference) <= 0.01 AS ok
    FROM (SELECT *, {normalize_name("user_id")} = 'TOTAL' AS footer FROM dental_ledger)
    GROUP BY workbook_id, sheet_idx HAVING bool_or(footer)"""


def _month_list_sql(count_condition: str) -> str:
    month_names = f"[{MONTHS}[n] FOR n IN range(1, 13) IF len([m FOR m IN months IF m = n]) {count_condition}]"
    return f"coalesce(array_to_string({month_names}, ','), '')"


MONTH_COVERAGE = f"""
    SELECT ledger, workbook_id, len(months) AS sheets, len([m FOR m IN months IF m = 0]) AS unrecognized,
        {_month_list_sql("= 0")} AS missing_months, {_month_list_sql("> 1")} AS repeated_months
    FROM (
        SELECT ledger, workbook_id, list({parse_month("sheet")}) AS months
        FROM (
            SELECT 'health' AS ledger, workbook_id, sheet_idx, sheet FROM health_ledger
            UNION SELECT 'dental', workbook_id, sheet_idx, sheet FROM dental_ledger
        ) GROUP BY ALL
    )"""

REPEATED_CHARGES = f"""
    SELECT workbook_id, sheet_idx, min(row_idx) AS first_row, name_key, id AS tax_id, count(*) AS copies,
        (sum(billed) - min(billed))::DECIMAL(28,6) AS excess
    FROM (
        SELECT *, {normalize_name("name")} AS name_key, {clean_tax_id("tax_id")} AS id, {BILLED_AMOUNT} AS billed
        FROM health_ledger
    ) WHERE name_key <> ''
    GROUP BY workbook_id, sheet_idx, name_key, id, {strip_whitespace("family_code")}, {strip_whitespace("card")},
        coalesce(premium, 0), coalesce(consult, 0), coalesce(retro, 0), coalesce(retro_rn, 0)
    HAVING count(*) > 1"""

HOLDER_CHANGES = query(
    build_health_ctes(),
    """
    SELECT f.workbook_id, f.family_code, f.sheet_idx, p.sheet_idx AS previous_sheet_idx,
        p.holder_id AS old_holder_id, f.holder_id AS new_holder_id, f.by_role
    FROM family_months f ASOF JOIN family_months p
        ON f.workbook_id = p.workbook_id AND f.family_code = p.family_code AND f.sheet_idx > p.sheet_idx
    WHERE f.holder_id <> p.holder_id""",
)

ANNUAL_ONLY_HOLDERS = query(
    build_health_ctes(),
    build_annual_ctes(),
    """
    SELECT holder_id, holder_name, total_annual,
        (SELECT count(*) FROM counted WHERE tax_id = a.holder_id) AS dependant_rows
    FROM annual_holders a WHERE holder_id NOT IN (SELECT holder_id FROM health_holders)""",
)

MEMBERS_UNDER_MANY_HOLDERS = query(
    build_health_ctes(),
    f"""
    SELECT tax_id AS member_id, count(DISTINCT holder_id) AS holders,
        list_sort(list(DISTINCT holder_id)) AS holder_ids, bool_or(holder_id = tax_id) AS is_holder,
        {total("consult + premium")} AS amount
    FROM counted WHERE {is_personal_tax_id("tax_id")} GROUP BY tax_id HAVING count(DISTINCT holder_id) > 1""",
)

LINK_HOUSEHOLDS = query(
    build_health_ctes(),
    f"""
    pairs AS (
        SELECT DISTINCT tax_id, holder_id FROM counted
        WHERE {is_personal_tax_id("tax_id")} AND {is_personal_tax_id("holder_id")}
    ), links AS (
        SELECT DISTINCT a.holder_id AS one, b.holder_id AS other FROM pairs a JOIN pairs b USING (tax_id)
    ), reached(holder_id, one) AS (
        SELECT one, one FROM links UNION SELECT holder_id, other FROM reached JOIN links USING (one)
    )""",
    """
    SELECT holder_id, min(one) AS household_id, count(DISTINCT one) AS holders
    FROM reached GROUP BY holder_id""",
)

NAME_VARIANTS = f"""
    SELECT id AS tax_id, count(*) AS spellings, count(DISTINCT {upper("spelling")}) AS name_keys,
        count(DISTINCT {folded("spelling")}) AS folded_forms,
        first(spelling ORDER BY n DESC, spelling) AS usual_name, max(n) AS usual_rows, sum(n)::BIGINT AS n_rows
    FROM (
        SELECT {clean_tax_id("tax_id")} AS id, {strip_whitespace("name")} AS spelling, count(*) AS n
        FROM (
            SELECT name, tax_id FROM health_ledger UNION ALL SELECT name, tax_id FROM dental_ledger
            UNION ALL SELECT name, tax_id FROM annual_ledger
        ) GROUP BY ALL
    ) WHERE spelling <> '' AND {is_personal_tax_id("id")} GROUP BY id HAVING count(*) > 1"""

EXACT_TAX_ID_COUNTS = f"""
    SELECT id AS tax_id, count(*) AS n_rows FROM (SELECT {clean_tax_id("tax_id")} AS id FROM health_ledger)
    WHERE id <> '' GROUP BY id"""

EXPLAIN_MISMATCHES = query(
    build_health_ctes(),
    ISSUES_CTE,
    f"""
    SELECT holder_id, category, {POSITION_COLUMNS}, name,
        if(category = 'consult', consult, premium)::DECIMAL(28,6) AS amount,
        (actual - expected)::DECIMAL(28,6) AS gap
    FROM issues JOIN counted USING (holder_id)
    WHERE amount < 0""",
)

SUGGEST_HOLDER_IDS = query(
    build_health_ctes(),
    f"""
    families AS (
        SELECT workbook_id, sheet_idx, family_code, holder_row, holder_name, holder_id,
            {total("consult + premium")} AS amount
        FROM elected GROUP BY ALL
    )""",
    f"""
    SELECT f.workbook_id, f.sheet_idx, f.family_code, f.holder_row, f.holder_name,
        if(f.holder_id = '', 'invalid', 'filler') AS fault, f.amount,
        o.holder_id AS likely_id, o.sheet_idx AS seen_in_sheet_idx
    FROM families f LEFT JOIN (FROM families WHERE {is_personal_tax_id("holder_id")} AND holder_name <> '') o
        ON o.workbook_id = f.workbook_id AND o.family_code = f.family_code
            AND {upper("o.holder_name")} = {upper("f.holder_name")}
    WHERE NOT {is_personal_tax_id("f.holder_id")}
    QUALIFY row_number() OVER (
        PARTITION BY f.workbook_id, f.sheet_idx, f.family_code ORDER BY abs(o.sheet_idx - f.sheet_idx), o.sheet_idx
    ) = 1""",
)
