"""DuckDB reference SQL for the `printing` queries."""

from ledgerfold.plans.shared_sql import (
    ISSUES_CTE,
    round_to_cents,
    build_consolidation_ctes,
    sanitize_file_stem,
    build_health_ctes,
    manifest,
    query,
    format_tax_id,
    upper,
)
from ledgerfold.plans.updates_sql import CORRECTED_LEDGER_CTES


def _format_money_sql(amount: str) -> str:
    amount_text = f"{round_to_cents(f'coalesce({amount}, 0)')}::VARCHAR"
    integer_part = f"ltrim(string_split({amount_text}, '.')[1], '-')"
    grouped_digits = rf"ltrim(reverse(regexp_replace(reverse({integer_part}), '(...)', '\1.', 'g')), '.')"
    return f"(if({amount_text} LIKE '-%', '-', '') || {grouped_digits} || ',' || right({amount_text}, 2))"


def _cell(text: str) -> str:
    return upper(f"coalesce({text}, '')")


_MISMATCH_MESSAGE_SQL = f"""'CPF ' || holder_id || ': Soma das '
    || CASE category WHEN 'consult' THEN 'consultas' WHEN 'premium' THEN 'mensalidades'
        WHEN 'retro' THEN 'mensalidades retroativas' WHEN 'dental' THEN 'mensalidades odontológicas'
        ELSE 'despesas anuais' END
    || ' difere do total (esperado=' || {round_to_cents("expected")} || ', obtido=' || {round_to_cents("actual")} || ')'"""

_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT holder_id, '{category}' AS category, coalesce(total_{category}, 0)::DECIMAL(28,6) AS amount,
        coalesce({category}_lines, []) AS entries FROM prior_records"""
    for category in ("consult", "premium", "retro", "dental", "annual")
)

STORED_RECORDS_CTE = f"""
    categories AS (
        FROM ({_CATEGORIES_SQL})
    ), holders AS (
        SELECT holder_id, holder_name, coalesce(COLUMNS('^total_.*'), 0) AS '\\0',
            (SELECT sum(amount) FROM categories c WHERE c.holder_id = p.holder_id)::DECIMAL(28,6) AS grand_total
        FROM prior_records p
    ), lines AS (
        SELECT holder_id, category, unnest(range(1, len(entries) + 1)) AS line_no, unnest(entries) AS line
        FROM categories
    ), gaps AS (
        SELECT holder_id, category, amount AS expected,
            coalesce(list_sum([entry.amount FOR entry IN entries]), 0)::DECIMAL(28,6) AS actual
        FROM categories
    ), issues AS (
        SELECT * FROM gaps WHERE abs(expected - actual) > 0.01
    )"""

AUDIT_TOTALS = query(
    build_health_ctes(),
    ISSUES_CTE,
    f"SELECT *, {_MISMATCH_MESSAGE_SQL} AS message FROM issues",
)

VALIDATE_RECORDS = query(
    STORED_RECORDS_CTE, f"SELECT *, {_MISMATCH_MESSAGE_SQL} AS message FROM issues"
)

VALIDATION_VERDICT = query(
    STORED_RECORDS_CTE,
    """
    SELECT count(*) = 0 AS ok, (SELECT count(*) FROM prior_records) AS n_records, count(*) AS issues,
        count(DISTINCT holder_id) AS holders_affected,
        coalesce(max(abs(expected - actual)), 0)::DECIMAL(28,6) AS largest_gap
    FROM issues""",
)

STATEMENT_ELIGIBILITY = query(
    STORED_RECORDS_CTE,
    """
    SELECT holder_id, grand_total, total_consult > 0 AS has_consult, total_premium > 0 AS has_premium,
        total_retro > 0 AS has_retro, total_dental > 0 AS has_dental, total_annual > 0 AS has_annual,
        CASE WHEN grand_total <= 0 AND holder_id NOT IN (SELECT holder_id FROM lines WHERE category <> 'retro')
                THEN 'skipped'
            WHEN grand_total > 0 OR has_consult OR has_premium OR has_dental OR has_annual THEN 'due'
            ELSE 'error_no_pages' END AS outcome
    FROM holders""",
)

STATEMENT_PAGES = query(
    STORED_RECORDS_CTE,
    f"""
    SELECT holder_id,
        row_number() OVER (
            PARTITION BY holder_id
            ORDER BY list_position(['summary', 'consult', 'premium', 'dental', 'annual'], section)
        )::INT AS page_no,
        section, left(coalesce(holder_name, ''), 50) AS header_name, {format_tax_id("holder_id")} AS header_id,
        'RENDA - ANO BASE 2024' AS header_year
    FROM holders JOIN (
        SELECT holder_id, category AS section FROM categories WHERE amount > 0 AND category <> 'retro'
        UNION ALL SELECT holder_id, 'summary' FROM holders WHERE grand_total > 0
    ) USING (holder_id)""",
)

STATEMENT_SUMMARY_ROWS = query(
    STORED_RECORDS_CTE,
    f"""
    SELECT holder_id, row_number() OVER (PARTITION BY holder_id ORDER BY place)::INT AS row_no, kind,
        col1, col2, col3
    FROM (
        SELECT holder_id, 0 AS place, 'heading' AS kind, 'NOME DO CONVÊNIO' AS col1,
            'C N P J / C P F' AS col2, 'VALOR' AS col3
        FROM holders
        UNION ALL
        SELECT holder_id, list_position(['dental', 'consult', 'premium', 'annual'], category), 'line',
            {_cell("left(label, 45)")}, {_cell("company_id")}, {_format_money_sql("amount")}
        FROM categories LEFT JOIN providers USING (category) WHERE amount > 0 AND category <> 'retro'
        UNION ALL
        SELECT holder_id, 5, 'total', 'TOTAL DE GASTOS', '', {_format_money_sql("grand_total")} FROM holders
    ) WHERE holder_id IN (SELECT holder_id FROM holders WHERE grand_total > 0)""",
)

STATEMENT_DETAIL_ROWS = query(
    STORED_RECORDS_CTE,
    "paged AS (FROM categories LEFT JOIN providers USING (category) WHERE amount > 0 AND category <> 'retro')",
    f"""
    SELECT holder_id, category AS section, 1 AS row_no, 'heading' AS kind, {_cell("heading")} AS col1,
        CASE category WHEN 'consult' THEN 'CÓDIGO FAMÍLIA' WHEN 'premium' THEN 'CÓDIGO CARTÃO'
            ELSE 'CPF' END AS col2,
        'VALOR R$' AS col3
    FROM paged
    UNION ALL
    SELECT holder_id, category, (line_no + 1)::INT, 'line', {_cell("left(line.name, 45)")},
        CASE category WHEN 'consult' THEN {_cell("left(line.ref, 15)")}
            WHEN 'premium' THEN {_cell("left(line.ref, 18)")} ELSE {_cell(format_tax_id("line.ref"))} END,
        {_format_money_sql("line.amount")}
    FROM paged JOIN lines USING (holder_id, category)
    UNION ALL
    SELECT holder_id, category, (len(entries) + 2)::INT, 'total', 'TOTAL DE GASTOS', '', {_format_money_sql("amount")}
    FROM paged""",
)

STATEMENT_FILE_NAMES = f"""
    SELECT *, if(count(*) OVER (PARTITION BY plain_name) > 1, name_with_id, plain_name) AS file_name
    FROM (
        SELECT holder_id, stem || '_IR2024.txt' AS plain_name,
            stem || '_' || translate(holder_id, '.-/', '') || '_IR2024.txt' AS name_with_id
        FROM (SELECT holder_id, {sanitize_file_stem("holder_name")} AS stem FROM prior_records)
    )"""

REPRINT_STATEMENTS = query(
    STORED_RECORDS_CTE,
    manifest(2024),
    "SELECT * EXCLUDE (holder_name, grand_total) FROM manifest",
)

TYPESET_STATEMENT_PDFS = query(
    STORED_RECORDS_CTE,
    manifest(2024),
    """
    sections AS (
        SELECT holder_id, category AS section, n + 2 AS n_rows FROM printed WHERE has_page
        UNION ALL SELECT holder_id, 'summary', pages + 1 FROM sized WHERE grand_total > 0
    ), papers AS (
        SELECT holder_id, count(t.section) = count(*) AS is_stocked, sum(ceil(n_rows / 20)) AS leaves
        FROM sections LEFT JOIN record_sponsors USING (holder_id)
        LEFT JOIN statement_templates t USING (sponsor_id, section)
        GROUP BY holder_id
    )""",
    """
    SELECT holder_id, if(status = 'generated' AND NOT is_stocked, 'error_no_template', status) AS status,
        if(is_made, regexp_replace(file_name, 'txt$', 'pdf'), NULL) AS file_name, if(is_made, pages, 0) AS pages,
        if(is_made, table_rows, 0) AS table_rows, if(is_made, leaves, 0)::INT AS pdf_pages
    FROM (SELECT *, status = 'generated' AND is_stocked AS is_made FROM manifest LEFT JOIN papers USING (holder_id))""",
)

ANNUAL_STATEMENTS = query(
    build_consolidation_ctes(), manifest(2025), "SELECT * FROM manifest"
)

VERIFY_STATEMENT_FOLDER = f"""
    SELECT holder_id, 'statements/' || left(md5(holder_id), 2) || '/' || file_name AS path, 'intact' AS finding
    FROM ({ANNUAL_STATEMENTS}) WHERE status = 'generated'"""

STATEMENTS_FOR_CHOSEN_SHEETS = query(
    build_consolidation_ctes(
        "(FROM health_ledger WHERE sheet = 'OUT 2025')",
        "(FROM dental_ledger WHERE sheet = 'OUT 2025')",
        "(FROM annual_ledger WHERE false)",
    ),
    manifest(2026, ids_in_names=False),
    "SELECT * FROM manifest",
)

STATEMENT_RUN_SUMMARY = query(
    build_consolidation_ctes(),
    manifest(2025),
    """
    SELECT count(*) AS holders, count(*) FILTER (status = 'generated') AS generated,
        count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status LIKE 'error%') AS errors,
        (SELECT count(*) FROM issues) AS issues, NOT EXISTS (FROM issues) AS validation_ok,
        (errors > 0)::INT AS exit_code
    FROM manifest""",
)

STATEMENT_CONTENT = """
    SELECT manifest.*, (
        holders, (SELECT list(l ORDER BY category, line_no) FROM lines l WHERE l.holder_id = holders.holder_id)
    ) AS content
    FROM manifest JOIN holders USING (holder_id)"""

REISSUE_STATEMENTS = query(
    CORRECTED_LEDGER_CTES,
    f"earlier AS ({query(build_consolidation_ctes(), manifest(2025), STATEMENT_CONTENT)})",
    f"later AS ({query(build_consolidation_ctes('merged'), manifest(2025), STATEMENT_CONTENT)})",
    """
    SELECT * EXCLUDE (content) FROM (FROM later EXCEPT FROM earlier) WHERE status <> 'skipped'
    UNION ALL
    SELECT * EXCLUDE (content) REPLACE ('withdrawn' AS status)
    FROM earlier ANTI JOIN later USING (file_name) WHERE status = 'generated'""",
)

CHECK_LEDGER_SHEETS = """
    WITH present AS (
        SELECT plan_kind, workbook_id, list(sheet) AS sheets
        FROM (
            SELECT 'health' AS plan_kind, workbook_id, sheet FROM health_ledger
            UNION SELECT 'dental', workbook_id, sheet FROM dental_ledger
            UNION SELECT 'annual', workbook_id, sheet FROM annual_ledger
        ) GROUP BY ALL
    ), asked AS (
        SELECT run_name, workbook_id, plan_kind, sheets,
            CASE WHEN plan_kind = 'annual' THEN [] WHEN run_name = 'override' THEN ['OUT 2025']
                WHEN len(sheet_list) > 0 THEN sheet_list
                ELSE [m || ' 2025' FOR m IN string_split('JAN FEV MAR ABR MAI JUN JUL AGO SET OUT NOV DEZ', ' ')]
            END AS wanted
        FROM (SELECT *, unnest(['configured', 'override']) AS run_name FROM workbooks)
        LEFT JOIN present USING (plan_kind, workbook_id)
        WHERE sent_as = 'ledger' AND plan_kind IN ('health', 'dental', 'annual')
    ), checked AS (
        SELECT *, [name FOR name IN wanted IF NOT coalesce(list_contains(sheets, name), false)] AS missing_sheets,
            CASE WHEN sheets IS NULL THEN 'absent' WHEN list_count(wanted) > list_unique(wanted) THEN 'sheet_twice'
                WHEN len(missing_sheets) > 0 THEN 'sheet_missing' ELSE 'ok' END AS status
        FROM asked
    )
    SELECT run_name, workbook_id, plan_kind, status, missing_sheets,
        bool_and(status = 'ok') OVER (PARTITION BY run_name) AS run_ok
    FROM checked"""

FULL_YEAR_SHEETS = "[m || ' 2025' FOR m IN string_split('JAN FEV MAR ABR MAI JUN JUL AGO SET OUT NOV DEZ', ' ')]"

SHORT_STATEMENTS = query(
    f"year_health AS (FROM health_ledger WHERE list_contains({FULL_YEAR_SHEETS}, sheet))",
    f"year_dental AS (FROM dental_ledger WHERE list_contains({FULL_YEAR_SHEETS}, sheet))",
    build_consolidation_ctes("year_health", "year_dental"),
    f"""
    lacking AS (
        SELECT workbook_id, plan_kind, [it FOR it IN {FULL_YEAR_SHEETS} IF NOT list_contains(sheets, it)] AS missing_sheets
        FROM workbooks JOIN (
            SELECT 'health' AS plan_kind, workbook_id, list(DISTINCT sheet) AS sheets FROM year_health GROUP BY ALL
            UNION ALL SELECT 'dental', workbook_id, list(DISTINCT sheet) FROM year_dental GROUP BY ALL
        ) USING (workbook_id, plan_kind)
        WHERE sent_as = 'ledger' AND len(sheets) < 12
    )""",
    """
    SELECT holder_id, workbook_id, plan_kind, missing_sheets, count(DISTINCT sheet_idx) AS billed_sheets,
        sum(amount)::DECIMAL(28,6) AS amount
    FROM (
        SELECT 'health' AS plan_kind, holder_id, workbook_id, sheet_idx, consult + premium AS amount FROM counted
        UNION ALL SELECT 'dental', holder_id, workbook_id, sheet_idx, amount FROM matched_lines
    ) JOIN lacking USING (workbook_id, plan_kind)
    GROUP BY ALL""",
)
