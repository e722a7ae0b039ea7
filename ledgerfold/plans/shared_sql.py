"""DuckDB expressions and common table expressions (CTEs) shared by the `*_sql` modules.

The SQL favors clarity over scalability, using plain window functions and nested loops. It shares no code
with the operators, so it can serve as an independent reference implementation for validating them.
"""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\p{Z}"
MONTHS = "['JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ']"
POSITION_COLUMNS = "workbook_id, sheet_idx, row_idx"
NET_PREMIUM = (
    "(coalesce(premium, 0)::DECIMAL(28,6) + coalesce(retro, 0) + coalesce(retro_rn, 0))"
)
BILLED_AMOUNT = f"({NET_PREMIUM} + coalesce(consult, 0))"


def query(*parts: str) -> str:
    """Build a SQL statement from CTE definitions followed by a final SELECT."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {final_select}"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'ss'))"


def normalize_name(text: str) -> str:
    return upper(strip_whitespace(text))


def folded(text: str) -> str:
    """Normalize case, accents and whitespace. Exact for Western European Latin letters; DuckDB has no NFKD."""
    return f"trim(regexp_replace(lower({upper(f'strip_accents({text})')}), '[{WHITESPACE_CHARS}]+', ' ', 'g'))"


def clean_tax_id(text: str) -> str:
    digits = rf"regexp_replace({text}, '\P{{Nd}}', '', 'g')"
    return f"(CASE WHEN length({digits}) = 11 THEN {digits} ELSE '' END)"


def is_personal_tax_id(cleaned_tax_id: str) -> str:
    return f"({cleaned_tax_id} <> repeat(left({cleaned_tax_id}, 1), 11))"


def format_tax_id(text: str) -> str:
    return rf"regexp_replace({text}, '(?s)^(...)(...)(...)(..)$', '\1.\2.\3-\4')"


def parse_month(sheet: str) -> str:
    first_token = (
        f"string_split_regex({normalize_name(sheet)}, '[{WHITESPACE_CHARS}]')[1]"
    )
    return f"coalesce(list_position({MONTHS}, regexp_replace({first_token}, '[^A-Z]', '', 'g')), 0)"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,6)"


def round_to_cents(amount: str) -> str:
    """Round half to even in exact arithmetic. A cast rounds ties away from zero, so truncate ties after an even cent."""
    return f"(CASE WHEN abs({amount}) % 0.02 = 0.005 THEN trunc({amount}, 2) ELSE {amount} END)::DECIMAL(28,2)"


MONTHLY_SUMS = ", ".join(
    [
        f"{round_to_cents(total('amount', f'month = {month}'))} AS m{month:02d}"
        for month in range(1, 13)
    ]
    + [f"{round_to_cents(total('amount'))} AS total"]
)
MONTH_COLUMNS = ", ".join(f"m{month:02d}" for month in range(1, 13))


def build_health_ctes(source: str = "health_ledger") -> str:
    """Build the `elected`, `counted`, `family_months` and `health_holders` CTEs."""
    return f"""
    members AS (
        SELECT {POSITION_COLUMNS}, sheet, {strip_whitespace("name")} AS name, {clean_tax_id("tax_id")} AS tax_id,
            {normalize_name("relationship")} = 'TITULAR' AS marked, {strip_whitespace("family_code")} AS family_code,
            {strip_whitespace("card")} AS card, coalesce(consult, 0) AS consult, {NET_PREMIUM} AS premium
        FROM {source} s
        WHERE s.name IS NOT NULL AND s.tax_id IS NOT NULL AND {strip_whitespace("s.family_code")} <> ''
    ), elected AS (
        SELECT *, first_value(tax_id) OVER w AS holder_id, first_value(name) OVER w AS holder_name,
            first_value(row_idx) OVER w AS holder_row, first_value(marked) OVER w AS by_role,
            min(row_idx) OVER (PARTITION BY workbook_id, sheet_idx, family_code) AS first_row
        FROM members
        WINDOW w AS (PARTITION BY workbook_id, sheet_idx, family_code ORDER BY marked DESC, row_idx)
    ), counted AS (
        SELECT * FROM elected WHERE holder_id <> ''
    ), family_months AS (
        SELECT workbook_id, sheet_idx, family_code, first_row, holder_row, holder_id, holder_name, by_role,
            count(*) AS members, {total("consult")} AS consult, {total("premium")} AS premium
        FROM counted GROUP BY ALL
    ), health_holders AS (
        SELECT holder_id, first(holder_name ORDER BY workbook_id, sheet_idx, first_row) AS holder_name,
            count(*) AS family_months, {total("consult")} AS total_consult,
            {total("premium")} AS total_premium
        FROM family_months GROUP BY holder_id
    )"""


def build_dental_ctes(source: str = "dental_ledger") -> str:
    """Build the `markers`, `dental_rows` (with each row's exclusion reason in `fate`) and `dental_lines` CTEs."""
    marker_suffix = strip_whitespace(
        "regexp_extract(user_id, '(?s)Usuário Responsável:(.*)', 1)"
    )
    return f"""
    markers AS (
        SELECT {POSITION_COLUMNS}, {normalize_name("string_split(rest, ' - CPF:')[1]")} AS section_name,
            {clean_tax_id("regexp_extract(rest, '(?s) - CPF:(.*)', 1)")} AS section_id
        FROM (SELECT *, {marker_suffix} AS rest FROM {source} WHERE contains(user_id, 'Usuário Responsável:'))
    ), dental_rows AS (
        SELECT d.workbook_id, d.sheet_idx, d.row_idx, d.sheet, m.row_idx AS marker_row, section_name,
            section_id, {strip_whitespace("d.name")} AS name, {clean_tax_id("d.tax_id")} AS tax_id,
            coalesce(d.amount, 0) AS amount,
            CASE WHEN m.row_idx = d.row_idx THEN 'marker' WHEN m.row_idx IS NULL THEN 'no_section'
                WHEN {strip_whitespace("d.name")} = '' THEN 'no_name'
                WHEN {normalize_name("d.relationship")} = 'AGREGADO(A)' THEN 'guest' END AS fate
        FROM {source} d ASOF LEFT JOIN markers m
            ON d.workbook_id = m.workbook_id AND d.sheet_idx = m.sheet_idx AND d.row_idx >= m.row_idx
    ), dental_lines AS (
        SELECT * EXCLUDE (fate) FROM dental_rows WHERE fate IS NULL
    )"""


def build_annual_ctes(source: str = "annual_ledger") -> str:
    """Build the `annual_rows` and `annual_holders` CTEs."""
    return f"""
    annual_rows AS (
        SELECT {POSITION_COLUMNS}, sheet, {strip_whitespace("name")} AS name, {clean_tax_id("tax_id")} AS tax_id, amount
        FROM {source} s WHERE {strip_whitespace("s.name")} <> '' AND {clean_tax_id("s.tax_id")} <> '' AND amount > 0
    ), annual_holders AS (
        SELECT tax_id AS holder_id, first(name ORDER BY {POSITION_COLUMNS}) AS holder_name, count(*) AS n_rows,
            count(DISTINCT {upper("name")}) AS name_keys, {total("amount")} AS total_annual
        FROM annual_rows GROUP BY tax_id
    )"""


MATCHED_LINES_CTE = f"""
    matched_lines AS (
        SELECT d.*, h.holder_id FROM dental_lines d
        JOIN health_holders h ON section_id = h.holder_id AND section_name = {upper("h.holder_name")}
    )"""

CHARGES_CTE = f"""
    charges AS (
        SELECT {POSITION_COLUMNS}, first_row, 'consult' AS category, holder_id, name, family_code AS ref,
            consult::DECIMAL(28,6) AS amount
        FROM counted WHERE consult > 0
        UNION ALL
        SELECT {POSITION_COLUMNS}, first_row, 'premium', holder_id, name, card, premium::DECIMAL(28,6)
        FROM counted WHERE premium > 0
    )"""

ISSUES_CTE = f"""
    issues AS (
        SELECT * FROM (
            SELECT holder_id, 'consult' AS category, {total("consult")} AS expected,
                {total("consult", "consult > 0")} AS actual
            FROM counted GROUP BY holder_id
            UNION ALL
            SELECT holder_id, 'premium', {total("premium")}, {total("premium", "premium > 0")}
            FROM counted GROUP BY holder_id
        ) WHERE abs(expected - actual) > 0.01
    )"""


def build_consolidation_ctes(
    health_source: str = "health_ledger",
    dental_source: str = "dental_ledger",
    annual_source: str = "annual_ledger",
) -> str:
    """Build all the CTEs defined above, plus `holders` and `lines`."""
    return f"""{build_health_ctes(health_source)}, {build_dental_ctes(dental_source)}, {build_annual_ctes(annual_source)},
    {MATCHED_LINES_CTE}, {CHARGES_CTE}, {ISSUES_CTE},
    holders AS (
        SELECT *, (total_consult + total_premium + total_dental + total_annual)::DECIMAL(28,6) AS grand_total
        FROM (
            SELECT holder_id, coalesce(h.holder_name, a.holder_name) AS holder_name,
                coalesce(total_consult, 0) AS total_consult, coalesce(total_premium, 0) AS total_premium,
                0::DECIMAL(28,6) AS total_retro,
                (SELECT {total("amount")} FROM matched_lines m WHERE m.holder_id = h.holder_id) AS total_dental,
                coalesce(total_annual, 0) AS total_annual
            FROM health_holders h FULL JOIN annual_holders a USING (holder_id)
        )
    ), visits AS (
        SELECT holder_id, category, name, ref, amount,
            row_number() OVER (ORDER BY workbook_id, sheet_idx, first_row, row_idx) AS visit
        FROM charges
        UNION ALL
        SELECT holder_id, 'dental', name, tax_id, amount, row_number() OVER (ORDER BY {POSITION_COLUMNS})
        FROM matched_lines
        UNION ALL
        SELECT tax_id, 'annual', name, tax_id, amount, row_number() OVER (ORDER BY key_seen, {POSITION_COLUMNS})
        FROM (
            SELECT *, min([{POSITION_COLUMNS}]) OVER (PARTITION BY tax_id, {upper("name")}) AS key_seen
            FROM annual_rows
        )
    ), lines AS (
        SELECT holder_id, category,
            row_number() OVER (PARTITION BY holder_id, category ORDER BY min(visit))::INT AS line_no,
            name, ref, {total("amount")} AS amount
        FROM visits GROUP BY holder_id, category, name, ref
    )"""


def sanitize_file_stem(name: str) -> str:
    sanitized = rf"regexp_replace(coalesce({name}, ''), '[^\p{{L}}\p{{N}}_\-{WHITESPACE_CHARS}]', '', 'g')"
    return f"coalesce(nullif(trim(regexp_replace({sanitized}, '[{WHITESPACE_CHARS}]+', '_', 'g'), '_'), ''), 'Titular')"


def manifest(year: int, ids_in_names: bool = True) -> str:
    """Build the `manifest` CTE from `holders` and `lines`."""
    return f"""
    printed AS (
        SELECT h.holder_id, category,
            (SELECT count(*) FROM lines l WHERE l.holder_id = h.holder_id AND l.category = c.category) AS n,
            amount > 0 AS has_page
        FROM holders h, (
            VALUES ('consult', total_consult), ('premium', total_premium), ('dental', total_dental),
                ('annual', total_annual)
        ) c(category, amount)
    ), sized AS (
        SELECT holder_id, holder_name, grand_total, {sanitize_file_stem("holder_name")} AS stem, sum(n) AS n_lines,
            count(*) FILTER (has_page) + (grand_total > 0)::INT AS pages,
            coalesce(sum(n + 2) FILTER (has_page), 0)
                + CASE WHEN grand_total > 0 THEN 2 + count(*) FILTER (has_page) ELSE 0 END AS table_rows
        FROM holders JOIN printed USING (holder_id) GROUP BY holder_id, holder_name, grand_total
    ), stems AS (
        SELECT holder_id, stem, stem || '_' || translate(holder_id, '.-/', '') AS long_stem,
            {ids_in_names} OR count(*) OVER (PARTITION BY stem) > 1 AS needs_id
        FROM sized WHERE pages > 0
    ), with_id AS (
        SELECT holder_id, long_stem FROM stems WHERE needs_id
        UNION SELECT s.holder_id, s.long_stem FROM stems s JOIN with_id ON s.stem = with_id.long_stem
    ), named AS (
        SELECT *, count(long_stem) OVER (PARTITION BY long_stem ORDER BY holder_id) AS turn,
            coalesce(long_stem, stem) || '_IR{year}' || if(turn > 1, '.' || turn, '') || '.txt' AS file_name
        FROM sized LEFT JOIN with_id USING (holder_id)
    ), manifest AS (
        SELECT holder_id, holder_name, grand_total,
            CASE WHEN grand_total <= 0 AND n_lines = 0 THEN 'skipped' WHEN n.pages = 0 THEN 'error_no_pages'
                WHEN strlen(n.file_name) > 255 THEN 'error_write' ELSE 'generated' END AS status,
            if(status = 'generated', n.file_name, NULL) AS file_name,
            if(status = 'generated', n.pages, 0)::INT AS pages,
            if(status = 'generated', n.table_rows, 0)::BIGINT AS table_rows
        FROM named n
    )"""


def build_report_ctes(source: str = "dental_ledger", scope: str = "0") -> str:
    """Defines `beneficiaries` and `report` from `dental(source)`, one report per value of `scope`."""
    return f"""
    monthless AS (
        SELECT workbook_id FROM {source} WHERE {parse_month("sheet")} = 0
    ), beneficiaries AS (
        SELECT scope, section_name || '|' || section_id AS family_key, false AS is_separator, tax_id,
            {upper("l.name")} AS name_key, first(l.name ORDER BY {POSITION_COLUMNS}) AS name, {MONTHLY_SUMS}
        FROM (SELECT *, {scope} AS scope, {parse_month("sheet")} AS month FROM dental_lines) l
        WHERE amount > 0 AND workbook_id NOT IN (FROM monthless)
        GROUP BY ALL
    ), separators AS (
        SELECT DISTINCT scope, family_key, true AS is_separator
        FROM (SELECT *, {scope} AS scope, section_name || '|' || section_id AS family_key FROM markers)
        WHERE workbook_id NOT IN (FROM monthless)
        QUALIFY family_key < max(family_key) OVER (PARTITION BY scope)
    ), report AS (
        FROM (FROM beneficiaries UNION ALL BY NAME FROM separators)
    )"""
