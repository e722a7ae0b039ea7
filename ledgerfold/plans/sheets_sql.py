"""DuckDB reference SQL for the `sheets` queries."""

from ledgerfold.plans.shared_sql import (
    MONTHS,
    POSITION_COLUMNS,
    build_annual_ctes,
    clean_tax_id,
    build_consolidation_ctes,
    build_dental_ctes,
    folded,
    build_health_ctes,
    normalize_name,
    query,
    strip_whitespace,
    total,
)


def _parse_amount(cell: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""(CASE WHEN coalesce({cell}, '') = '' THEN 0
        WHEN regexp_full_match({strip_whitespace(cell)}, '{number_pattern}')
        THEN try_cast({strip_whitespace(cell)} AS DECIMAL(18,6)) END)"""


_REQUESTS_CTES = f"""
    lists AS (
        SELECT workbook_id, plan_kind,
            CASE WHEN plan_kind = 'annual' THEN [
                (SELECT first(sheet ORDER BY sheet_no, sheet) FROM sheet_rows s WHERE s.workbook_id = w.workbook_id)
            ] WHEN len(sheet_list) > 0 THEN sheet_list ELSE [m || ' 2025' FOR m IN {MONTHS}] END AS wanted
        FROM workbooks w WHERE sent_as = 'cells' AND plan_kind IN ('health', 'dental', 'annual')
    ), requests AS (
        SELECT workbook_id, sheet_idx::INT AS sheet_idx, sheet, plan_kind, coalesce(n, 0) AS n_rows,
            CASE WHEN count(sheet) OVER (PARTITION BY workbook_id, sheet) > 1 THEN 'twice'
                WHEN n IS NULL THEN 'missing' ELSE 'ok' END AS status
        FROM (SELECT *, unnest(wanted) AS sheet, unnest(range(len(wanted))) AS sheet_idx FROM lists)
        LEFT JOIN (SELECT workbook_id, sheet, count(*) AS n FROM sheet_rows GROUP BY ALL)
            USING (workbook_id, sheet)
    )"""

_HEADERS_CTES = f"""
    layouts(plan_kind, candidates, required) AS (
        VALUES ('health', [1, 0, 2, 3, 4], ['NOME', 'CPF', 'DEPENDENCIA', 'MENSALIDADE', 'CONSULTA']),
            ('dental', [18, 0, 1, 2, 3, 4, 5, 10, 15],
                ['id do usuario', 'nome do usuario', 'parentesco', 'cpf', 'mensalidade']),
            ('annual', [1], ['NOME', 'CPF', 'TOTAL'])
    ), fields(plan_kind, field, title) AS (
        VALUES ('health', 'name', 'NOME'), ('health', 'tax_id', 'CPF'),
            ('health', 'relationship', 'DEPENDENCIA'), ('health', 'premium', 'MENSALIDADE'),
            ('health', 'consult', 'CONSULTA'), ('health', 'card', 'CARTEIRA'),
            ('health', 'retro', 'RETROATIVO'), ('health', 'retro_rn', 'RETROATIVO RN'),
            ('health', 'family_code', NULL), ('dental', 'user_id', 'id do usuario'),
            ('dental', 'name', 'nome do usuario'), ('dental', 'relationship', 'parentesco'),
            ('dental', 'tax_id', 'cpf'), ('dental', 'amount', 'mensalidade'), ('annual', 'name', 'NOME'),
            ('annual', 'tax_id', 'CPF'), ('annual', 'amount', 'TOTAL')
    ), tried AS (
        SELECT workbook_id, sheet, plan_kind, row_idx, cells, list_position(candidates, row_idx) AS priority,
            [if(plan_kind = 'dental', {folded("c")}, {normalize_name("c")}) FOR c IN coalesce(cells, [])] AS titles,
            [r FOR r IN required IF NOT list_contains(titles, r)] AS lacking
        FROM (
            SELECT *, unnest(candidates)::BIGINT AS row_idx
            FROM (SELECT DISTINCT workbook_id, sheet FROM sheet_rows)
            JOIN workbooks USING (workbook_id) JOIN layouts USING (plan_kind)
        ) LEFT JOIN sheet_rows USING (workbook_id, sheet, row_idx)
    ), headers AS (
        SELECT *, if(len(lacking) = 0, row_idx, NULL) AS header_row FROM tried
        QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY len(lacking), priority) = 1
    ), mapped AS (
        SELECT workbook_id, sheet, field, header_row,
            if(field = 'family_code', list_position([contains({folded("c")}, 'familia') FOR c IN cells], true),
                list_position(titles, title)) - 1 AS col_idx,
            cells[col_idx + 1] AS header
        FROM headers JOIN fields USING (plan_kind) WHERE header_row IS NOT NULL
    )"""

_AMOUNT_FIELDS = ("premium", "consult", "retro", "retro_rn", "amount")
_FIELDS = (
    "user_id",
    "name",
    "tax_id",
    "relationship",
    "family_code",
    "card",
    *_AMOUNT_FIELDS,
)

_MAPPED_ROWS_CTES = f"""{_REQUESTS_CTES}, {_HEADERS_CTES},
    requested_fields AS (
        SELECT *, bool_or(field = 'family_code' AND col_idx IS NOT NULL) OVER (PARTITION BY workbook_id) AS coded
        FROM (SELECT workbook_id, sheet, plan_kind, min(sheet_idx) AS sheet_idx FROM requests GROUP BY ALL)
        JOIN mapped USING (workbook_id, sheet)
    ), bound_cells AS (
        SELECT {POSITION_COLUMNS}, sheet, plan_kind, field, coded,
            CASE WHEN col_idx IS NOT NULL THEN cells[col_idx + 1] WHEN field = 'card' THEN ''
                WHEN field LIKE 'retro%' THEN '0' END AS cell
        FROM requested_fields JOIN sheet_rows USING (workbook_id, sheet)
        WHERE row_idx > header_row
    ), bound AS (
        SELECT * REPLACE (if(coded, family_code, {clean_tax_id("tax_id")}) AS family_code)
        FROM (
            SELECT {POSITION_COLUMNS}, sheet, plan_kind, coded,
                {", ".join(f"max(cell) FILTER (field = '{field}') AS {field}" for field in _FIELDS)}
            FROM bound_cells GROUP BY ALL
        )
    )"""

VALIDATED_SHEETS_CTES = f"""{_MAPPED_ROWS_CTES},
    typed AS (
        SELECT * REPLACE ({", ".join(f"{_parse_amount(field)} AS {field}" for field in _AMOUNT_FIELDS)}) FROM bound
    ), needed AS (
        FROM ({query(build_health_ctes("(FROM typed WHERE plan_kind = 'health')"), f"SELECT {POSITION_COLUMNS} FROM counted")})
        UNION ALL
        FROM ({query(build_dental_ctes("(FROM typed WHERE plan_kind = 'dental')"), f"SELECT {POSITION_COLUMNS} FROM dental_lines")})
        UNION ALL
        SELECT {POSITION_COLUMNS} FROM typed WHERE plan_kind = 'annual'
    ), unreadable AS (
        SELECT workbook_id, sheet, row_idx, field, cell AS raw_text, fatal IS NOT NULL AS fatal
        FROM bound_cells LEFT JOIN (SELECT *, true AS fatal FROM needed) USING ({POSITION_COLUMNS})
        WHERE field IN {_AMOUNT_FIELDS} AND {_parse_amount("cell")} IS NULL
    ), faults AS (
        SELECT workbook_id, plan_kind, sheet_idx, sheet,
            CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM sheet_rows) THEN 1
                WHEN status = 'twice' THEN 2 WHEN status = 'missing' THEN 3 WHEN header_row IS NULL THEN 4
                WHEN fatal THEN 5 ELSE 6 END AS fault
        FROM requests
        LEFT JOIN (SELECT workbook_id, sheet, header_row FROM headers) USING (workbook_id, sheet)
        LEFT JOIN (SELECT workbook_id, sheet, bool_or(fatal) AS fatal FROM unreadable GROUP BY ALL)
            USING (workbook_id, sheet)
    ), verdicts AS (
        SELECT workbook_id, plan_kind,
            ['absent', 'sheet_twice', 'sheet_missing', 'columns_missing', 'bad_amount', 'ok'][fault] AS status,
            if(fault BETWEEN 2 AND 5, sheet, NULL) AS sheet
        FROM faults QUALIFY row_number() OVER (PARTITION BY workbook_id ORDER BY fault, sheet_idx) = 1
    ), accepted AS (
        SELECT * FROM typed WHERE workbook_id IN (SELECT workbook_id FROM verdicts WHERE status = 'ok')
    )"""

ACCEPTED_ROWS_BY_KIND = {
    kind: f"(FROM accepted WHERE plan_kind = '{kind}')"
    for kind in ("health", "dental", "annual")
}
CONSOLIDATED_SHEETS_CTES = f"{VALIDATED_SHEETS_CTES}, {build_consolidation_ctes(*ACCEPTED_ROWS_BY_KIND.values())}"

SELECT_SHEETS = query(_REQUESTS_CTES, "SELECT * EXCLUDE (plan_kind) FROM requests")

DETECT_HEADERS = query(
    _HEADERS_CTES,
    "SELECT workbook_id, sheet, header_row, coalesce(array_to_string(lacking, ','), '') AS missing FROM headers",
)

MAP_COLUMNS = query(_HEADERS_CTES, "SELECT * EXCLUDE (header_row) FROM mapped")

DETECT_LAYOUT_CHANGES = query(
    _REQUESTS_CTES,
    _HEADERS_CTES,
    """
    SELECT workbook_id, sheet_idx, field,
        CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'moved' END AS change,
        old_pos, new_pos
    FROM (
        SELECT *, lag(new_pos) OVER w AS old_pos, row_number() OVER w AS place
        FROM requests JOIN (
            SELECT workbook_id, sheet, field, col_idx AS new_pos FROM mapped
            UNION SELECT workbook_id, sheet, 'header', header_row::INT FROM mapped
        ) USING (workbook_id, sheet)
        WHERE status = 'ok'
        WINDOW w AS (PARTITION BY workbook_id, field ORDER BY sheet_idx)
    ) WHERE place > 1 AND old_pos IS DISTINCT FROM new_pos""",
)

LOAD_HEALTH_SHEETS = query(
    VALIDATED_SHEETS_CTES,
    """
    SELECT * EXCLUDE (plan_kind, coded, user_id, amount) FROM bound
    WHERE plan_kind = 'health'
        AND workbook_id IN (SELECT workbook_id FROM verdicts WHERE status IN ('ok', 'bad_amount'))""",
)

LOAD_DENTAL_SHEETS = query(
    VALIDATED_SHEETS_CTES,
    build_dental_ctes(ACCEPTED_ROWS_BY_KIND["dental"]),
    "SELECT * EXCLUDE (marker_row) FROM dental_lines",
)

LOAD_ANNUAL_SHEETS = query(
    VALIDATED_SHEETS_CTES,
    build_annual_ctes(ACCEPTED_ROWS_BY_KIND["annual"]),
    "SELECT * EXCLUDE (sheet_idx) FROM annual_rows",
)

FIND_UNREADABLE_AMOUNTS = query(VALIDATED_SHEETS_CTES, "SELECT * FROM unreadable")

CHECK_WORKBOOKS = query(VALIDATED_SHEETS_CTES, "SELECT * FROM verdicts")

LAND_SHEET_LEDGERS = query(
    CONSOLIDATED_SHEETS_CTES,
    f"""
    SELECT workbook_id, sheet_idx, plan_kind, count(*) AS n_rows, {total("amount")} AS amount
    FROM (
        SELECT workbook_id, sheet_idx, plan_kind, list_sum([premium, consult, retro, retro_rn]) AS amount
        FROM {ACCEPTED_ROWS_BY_KIND["health"]}
        UNION ALL SELECT workbook_id, sheet_idx, 'dental', amount FROM dental_lines
        UNION ALL SELECT workbook_id, sheet_idx, 'annual', amount FROM annual_rows
    ) GROUP BY ALL""",
)

CONSOLIDATE_FROM_SHEETS = query(CONSOLIDATED_SHEETS_CTES, "SELECT * FROM holders")
