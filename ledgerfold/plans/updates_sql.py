"""DuckDB SQL equivalents of the `updates` queries, computing the final results from full tables in one batch."""

from ledgerfold.plans.shared_sql import (
    BILLED_AMOUNT,
    POSITION_COLUMNS,
    build_dental_ctes,
    build_health_ctes,
    query,
    strip_whitespace,
    total,
)

_VALUE_COLUMNS = "sheet, name, tax_id, relationship, family_code, card, premium, consult, retro, retro_rn"

CORRECTED_LEDGER_CTES = f"""
    latest AS (
        SELECT DISTINCT {POSITION_COLUMNS}, revision, {_VALUE_COLUMNS} FROM health_reissues
        QUALIFY revision = max(revision) OVER (PARTITION BY workbook_id, sheet_idx)
    ), merged AS (
        SELECT * FROM latest
        UNION ALL
        SELECT {POSITION_COLUMNS}, 0, {_VALUE_COLUMNS} FROM health_ledger ANTI JOIN latest USING (workbook_id, sheet_idx)
    )"""

MERGE_REISSUED_SHEETS = query(CORRECTED_LEDGER_CTES, "SELECT * FROM merged")

RESTATED_HOLDERS = query(
    CORRECTED_LEDGER_CTES,
    f"""
    SELECT holder_id,
        CASE WHEN o.holder_id IS NULL THEN 'added' WHEN n.holder_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        o.total_consult AS old_consult, n.total_consult AS new_consult,
        o.total_premium AS old_premium, n.total_premium AS new_premium
    FROM ({query(build_health_ctes(), "FROM health_holders")}) o
    FULL JOIN ({query(build_health_ctes("merged"), "FROM health_holders")}) n USING (holder_id)
    WHERE o.total_consult IS DISTINCT FROM n.total_consult OR o.total_premium IS DISTINCT FROM n.total_premium""",
)

DENTAL_FAMILY_TOTALS = query(
    build_dental_ctes(),
    f"""
    SELECT section_name, section_id, count(*) AS n_lines, {total("amount")} AS amount
    FROM dental_lines GROUP BY ALL""",
)

DAILY_INTAKE = f"""
    SELECT sponsor_id, make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n_rows,
        count(*) FILTER (NOT usable) AS unusable, {total(BILLED_AMOUNT, "usable")} AS amount
    FROM (
        SELECT *, name IS NOT NULL AND tax_id IS NOT NULL AND {strip_whitespace("family_code")} <> '' AS usable
        FROM health_ledger
    ) JOIN workbooks USING (workbook_id) GROUP BY ALL"""

LATEST_REISSUES = query(
    CORRECTED_LEDGER_CTES,
    f"""
    SELECT workbook_id, sheet_idx, revision, revisions, count(*) AS n_rows, {total(BILLED_AMOUNT)} AS amount
    FROM latest JOIN (
        SELECT workbook_id, sheet_idx, count(DISTINCT revision) AS revisions FROM health_reissues GROUP BY ALL
    ) USING (workbook_id, sheet_idx) GROUP BY ALL""",
)
