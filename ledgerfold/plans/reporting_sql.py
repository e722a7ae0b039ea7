"""DuckDB reference SQL for the `reporting` queries, including exact baselines for the approximate ones."""

from ledgerfold.plans.shared_sql import (
    MONTH_COLUMNS,
    MONTHLY_SUMS,
    POSITION_COLUMNS,
    clean_tax_id,
    build_consolidation_ctes,
    build_dental_ctes,
    build_health_ctes,
    is_personal_tax_id,
    parse_month,
    query,
    build_report_ctes,
    total,
    upper,
)

NUMBERED_REPORT = f"""
    SELECT family_key,
        row_number() OVER (PARTITION BY family_key ORDER BY is_separator, name_key, tax_id)::INT AS pos,
        is_separator, name, tax_id, {MONTH_COLUMNS}, total
    FROM report"""

DENTAL_REPORT = query(build_dental_ctes(), build_report_ctes(), NUMBERED_REPORT)

DENTAL_REPORT_SUMMARY = query(
    build_dental_ctes(),
    build_report_ctes(),
    """
    SELECT count(*) AS beneficiaries, count(DISTINCT family_key) AS families,
        count(DISTINCT nullif(tax_id, '')) AS distinct_ids, count(*) FILTER (tax_id = '') AS without_id,
        coalesce(sum(total), 0)::DECIMAL(28,2) AS amount
    FROM beneficiaries""",
)

HEALTH_MONTHLY_REPORT = query(
    build_health_ctes(),
    f"""
    SELECT holder_id, tax_id, {upper("c.name")} AS name_key, first(c.name ORDER BY {POSITION_COLUMNS}) AS name,
        {MONTHLY_SUMS}
    FROM (SELECT *, {parse_month("sheet")} AS month, consult + premium AS amount FROM counted) c
    WHERE month > 0 GROUP BY ALL""",
)

_HOLDER_TOTALS_CTE = """
    holder_totals AS (
        SELECT category, amount FROM holders, (
            VALUES ('consult', total_consult), ('premium', total_premium), ('dental', total_dental),
                ('annual', total_annual), ('all', grand_total)
        ) c(category, amount)
    )"""

PROVIDER_TOTALS = query(
    build_consolidation_ctes(),
    _HOLDER_TOTALS_CTE,
    f"""
    SELECT category, coalesce(label, '') AS label, coalesce(company_id, '') AS company_id,
        count(*) FILTER (amount > 0) AS holders, {total("amount", "amount > 0")} AS declared,
        {total("amount", "amount < 0")} AS credits
    FROM (SELECT unnest(['dental', 'consult', 'premium', 'annual']) AS category)
    LEFT JOIN providers USING (category) LEFT JOIN holder_totals USING (category)
    GROUP BY ALL""",
)

BILLING_ROLLUP = query(
    build_health_ctes(),
    build_dental_ctes(),
    f"""
    SELECT sponsor_id, category, month, count(*) AS charges, {total("amount")} AS amount
    FROM (
        SELECT *, {parse_month("sheet")} AS month FROM (
            SELECT workbook_id, sheet, 'consult' AS category, consult AS amount FROM counted
            UNION ALL SELECT workbook_id, sheet, 'premium', premium FROM counted
            UNION ALL SELECT workbook_id, sheet, 'dental', amount FROM dental_lines
        ) WHERE amount <> 0
    ) JOIN workbooks USING (workbook_id)
    GROUP BY ROLLUP (sponsor_id, category, month) HAVING count(*) > 0""",
)

TOP_SPENDERS = query(
    build_health_ctes(),
    f"""
    SELECT sponsor_id, row_number() OVER (PARTITION BY sponsor_id ORDER BY amount DESC, holder_id)::INT AS place,
        holder_id, amount, amount::DOUBLE / (sum(amount) OVER (PARTITION BY sponsor_id))::DOUBLE AS share
    FROM (
        SELECT sponsor_id, holder_id, {total("consult + premium")} AS amount
        FROM counted JOIN workbooks USING (workbook_id) GROUP BY ALL
    ) WHERE amount > 0 QUALIFY place <= 10""",
)

YEAR_OVER_YEAR = query(
    build_consolidation_ctes(),
    """
    SELECT holder_id,
        CASE WHEN prior_total IS NULL THEN 'new' WHEN grand_total IS NULL THEN 'gone' ELSE 'both' END AS presence,
        prior_total, grand_total AS current_total,
        (coalesce(grand_total, 0) - coalesce(prior_total, 0))::DECIMAL(28,6) AS difference,
        if(presence = 'both' AND prior_total > 0, difference::DOUBLE / prior_total::DOUBLE, NULL) AS growth
    FROM holders FULL JOIN (
        SELECT holder_id,
            list_sum([0, total_consult, total_premium, total_retro, total_dental, total_annual])::DECIMAL(28,6)
                AS prior_total
        FROM prior_records
    ) USING (holder_id)""",
)

COVERAGE_SPELLS = f"""
    SELECT member_id, min(month) AS first_month, max(month) AS last_month, {total("premium")} AS premium
    FROM (
        SELECT *, month - dense_rank() OVER (PARTITION BY member_id ORDER BY month) AS spell
        FROM (SELECT {clean_tax_id("tax_id")} AS member_id, {parse_month("sheet")} AS month, premium FROM health_ledger)
        WHERE premium > 0 AND month > 0 AND {is_personal_tax_id("member_id")}
    ) GROUP BY member_id, spell"""

EXACT_COVERED_LIVES = f"""
    SELECT coalesce(source, 'any') AS ledger, coalesce(m, 0) AS month, count(*) AS n_rows,
        count(DISTINCT id) AS lives
    FROM (
        SELECT source, {clean_tax_id("tax_id")} AS id, {parse_month("sheet")} AS m FROM (
            SELECT 'health' AS source, tax_id, sheet FROM health_ledger
            UNION ALL SELECT 'dental', tax_id, sheet FROM dental_ledger
        )
    ) WHERE id <> '' AND m > 0 GROUP BY CUBE (source, m) HAVING count(*) > 0"""

SORTED_POSITIVE_TOTALS = query(
    build_consolidation_ctes(),
    _HOLDER_TOTALS_CTE,
    "SELECT category, list(amount ORDER BY amount) AS totals FROM holder_totals WHERE amount > 0 GROUP BY ALL",
)
