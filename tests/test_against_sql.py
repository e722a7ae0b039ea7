"""Compare every query expressible in SQL with its reference SQL, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from ledgerfold.plans import (
    auditing,
    auditing_sql,
    issuing,
    issuing_sql,
    ledgers,
    ledgers_sql,
    printing,
    printing_sql,
    reporting,
    reporting_sql,
    sheets,
    sheets_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_rows, run_reference_sql

SQL_BY_QUERY = {
    sheets.select_sheets: sheets_sql.SELECT_SHEETS,
    sheets.detect_headers: sheets_sql.DETECT_HEADERS,
    sheets.map_columns: sheets_sql.MAP_COLUMNS,
    sheets.detect_layout_changes: sheets_sql.DETECT_LAYOUT_CHANGES,
    sheets.load_health_sheets: sheets_sql.LOAD_HEALTH_SHEETS,
    sheets.load_dental_sheets: sheets_sql.LOAD_DENTAL_SHEETS,
    sheets.load_annual_sheets: sheets_sql.LOAD_ANNUAL_SHEETS,
    sheets.find_unreadable_amounts: sheets_sql.FIND_UNREADABLE_AMOUNTS,
    sheets.check_workbooks: sheets_sql.CHECK_WORKBOOKS,
    sheets.land_sheet_ledgers: sheets_sql.LAND_SHEET_LEDGERS,
    sheets.consolidate_from_sheets: sheets_sql.CONSOLIDATE_FROM_SHEETS,
    ledgers.clean_member_keys: ledgers_sql.CLEAN_MEMBER_KEYS,
    ledgers.family_month_totals: ledgers_sql.FAMILY_MONTH_TOTALS,
    ledgers.trace_health_rows: ledgers_sql.TRACE_HEALTH_ROWS,
    ledgers.health_charge_lines: ledgers_sql.HEALTH_CHARGE_LINES,
    ledgers.health_holder_totals: ledgers_sql.HEALTH_HOLDER_TOTALS,
    ledgers.dental_sections: ledgers_sql.DENTAL_SECTIONS,
    ledgers.dental_member_lines: ledgers_sql.DENTAL_MEMBER_LINES,
    ledgers.annual_holder_totals: ledgers_sql.ANNUAL_HOLDER_TOTALS,
    ledgers.consolidate_holders: ledgers_sql.CONSOLIDATE_HOLDERS,
    ledgers.consolidate_lines: ledgers_sql.CONSOLIDATE_LINES,
    ledgers.holder_records: ledgers_sql.HOLDER_RECORDS,
    ledgers.holder_order: ledgers_sql.HOLDER_ORDER,
    printing.audit_totals: printing_sql.AUDIT_TOTALS,
    printing.validate_records: printing_sql.VALIDATE_RECORDS,
    printing.validation_verdict: printing_sql.VALIDATION_VERDICT,
    printing.statement_eligibility: printing_sql.STATEMENT_ELIGIBILITY,
    printing.statement_pages: printing_sql.STATEMENT_PAGES,
    printing.statement_summary_rows: printing_sql.STATEMENT_SUMMARY_ROWS,
    printing.statement_detail_rows: printing_sql.STATEMENT_DETAIL_ROWS,
    printing.statement_file_names: printing_sql.STATEMENT_FILE_NAMES,
    printing.reprint_statements: printing_sql.REPRINT_STATEMENTS,
    printing.typeset_statement_pdfs: printing_sql.TYPESET_STATEMENT_PDFS,
    printing.annual_statements: printing_sql.ANNUAL_STATEMENTS,
    printing.verify_statement_folder: printing_sql.VERIFY_STATEMENT_FOLDER,
    printing.statements_for_chosen_sheets: printing_sql.STATEMENTS_FOR_CHOSEN_SHEETS,
    printing.check_ledger_sheets: printing_sql.CHECK_LEDGER_SHEETS,
    printing.short_statements: printing_sql.SHORT_STATEMENTS,
    printing.reissue_statements: printing_sql.REISSUE_STATEMENTS,
    printing.statement_run_summary: printing_sql.STATEMENT_RUN_SUMMARY,
    issuing.statements_of_complete_sponsors: issuing_sql.STATEMENTS_OF_COMPLETE_SPONSORS,
    issuing.dental_report_of_complete_workbooks: issuing_sql.DENTAL_REPORT_OF_COMPLETE_WORKBOOKS,
    issuing.statement_editions: issuing_sql.STATEMENT_EDITIONS,
    reporting.dental_report: reporting_sql.DENTAL_REPORT,
    reporting.dental_report_summary: reporting_sql.DENTAL_REPORT_SUMMARY,
    reporting.health_monthly_report: reporting_sql.HEALTH_MONTHLY_REPORT,
    reporting.provider_totals: reporting_sql.PROVIDER_TOTALS,
    reporting.billing_rollup: reporting_sql.BILLING_ROLLUP,
    reporting.top_spenders: reporting_sql.TOP_SPENDERS,
    reporting.year_over_year: reporting_sql.YEAR_OVER_YEAR,
    reporting.coverage_spells: reporting_sql.COVERAGE_SPELLS,
    auditing.money_trail: auditing_sql.MONEY_TRAIL,
    auditing.unmatched_dental_sections: auditing_sql.UNMATCHED_DENTAL_SECTIONS,
    auditing.suggest_dental_matches: auditing_sql.SUGGEST_DENTAL_MATCHES,
    auditing.compare_dental_outputs: auditing_sql.COMPARE_DENTAL_OUTPUTS,
    auditing.check_dental_footers: auditing_sql.CHECK_DENTAL_FOOTERS,
    auditing.month_coverage: auditing_sql.MONTH_COVERAGE,
    auditing.repeated_charges: auditing_sql.REPEATED_CHARGES,
    auditing.holder_changes: auditing_sql.HOLDER_CHANGES,
    auditing.explain_mismatches: auditing_sql.EXPLAIN_MISMATCHES,
    auditing.suggest_holder_ids: auditing_sql.SUGGEST_HOLDER_IDS,
    auditing.annual_only_holders: auditing_sql.ANNUAL_ONLY_HOLDERS,
    auditing.members_under_many_holders: auditing_sql.MEMBERS_UNDER_MANY_HOLDERS,
    auditing.link_households: auditing_sql.LINK_HOUSEHOLDS,
    auditing.name_variants: auditing_sql.NAME_VARIANTS,
    updates.merge_reissued_sheets: updates_sql.MERGE_REISSUED_SHEETS,
    updates.restated_holders: updates_sql.RESTATED_HOLDERS,
    updates.upsert_holder_totals: ledgers_sql.HEALTH_HOLDER_TOTALS,
    updates.stream_holder_totals: ledgers_sql.HEALTH_HOLDER_TOTALS,
    updates.stream_dental_totals: updates_sql.DENTAL_FAMILY_TOTALS,
    updates.stream_daily_intake: updates_sql.DAILY_INTAKE,
    updates.stream_latest_reissues: updates_sql.LATEST_REISSUES,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently because each is too small to use all cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for query, tables in ((case["query"], case["tables"]) for case in cases):
        with suppress(pytest.skip.Exception):
            futures[query, tables] = pool.submit(
                run_query, query, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(results[query, tables].result(), expected)
