"""Queries that validate holder records, then lay out and write their statements."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.jobs.statement_run import RunStoppedError, StatementRun, report_issues
from ledgerfold.jobs.verification import verify_statements
from ledgerfold.model import PLAN_KINDS
from ledgerfold.operators import (
    ledger_sheets,
    records,
    statement_tables,
    statements,
    validation,
)
from ledgerfold.operators.intake import OK
from ledgerfold.plans.common import (
    PRIOR_YEAR_SETTINGS,
    CURRENT_YEAR_SETTINGS,
    FULL_YEAR_SETTINGS,
    ledger_run,
    new_record,
    read_billing,
    read_register,
)
from ledgerfold.settings import RunSettings
from ledgerfold.sinks import documents, statement_pdf
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sinks.statement_text import read_statements
from ledgerfold.sources.tables import read_ledgers, read_table
from ledgerfold.workspace import checkpoint

OCTOBER_ONLY_SETTINGS = RunSettings(year=2026, sheets=("OUT 2025",), ids_in_names=False)

_REPRINT_COLUMNS = ("holder_id", "status", "file_name", "pages", "table_rows")


def _read_stored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_accounts_from_records(
        read_table(spark, data_dir, "prior_records")
    )


def _build_yearly_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = CURRENT_YEAR_SETTINGS,
    kinds: Sequence[str] = PLAN_KINDS,
) -> tuple[StatementRun, RunResultStore]:
    run = ledger_run(spark, data_dir, settings, *kinds)
    return run.statements(read_table(spark, data_dir, "providers")), run.record


def _build_reprint_run(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> StatementRun:
    prior_records = read_table(spark, data_dir, "prior_records")
    providers = read_table(spark, data_dir, "providers")
    return StatementRun.of_records(prior_records, providers, settings)


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger in a dry run and report holders whose health lines do not sum to their totals."""
    issues = validation.find_ledger_mismatches(
        read_table(spark, data_dir, "health_ledger")
    )
    return report_issues(issues, new_record(spark, "audit"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each stored record whose lines do not sum to the category total."""
    return validation.find_mismatches(_read_stored_accounts(spark, data_dir))


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of whether the stored records' lines match their totals."""
    return validation.verdict(_read_stored_accounts(spark, data_dir))


def statement_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record's categories and whether it is eligible for a statement."""
    return statements.check_eligibility(_read_stored_accounts(spark, data_dir))


def statement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement pages and page headers for each stored record."""
    return statements.build_pages(
        _read_stored_accounts(spark, data_dir), PRIOR_YEAR_SETTINGS.year
    ).drop("n_rows")


def statement_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table rows of each stored record's summary page."""
    return statement_tables.build_summary_rows(
        _read_stored_accounts(spark, data_dir), read_table(spark, data_dir, "providers")
    )


def statement_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table rows of each stored record's category pages."""
    prior_records = read_table(spark, data_dir, "prior_records")
    heading_and_total_rows = statement_tables.build_heading_and_total_rows(
        records.build_accounts_from_records(prior_records),
        read_table(spark, data_dir, "providers"),
    )
    return heading_and_total_rows.unionByName(
        statement_tables.build_detail_rows(records.explode_printed_lines(prior_records))
    )


def statement_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record's file name with and without the tax ID, and the one chosen to avoid collisions."""
    holders = read_table(spark, data_dir, "prior_records").select(
        "holder_id", "holder_name"
    )
    file_names = statements.with_file_names(
        holders, replace(PRIOR_YEAR_SETTINGS, ids_in_names=False)
    )
    return file_names.select("holder_id", "plain_name", "name_with_id", "file_name")


def reprint_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate last year's statements from the stored records and return the manifest."""
    result = _build_reprint_run(spark, data_dir, PRIOR_YEAR_SETTINGS).write(
        new_record(spark, "statement-run")
    )
    return result.manifest.select(*_REPRINT_COLUMNS)


def typeset_statement_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write last year's statements as PDFs using sponsor templates and return the manifest with PDF page counts.

    Holders with no sponsor, or whose sponsor has no template for one of their pages, get status 'error_no_template'.
    """
    template_tables = (
        read_table(spark, data_dir, table)
        for table in ("record_sponsors", "statement_templates")
    )
    run = _build_reprint_run(
        spark, data_dir, replace(PRIOR_YEAR_SETTINGS, statement_format="pdf")
    )
    run = run.on_stationery(*template_tables, required=True)
    result = run.write(new_record(spark, "statement-run"))
    page_counts = run.due.select(
        "holder_id",
        statement_tables.page_chunk_count(statement_pdf.ROWS_PER_CHUNK).alias(
            "pdf_pages"
        ),
    )
    generated_pages = (
        F.when(F.col("status") == statements.GENERATED, F.col("pdf_pages"))
        .otherwise(0)
        .cast("int")
    )
    return result.manifest.join(page_counts, "holder_id", "left").select(
        *_REPRINT_COLUMNS, generated_pages.alias("pdf_pages")
    )


def annual_statements(
    spark: SparkSession, data_dir: str, settings: RunSettings = CURRENT_YEAR_SETTINGS
) -> DataFrame:
    """Write one yearly statement file per holder from the ledgers and return the manifest.

    Missing workbooks and sheets are reported first and abort the run in strict mode.
    """
    run, result_store = _build_yearly_run(spark, data_dir, settings)
    return run.write(result_store).manifest.drop("path")


def verify_statement_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly statements to subfolders, then read each file back and verify it against the stored manifest."""
    run, result_store = _build_yearly_run(
        spark, data_dir, replace(CURRENT_YEAR_SETTINGS, subfolder_levels=1)
    )
    run.write(result_store)
    return verify_statements(spark, result_store.output)


def statements_for_chosen_sheets(
    spark: SparkSession, data_dir: str, settings: RunSettings = OCTOBER_ONLY_SETTINGS
) -> DataFrame:
    """Write statements for selected health and dental sheets, excluding the annual ledger; return the manifest."""
    run, result_store = _build_yearly_run(
        spark, data_dir, settings, ["health", "dental"]
    )
    return run.write(result_store).manifest.drop("path")


def short_statements(
    spark: SparkSession, data_dir: str, settings: RunSettings = FULL_YEAR_SETTINGS
) -> DataFrame:
    """Return holders whose statements may be incomplete because a workbook that bills them is missing a month."""
    return ledger_run(spark, data_dir, settings, "health", "dental").short_statements()


def check_ledger_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing ledger workbooks and sheets in the yearly ('configured') and October ('override') runs."""
    register = read_register(spark, data_dir, "ledger").filter(
        F.col("plan_kind").isin(*PLAN_KINDS)
    )
    present_sheets = ledger_sheets.list_present_sheets(
        read_ledgers(spark, data_dir, *PLAN_KINDS)
    )

    def check_run(run_name: str, settings: RunSettings) -> DataFrame:
        workbooks = checkpoint(
            ledger_sheets.check_sheets(register, present_sheets, settings)
        )
        run_ok = workbooks.filter(F.col("status") != OK).isEmpty()
        return workbooks.select(
            F.lit(run_name).alias("run_name"), "*", F.lit(run_ok).alias("run_ok")
        )

    return check_run("configured", CURRENT_YEAR_SETTINGS).union(
        check_run("override", OCTOBER_ONLY_SETTINGS)
    )


def resume_statement_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume the yearly run, then return the output files with the attempt that wrote each one."""
    run, result_store = _build_yearly_run(spark, data_dir)
    # Stop at the greater of two pseudo-random file names, so at least one file precedes it and one is left to write.
    file_name_hash = F.xxhash64("file_name")
    stop_at = run.due.agg(
        F.greatest(
            F.min_by("file_name", file_name_hash), F.max_by("file_name", file_name_hash)
        )
    ).first()[0]
    with suppress(RunStoppedError):
        run.write(result_store, stop_before=lambda file_name: file_name >= stop_at)
    resumed = run.write(RunResultStore(spark, result_store.output), resume=True)

    attempt = F.when(F.col("outcome") == documents.WRITTEN, 2).otherwise(1)
    output_files = read_statements(spark, resumed.folder).join(
        resumed.outcomes, "file_name", "left"
    )
    return output_files.select(
        "holder_id", "file_name", "pages", attempt.alias("attempt")
    )


def reissue_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the statements changed by corrected sheets and return the manifest for the affected holders.

    Each previous file that is not replaced (its holder was removed, renamed or is no longer eligible) gets an
    additional row with status 'withdrawn'.
    """
    corrections = read_table(spark, data_dir, "health_reissues")
    providers = read_table(spark, data_dir, "providers")
    return (
        ledger_run(spark, data_dir, CURRENT_YEAR_SETTINGS, *PLAN_KINDS)
        .reissue(corrections, providers)
        .drop("path")
    )


def statement_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the yearly run's expected outcome without writing any statements."""
    plan = statements.plan_statements(
        read_billing(spark, data_dir).accounts(), CURRENT_YEAR_SETTINGS, clean_ids=True
    )
    return statements.summarize_run(plan, validation.find_mismatches(plan))
