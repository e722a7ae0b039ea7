"""Jobs that read .xlsx files: statements, the dry run and the dental reports.

`workbooks` is either a file listing from `list_folder` or `list_files`, or workbooks already decoded by a
`WorkbookIntake`. The `register` gives each workbook's plan kind.

A faulty workbook is quarantined: all its rows are excluded, and the reason is saved in the run's `unusable_files` and
`rejected_workbooks` tables. It fails the run only if the settings are `strict`.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.jobs.statement_run import (
    RunResult,
    StatementRun,
    audit_billing,
    build_sponsored_run,
)
from ledgerfold.operators import reports
from ledgerfold.operators.headers import LAYOUTS, LayoutsByKind
from ledgerfold.operators.intake import OK, WorkbookIngestion
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sinks.report_files import export_reports
from ledgerfold.sources.workbook_files import DecodedWorkbooks, decode_workbooks
from ledgerfold.workspace import run_concurrently, write_temp_table

log = logging.getLogger(__name__)

Workbooks = DataFrame | DecodedWorkbooks


class WorkbookRejectedError(ValueError):
    """Raised when a strict run encounters a faulty workbook."""


def validate_workbooks(
    workbooks: Workbooks,
    register: DataFrame,
    settings: RunSettings,
    result_store: RunResultStore,
    layouts: LayoutsByKind = LAYOUTS,
    months_required: bool = False,
) -> WorkbookIngestion:
    """Decode the workbooks, validate them with a `WorkbookIngestion`, and report those that are excluded."""
    decoded = (
        workbooks
        if isinstance(workbooks, DecodedWorkbooks)
        else decode_workbooks(workbooks)
    )
    ingestion = WorkbookIngestion(
        register, decoded.cells, settings, layouts, months_required
    )
    unregistered_df = decoded.log.filter(F.col("error").isNull()).join(
        register, "workbook_id", "left_anti"
    )
    unusable_df = decoded.unreadable.unionByName(
        unregistered_df.fillna({"error": "not in the register"})
    )
    _, rejected_df = run_concurrently(
        register.sparkSession,
        lambda: result_store.warn("unusable_files", unusable_df),
        lambda: result_store.warn(
            "rejected_workbooks",
            ingestion.rejected().join(decoded.log, "workbook_id", "left"),
        ),
    )
    if settings.strict and (fault := rejected_df.orderBy("workbook_id").first()):
        reason = ", ".join(filter(None, (fault.status, fault.sheet, fault.missing)))
        raise WorkbookRejectedError(
            f"The {fault.plan_kind} workbook {fault.workbook_id} was rejected: {reason}"
        )
    return ingestion


def plan_statements(
    workbooks: Workbooks,
    register: DataFrame,
    providers: DataFrame,
    settings: RunSettings,
    result_store: RunResultStore,
    templates: DataFrame | None = None,
    required: bool = False,
    layouts: LayoutsByKind = LAYOUTS,
) -> StatementRun:
    """Plan the statements for all accepted workbooks, to be written to `result_store` or issued to an archive."""
    ingestion = validate_workbooks(workbooks, register, settings, result_store, layouts)
    run = build_sponsored_run(
        ingestion.billing(), register, providers, settings, templates, required
    )
    return (
        run.holding_back(register, ingestion.rejected(), result_store)
        if settings.hold_incomplete
        else run
    )


def write_statements(
    workbooks: Workbooks,
    register: DataFrame,
    providers: DataFrame,
    output: str,
    settings: RunSettings,
    resume: bool = False,
    templates: DataFrame | None = None,
) -> RunResult:
    """Write one annual statement per holder across all accepted workbooks, using the sponsors' `templates` if given."""
    result_store = RunResultStore(register.sparkSession, output)
    return plan_statements(
        workbooks, register, providers, settings, result_store, templates
    ).write(result_store, resume)


def audit(
    workbooks: Workbooks, register: DataFrame, output: str, settings: RunSettings
) -> DataFrame:
    """Perform a dry run: return one finding per rejected workbook and per mismatched total, and write no statements."""
    result_store = RunResultStore(register.sparkSession, output)
    ingestion = validate_workbooks(workbooks, register, settings, result_store)

    def to_findings(
        df: DataFrame, kind: str, subject_col: str, finding_col: str, *value_cols: str
    ) -> DataFrame:
        aliased_cols = [
            F.col(subject_col).cast("string").alias("subject"),
            F.col(finding_col).alias("finding"),
        ]
        return df.select(F.lit(kind).alias("kind"), *aliased_cols, *value_cols)

    workbooks = to_findings(ingestion.rejected(), "workbook", "workbook_id", "status")
    issues = audit_billing(ingestion.billing(), result_store)
    holder_findings = to_findings(
        issues, "holder", "holder_id", "category", "expected", "actual"
    )
    return workbooks.unionByName(holder_findings, allowMissingColumns=True)


def write_dental_reports(
    workbooks: Workbooks, register: DataFrame, output: str, settings: RunSettings
) -> DataFrame:
    """Write one file per accepted dental workbook to `reports/`, and return the rows of all reports."""
    spark = register.sparkSession
    result_store = RunResultStore(spark, output)
    if isinstance(workbooks, DataFrame):
        workbooks = workbooks.join(
            register.filter(F.col("plan_kind") != "dental"), "workbook_id", "left_anti"
        )
    ingestion = validate_workbooks(
        workbooks,
        register,
        settings,
        result_store,
        layouts={"dental": LAYOUTS["dental"]},
        months_required=True,
    )
    accepted_df = (
        ingestion.verdicts().filter(F.col("status") == OK).select("workbook_id")
    )
    report_df = reports.build_dental_report_per_workbook(
        write_temp_table(ingestion.ledger("dental"), "dental-rows")
    )
    counts_df = report_df.groupBy("workbook_id").agg(
        F.count_if(~F.col("is_separator")).alias("beneficiaries")
    )
    run_concurrently(
        spark,
        lambda: export_reports(
            report_df,
            accepted_df,
            f"{result_store.output}/reports",
            settings.year,
            settings.report_format,
        ),
        lambda: result_store.keep(
            "beneficiaries",
            accepted_df.join(counts_df, "workbook_id", "left").fillna(0),
        ),
    )
    log.info(
        "Reports in %s/reports, their beneficiaries counted in %s/beneficiaries",
        result_store.output,
        result_store.folder,
    )
    return report_df
