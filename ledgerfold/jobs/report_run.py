"""Build and export the annual dental report from a ledger table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators import reports
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sinks.report_files import export_report
from ledgerfold.workspace import run_concurrently

log = logging.getLogger(__name__)


def compile_report(dental_ledger: DataFrame, record: RunResultStore) -> DataFrame:
    """The rows of one report over all workbooks, less those that the run lists as `monthless_workbooks`."""
    unknown_months_df = reports.find_workbooks_with_unknown_months(dental_ledger)
    report, _ = run_concurrently(
        dental_ledger.sparkSession,
        lambda: reports.dental_report(
            reports.filter_reportable_rows(dental_ledger, unknown_months_df)
        ),
        lambda: record.warn("monthless_workbooks", unknown_months_df.drop("salts")),
    )
    return report


def publish_report(report: DataFrame, record: RunResultStore) -> None:
    """Export a compiled report as the run's `dental_report`, and log the number of its beneficiaries."""
    folder = f"{record.folder}/dental_report"
    beneficiary_count, _ = run_concurrently(
        report.sparkSession,
        report.filter(~F.col("is_separator")).count,
        lambda: export_report(report, ["family_key", "pos"], folder),
    )
    log.info("Dental report of %d beneficiaries in %s", beneficiary_count, folder)
