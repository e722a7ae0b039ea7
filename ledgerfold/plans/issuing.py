"""Queries that issue statements and reports incrementally: on workbook arrival, completion and correction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.jobs.archive import StatementArchive
from ledgerfold.jobs.workbook_runs import plan_statements
from ledgerfold.model import PLAN_KINDS
from ledgerfold.plans.common import (
    CURRENT_YEAR_SETTINGS,
    FULL_YEAR_SETTINGS,
    ledger_run,
    read_register,
)
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sources.tables import read_table
from ledgerfold.streaming.replay import simulate_workbook_arrivals
from ledgerfold.streaming.workbook_stream import WorkbookIntake
from ledgerfold.workspace import new_temp_path

COMPLETE_YEAR_SETTINGS = replace(FULL_YEAR_SETTINGS, hold_incomplete=True)
COMPLETE_SPONSORS_SETTINGS = replace(CURRENT_YEAR_SETTINGS, hold_incomplete=True)


def statements_of_complete_sponsors(
    spark: SparkSession, data_dir: str, settings: RunSettings = COMPLETE_YEAR_SETTINGS
) -> DataFrame:
    """Write the yearly statements, withholding those of sponsors missing a month or workbook; return the manifest.

    Rows with status 'held' also include the blocking workbook (`waits_for`) and the reason (`fault`).
    """
    source_run = ledger_run(spark, data_dir, settings, *PLAN_KINDS)
    run = source_run.statements(read_table(spark, data_dir, "providers"))
    return (
        run.write(source_run.record)
        .manifest.drop("path")
        .join(run.held, "holder_id", "left")
    )


def dental_report_of_complete_workbooks(
    spark: SparkSession, data_dir: str, settings: RunSettings = COMPLETE_YEAR_SETTINGS
) -> DataFrame:
    """Build the dental report, excluding workbooks with missing months so that zero always means no payment."""
    return ledger_run(spark, data_dir, settings, "dental").dental_report()


def statement_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the yearly statements before and after applying corrected sheets, and return the archive history."""
    original_run = ledger_run(spark, data_dir, CURRENT_YEAR_SETTINGS, *PLAN_KINDS)
    providers = read_table(spark, data_dir, "providers")
    archive = StatementArchive(spark, original_run.record.output)
    for run in (
        original_run,
        original_run.corrected(read_table(spark, data_dir, "health_reissues")),
    ):
        archive.issue(run.statements(providers))
    return archive.history()


def statements_as_workbooks_arrive(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = COMPLETE_SPONSORS_SETTINGS,
) -> DataFrame:
    """Ingest workbooks as a stream, issuing statements after each batch for sponsors whose data is complete.

    Return each holder's current file after the last batch, with the edition that produced it.
    """
    intake = WorkbookIntake(spark, new_temp_path(spark, "workbook-intake"))
    archive = StatementArchive(spark, new_temp_path(spark, "statement-archive"))
    register = read_register(spark, data_dir, "file")
    providers = read_table(spark, data_dir, "providers")
    for inbox in simulate_workbook_arrivals(
        read_table(spark, data_dir, "workbook_files"), batches=2
    ):
        intake.take_in(inbox)
        result_store = RunResultStore(spark, archive.folder)
        archive.issue(
            plan_statements(
                intake.workbooks(), register, providers, settings, result_store
            )
        )
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return archive.current().select("holder_id", "grand_total", file_name, "edition")
