"""Queries that read .xlsx files. Each one first exports the stored files to a temporary directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs import workbook_runs
from ledgerfold.operators.intake import WorkbookIngestion
from ledgerfold.plans.common import (
    CURRENT_YEAR_SETTINGS,
    new_record,
    read_billing,
    read_register,
)
from ledgerfold.settings import RunSettings
from ledgerfold.sources.tables import read_table
from ledgerfold.sources.workbook_files import decode_workbooks, list_folder
from ledgerfold.streaming.replay import export_workbooks
from ledgerfold.workspace import new_temp_path


def _export_and_list_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_temp_path(spark, "workbooks")
    export_workbooks(read_table(spark, data_dir, "workbook_files"), folder)
    return list_folder(spark, folder)


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text cells and position of every workbook row, and report unreadable files."""
    decoded = decode_workbooks(_export_and_list_workbooks(spark, data_dir))
    new_record(spark, "decoding").warn("unreadable_files", decoded.unreadable)
    return decoded.cells


def statements_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = CURRENT_YEAR_SETTINGS,
    templates: DataFrame | None = None,
) -> DataFrame:
    """Write one annual statement file per holder from the workbooks and return the manifest."""
    return workbook_runs.write_statements(
        _export_and_list_workbooks(spark, data_dir),
        read_register(spark, data_dir, "file"),
        read_table(spark, data_dir, "providers"),
        new_temp_path(spark, "statement-run"),
        settings,
        templates=templates,
    ).manifest.drop("path")


def statement_pdfs_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annual PDF statements using sponsor templates. File names include an ID only when holders share a name."""
    settings = replace(
        CURRENT_YEAR_SETTINGS, statement_format="pdf", ids_in_names=False
    )
    return statements_from_workbooks(
        spark, data_dir, settings, read_table(spark, data_dir, "statement_templates")
    )


def consolidate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's annual totals across all workbooks, whether delivered as files, cells or ledger rows."""
    cells_df = read_workbook_cells(spark, data_dir).unionByName(
        read_table(spark, data_dir, "sheet_rows")
    )
    ingestion = WorkbookIngestion(
        read_register(spark, data_dir, "file", "cells"), cells_df, CURRENT_YEAR_SETTINGS
    )
    new_record(spark, "intake").warn("rejected_workbooks", ingestion.rejected())
    return read_billing(spark, data_dir).union(ingestion.billing()).holders()


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a dry run and return rejected workbooks and holders whose lines do not reconcile with their totals."""
    files_df = _export_and_list_workbooks(spark, data_dir)
    register_df = read_register(spark, data_dir, "file")
    return workbook_runs.audit(
        files_df, register_df, new_temp_path(spark, "audit"), CURRENT_YEAR_SETTINGS
    )


def dental_reports_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a beneficiary-by-month .xlsx report for each dental workbook and return the report rows."""
    files_df = _export_and_list_workbooks(spark, data_dir)
    register_df = read_register(spark, data_dir, "file")
    settings = replace(CURRENT_YEAR_SETTINGS, report_format="xlsx")
    return workbook_runs.write_dental_reports(
        files_df, register_df, new_temp_path(spark, "dental-reports"), settings
    )
