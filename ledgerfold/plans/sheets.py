"""Queries over workbooks delivered as raw cell rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs.landing import IngestedLedgers
from ledgerfold.model import SHEET_KEY
from ledgerfold.operators import annual, dental, headers
from ledgerfold.operators.headers import LAYOUTS
from ledgerfold.operators.intake import WorkbookIngestion
from ledgerfold.operators.sheet_requests import (
    find_layout_changes,
    resolve_requested_sheets,
)
from ledgerfold.plans.common import CURRENT_YEAR_SETTINGS, new_record, read_register
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import new_temp_path


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    workbooks_df = read_register(spark, data_dir, "cells")
    cells_df = read_table(spark, data_dir, "sheet_rows")
    return resolve_requested_sheets(workbooks_df, cells_df, CURRENT_YEAR_SETTINGS)


def _read_sheet_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.describe_sheets(
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "sheet_rows"),
    )


def _build_intake(spark: SparkSession, data_dir: str, *kinds: str) -> WorkbookIngestion:
    layouts = {kind: LAYOUTS[kind] for kind in kinds or LAYOUTS}
    workbooks_df = read_register(spark, data_dir, "cells")
    cells_df = read_table(spark, data_dir, "sheet_rows")
    return WorkbookIngestion(workbooks_df, cells_df, CURRENT_YEAR_SETTINGS, layouts)


def _build_validated_intake(
    spark: SparkSession, data_dir: str, *kinds: str
) -> WorkbookIngestion:
    ingestion = _build_intake(spark, data_dir, *kinds)
    new_record(spark, "intake").warn("rejected_workbooks", ingestion.rejected())
    return ingestion


def select_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's requested sheets with their position and status (ok, missing or duplicated)."""
    return _requests(spark, data_dir).select(*SHEET_KEY, "sheet", "n_rows", "status")


def detect_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header row, or its missing required columns."""
    return _read_sheet_metadata(spark, data_dir).select(
        "workbook_id", "sheet", "header_row", "missing"
    )


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-to-column mapping for each sheet."""
    return headers.build_column_map(_read_sheet_metadata(spark, data_dir))


def detect_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns and headers added, removed or moved between consecutive monthly sheets."""
    return find_layout_changes(_requests(spark, data_dir))


def load_health_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly sheets of well-formed health workbooks into a single ledger of raw strings."""
    raw_df, rejected_df = _build_intake(spark, data_dir, "health").health_texts()
    new_record(spark, "intake").warn("rejected_workbooks", rejected_df)
    return raw_df


def load_dental_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member lines of accepted dental workbooks, each assigned to its holder."""
    return dental.extract_member_lines(
        _build_validated_intake(spark, data_dir, "dental").ledger("dental")
    )


def load_annual_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of accepted annual workbooks."""
    return annual.filter_valid_rows(
        _build_validated_intake(spark, data_dir, "annual").ledger("annual")
    ).drop("sheet_idx")


def find_unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-numeric amount cells, flagging those that cause their workbook to be rejected."""
    return _build_intake(spark, data_dir).unreadable_amounts()


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each expected workbook: 'ok' or its first error."""
    return _build_intake(spark, data_dir).verdicts().drop("missing")


def land_sheet_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks twice to check idempotency, then return control totals for the stored, typed ledgers."""
    ingestion = _build_intake(spark, data_dir)
    ledgers = IngestedLedgers(spark, new_temp_path(spark, "ledgers"))
    ledgers.load(ingestion)
    ledgers.load(ingestion)
    return ledgers.control_totals()


def consolidate_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's annual totals across all accepted workbooks."""
    return _build_validated_intake(spark, data_dir).billing().holders()
