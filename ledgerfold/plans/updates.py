"""Queries that incrementally update stored tables from corrections, batches of new sheets, and streams."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs.corrections import CorrectedLedger
from ledgerfold.jobs.running_totals import RunningTotals
from ledgerfold.model import HEALTH_AMOUNT_COLUMNS, HEALTH_TEXT_COLUMNS, LEDGER_ORDER
from ledgerfold.operators import reissues
from ledgerfold.sources.tables import read_table
from ledgerfold.streaming.dental_stream import StreamingDentalTotals
from ledgerfold.streaming.health_streams import (
    DailyIntake,
    LatestReissues,
    StreamingHolderTotals,
)
from ledgerfold.streaming.replay import (
    replay_rows,
    replay_workbooks,
    split_into_sheet_batches,
)
from ledgerfold.streaming.workbook_stream import WorkbookIntake
from ledgerfold.workspace import new_temp_path


def merge_reissued_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissued sheets into the stored health ledger, replacing earlier revisions, and return the result."""
    ledger = CorrectedLedger(spark, new_temp_path(spark, "corrected-ledger"))
    ledger.load(read_table(spark, data_dir, "health_ledger"))
    ledger.merge(read_table(spark, data_dir, "health_reissues"))
    return ledger.rows().select(
        *LEDGER_ORDER, "revision", "sheet", *HEALTH_TEXT_COLUMNS, *HEALTH_AMOUNT_COLUMNS
    )


def restated_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holders who need a new statement because of reissued sheets."""
    health_ledger = read_table(spark, data_dir, "health_ledger")
    return reissues.find_restated_holders(
        health_ledger, read_table(spark, data_dir, "health_reissues")
    )


def upsert_holder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert holder totals batch by batch and return them. The first batch is applied twice to exercise idempotency."""
    folder = new_temp_path(spark, "running-totals")
    first_batch, *remaining_batches = split_into_sheet_batches(
        read_table(spark, data_dir, "health_ledger")
    )
    for batch in (first_batch, first_batch, *remaining_batches):
        RunningTotals(spark, folder).add(batch)
    return RunningTotals(spark, folder).totals()


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all workbook files as a stream and return a summary of the data stored for each workbook."""
    job = WorkbookIntake(spark, new_temp_path(spark, "workbook-intake"))
    files_df = read_table(spark, data_dir, "workbook_files")
    replay_workbooks(files_df, job)
    job.require_logged(files_df)
    return job.summary()


def stream_holder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the health ledger as a stream and return the stored holder totals."""
    job = StreamingHolderTotals(spark, new_temp_path(spark, "live-holder-totals"))
    replay_rows(read_table(spark, data_dir, "health_ledger"), job)
    return job.totals()


def stream_dental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dental ledger as a stream and return the stored family totals."""
    job = StreamingDentalTotals(spark, new_temp_path(spark, "live-dental-totals"))
    replay_rows(read_table(spark, data_dir, "dental_ledger"), job)
    return job.totals()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the health ledger as a stream and return the stored metrics per sponsor and day."""
    job = DailyIntake(
        spark,
        new_temp_path(spark, "daily-intake"),
        read_table(spark, data_dir, "workbooks"),
    )
    replay_rows(read_table(spark, data_dir, "health_ledger"), job)
    return job.totals()


def stream_latest_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reissues as a stream and return the stored state of each reissued sheet."""
    job = LatestReissues(spark, new_temp_path(spark, "latest-reissues"))
    replay_rows(read_table(spark, data_dir, "health_reissues"), job)
    return job.totals()
