"""Shared settings and helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.months import monthly_sheet_names
from ledgerfold.jobs.ledger_runs import LedgerRun
from ledgerfold.model import PLAN_KINDS
from ledgerfold.operators.consolidation import Billing
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sources.tables import read_ledgers, read_table, read_ledger_register
from ledgerfold.workspace import new_temp_path

# The ledgers and workbooks cover billing year 2025; the stored holder records cover the prior year.
CURRENT_YEAR_SETTINGS = RunSettings(year=2025)
PRIOR_YEAR_SETTINGS = RunSettings(year=2024)
FULL_YEAR_SETTINGS = RunSettings(
    CURRENT_YEAR_SETTINGS.year, sheets=monthly_sheet_names(CURRENT_YEAR_SETTINGS.year)
)


def read_billing(spark: SparkSession, data_dir: str) -> Billing:
    """Build a `Billing` from the three ledger tables."""
    return Billing.from_ledgers(*read_ledgers(spark, data_dir, *PLAN_KINDS).values())


def read_register(spark: SparkSession, data_dir: str, *sent_as: str) -> DataFrame:
    """Read the register of expected workbooks, filtered to the given delivery formats."""
    return read_table(spark, data_dir, "workbooks").filter(
        F.col("sent_as").isin(*sent_as)
    )


def new_record(spark: SparkSession, purpose: str) -> RunResultStore:
    """Create a run result store at a new temporary path in the shared directory."""
    return RunResultStore(spark, new_temp_path(spark, purpose))


def ledger_run(
    spark: SparkSession, data_dir: str, settings: RunSettings, *kinds: str
) -> LedgerRun:
    """Create a run over the given ledger kinds that validates them against the register in `data_dir`."""
    ledgers = read_ledgers(spark, data_dir, *kinds)
    register = read_ledger_register(spark, data_dir)
    return LedgerRun(ledgers, settings, new_record(spark, "ledger-run"), register)
