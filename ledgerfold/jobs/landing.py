"""Ingest raw sheets into typed ledger tables once, so downstream jobs can skip header detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import union_ledgers
from ledgerfold.functions.money import sum_amounts
from ledgerfold.model import SHEET_KEY
from ledgerfold.operators import health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.intake import OK, WorkbookIngestion
from ledgerfold.sinks.batch_tables import TableOverwrite, ShardedTableStore, Table

_VERDICT_COLUMNS = {
    "workbook_id": "bigint",
    **dict.fromkeys(("plan_kind", "status", "sheet", "missing"), "string"),
}

VERDICTS = Table("verdicts", _VERDICT_COLUMNS)
HEALTH = Table("health", model.HEALTH_LEDGER_SCHEMA)
DENTAL = Table("dental", model.DENTAL_LINES_SCHEMA)
ANNUAL = Table("annual", model.ANNUAL_LEDGER_SCHEMA)


class IngestedLedgers(ShardedTableStore):
    """Stores the health rows, dental member lines and annual rows of all workbooks accepted so far."""

    leading = VERDICTS

    def load(self, ingestion: WorkbookIngestion) -> None:
        """Overwrite the rows of each accepted workbook. Rejected workbooks keep their last successfully loaded rows."""
        validation_results = ingestion.verdicts()
        billing = ingestion.billing()
        accepted_ids = validation_results.filter(F.col("status") == OK).select(
            "workbook_id"
        )
        self.replace(
            [
                TableOverwrite(
                    VERDICTS,
                    validation_results.select("workbook_id"),
                    validation_results,
                ),
                TableOverwrite(HEALTH, accepted_ids, billing.health_rows),
                TableOverwrite(DENTAL, accepted_ids, billing.dental_lines),
                TableOverwrite(ANNUAL, accepted_ids, billing.annual_rows),
            ]
        )

    def billing(self) -> Billing:
        return Billing(self.current(HEALTH), self.current(DENTAL), self.current(ANNUAL))

    def quarantine(self) -> DataFrame:
        """Return the workbooks whose latest delivery was rejected, with the reason."""
        return self.current(VERDICTS).filter(F.col("status") != OK)

    def control_totals(self) -> DataFrame:
        """Return the stored row count and total amount for each sheet."""
        ledgers = {
            "health": self.current(HEALTH).withColumn("amount", health.billed_amount()),
            "dental": self.current(DENTAL),
            "annual": self.current(ANNUAL),
        }
        return (
            union_ledgers(ledgers, *SHEET_KEY, "amount")
            .groupBy(*SHEET_KEY, F.col("ledger").alias("plan_kind"))
            .agg(F.count("*").alias("n_rows"), sum_amounts("amount").alias("amount"))
        )
