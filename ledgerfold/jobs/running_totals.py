"""Year-to-date health totals per holder, updated incrementally without rereading earlier sheets."""

from pyspark.sql import DataFrame

from ledgerfold.functions.money import TOTAL
from ledgerfold.model import SHEET_KEY
from ledgerfold.operators import health
from ledgerfold.sinks.batch_tables import BatchTableStore, Table
from ledgerfold.workspace import checkpoint

APPLIED_SHEETS = Table("applied_sheets", {"workbook_id": "bigint", "sheet_idx": "int"})
HOLDER_TOTALS = Table(
    "holder_totals",
    {
        "holder_id": "string",
        "holder_name": "string",
        "family_months": "bigint",
        "total_consult": TOTAL,
        "total_premium": TOTAL,
        "first_seen": "struct<workbook_id:bigint,sheet_idx:int,row_idx:bigint>",
    },
)


class RunningTotals(BatchTableStore):
    """A flat table of holder totals and a table of the sheets applied to it, committed together atomically."""

    def add(self, sheets: DataFrame) -> None:
        """Merge the health rows of complete sheets into the totals, skipping sheets that were already applied."""
        incoming_keys = checkpoint(sheets.select(*SHEET_KEY).distinct())
        new_keys = checkpoint(
            incoming_keys.join(
                self.appended(APPLIED_SHEETS), list(SHEET_KEY), "left_anti"
            )
        )
        if new_keys.isEmpty():
            return
        new_totals = health.holder_totals(
            health.family_months(sheets).join(new_keys, list(SHEET_KEY))
        )
        with self.next_batch() as batch:
            APPLIED_SHEETS.write(new_keys, batch)
            HOLDER_TOTALS.write(
                health.merge_holder_totals(
                    new_totals.unionByName(self.latest(HOLDER_TOTALS))
                ),
                batch,
            )

    def totals(self) -> DataFrame:
        return self.latest(HOLDER_TOTALS).select(*health.HEALTH_TOTAL_COLUMNS)
