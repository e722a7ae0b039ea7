"""A persisted health ledger that supports upserting corrected sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.model import HEALTH_REISSUES_SCHEMA, SHEET_KEY
from ledgerfold.operators.reissues import get_latest_revisions, select_revision_rows
from ledgerfold.operators.skew import filter_tiles
from ledgerfold.sinks.batch_tables import TableOverwrite, ShardedTableStore, Table
from ledgerfold.workspace import checkpoint

# The revision is null for a sheet that was never corrected.
SHEETS = Table(
    "sheets", {"workbook_id": "bigint", "sheet_idx": "int", "revision": "int"}
)
ROWS = Table("rows", HEALTH_REISSUES_SCHEMA)


class CorrectedLedger(ShardedTableStore):
    """Stores the latest revision of each sheet. Loads and merges are idempotent and order-independent."""

    leading = SHEETS

    def load(self, health_ledger: DataFrame) -> None:
        """Insert the sheets that are not stored yet, as revision 0."""
        new_sheets = self._newer(
            health_ledger.select(*SHEET_KEY)
            .distinct()
            .withColumn("revision", F.lit(None).cast("int"))
        )
        new_rows = (
            filter_tiles(health_ledger, new_sheets.select(*SHEET_KEY), keep=True)
            if self.batches()
            else health_ledger
        )
        self._replace_sheets(new_sheets, new_rows.withColumn("revision", F.lit(0)))

    def merge(self, reissues: DataFrame) -> None:
        """Upsert the sheets in `reissues` that are new or have a higher revision than the stored one."""
        newer_sheets = self._newer(get_latest_revisions(reissues))
        self._replace_sheets(newer_sheets, select_revision_rows(reissues, newer_sheets))

    def rows(self) -> DataFrame:
        return self.current(ROWS)

    def _newer(self, incoming: DataFrame) -> DataFrame:
        incoming = checkpoint(incoming)
        stored = self.current(SHEETS, self.shards_of(incoming)).select(
            *SHEET_KEY, F.struct("revision").alias("stored")
        )
        is_newer = F.isnull("stored") | (F.struct("revision") > F.col("stored"))
        return checkpoint(
            incoming.join(stored, list(SHEET_KEY), "left")
            .filter(is_newer)
            .drop("stored")
        )

    def _replace_sheets(self, sheets: DataFrame, rows: DataFrame) -> None:
        keys = sheets.select(*SHEET_KEY)
        self.replace(
            [TableOverwrite(SHEETS, keys, sheets), TableOverwrite(ROWS, keys, rows)]
        )
