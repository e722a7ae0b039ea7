"""Dental totals per family, kept current while markers and members arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.functions.money import AMOUNT_TYPE, TOTAL, sum_amounts
from ledgerfold.model import LEDGER_ORDER, SHEET_KEY
from ledgerfold.operators import dental
from ledgerfold.operators.skew import forward_fill, filter_tiles
from ledgerfold.sinks.batch_tables import Table
from ledgerfold.streaming.maintained import StreamingTotals
from ledgerfold.workspace import checkpoint

# Markers, with the section they open, and declarable rows, without one.
ROWS_TABLE = Table(
    "rows",
    {
        "workbook_id": "bigint",
        "sheet_idx": "int",
        "row_idx": "bigint",
        "amount": AMOUNT_TYPE,
        "opens": "struct<row_idx:bigint,section_name:string,section_id:string>",
    },
)
FAMILY_TOTALS_TABLE = Table(
    "family_totals",
    {
        **dict.fromkeys(dental.FAMILY_KEY, "string"),
        "n_lines": "bigint",
        "amount": TOTAL,
    },
)


class StreamingDentalTotals(StreamingTotals):
    """The number and the sum of each dental family's member lines.

    A late marker takes over stored rows below it, so the rows themselves are the state. They are kept in a
    table and not in the stream, where a whole sheet would have to be the state of one key.
    """

    table = FAMILY_TOTALS_TABLE

    def streamed(self, stream: DataFrame) -> DataFrame:
        relevant = stream.filter(dental.is_marker() | dental.is_declarable())
        return relevant.select(
            *LEDGER_ORDER, "amount", dental.parse_section_marker().alias("opens")
        )

    def next_totals(self, rows: DataFrame, batch: str) -> DataFrame:
        arrived = ROWS_TABLE.write(rows, batch)
        stored = filter_tiles(
            self.appended(ROWS_TABLE), arrived.select(*SHEET_KEY).distinct(), keep=True
        )
        return _sum_by_family(
            _compute_family_deltas(checkpoint(stored), arrived).unionByName(
                self.totals()
            )
        ).filter(F.col("n_lines") > 0)


def _compute_family_deltas(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """For each line whose section has changed: plus one for its family now, minus one for that before."""
    rows = stored.withColumn("before", F.col("opens")).withColumn(
        "was_stored", F.lit(True)
    )
    rows = rows.unionByName(arrived, allowMissingColumns=True).withColumn(
        "now", F.col("opens")
    )
    lines = forward_fill(rows, "before", "now").filter(F.col("opens").isNull())
    now = F.col("now")
    before = F.when(F.col("was_stored"), F.col("before"))
    movements = explode_tuples(
        (now, 1, F.col("amount")), (before, -1, -F.col("amount"))
    )
    return (
        lines.filter(~now.eqNullSafe(before))
        .select(movements.alias("section", "n_lines", "amount"))
        .filter(F.col("section").isNotNull())
        .select("section.section_name", "section.section_id", "n_lines", "amount")
    )


def _sum_by_family(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*dental.FAMILY_KEY).agg(
        F.sum("n_lines").alias("n_lines"), sum_amounts("amount").alias("amount")
    )
