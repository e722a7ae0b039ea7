"""Streaming jobs over health rows: holder totals, daily intake metrics, and the latest revision of reissued sheets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.money import TOTAL, sum_amounts
from ledgerfold.jobs.running_totals import HOLDER_TOTALS
from ledgerfold.model import LEDGER_ORDER, SHEET_KEY
from ledgerfold.operators import health
from ledgerfold.sinks.batch_tables import Table
from ledgerfold.streaming.maintained import StreamingTotals
from ledgerfold.workspace import checkpoint, materialize_with_metrics, write_temp_table

_SHEET_KEY_SCHEMA = {"workbook_id": "bigint", "sheet_idx": "int"}
_INTAKE_SCHEMA = {
    "sponsor_id": "bigint",
    "day": "date",
    "n_rows": "bigint",
    "unusable": "bigint",
    "amount": TOTAL,
}
_SECONDS_PER_DAY = 86_400
_HOLDER_METRICS = ("family_months", "total_consult", "total_premium")

# Partial results: the holder of each family-month, resolved from a single batch's rows.
ELECTIONS_TABLE = Table(
    "elections",
    {
        **_SHEET_KEY_SCHEMA,
        **dict.fromkeys(("family_code", "holder_id", "holder_name"), "string"),
        "by_role": "boolean",
        "holder_row": "bigint",
        "first_row": "bigint",
        "consult": TOTAL,
        "premium": TOTAL,
    },
)


class StreamingHolderTotals(StreamingTotals):
    """Maintains health totals per holder. Holders are re-resolved as rows arrive, so a late row can reassign a family.

    Each batch retracts the previous values of its family-months from the totals and adds the updated ones. A holder
    is recomputed across all workbooks only if they lose the family-month that their name came from.
    """

    table = HOLDER_TOTALS

    def next_totals(self, batch_df: DataFrame, batch_dir: str) -> DataFrame:
        existing_df = self.appended(ELECTIONS_TABLE)
        incoming_df = ELECTIONS_TABLE.write(health.resolve_holders(batch_df), batch_dir)
        previous_df = checkpoint(
            existing_df.join(incoming_df, list(health.FAMILY_MONTH_KEY), "left_semi")
        )
        retraction_cols = {
            "holder_name": F.lit(None),
            **{metric: -F.col(metric) for metric in _HOLDER_METRICS},
        }
        added_df = _aggregate_by_holder(previous_df.unionByName(incoming_df))
        retracted_df = _aggregate_by_holder(previous_df).withColumns(retraction_cols)
        merged_df = _merge_holder_totals(
            added_df, retracted_df, self.latest(HOLDER_TOTALS)
        )
        is_name_missing = F.isnull("holder_name")
        totals_df, metrics = materialize_with_metrics(
            merged_df.filter(F.col("family_months") > 0),
            nameless=F.count_if(is_name_missing),
        )
        if not metrics["nameless"]:
            return totals_df

        missing_name_df = write_temp_table(
            totals_df.filter(is_name_missing).select("holder_id"), "nameless-holders"
        )
        candidates_df = existing_df.unionByName(incoming_df)
        affected_df = candidates_df.join(missing_name_df, "holder_id", "left_semi")
        recomputed_df = _aggregate_by_holder(
            candidates_df.join(affected_df, list(health.FAMILY_MONTH_KEY), "left_semi")
        )
        return totals_df.filter(~is_name_missing).unionByName(
            recomputed_df.join(missing_name_df, "holder_id", "left_semi")
        )

    def totals(self) -> DataFrame:
        return super().totals().select(*health.HEALTH_TOTAL_COLUMNS)


def _aggregate_by_holder(candidates_df: DataFrame) -> DataFrame:
    return health.holder_totals(
        health.merge_resolved_holders(candidates_df).filter(F.col("holder_id") != "")
    )


def _merge_holder_totals(*dfs: DataFrame) -> DataFrame:
    """Sum holder totals across DataFrames. If `first_seen` is tied, the earliest argument provides the holder's name."""
    first_seen = F.col("first_seen")
    prioritized_dfs = [
        df.withColumn("first_seen", first_seen.withField("turn", F.lit(i)))
        for i, df in enumerate(dfs)
    ]
    merged_df = health.merge_holder_totals(
        reduce(DataFrame.unionByName, prioritized_dfs)
    )
    return merged_df.withColumn("first_seen", first_seen.dropFields("turn"))


class DailyIntake(StreamingTotals):
    """Maintains the row count, unusable row count and billed amount of health rows received per sponsor and UTC day.

    Rows are pre-aggregated per workbook in streaming state, so large workbooks do not skew the join with the register.
    """

    table = Table("sponsor_days", _INTAKE_SCHEMA)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, register: DataFrame) -> None:
        super().__init__(spark, folder)
        self._sponsors = register.select("workbook_id", "sponsor_id")

    def streamed(self, stream_df: DataFrame) -> DataFrame:
        utc_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("received_at") / _SECONDS_PER_DAY).cast("int")
        )
        return stream_df.groupBy("workbook_id", utc_day.alias("day")).agg(
            F.count("*").alias("n_rows"),
            F.count_if(~health.is_member()).alias("unusable"),
            sum_amounts(F.when(health.is_member(), health.billed_amount())).alias(
                "amount"
            ),
        )

    def next_totals(self, batch_df: DataFrame, batch_dir: str) -> DataFrame:
        # Checkpoint first: every partition of a stateful batch must be read, and a join with an empty register skips them.
        joined_df = checkpoint(batch_df).join(self._sponsors, "workbook_id")
        return joined_df.groupBy("sponsor_id", "day").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("unusable").alias("unusable"),
            sum_amounts("amount").alias("amount"),
        )


class LatestReissues(StreamingTotals):
    """Maintains the latest revision of each reissued sheet, tolerating out-of-order and duplicate rows."""

    table = Table(
        "sheets",
        {
            **_SHEET_KEY_SCHEMA,
            "revision": "int",
            "revisions": "bigint",
            "n_rows": "bigint",
            "amount": TOTAL,
        },
    )
    output_mode = "complete"

    def streamed(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.select(
                *LEDGER_ORDER, "revision", health.billed_amount().alias("amount")
            )
            .dropDuplicates([*LEDGER_ORDER, "revision"])
            .groupBy(*SHEET_KEY, "revision")
            .agg(F.count("*").alias("n_rows"), sum_amounts("amount").alias("amount"))
        )

    def next_totals(self, batch_df: DataFrame, batch_dir: str) -> DataFrame:
        return batch_df.groupBy(*SHEET_KEY).agg(
            F.max("revision").alias("revision"),
            F.count("*").alias("revisions"),
            F.max_by("n_rows", "revision").alias("n_rows"),
            F.max_by("amount", "revision").alias("amount"),
        )
