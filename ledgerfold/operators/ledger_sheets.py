"""Check that the ledgers contain every expected workbook and sheet, and find the holders affected by gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import union_ledgers
from ledgerfold.functions.money import add_amounts, sum_amounts
from ledgerfold.model import SHEET_KEY
from ledgerfold.operators import dental, health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.intake import OK
from ledgerfold.operators.sheet_requests import expected_monthly_sheets
from ledgerfold.settings import RunSettings
from ledgerfold.workspace import checkpoint

_WORKBOOK_KEY = ["workbook_id", "plan_kind"]


def list_present_sheets(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct `sheet` names in the ledgers for each workbook and `plan_kind`."""
    return checkpoint(
        union_ledgers(ledgers, "workbook_id", "sheet")
        .withColumnRenamed("ledger", "plan_kind")
        .distinct()
    )


def check_sheets(
    register: DataFrame, present_sheets: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return each registered workbook's `status` and its `missing_sheets`, listed in request order.

    The status is the first that applies: 'absent' if the workbook has no rows, 'sheet_twice' if a name is requested
    twice, 'sheet_missing' if a requested sheet has no rows, otherwise 'ok'. Names must match exactly, and null never
    matches. No sheets are requested for annual workbooks.
    """
    expected_sheets = F.when(
        F.col("plan_kind") != "annual", expected_monthly_sheets(settings)
    )
    found_flag = F.lit(True).alias("found")
    missing_sheet = F.when(
        F.col("place").isNotNull() & F.col("found").isNull(), F.struct("place", "sheet")
    )
    missing_in_order = F.sort_array(F.collect_list(missing_sheet))["sheet"]
    status = (
        F.when(F.col("found").isNull(), "absent")
        .when(F.size("names") > F.size(F.array_distinct("names")), "sheet_twice")
        .when(F.size("missing_sheets") > 0, "sheet_missing")
    )
    return (
        register.select(
            *_WORKBOOK_KEY, F.posexplode_outer(expected_sheets).alias("place", "sheet")
        )
        .join(present_sheets.select("*", found_flag), [*_WORKBOOK_KEY, "sheet"], "left")
        .groupBy(*_WORKBOOK_KEY)
        .agg(
            F.collect_list("sheet").alias("names"),
            missing_in_order.alias("missing_sheets"),
        )
        .join(
            present_sheets.select(*_WORKBOOK_KEY, found_flag).distinct(),
            _WORKBOOK_KEY,
            "left",
        )
        .select(*_WORKBOOK_KEY, status.otherwise(OK).alias("status"), "missing_sheets")
    )


def find_holders_with_missing_sheets(
    billing: Billing, sheet_checks: DataFrame
) -> DataFrame:
    """Return one row per holder and workbook that bills them and has `missing_sheets`.

    `billed_sheets` is the number of the workbook's sheets that bill the holder, and `amount` is their total. Together
    they give a rough estimate of the amount on a missing sheet.
    """
    families = checkpoint(health.family_months(billing.health_rows))
    dental_holders = dental.with_family_key(health.holder_totals(families)).select(
        *dental.FAMILY_KEY, "holder_id"
    )
    dental_sheets = billing.dental_lines.groupBy(*dental.FAMILY_KEY, *SHEET_KEY).agg(
        sum_amounts("amount").alias("amount")
    )
    charges_by_kind = {
        "health": families.withColumn("amount", add_amounts("consult", "premium")),
        "dental": dental_sheets.join(dental_holders, list(dental.FAMILY_KEY)),
    }
    incomplete_workbooks = sheet_checks.filter(F.size("missing_sheets") > 0).select(
        *_WORKBOOK_KEY, "missing_sheets"
    )
    return (
        union_ledgers(charges_by_kind, "holder_id", *SHEET_KEY, "amount")
        .groupBy("holder_id", "workbook_id", F.col("ledger").alias("plan_kind"))
        .agg(
            F.count_distinct("sheet_idx").alias("billed_sheets"),
            sum_amounts("amount").alias("amount"),
        )
        .join(incomplete_workbooks, _WORKBOOK_KEY)
        .select("holder_id", *incomplete_workbooks.columns, "billed_sheets", "amount")
    )
