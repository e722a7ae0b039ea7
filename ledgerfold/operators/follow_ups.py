"""Find the health rows that cause a run's warnings and missing statements, for the sponsor to correct."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.money import (
    add_amounts,
    cast_to_total,
    exceeds_tolerance,
    sum_amounts,
)
from ledgerfold.functions.tax_ids import is_personal
from ledgerfold.model import LEDGER_ORDER
from ledgerfold.operators import health
from ledgerfold.operators.skew import (
    row_block,
    hash_salt,
    collect_salts,
    tile_salt,
    with_group_aggregates,
)
from ledgerfold.workspace import checkpoint


def find_mismatch_refunds(health_ledger: DataFrame) -> DataFrame:
    """Return the refunds of each holder and category whose lines exceed the total, with the difference as `gap`.

    A refund reduces the total but is never printed, so the returned amounts sum to exactly `-gap`.
    Only rows with a refund are joined to their holders.
    """
    has_refund = (F.col("consult") < 0) | (health.net_premium() < 0)
    families = health.family_months(
        health_ledger, collect_salts(F.when(has_refund, tile_salt()))
    )
    charges = health.select_charges(
        health.filter_counted_rows(health_ledger.filter(has_refund), families)
    )
    account_key = ["holder_id", "category"]
    refunds = checkpoint(
        charges.filter(F.col("amount") < 0).select(
            *account_key, *LEDGER_ORDER, "name", "amount"
        )
    )
    gap = sum_amounts(-F.col("amount")).alias("gap")
    refunds_with_gap = with_group_aggregates(
        refunds, account_key, hash_salt("workbook_id", "sheet_idx", row_block()), gap
    )
    return refunds_with_gap.filter(exceeds_tolerance(F.col("gap"), F.lit(0)))


def suggest_holder_ids(health_ledger: DataFrame) -> DataFrame:
    """Return the family-months whose holder has no personal tax ID, with a suggested `likely_id` where available.

    An 'invalid' ID excludes the family-month from every statement, and a 'filler' (placeholder) ID puts it on a
    statement shared with unrelated people. The suggestion is the ID of the same family's holder with the same name
    in the nearest other sheet; ties go to the earlier sheet. The data is not modified: the sponsor must correct it.
    """
    has_personal_id = is_personal(F.col("holder_id"))
    candidate = F.when(
        has_personal_id & (F.col("holder_name") != ""),
        F.struct("sheet_idx", "holder_id"),
    )
    # Each window partition has at most one row per sheet of the workbook, regardless of family size.
    holder_window = Window.partitionBy(
        "workbook_id", "family_code", F.upper("holder_name")
    )
    nearest_candidates = {
        direction: F.last(candidate, ignorenulls=True).over(
            holder_window.orderBy(order)
        )
        for direction, order in (
            ("before", F.asc("sheet_idx")),
            ("after", F.desc("sheet_idx")),
        )
    }
    after_is_nearer = F.col("after.sheet_idx") - F.col("sheet_idx") < F.col(
        "sheet_idx"
    ) - F.col("before.sheet_idx")
    best_match = F.coalesce(F.when(after_is_nearer, F.col("after")), "before", "after")
    return (
        health.resolve_holders(health_ledger)
        .repartition("workbook_id", "family_code")
        .withColumns(nearest_candidates)
        .filter(~has_personal_id)
        .select(
            *health.FAMILY_MONTH_KEY,
            "holder_row",
            "holder_name",
            F.when(F.col("holder_id") == "", "invalid")
            .otherwise("filler")
            .alias("fault"),
            cast_to_total(add_amounts("consult", "premium")).alias("amount"),
            best_match["holder_id"].alias("likely_id"),
            best_match["sheet_idx"].alias("seen_in_sheet_idx"),
        )
    )
