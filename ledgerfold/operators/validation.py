"""Reconciliation: check that a holder's detail lines sum to the printed total in every category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import (
    cast_to_total,
    exceeds_tolerance,
    or_zero,
    round_to_cents,
)
from ledgerfold.model import CATEGORIES
from ledgerfold.operators import health

# The mismatch message template and the label it uses for each category's lines.
MISMATCH_MESSAGE_TEMPLATE = (
    "CPF %s: Soma das %s difere do total (esperado=%s, obtido=%s)"
)
CATEGORY_LABELS = {
    "consult": "consultas",
    "premium": "mensalidades",
    "retro": "mensalidades retroativas",
    "dental": "mensalidades odontológicas",
    "annual": "despesas anuais",
}


def _mismatched_categories(categories: Sequence[str]) -> Column:
    """Return an array of an account's categories whose total and line sum differ by more than the tolerance."""
    checks = [
        F.struct(
            F.lit(category).alias("category"),
            F.col(f"total_{category}").alias("expected"),
            cast_to_total(f"listed_{category}").alias("actual"),
            F.lit(CATEGORY_LABELS[category]).alias("line_name"),
        )
        for category in categories
    ]
    return F.filter(
        F.array(*checks),
        lambda check: exceeds_tolerance(check["expected"], check["actual"]),
    )


def find_mismatches(
    accounts: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return one row per account and category whose total (`expected`) differs from the sum of its lines (`actual`)."""
    amounts = [
        round_to_cents(column).cast("string") for column in ("expected", "actual")
    ]
    message = F.format_string(
        MISMATCH_MESSAGE_TEMPLATE, "holder_id", "line_name", *amounts
    )
    return accounts.select(
        "holder_id", F.inline(_mismatched_categories(categories))
    ).select("holder_id", "category", "expected", "actual", message.alias("message"))


def verdict(accounts: DataFrame) -> DataFrame:
    """Summarize the reconciliation of all accounts in one row: an `ok` flag, counts and the largest difference."""
    differences = F.transform(
        _mismatched_categories(CATEGORIES),
        lambda issue: F.abs(issue["expected"] - issue["actual"]),
    )
    n_issues = or_zero(F.sum(F.array_size("gaps")))
    return accounts.select(differences.alias("gaps")).agg(
        (n_issues == 0).alias("ok"),
        F.count("*").alias("n_records"),
        n_issues.alias("issues"),
        F.count_if(F.array_size("gaps") > 0).alias("holders_affected"),
        cast_to_total(F.max(F.array_max("gaps"))).alias("largest_gap"),
    )


def find_ledger_mismatches(health_rows: DataFrame) -> DataFrame:
    """Find the mismatches in a consolidation. Only health can have any, as other totals are summed from their lines."""
    return find_mismatches(
        health.build_holder_accounts(health_rows), ("consult", "premium")
    )
