"""Yearly billing metrics for sponsors, providers and statement approvers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples, union_ledgers
from ledgerfold.functions.money import (
    cast_to_total,
    or_zero,
    sum_amounts,
    sum_amount_array,
)
from ledgerfold.functions.months import MONTH_NUMBERS, NO_MONTH, sheet_month
from ledgerfold.functions.tax_ids import clean_id, is_personal
from ledgerfold.model import PRINTED_CATEGORIES
from ledgerfold.operators import health
from ledgerfold.operators.statement_tables import with_provider
from ledgerfold.workspace import checkpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the number of holders divided by this value.
QUANTILE_ACCURACY = 10_000


def compute_provider_totals(holders: DataFrame, providers: DataFrame) -> DataFrame:
    """Sum the amounts declared on statements, and the negative totals they omit, for each printed category."""

    def aggregate_category(category: str) -> Column:
        total = F.col(f"total_{category}")
        return F.struct(
            F.lit(category).alias("category"),
            F.count_if(total > 0).alias("holders"),
            sum_amounts(F.when(total > 0, total)).alias("declared"),
            sum_amounts(F.when(total < 0, total)).alias("credits"),
        )

    totals = holders.agg(
        F.array(*map(aggregate_category, PRINTED_CATEGORIES)).alias("figures")
    ).select(F.inline("figures"))
    provider_totals = with_provider(totals, providers).fillna(
        "", ["label", "company_id"]
    )
    return provider_totals.select(
        "category", "label", "company_id", "holders", "declared", "credits"
    )


def compute_billing_rollup(
    register: DataFrame, health_ledger: DataFrame, dental_lines: DataFrame
) -> DataFrame:
    """Roll up charges by sponsor, category and month. Sheets with no month in their name fall under month 0."""
    category_amounts = explode_tuples(
        ("consult", cast_to_total("consult")),
        ("premium", cast_to_total(health.net_premium())),
    )
    charges = health.filter_counted_rows(health_ledger).select(
        "workbook_id", "sheet", category_amounts.alias("category", "amount")
    )
    sheet_totals = (
        charges.unionByName(
            dental_lines.select(
                "workbook_id", "sheet", F.lit("dental").alias("category"), "amount"
            )
        )
        .filter(F.col("amount") != 0)
        .groupBy("workbook_id", "sheet", "category")
        .agg(F.count("*").alias("charges"), sum_amounts("amount").alias("amount"))
    )
    return (
        sheet_totals.join(register.select("workbook_id", "sponsor_id"), "workbook_id")
        .withColumn("month", sheet_month("sheet"))
        .rollup("sponsor_id", "category", "month")
        .agg(F.sum("charges").alias("charges"), sum_amounts("amount").alias("amount"))
    )


def rank_top_spenders(
    register: DataFrame, families: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each sponsor's `top_n` holders by health spending, with their share of the sponsor's total."""
    spending = (
        families.groupBy("workbook_id", "holder_id")
        .agg(sum_amounts(F.col("consult") + F.col("premium")).alias("amount"))
        .join(register.select("workbook_id", "sponsor_id"), "workbook_id")
        .groupBy("sponsor_id", "holder_id")
        .agg(sum_amounts("amount").alias("amount"))
        .filter(F.col("sponsor_id").isNotNull() & (F.col("amount") > 0))
    )
    # Spark applies the row_number limit in each task before the shuffle, so a large sponsor does not cause skew.
    rank_window = Window.partitionBy("sponsor_id").orderBy(
        F.desc("amount"), "holder_id"
    )
    top_spenders = spending.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    sponsor_totals = spending.groupBy("sponsor_id").agg(
        sum_amounts("amount").cast("double").alias("overall")
    )
    return top_spenders.join(sponsor_totals, "sponsor_id").select(
        "sponsor_id",
        "place",
        "holder_id",
        "amount",
        (F.col("amount").cast("double") / F.col("overall")).alias("share"),
    )


def compare_year_over_year(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare each holder's grand total across two years, flagging holders present in only one of them."""
    current_total = F.col("current_total")
    prior_total = F.col("prior_total")
    difference = cast_to_total(or_zero(current_total) - or_zero(prior_total))
    return (
        current.select("holder_id", F.col("grand_total").alias("current_total"))
        .join(
            prior.select("holder_id", F.col("grand_total").alias("prior_total")),
            "holder_id",
            "full",
        )
        .select(
            "holder_id",
            F.when(prior_total.isNull(), "new")
            .when(current_total.isNull(), "gone")
            .otherwise("both")
            .alias("presence"),
            prior_total,
            current_total,
            difference.alias("difference"),
            F.when(
                current_total.isNotNull() & (prior_total > 0),
                difference.cast("double") / prior_total.cast("double"),
            ).alias("growth"),
        )
    )


def compute_coverage_periods(health_ledger: DataFrame) -> DataFrame:
    """Return each member's periods of consecutive billed months, derived from an array of twelve monthly premiums."""
    month = F.col("month")
    monthly_premiums = [
        F.sum(F.when(month == month_number, F.col("premium")))
        for month_number in MONTH_NUMBERS
    ]
    member_premiums = (
        health_ledger.filter(F.col("premium") > 0)
        .select(
            clean_id("tax_id").alias("member_id"),
            sheet_month("sheet").alias("month"),
            "premium",
        )
        .groupBy("member_id")
        .agg(F.array(F.lit(None), *monthly_premiums, F.lit(None)).alias("billed"))
        .filter(is_personal(F.col("member_id")))
    )

    def find_boundary_months(offset: int) -> Column:
        """Return the billed months whose neighbour at `offset` is not billed. Months 0 and 13 are null padding."""
        billed = F.col("billed")
        return F.filter(
            F.lit(list(MONTH_NUMBERS)),
            lambda m: billed[m].isNotNull() & billed[m + offset].isNull(),
        )

    first_month = F.col("first_month")
    last_month = F.col("last_month")
    period = F.inline(
        F.arrays_zip(find_boundary_months(-1), find_boundary_months(+1))
    ).alias("first_month", "last_month")
    premium = sum_amount_array(
        F.slice("billed", first_month + 1, last_month - first_month + 1)
    )
    return member_premiums.select("member_id", "billed", period).select(
        "member_id", first_month, last_month, premium.alias("premium")
    )


def estimate_covered_lives(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Estimate the number of distinct people per ledger ('any' for all ledgers) and month (0 for the whole year).

    One HyperLogLog sketch is built per ledger and month, and subtotals are computed by merging those sketches.
    """
    sketches = (
        union_ledgers(
            ledgers,
            clean_id("tax_id").alias("tax_id"),
            sheet_month("sheet").alias("month"),
        )
        .filter((F.col("tax_id") != "") & (F.col("month") != NO_MONTH))
        .groupBy("ledger", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("tax_id", SKETCH_BITS).alias("people"),
        )
    )
    return (
        sketches.cube("ledger", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("lives"),
        )
        .fillna({"ledger": "any", "month": 0})
    )


def estimate_spend_quantiles(
    holders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the positive totals in each category ('all' for the grand total).

    The sketch uses floating point, so a second pass looks up the exact decimal total for each estimate.
    """
    category_totals = explode_tuples(
        *[(c, F.col(f"total_{c}")) for c in PRINTED_CATEGORIES],
        ("all", F.col("grand_total")),
    )
    totals = checkpoint(
        holders.select(category_totals.alias("category", "amount")).filter(
            F.col("amount") > 0
        )
    )
    totals = totals.withColumn("estimate", F.col("amount").cast("double"))
    quantiles = F.percentile_approx(
        "estimate", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "quantiles")
    ).alias("pct", "estimate")
    estimates = (
        totals.groupBy("category")
        .agg(F.count("*").alias("holders"), quantiles.alias("quantiles"))
        .select("category", "holders", exploded_quantiles)
    )
    # The estimates are small enough to broadcast: one row per category and percentile.
    return (
        totals.join(F.broadcast(estimates), ["category", "estimate"])
        .groupBy("category", "pct", "holders")
        .agg(F.min("amount").alias("amount"))
    )
