"""Data quality checks for dropped, duplicated or misattributed amounts, to run before statements are issued."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.frames import union_ledgers
from ledgerfold.functions.money import (
    add_amounts,
    cast_to_total,
    exceeds_tolerance,
    or_zero,
    round_to_cents,
    sum_amounts,
)
from ledgerfold.functions.months import MONTH_NUMBERS, MONTHS, NO_MONTH, sheet_month
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.functions.text import is_blank, name_key, stripped
from ledgerfold.model import HEALTH_AMOUNT_COLUMNS, SHEET_KEY
from ledgerfold.operators import annual, dental, health, reports
from ledgerfold.operators.skew import join_salted, prepare_for_skew_join, tile_salt
from ledgerfold.workspace import checkpoint


def _get_health_holders(health_ledger: DataFrame) -> DataFrame:
    return dental.with_family_key(
        health.holder_totals(health.family_months(health_ledger))
    )


def reconcile_ledgers(
    health_ledger: DataFrame, dental_ledger: DataFrame, annual_ledger: DataFrame
) -> DataFrame:
    """Return each ledger's row count and amount by `fate`: 'counted' in a holder's totals, or the exclusion reason."""
    # Families whose holder has no valid ID are grouped under the empty ID.
    holder_totals = checkpoint(
        health.holder_totals(health.resolve_holders(health_ledger), "members")
    )
    has_valid_id = F.col("holder_id") != ""
    member_totals = holder_totals.select(
        F.when(has_valid_id, "counted").otherwise("bad_holder_id").alias("fate"),
        F.col("members").alias("n_rows"),
        cast_to_total(add_amounts("total_consult", "total_premium")).alias("amount"),
    )
    excluded_rows = health_ledger.filter(~health.is_member()).withColumn(
        "amount", health.billed_amount()
    )

    family_keys = dental.with_family_key(holder_totals.filter(has_valid_id)).select(
        *dental.FAMILY_KEY, F.lit("counted").alias("matched")
    )
    line_family_key = [
        F.when(F.col("left_out").isNull(), F.col(c)).alias(c) for c in dental.FAMILY_KEY
    ]
    dental_summary = (
        _count_and_sum(dental.trace_rows(dental_ledger), "left_out", *line_family_key)
        .join(family_keys, list(dental.FAMILY_KEY), "left")
        .withColumn("fate", F.coalesce("left_out", "matched", F.lit("unmatched")))
    )

    summaries = {
        "health": _count_and_sum(
            excluded_rows, health.member_exclusion_reason().alias("fate")
        ).unionByName(member_totals),
        "dental": dental_summary,
        "annual": _count_and_sum(annual_ledger, annual.fate().alias("fate")),
    }
    return (
        union_ledgers(summaries, "fate", "n_rows", "amount")
        .groupBy("ledger", "fate")
        .agg(F.sum("n_rows").alias("n_rows"), sum_amounts("amount").alias("amount"))
    )


def _count_and_sum(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), sum_amounts("amount").alias("amount")
    )


def find_unmatched_families(
    health_ledger: DataFrame, dental_lines: DataFrame, annual_rows: DataFrame
) -> DataFrame:
    """Return the dental families whose payments appear on no statement, with the `reason`."""
    health_holders = _get_health_holders(health_ledger).select(
        "section_id", "holder_name"
    )
    annual_ids = (
        annual_rows.select(F.col("tax_id").alias("section_id"))
        .distinct()
        .withColumn("in_annual", F.lit(True))
    )
    known_ids = prepare_for_skew_join(
        health_holders.join(annual_ids, "section_id", "full")
    )
    is_health_holder = F.col("holder_name").isNotNull()
    reason = (
        F.when(F.col("section_id") == "", "no_id")
        .when(is_health_holder, "name_differs")
        .when(F.col("in_annual"), "annual_only")
        .otherwise("unknown_id")
    )
    return (
        dental.aggregate_by_family(dental_lines)
        .join(known_ids, "section_id", "left")
        .filter(~is_health_holder | (name_key("holder_name") != F.col("section_name")))
        .select(
            *dental.FAMILY_KEY,
            reason.alias("reason"),
            "holder_name",
            "n_lines",
            "amount"
        )
    )


def find_dental_discrepancies(
    health_ledger: DataFrame, dental_ledger: DataFrame
) -> DataFrame:
    """Return the holders whose dental amount differs between their statement and the dental report.

    The report excludes refunds and workbooks with unknown months, and rounds each beneficiary's total to cents.
    """
    unknown_month_workbooks = reports.find_workbooks_with_unknown_months(
        dental_ledger
    ).withColumnRenamed("sheet", "monthless_sheet")
    lines = join_salted(
        dental.extract_member_lines(dental_ledger),
        unknown_month_workbooks,
        ["workbook_id"],
        tile_salt(),
        "left",
    )
    reported_amount = F.when(
        F.col("monthless_sheet").isNull() & (F.col("amount") > 0), F.col("amount")
    )
    statement_total = F.col("statement_total")
    report_total = F.col("report_total")
    return (
        lines.groupBy(*dental.FAMILY_KEY, "tax_id", F.upper("name"))
        .agg(
            sum_amounts("amount").alias("amount"),
            round_to_cents(sum_amounts(reported_amount)).alias("reported"),
        )
        .groupBy(*dental.FAMILY_KEY)
        .agg(
            sum_amounts("amount").alias("statement_total"),
            sum_amounts("reported").alias("report_total"),
        )
        .filter(exceeds_tolerance(statement_total, report_total))
        .join(_get_health_holders(health_ledger), list(dental.FAMILY_KEY))
        .select(
            "holder_id",
            statement_total,
            report_total,
            cast_to_total(report_total - statement_total).alias("difference"),
        )
    )


def check_footer_totals(dental_ledger: DataFrame) -> DataFrame:
    """Compare the sum of each dental sheet's footer rows with the sum of all its other rows."""
    is_footer = F.col("is_footer")
    amount = F.col("amount")
    footer_total = F.col("printed")
    detail_total = F.col("listed")
    return (
        dental_ledger.withColumn(
            "is_footer", name_key("user_id") == dental.FOOTER_LABEL
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.bool_or(is_footer).alias("has_footer"),
            sum_amounts(F.when(is_footer, amount)).alias("printed"),
            sum_amounts(F.when(~is_footer, amount)).alias("listed"),
        )
        .filter("has_footer")
        .select(*SHEET_KEY, footer_total, detail_total)
        .withColumns(
            {
                "difference": cast_to_total(footer_total - detail_total),
                "ok": ~exceeds_tolerance(footer_total, detail_total),
            }
        )
    )


def month_coverage(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Per ledger and workbook, count the sheets with no recognized month and list the missing and repeated months."""
    month_counts = [F.count_if(F.col("month") == number) for number in MONTH_NUMBERS]
    return (
        union_ledgers(ledgers, *SHEET_KEY, "sheet")
        .distinct()
        .withColumn("month", sheet_month("sheet"))
        .groupBy("ledger", "workbook_id")
        .agg(
            F.count("*").alias("sheets"),
            F.count_if(F.col("month") == NO_MONTH).alias("unrecognized"),
            F.concat_ws(
                ",", *[F.when(n == 0, month) for n, month in zip(month_counts, MONTHS)]
            ).alias("missing_months"),
            F.concat_ws(
                ",", *[F.when(n > 1, month) for n, month in zip(month_counts, MONTHS)]
            ).alias("repeated_months"),
        )
    )


def find_duplicate_charges(health_ledger: DataFrame) -> DataFrame:
    """Return groups of rows in one sheet that bill the same person the same amounts, with the `excess` billed."""
    charge_key = [
        name_key("name").alias("name_key"),
        clean_id("tax_id").alias("tax_id"),
        stripped("family_code").alias("family_code"),
        stripped("card").alias("card"),
        *[or_zero(column).alias(column) for column in HEALTH_AMOUNT_COLUMNS],
    ]
    # Limit the count to 15 digits of precision so that the product keeps all six decimal places.
    excess = cast_to_total(
        (F.col("copies") - 1).cast("decimal(15,0)") * health.billed_amount()
    )
    return (
        health_ledger.filter(~is_blank("name"))
        .groupBy(*SHEET_KEY, *charge_key)
        .agg(F.min("row_idx").alias("first_row"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            *SHEET_KEY,
            "first_row",
            "name_key",
            "tax_id",
            "copies",
            excess.alias("excess")
        )
    )


def find_holder_changes(families: DataFrame) -> DataFrame:
    """Return the family-months whose holder differs from the one in the family's previous sheet."""
    # Each window partition has at most one row per sheet of the workbook, regardless of family size.
    family_window = Window.partitionBy("workbook_id", "family_code").orderBy(
        "sheet_idx"
    )
    return families.select(
        "workbook_id",
        "family_code",
        "sheet_idx",
        F.lag("sheet_idx").over(family_window).alias("previous_sheet_idx"),
        F.lag("holder_id").over(family_window).alias("old_holder_id"),
        F.col("holder_id").alias("new_holder_id"),
        "by_role",
    ).filter(F.col("old_holder_id") != F.col("new_holder_id"))


def find_annual_only_holders(
    health_ledger: DataFrame, annual_rows: DataFrame
) -> DataFrame:
    """Return the annual holders who are not health holders, with their row count as dependants in other families."""
    # A holder's own row is always counted, so grouping by member ID is enough to identify every holder.
    health_members = (
        health.filter_counted_rows(health_ledger)
        .select(clean_id("tax_id").alias("member_id"), "holder_id")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("n_counted"),
            F.bool_or(F.col("member_id") == F.col("holder_id")).alias("heads_family"),
        )
    )
    return (
        annual.aggregate_by_holder(annual_rows)
        .join(health_members, F.col("member_id") == F.col("holder_id"), "left")
        .filter(~F.col("heads_family").eqNullSafe(True))
        .select(
            "holder_id",
            "holder_name",
            "total_annual",
            or_zero("n_counted").alias("dependant_rows"),
        )
    )
