"""Beneficiary-by-month reports for the dental and health plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import CENTS_TYPE, or_zero, round_to_cents, sum_amounts
from ledgerfold.functions.months import MONTH_NUMBERS, NO_MONTH, sheet_month
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.functions.text import stripped
from ledgerfold.model import LEDGER_ORDER
from ledgerfold.operators import dental, health
from ledgerfold.operators.skew import join_salted, number_rows, collect_salts, tile_salt
from ledgerfold.workspace import write_temp_table

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in MONTH_NUMBERS)
REPORT_COLUMNS = ("is_separator", "name", "tax_id", *MONTH_COLUMNS, "total")


def _pivot_by_month(charges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per group and person with a column per month, keeping the first spelling of each name."""
    month, amount = F.col("month"), F.col("amount")
    monthly_sums = [
        round_to_cents(sum_amounts(F.when(month == n, amount))).alias(c)
        for n, c in zip(MONTH_NUMBERS, MONTH_COLUMNS)
    ]
    return charges.groupBy(
        *group_keys, "tax_id", F.upper("name").alias("name_key")
    ).agg(
        F.min_by("name", F.struct(*LEDGER_ORDER)).alias("name"),
        *monthly_sums,
        round_to_cents(sum_amounts("amount")).alias("total"),
    )


def build_health_report(health_ledger: DataFrame) -> DataFrame:
    """Aggregate monthly charges, including refunds, for each member of each holder's family."""
    charges = health.filter_counted_rows(health_ledger).select(
        *LEDGER_ORDER,
        "holder_id",
        clean_id("tax_id").alias("tax_id"),
        stripped("name").alias("name"),
        sheet_month("sheet").alias("month"),
        health.billed_amount().alias("amount"),
    )
    return _pivot_by_month(charges.filter(F.col("month") != NO_MONTH), ["holder_id"])


def find_workbooks_with_unknown_months(ledger: DataFrame) -> DataFrame:
    """Find the workbooks with a `sheet` name that has no recognizable month, with the salts of all their rows.

    The result is materialized so that joins see its actual size and can avoid shuffling the ledger when it is small.
    """
    unknown_month_sheet = F.when(sheet_month("sheet") == NO_MONTH, F.col("sheet"))
    workbooks = (
        ledger.select("workbook_id", "sheet", tile_salt().alias("salt"))
        .distinct()
        .groupBy("workbook_id")
        .agg(F.min(unknown_month_sheet).alias("sheet"), collect_salts(F.col("salt")))
        .filter(F.col("sheet").isNotNull())
    )
    return write_temp_table(workbooks, "monthless-workbooks")


def filter_reportable_rows(
    ledger: DataFrame, excluded_workbooks: DataFrame | None = None
) -> DataFrame:
    """A ledger less its `monthless_workbooks`: with just one sheet left out, a report would look complete."""
    if excluded_workbooks is None:
        excluded_workbooks = find_workbooks_with_unknown_months(ledger)
    return join_salted(
        ledger,
        excluded_workbooks.drop("sheet"),
        ["workbook_id"],
        tile_salt(),
        "left_anti",
    )


def _family_key() -> Column:
    return F.concat_ws("|", *dental.FAMILY_KEY).alias("family_key")


def aggregate_beneficiaries(
    dental_ledger: DataFrame, report_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate monthly payments for each member of each dental family. Unlike a statement, this ignores refunds."""
    payments = (
        dental.extract_member_lines(dental_ledger)
        .filter(F.col("amount") > 0)
        .withColumn("month", sheet_month("sheet"))
    )
    return _pivot_by_month(payments, [*report_keys, *dental.FAMILY_KEY])


def _build_report_rows(
    dental_ledger: DataFrame, report_keys: Sequence[str]
) -> DataFrame:
    """The beneficiaries, and a separator for every family but the last of its report, even an empty one."""
    beneficiaries = (
        aggregate_beneficiaries(dental_ledger, report_keys)
        .select("*", _family_key())
        .drop(*dental.FAMILY_KEY)
    )
    families = (
        dental.extract_markers(dental_ledger)
        .select(*report_keys, _family_key())
        .distinct()
    )
    last_families = families.groupBy(*report_keys).agg(
        F.max("family_key").alias("family_key")
    )
    separators = families.join(last_families, [*report_keys, "family_key"], "left_anti")
    return beneficiaries.withColumn("is_separator", F.lit(False)).unionByName(
        separators.withColumn("is_separator", F.lit(True)), allowMissingColumns=True
    )


_WITHIN_FAMILY_ORDER = ("is_separator", "name_key", "tax_id")


def dental_report(dental_ledger: DataFrame) -> DataFrame:
    """Build one report across all workbooks, with sort keys `family_key` and `pos`. All sheets must name a month."""
    numbered = number_rows(
        _build_report_rows(dental_ledger, []),
        ["family_key"],
        _WITHIN_FAMILY_ORDER,
        "pos",
    )
    return numbered.select(
        "family_key", F.col("pos").cast("int").alias("pos"), *REPORT_COLUMNS
    )


def build_dental_report_per_workbook(dental_ledger: DataFrame) -> DataFrame:
    """Build one report per workbook, with sort key `row_no`. All sheets must name a month."""
    rows = _build_report_rows(dental_ledger, ["workbook_id"])
    numbered = number_rows(
        rows, ["workbook_id"], ["family_key", *_WITHIN_FAMILY_ORDER], "row_no"
    )
    return numbered.select("workbook_id", "row_no", *REPORT_COLUMNS)


def summarize_dental_report(beneficiaries: DataFrame) -> DataFrame:
    """One row on the `beneficiaries` of a report. Someone in two families counts in both."""
    has_id = F.col("tax_id") != ""
    return beneficiaries.agg(
        F.count("*").alias("beneficiaries"),
        F.count_distinct(*dental.FAMILY_KEY).alias("families"),
        F.count_distinct(F.when(has_id, F.col("tax_id"))).alias("distinct_ids"),
        F.count_if(~has_id).alias("without_id"),
        or_zero(F.sum("total")).cast(CENTS_TYPE).alias("amount"),
    )
