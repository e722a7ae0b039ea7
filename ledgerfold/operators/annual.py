"""Validate and aggregate the annual ledger of yearly amounts that holders paid to a second insurer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.money import or_zero, sum_amounts
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.functions.text import is_blank, name_key, stripped
from ledgerfold.model import LEDGER_ORDER


def fate() -> Column:
    """Return a raw row's rejection reason, or 'counted' if it is valid. Refunds are dropped, not subtracted."""
    return (
        F.when(is_blank("name"), "no_name")
        .when(clean_id("tax_id") == "", "bad_id")
        .when(or_zero("amount") <= 0, "not_positive")
        .otherwise("counted")
    )


def filter_valid_rows(annual_ledger: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a name, a valid tax ID and a positive amount."""
    return annual_ledger.filter(fate() == "counted").select(
        *LEDGER_ORDER,
        "sheet",
        stripped("name").alias("name"),
        clean_id("tax_id").alias("tax_id"),
        "amount"
    )


def aggregate_by_holder(valid_rows: DataFrame) -> DataFrame:
    """Aggregate valid rows by tax ID regardless of name, taking the holder name from the first row."""
    position = F.struct(*LEDGER_ORDER)
    return valid_rows.groupBy(F.col("tax_id").alias("holder_id")).agg(
        F.min_by("name", position).alias("holder_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(name_key("name")).alias("name_keys"),
        sum_amounts("amount").alias("total_annual"),
        F.min(position).alias("first_seen"),
    )


def aggregate_by_spelling(valid_rows: DataFrame) -> DataFrame:
    """Aggregate valid rows by tax ID and name spelling, with the first position of each spelling and its name key."""
    # Each window partition holds one row per case variant of a name, regardless of how many rows the ID has.
    name_key_window = Window.partitionBy("tax_id", name_key("name"))
    return (
        valid_rows.groupBy("tax_id", "name")
        .agg(
            sum_amounts("amount").alias("amount"),
            F.min(F.struct(*LEDGER_ORDER)).alias("first_seen"),
        )
        .withColumn("key_first_seen", F.min("first_seen").over(name_key_window))
    )
