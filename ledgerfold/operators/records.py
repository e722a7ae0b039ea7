"""Convert holder records between nested and flat representations.

A nested record contains a holder's totals and five arrays of lines. Validation and printing use the flat
form, which scales to any number of lines per holder: a table of lines and a table of *accounts*. An account
contains a holder's totals, the count (`n_<category>`) and sum (`listed_<category>`) of their lines, and a
`lines_hash` that changes whenever a line does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import (
    TOTAL,
    add_amounts,
    cast_to_total,
    or_zero,
    sum_amount_array,
)
from ledgerfold.functions.text import or_empty
from ledgerfold.model import CATEGORIES, PRINTED_CATEGORIES, TOTAL_COLUMNS

_LINES_TYPE = f"array<struct<name:string,ref:string,amount:{TOTAL}>>"


def build_nested_records(
    holders: DataFrame, lines: DataFrame, order: str = "line_no"
) -> DataFrame:
    """Nest each holder's lines into their row, sorted by `order`. A category without lines gets an empty array.

    A record is a single row regardless of the size of its arrays, so no other job uses this form as an intermediate.
    """
    entry = F.struct(order, F.struct("name", "ref", "amount").alias("line"))

    def collect_sorted_lines(category: str) -> Column:
        entries = F.collect_list(F.when(F.col("category") == category, entry))
        return F.sort_array(entries)["line"].alias(f"{category}_lines")

    nested_lines = lines.groupBy("holder_id").agg(
        *map(collect_sorted_lines, CATEGORIES)
    )
    return holders.join(nested_lines, "holder_id", "left").withColumns(
        {
            f"{c}_lines": F.coalesce(f"{c}_lines", F.array()).cast(_LINES_TYPE)
            for c in CATEGORIES
        }
    )


def build_accounts_from_lines(holders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build accounts from holders and their flat lines, aggregating the lines before the join."""
    line_hash = F.xxhash64(
        "category", "line_no", or_empty("name"), or_empty("ref"), "amount"
    ).cast("decimal(28,0)")
    aggregates = [F.sum(line_hash).alias("lines_hash")]
    zero_filled = {}
    for category in CATEGORIES:
        in_category = F.col("category") == category
        count_column = f"n_{category}"
        sum_column = f"listed_{category}"
        aggregates += [
            F.count_if(in_category).alias(count_column),
            F.sum(F.when(in_category, F.col("amount"))).alias(sum_column),
        ]
        zero_filled |= {
            count_column: or_zero(count_column),
            sum_column: cast_to_total(sum_column),
        }
    return holders.join(
        lines.groupBy("holder_id").agg(*aggregates), "holder_id", "left"
    ).withColumns(zero_filled)


def build_accounts_from_records(records: DataFrame) -> DataFrame:
    """Build accounts from nested records without a shuffle. Null totals, arrays and amounts are treated as 0."""
    columns = ["own_file_name"] if "own_file_name" in records.columns else []
    columns.append(
        F.xxhash64(
            F.to_json(F.struct(*[f"{c}_lines" for c in PRINTED_CATEGORIES]))
        ).alias("lines_hash")
    )
    for category in CATEGORIES:
        amounts = F.col(f"{category}_lines.amount")
        columns += [
            cast_to_total(f"total_{category}").alias(f"total_{category}"),
            or_zero(F.array_size(amounts)).cast("bigint").alias(f"n_{category}"),
            sum_amount_array(amounts).alias(f"listed_{category}"),
        ]
    return records.select(
        "holder_id",
        "holder_name",
        *columns,
        cast_to_total(add_amounts(*TOTAL_COLUMNS)).alias("grand_total"),
    )


def explode_printed_lines(records: DataFrame) -> DataFrame:
    """Explode nested records into flat lines, keeping only printed categories with a positive total."""
    category_structs = [
        F.struct(
            F.lit(c).alias("category"),
            F.when(F.col(f"total_{c}") > 0, F.col(f"{c}_lines")).alias("lines"),
        )
        for c in PRINTED_CATEGORIES
    ]
    return (
        records.select("holder_id", F.inline(F.array(*category_structs)))
        .select("holder_id", "category", F.posexplode("lines").alias("place", "line"))
        .select(
            "holder_id",
            "category",
            (F.col("place") + 1).alias("line_no"),
            "line.name",
            "line.ref",
            "line.amount",
        )
    )
