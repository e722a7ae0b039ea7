"""Health ledger transformations: resolve each family's monthly plan holder and aggregate their charges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.functions.money import add_amounts, cast_to_total, or_zero, sum_amounts
from ledgerfold.functions.tax_ids import clean_id, shown_id
from ledgerfold.functions.text import folded, is_blank, name_key, stripped
from ledgerfold.model import LEDGER_ORDER, SHEET_KEY
from ledgerfold.operators.skew import (
    ROW_BITS,
    join_salted,
    filter_multi_block_sheets,
    collect_salts,
    tile_salt,
)
from ledgerfold.workspace import write_temp_table

# The relationship value that identifies the plan holder.
HOLDER_ROLE = "TITULAR"

FAMILY_MONTH_KEY = (*SHEET_KEY, "family_code")
HEALTH_TOTAL_COLUMNS = (
    "holder_id",
    "holder_name",
    "family_months",
    "total_consult",
    "total_premium",
)

_FAMILY_TILE_KEY = ("workbook_id", "family_code", "salt")
_CANDIDATE_COLUMNS = ("row_idx", "tax_id", "name")


def has_name_and_tax_id() -> Column:
    """Return whether a raw row has a non-null name and tax ID. Blank or malformed values are accepted."""
    return F.col("name").isNotNull() & F.col("tax_id").isNotNull()


def is_member() -> Column:
    """Return whether a raw row belongs to a family."""
    return has_name_and_tax_id() & ~is_blank("family_code")


def net_premium() -> Column:
    """Return the monthly premium plus both retroactive adjustments."""
    return add_amounts("premium", "retro", "retro_rn")


def billed_amount() -> Column:
    """Return the total billed on a raw row: consults plus net premium."""
    return add_amounts("consult", "premium", "retro", "retro_rn")


def normalize_member_keys(health: DataFrame) -> DataFrame:
    """Normalize each row's name, tax ID and codes for grouping, joining and display."""
    keys = health.select(
        *LEDGER_ORDER,
        stripped("name").alias("name"),
        name_key("name").alias("name_key"),
        folded("name").alias("name_folded"),
        clean_id("tax_id").alias("tax_id"),
        stripped("family_code").alias("family_code"),
        stripped("card").alias("card"),
    )
    return keys.select(
        *LEDGER_ORDER,
        "name",
        "name_key",
        "name_folded",
        "tax_id",
        shown_id(F.col("tax_id")).alias("tax_id_shown"),
        "family_code",
        "card",
        F.concat_ws("|", "name_key", "tax_id").alias("person_key"),
    )


def filter_member_rows(health: DataFrame) -> DataFrame:
    """Return the rows that belong to a family, with `family_code` trimmed and all other columns unchanged."""
    return health.filter(is_member()).withColumn("family_code", stripped("family_code"))


def _lacks_holder_role() -> Column:
    return name_key("relationship") != HOLDER_ROLE


def resolve_holders(health: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per family and sheet with its holder, totals and any additional `aggregates`.

    The holder is the first row with the holder role, falling back to the first row; `holder_id` is empty if their
    tax ID is invalid. Using a min aggregate instead of a window lets each task partially aggregate a very large family.
    """
    holder_priority = F.struct(
        _lacks_holder_role().alias("unmarked"), *_CANDIDATE_COLUMNS
    )
    return (
        filter_member_rows(health)
        .groupBy(*FAMILY_MONTH_KEY)
        .agg(
            F.min(holder_priority).alias("elected"),
            F.min("row_idx").alias("first_row"),
            F.count("*").alias("members"),
            sum_amounts("consult").alias("consult"),
            sum_amounts(net_premium()).alias("premium"),
            *aggregates,
        )
        .withColumns(
            {
                "holder_row": F.col("elected.row_idx"),
                "holder_id": clean_id("elected.tax_id"),
                "holder_name": stripped("elected.name"),
                "by_role": ~F.col("elected.unmarked"),
            }
        )
        .drop("elected")
    )


def merge_resolved_holders(partial_results: DataFrame) -> DataFrame:
    """Merge `resolve_holders` results from disjoint parts of a ledger into each family's overall holder and totals."""
    holder_priority = F.struct(
        ~F.col("by_role"), "holder_row", "holder_id", "holder_name"
    )
    merged = partial_results.groupBy(*FAMILY_MONTH_KEY).agg(
        F.min(holder_priority).alias("elected"),
        F.min("first_row").alias("first_row"),
        sum_amounts("consult").alias("consult"),
        sum_amounts("premium").alias("premium"),
    )
    return merged.select("*", "elected.holder_id", "elected.holder_name").drop(
        "elected"
    )


def family_months(health: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the `resolve_holders` result, excluding every family-month whose holder has no valid tax ID."""
    return resolve_holders(health, *aggregates).filter(F.col("holder_id") != "")


def aggregate_family_months_with_salts(health: DataFrame) -> DataFrame:
    """Return `family_months` with the join salts required by `filter_counted_rows`."""
    return family_months(health, collect_salts(tile_salt()))


def filter_counted_rows(
    health: DataFrame, families: DataFrame | None = None
) -> DataFrame:
    """Return the member rows of families with a valid holder, adding the family's `holder_id` and `first_row`.

    The sheet is matched with a range predicate to keep it out of the shuffle key. All months of a family then
    end up in the same task, so yearly totals are mostly aggregated before the next shuffle.
    """
    if families is None:
        families = aggregate_family_months_with_salts(health)
    join_keys = ("workbook_id", "family_code")
    holder_sheet = F.col("their_sheet")
    holders = families.select(
        *join_keys,
        F.col("sheet_idx").alias("their_sheet"),
        "holder_id",
        "first_row",
        "salts",
    )
    joined = join_salted(filter_member_rows(health), holders, join_keys, tile_salt())
    return joined.filter(F.col("sheet_idx").between(holder_sheet, holder_sheet)).drop(
        "their_sheet"
    )


def member_exclusion_reason() -> Column:
    """Return the reason a raw row belongs to no family, or null if it belongs to one."""
    return F.when(~has_name_and_tax_id(), "unidentified").when(
        is_blank("family_code"), "no_family"
    )


def trace_rows(health: DataFrame) -> DataFrame:
    """Return every row with its processing outcome (`fate`), the holder it is charged to, if any, and its amount."""
    rows = health.select(
        *LEDGER_ORDER,
        stripped("family_code").alias("family_code"),
        member_exclusion_reason().alias("left_out"),
        cast_to_total(billed_amount()).alias("amount"),
    )
    holders = aggregate_family_months_with_salts(health).select(
        *FAMILY_MONTH_KEY, "holder_id", "salts"
    )
    member_outcome = F.when(F.col("holder_id").isNull(), "bad_holder_id").otherwise(
        "counted"
    )
    return join_salted(rows, holders, FAMILY_MONTH_KEY, tile_salt(), "left").select(
        *LEDGER_ORDER,
        F.coalesce("left_out", member_outcome).alias("fate"),
        F.when(F.col("left_out").isNull(), F.col("holder_id")).alias("holder_id"),
        "amount",
    )


def select_charges(counted_rows: DataFrame) -> DataFrame:
    """Unpivot each counted row into a consult charge and a net premium charge, regardless of sign."""
    charges = explode_tuples(
        ("consult", F.col("family_code"), cast_to_total("consult")),
        ("premium", F.col("card"), cast_to_total(net_premium())),
    )
    cleaned = counted_rows.withColumns(
        {"name": stripped("name"), "card": stripped("card")}
    )
    return cleaned.select(
        *LEDGER_ORDER,
        "first_row",
        "holder_id",
        "name",
        charges.alias("category", "ref", "amount"),
    )


def build_charge_lines(counted_rows: DataFrame) -> DataFrame:
    """Build a consult line and a premium line for each counted row, keeping only positive amounts.

    Refunds produce no line but still reduce the holder's totals. Reconciliation reports this difference.
    """
    return select_charges(counted_rows).filter(F.col("amount") > 0)


def aggregate_member_years(health: DataFrame) -> DataFrame:
    """Sum and materialize the charges per member and valid holder across the sheets of each workbook tile.

    The rows are shuffled once, and downstream steps process only one or two rows per member and year. Rows that produce
    charge lines (`lists_<category>`) are summed separately from those that do not. Each aggregate keeps the position of
    its first row, so the result can be passed to `holder_totals` in place of family-months.
    """
    amounts = {"consult": F.col("consult"), "premium": net_premium()}
    has_sheet_key = F.isnotnull("workbook_id") & F.isnotnull("sheet_idx")
    listed_flags = [
        (has_sheet_key & (or_zero(amount) > 0)).alias(f"lists_{c}")
        for c, amount in amounts.items()
    ]
    member_years = _aggregate_with_first_row(
        _with_resolved_holders(health),
        [*_FAMILY_TILE_KEY, "name", "card", "holder_id", "holder_name", *listed_flags],
        ("sheet_idx", "first_row", "row_idx"),
        *[sum_amounts(amount).alias(category) for category, amount in amounts.items()],
    )
    trimmed_columns = {
        column: stripped(column) for column in ("holder_name", "name", "card")
    }
    cleaned = member_years.withColumns(
        trimmed_columns | {"holder_id": clean_id("holder_id")}
    ).drop("salt")
    # Filter after materializing; otherwise predicate pushdown would make Spark clean the ID on every input row.
    return write_temp_table(cleaned, "member-years").filter(F.col("holder_id") != "")


def _aggregate_with_first_row(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by `keys` and the blocks of up to four `order_by` position columns, keeping the first row's positions.

    The offsets within each block are bit-packed into one number, so Spark can find the minimum with a hash aggregate.
    A struct would force a sort aggregate.
    """
    shifts = {column: ROW_BITS * i for i, column in enumerate(reversed(order_by))}
    mask = (1 << ROW_BITS) - 1
    blocks = {
        f"block_of_{column}": F.shiftright(column, ROW_BITS) for column in order_by
    }
    packed_offsets = sum(
        F.shiftleft(or_zero(c).cast("bigint").bitwiseAND(mask), shift)
        for c, shift in shifts.items()
    )
    positions = {
        column: F.shiftleft(f"block_of_{column}", ROW_BITS)
        + F.shiftright("place", shift).bitwiseAND(mask)
        for column, shift in shifts.items()
    }
    groups = (
        rows.withColumns(blocks)
        .groupBy(*keys, *blocks)
        .agg(F.min(packed_offsets).alias("place"), *aggregates)
    )
    return groups.withColumns(positions).drop("place", *blocks)


def _with_resolved_holders(health: DataFrame) -> DataFrame:
    """Return the member rows with their family's `first_row` and its not yet cleaned `holder_id` and `holder_name`.

    Holders are resolved per tile. A family that spans several tiles is first resolved as a whole, and the result is
    added to each of its tiles as a seed row, whose null `unmarked` sorts ahead of all other candidates.
    """
    split_families = resolve_holders(
        filter_multi_block_sheets(health), collect_salts(tile_salt())
    ).filter(F.size("salts") > 1)
    seeds = split_families.select(
        *FAMILY_MONTH_KEY,
        F.explode("salts").alias("salt"),
        "first_row",
        "holder_id",
        "holder_name",
    )
    seeds = seeds.withColumnsRenamed(
        {"first_row": "row_idx", "holder_id": "tax_id", "holder_name": "name"}
    )
    window = Window.partitionBy(*_FAMILY_TILE_KEY, "sheet_idx").orderBy(
        "unmarked", *_CANDIDATE_COLUMNS
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    holder_columns = {
        "holder_id": F.nth_value("tax_id", 1),
        "holder_name": F.nth_value("name", 1),
    }
    return (
        filter_member_rows(health)
        .withColumns({"salt": tile_salt(), "unmarked": _lacks_holder_role()})
        .unionByName(seeds, allowMissingColumns=True)
        .repartition(*_FAMILY_TILE_KEY)
        .withColumns(
            {
                name: value.over(window)
                for name, value in (
                    holder_columns | {"first_row": F.min("row_idx")}
                ).items()
            }
        )
        .filter(F.isnotnull("unmarked"))
    )


def build_yearly_charge_lines(member_years: DataFrame) -> DataFrame:
    """Build summed charge lines from `aggregate_member_years`, each with its first row's sort key (`appearance`).

    The key orders lines by family, even when the rows of a holder's families are interleaved.
    """
    ref_columns = {"consult": "family_code", "premium": "card"}
    charges = explode_tuples(
        *[
            (c, F.col(ref), F.col(c), F.col(f"lists_{c}"))
            for c, ref in ref_columns.items()
        ]
    )
    sort_key = F.array(*SHEET_KEY, "first_row", "row_idx").alias("appearance")
    lines = member_years.select(
        "holder_id",
        "name",
        sort_key,
        charges.alias("category", "ref", "amount", "is_listed"),
    )
    return lines.filter("is_listed").drop("is_listed")


def holder_totals(families: DataFrame, *sum_columns: str) -> DataFrame:
    """Return each holder's yearly totals across sheets, family codes and workbooks, and their `first_seen` position.

    Any additional `sum_columns` of `families` are summed as well.
    """
    partial_totals = families.select(
        "holder_id",
        "holder_name",
        F.lit(1).alias("family_months"),
        F.col("consult").alias("total_consult"),
        F.col("premium").alias("total_premium"),
        F.struct(*SHEET_KEY, F.col("first_row").alias("row_idx")).alias("first_seen"),
        *sum_columns,
    )
    return merge_holder_totals(partial_totals, *sum_columns)


def merge_holder_totals(partial_totals: DataFrame, *sum_columns: str) -> DataFrame:
    """Merge `holder_totals` results from disjoint parts of a ledger, keeping the earliest spelling of each name."""
    return partial_totals.groupBy("holder_id").agg(
        F.min_by("holder_name", "first_seen").alias("holder_name"),
        F.sum("family_months").alias("family_months"),
        sum_amounts("total_consult").alias("total_consult"),
        sum_amounts("total_premium").alias("total_premium"),
        F.min("first_seen").alias("first_seen"),
        *[F.sum(column).alias(column) for column in sum_columns],
    )


def build_holder_accounts(health: DataFrame) -> DataFrame:
    """Return `holder_totals` with the count and sum of each holder's charge lines, without building the lines."""
    metrics = {}
    for category, amount in (("consult", F.col("consult")), ("premium", net_premium())):
        metrics[f"n_{category}"] = F.count_if(amount > 0)
        metrics[f"listed_{category}"] = sum_amounts(F.greatest(amount, F.lit(0)))
    return holder_totals(
        family_months(
            health, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        *metrics,
    )
