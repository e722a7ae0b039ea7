"""Skew-resistant joins, forward fills and row numbering.

A large sponsor's workbook, one of its sheets, a catch-all family code or a placeholder tax ID can each account
for a third of the data. A plain window or join on such a key would process all those rows in a single task.

Ledger rows are therefore salted by *tile*: the same block of 8,192 row positions in 16 consecutive sheets
of a workbook. Positions are unique, so tile size is bounded. Because a family keeps its position from month to
month, its full year usually falls in one tile, where it can be pre-aggregated before the next shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.model import SHEET_KEY
from ledgerfold.workspace import write_bucketed_table, write_temp_table

POSITION_BITS = 64
ROW_BITS = 13
SHEET_BITS = 4
# A stretch is a range of 131,072 consecutive blocks, the limit for one window partition in `forward_fill`.
STRETCH_BITS = 17
# High enough to spread one group across a large cluster, and low enough for one task to merge that group's salts.
NUM_SALTS = 4096


def row_block() -> Column:
    return F.shiftright("row_idx", ROW_BITS)


def hash_salt(*columns: Column | str) -> Column:
    """Return a salt that distributes a group's rows by the hash of the given columns."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def tile_salt(sheet_position_column: str = "sheet_idx") -> Column:
    """Return a salt shared by all rows in a tile. A typical group gets one or two salts, a very large one thousands."""
    return hash_salt(F.shiftright(sheet_position_column, SHEET_BITS), row_block())


def collect_salts(salt: Column) -> Column:
    """Aggregate distinct salts into the `salts` column that `join_salted` expects (at most `NUM_SALTS` elements)."""
    return F.collect_set(salt).alias("salts")


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group's row, replicating it only for the salts that the group uses.

    Ledgers compress so well that Spark would mistake a million rows for a small table, so a sort-merge join is
    forced to prevent broadcasting either side. Anti joins are exempt, as the list of groups to drop is usually small.
    """
    salted_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    if how != "left_anti":
        salted_groups = salted_groups.hint("merge")
    return (
        df.withColumn("salt", salt)
        .join(salted_groups, [*keys, "salt"], how)
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt: Column, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, as an unordered window would."""
    return join_salted(
        df, df.groupBy(*keys).agg(*aggregates, collect_salts(salt)), keys, salt
    )


def filter_tiles(df: DataFrame, keys_df: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the ledger or cell rows of the workbooks or sheets listed in `keys_df`.

    The keys are first matched to the tiles in use, and the rows are then joined by tile. The matched tiles are
    materialized so that the join sees their actual size and can avoid shuffling the rows when there are few tiles.
    """
    tile_key = [*keys_df.columns, "salt"]
    salted = df.withColumn(
        "salt", tile_salt("sheet_idx" if "sheet_idx" in df.columns else "sheet_no")
    )
    used_tiles = salted.select(*tile_key).distinct()
    matched_tiles = write_temp_table(
        used_tiles.join(keys_df, keys_df.columns), "listed-tiles"
    )
    return salted.join(
        matched_tiles, tile_key, "left_semi" if keep else "left_anti"
    ).select(*df.columns)


def filter_multi_block_sheets(df: DataFrame) -> DataFrame:
    """Keep the rows of sheets that span multiple blocks, the only sheets with dependencies between blocks.

    Sheets are matched by hash, which also works for null positions. A collision only keeps an extra single-block sheet.
    """
    block_key = ["sheet_hash", "block_hash"]
    hashed = df.withColumns(
        dict(zip(block_key, (F.xxhash64(*SHEET_KEY), F.xxhash64(row_block()))))
    )
    blocks = hashed.select(*block_key).distinct()
    multi_block_sheets = blocks.groupBy("sheet_hash").count().filter(F.col("count") > 1)
    matched_blocks = write_temp_table(
        blocks.join(
            prepare_for_skew_join(multi_block_sheets), "sheet_hash", "left_semi"
        ),
        "long-sheets",
    )
    return hashed.join(matched_blocks, block_key, "left_semi").select(*df.columns)


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to rows that may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    return lookup.hint("rebalance")


def forward_fill(
    df: DataFrame, *columns: str, wanted: Column | bool = True
) -> DataFrame:
    """Return the `wanted` rows, replacing nulls in `columns` with the last preceding non-null value in the sheet.

    Each block is filled independently, starting from a seed row that holds the last values of the preceding blocks.
    The range of row positions is computed first, as it determines how many seeding passes are needed, if any.
    """
    with_blocks = df.withColumns({"block": row_block(), "salt": tile_salt()})
    block_key = [*SHEET_KEY, "block", "salt"]
    seeded = with_blocks.filter(F.lit(wanted))
    if block_bits := _count_block_bits(df):
        last_values = with_blocks.groupBy(*block_key).agg(
            *_last_non_null_values(columns, "row_idx")
        )
        seeded = seeded.unionByName(
            _seeds(last_values, columns, block_bits), allowMissingColumns=True
        )
    fill_window = (
        Window.partitionBy(*block_key)
        .orderBy(F.asc_nulls_first("row_idx"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        seeded.repartition("workbook_id", "salt")
        .withColumns(
            {c: F.last(c, ignorenulls=True).over(fill_window) for c in columns}
        )
        .filter(F.col("row_idx").isNotNull())
        .drop("block", "salt")
    )


def _count_block_bits(df: DataFrame) -> int:
    """Count the low-order bits in which the rows' block numbers differ, or return 0 if all are in the same block."""
    differing_bits = (
        df.agg(F.min(row_block()).bitwiseXOR(F.max(row_block()))).first()[0] or 0
    )
    return (
        differing_bits.bit_length() if differing_bits >= 0 else POSITION_BITS - ROW_BITS
    )


def _last_non_null_values(columns: Sequence[str], order_column: str) -> list[Column]:
    return [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_column))).alias(c)
        for c in columns
    ]


def _seeds(
    last_values: DataFrame, columns: Sequence[str], block_bits: int
) -> DataFrame:
    """Build seed rows from the last values of each `block`: the values it inherits from the preceding blocks.

    A sparse sheet has about as many blocks as rows, so blocks are grouped into stretches and seeded recursively,
    until the block numbers have so few bits left that a whole sheet fits in one stretch.
    """
    partition_keys = list(SHEET_KEY)
    if block_bits > STRETCH_BITS:
        partition_keys.append("stretch")
        last_values = last_values.withColumn(
            "stretch", F.shiftright("block", STRETCH_BITS)
        )
        stretch_last_values = last_values.groupBy(*partition_keys).agg(
            *_last_non_null_values(columns, "block")
        )
        stretch_seeds = _seeds(
            stretch_last_values.withColumnRenamed("stretch", "block"),
            columns,
            block_bits - STRETCH_BITS,
        )
        last_values = last_values.unionByName(
            stretch_seeds.withColumnRenamed("block", "stretch"),
            allowMissingColumns=True,
        )
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        last_values.withColumns(
            {c: F.last(c, ignorenulls=True).over(preceding_window) for c in columns}
        )
        .filter(F.col("block").isNotNull())
        .dropna(how="all", subset=list(columns))
        .drop("stretch")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`. Keys must be non-null, and `order_by` must have no ties.

    One shuffle range-partitions the rows into slices of roughly equal size. The boundaries come from sampling, so the
    slices are materialized as buckets and numbered in place. Only a slice's last group can continue into the next
    slice, so collecting and broadcasting one offset per slice is enough to compute the final row numbers.
    """
    bucketed = write_bucketed_table(
        df.repartitionByRange(*keys, *order_by), "slices", "slice"
    )
    group_sizes = bucketed.groupBy("slice", *keys).agg(F.count("*").alias("offset"))
    last_groups = sorted(
        group_sizes.groupBy("slice").agg(F.max(F.struct(*keys, "offset"))).collect()
    )
    offsets = []
    previous_group = None
    running_count = 0
    for (_, (*group, size)), (next_slice, _) in pairwise(last_groups):
        running_count = size + (running_count if group == previous_group else 0)
        previous_group = group
        offsets.append((next_slice, *group, running_count))
    return (
        bucketed.withColumn(
            output_column,
            F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(*order_by)),
        )
        .join(
            F.broadcast(
                create_literal_df(df.sparkSession, group_sizes.schema, offsets)
            ),
            ["slice", *keys],
            "left",
        )
        .select(
            *df.columns,
            (F.col(output_column) + F.coalesce("offset", F.lit(0))).alias(
                output_column
            ),
        )
    )
