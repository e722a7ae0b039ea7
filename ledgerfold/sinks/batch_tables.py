"""Parquet tables that a job updates incrementally, one batch at a time.

Each batch writes all its tables to a new numbered directory and is committed by its `_SUCCESS` marker. Nothing is
overwritten or deleted, so an interrupted batch has no effect and files never disappear during a read. Rows are merged
on write, so reading a table is a plain scan of the relevant directories. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import create_literal_df
from ledgerfold.operators.skew import filter_tiles
from ledgerfold.sources.folders import list_subfolder_names, list_folders_with_marker
from ledgerfold.workspace import (
    resolve_filesystem,
    qualify_path,
    run_concurrently,
    write_table,
)

SUCCESS_MARKER = "_SUCCESS"

_SHARD_PREFIX = "shard_of_"


@dataclass(frozen=True)
class Table:
    name: str
    columns: model.ColumnTypes

    def typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(name).cast(data_type) for name, data_type in self.columns.items()]
        )

    def write(self, df: DataFrame, batch_dir: str) -> DataFrame:
        """Write the table to a batch directory and return a DataFrame that reads it back."""
        return write_table(self.typed(df), f"{batch_dir}/{self.name}")

    def scan(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        schema = model.to_ddl(self.columns)
        paths = list(paths)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, schema)
        )


class BatchTableStore:
    """Table storage for a job whose batches either append to a table or write a full snapshot of it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def batches(self) -> list[str]:
        """Return the directories of committed batches, oldest first."""
        return list_folders_with_marker(f"{self.folder}/batches", SUCCESS_MARKER)

    @contextmanager
    def next_batch(self) -> Iterator[str]:
        """Yield the directory for a new batch and commit it when the block exits successfully."""
        batch_dir = (
            f"{self.folder}/batches/{len(self.batches()):08d}-{uuid.uuid4().hex}"
        )
        yield batch_dir
        fs, marker_path = resolve_filesystem(f"{batch_dir}/{SUCCESS_MARKER}")
        fs.open_output_stream(marker_path).close()

    def appended(self, table: Table) -> DataFrame:
        """Read an append-only table across all committed batches."""
        return table.scan(
            self.spark, (f"{batch_dir}/{table.name}" for batch_dir in self.batches())
        )

    def latest(self, table: Table) -> DataFrame:
        """Read the latest snapshot of a table that every batch rewrites in full."""
        return table.scan(
            self.spark,
            (f"{batch_dir}/{table.name}" for batch_dir in self.batches()[-1:]),
        )


@dataclass(frozen=True)
class TableOverwrite:
    """Replacement `rows` for all rows in `table` that belong to the workbooks or sheets in `keys`."""

    table: Table
    keys: DataFrame
    rows: DataFrame


class ShardedTableStore(BatchTableStore):
    """Storage for tables too large to rewrite per batch. They are sharded by workbook; only affected shards are rewritten.

    Every workbook has a row in the `leading` table. The first batch fixes `num_shards`, which defaults to the
    session's shuffle partition count.
    """

    leading: Table

    def __init__(
        self, spark: SparkSession, folder: str, num_shards: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._first_shards = num_shards or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def current(self, table: Table, shards: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of each shard of a table, optionally limited to `shards`."""
        paths, seen_shards = [], set()
        for batch_dir in reversed(self.batches()):
            live_shards = (
                set(list_subfolder_names(f"{batch_dir}/{table.name}")) - seen_shards
            )
            paths += [
                f"{batch_dir}/{table.name}/{shard}"
                for shard in live_shards
                if shards is None or shard in shards
            ]
            seen_shards.update(list_subfolder_names(f"{batch_dir}/{self.leading.name}"))
        return table.scan(self.spark, sorted(paths))

    def shards_of(self, workbooks_df: DataFrame) -> set[str]:
        """Return the shard directory names for the `workbook_id` values in `workbooks_df`."""
        partition_col, shard_expr = self._sharding()
        return {
            f"{partition_col}={shard_id}"
            for shard_id in workbooks_df.agg(F.collect_set(shard_expr)).first()[0]
        }

    def replace(self, overwrites: Sequence[TableOverwrite]) -> None:
        """Apply all overwrites atomically. The first must target the leading table and cover every affected workbook."""
        (partition_col, shard_expr), affected_shards = self._sharding(), self.shards_of(
            overwrites[0].keys
        )

        def rewrite_shards(overwrite: TableOverwrite, batch_dir: str) -> None:
            existing_df = self.current(overwrite.table, affected_shards)
            if "row_idx" in existing_df.columns:
                unchanged_df = filter_tiles(existing_df, overwrite.keys, keep=False)
            else:
                unchanged_df = existing_df.join(
                    overwrite.keys, overwrite.keys.columns, "left_anti"
                )
            merged_df = unchanged_df.unionByName(
                overwrite.table.typed(overwrite.rows)
            ).withColumn(partition_col, shard_expr)
            write_table(
                merged_df.hint("rebalance", F.col(partition_col)),
                f"{batch_dir}/{overwrite.table.name}",
                partition_col,
            )

        if affected_shards:
            with self.next_batch() as batch_dir:
                run_concurrently(
                    self.spark,
                    *[
                        partial(rewrite_shards, overwrite, batch_dir)
                        for overwrite in overwrites
                    ],
                )

    def _sharding(self) -> tuple[str, Column]:
        """Return the partition column name, which encodes the shard count, and the expression for its value."""
        initial_shards = [
            shard
            for batch_dir in self.batches()[:1]
            for shard in list_subfolder_names(f"{batch_dir}/{self.leading.name}")
        ]
        num_shards = (
            int(initial_shards[0].removeprefix(_SHARD_PREFIX).partition("=")[0])
            if initial_shards
            else self._first_shards
        )
        return f"{_SHARD_PREFIX}{num_shards}", F.pmod(
            F.xxhash64(F.col("workbook_id").cast("bigint")), F.lit(num_shards)
        )
