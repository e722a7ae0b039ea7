"""Decode .xlsx workbooks in parallel into one table of cell rows.

A *listing* is a DataFrame of `workbook_id`, `path` and `length`. Only the listing is shuffled; each task opens
its own files, so the sheets of a large workbook can be split across several tasks.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import flat_map, create_literal_df
from ledgerfold.operators.skew import filter_tiles
from ledgerfold.sources.folders import get_file_info, scan_files
from ledgerfold.sources.stored_file import StorageError, open_stored
from ledgerfold.sources.xlsx import NULL_TEXTS, sheet_rows
from ledgerfold.workspace import (
    checkpoint,
    materialize_with_metrics,
    qualify_path,
    write_temp_table,
)

BYTES_PER_SHARE = 1 << 19
MAX_SPLITS = 12
BYTES_PER_TASK = 1 << 25

DUPLICATE_ID_ERROR = "several files have this workbook's ID"

FILE_LOG_SCHEMA: model.ColumnTypes = {
    "workbook_id": "bigint",
    "path": "string",
    "error": "string",
}
DECODED_SCHEMA: model.ColumnTypes = {
    **model.CELL_ROWS_SCHEMA,
    "path": "string",
    "n_rows": "bigint",
    "error": "string",
}


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The `cells` of the readable workbooks, and a `log` of all workbooks with `error` set for the unreadable ones."""

    cells: DataFrame
    log: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.log.filter(F.col("error").isNotNull())


def extract_workbook_ids(files_df: DataFrame) -> DataFrame:
    """Add a `workbook_id` parsed from file names like `1042.xlsx` or `1042_health.xlsx`. No rows are dropped.

    Files with other extensions also get an ID and are validated by content, unless an .xlsx file has the same ID.
    """
    parsed_id = F.regexp_extract("path", r"/(-?[0-9]+)[^/]*$", 1).try_cast("bigint")
    is_xlsx = F.lower("path").endswith(".xlsx")
    id_has_xlsx = F.max(is_xlsx).over(
        Window.partitionBy(F.coalesce(parsed_id.cast("string"), "path"))
    )
    return files_df.select(
        F.when(is_xlsx | ~id_has_xlsx, parsed_id).alias("workbook_id"),
        *files_df.columns,
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the workbooks in a folder, taking each ID from the file name prefix."""
    return checkpoint(extract_workbook_ids(scan_files(spark, folder)))


def list_files(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """The listing of a few files of any name, given by workbook ID. A path that does not exist is an error."""
    paths = {
        workbook_id: qualify_path(spark, path) for workbook_id, path in paths.items()
    }
    rows = [
        (workbook_id, path, get_file_info(path).size)
        for workbook_id, path in paths.items()
    ]
    return create_literal_df(
        spark, "workbook_id bigint, path string, length bigint", rows
    )


def decode_workbooks(
    listing_df: DataFrame, null_texts: frozenset[str] = NULL_TEXTS
) -> DecodedWorkbooks:
    """Decode the listed files once, into a temporary table in the shared folder.

    Decoding is all-or-nothing: a workbook yields no rows if any of its sheets is corrupt, or if two files
    have its ID. Storage errors do not mark a file as unreadable; they fail the task so that it is retried.
    """
    decoded_df = flat_map(
        distribute_splits(listing_df, estimate_task_count(listing_df)),
        partial(share_rows, null_texts=null_texts),
        DECODED_SCHEMA,
    )
    decoded_df = write_temp_table(
        decoded_df.withColumn("part", part()), "workbook-cells", "part"
    )

    duplicate_error = F.when(F.min("path") != F.max("path"), DUPLICATE_ID_ERROR)
    log_df = (
        decoded_df.filter(F.col("part") == "log")
        .groupBy("workbook_id", F.when(F.col("workbook_id").isNull(), F.col("path")))
        .agg(
            F.min("path").alias("path"),
            F.coalesce(F.min("error"), duplicate_error).alias("error"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    cells_df = decoded_df.filter(F.col("part") == "cells").select(
        *model.CELL_ROWS_SCHEMA
    )
    is_partially_read = F.col("error").isNotNull() & (F.col("n_rows") > 0)
    log_df, metrics = materialize_with_metrics(
        log_df, half_read=F.count_if(is_partially_read)
    )
    if metrics["half_read"]:
        cells_df = filter_tiles(
            cells_df, log_df.filter(is_partially_read).select("workbook_id"), keep=False
        )
    return DecodedWorkbooks(cells_df, log_df.select(*FILE_LOG_SCHEMA))


def part() -> Column:
    """Return the output partition of a `DECODED_SCHEMA` row: 'cells' or 'log'."""
    return F.when(F.col("path").isNull(), "cells").otherwise("log")


def _compute_split_count() -> Column:
    return F.least(F.floor(F.col("length") / BYTES_PER_SHARE) + 1, F.lit(MAX_SPLITS))


def estimate_task_count(listing_df: DataFrame) -> int:
    """Estimate the number of tasks from the total file size, capped at the number of splits."""
    total_bytes, n_splits = listing_df.agg(
        F.sum("length"), F.sum(_compute_split_count())
    ).first()
    n_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
    )
    return min(n_tasks, n_splits or 1)


def distribute_splits(listing_df: DataFrame, n_tasks: int, *carried: str) -> DataFrame:
    """Explode each file into one row per split (`share`) of its sheets, and repartition into `n_tasks` partitions."""
    split_idx = F.explode(F.sequence(F.lit(0), _compute_split_count() - 1)).alias(
        "share"
    )
    return listing_df.select(
        *carried,
        "workbook_id",
        "path",
        _compute_split_count().alias("shares"),
        split_idx,
    ).repartition(n_tasks)


def share_rows(
    workbook_id: int | None,
    path: str,
    shares: int,
    share: int,
    null_texts: frozenset[str] = NULL_TEXTS,
) -> Iterator[tuple]:
    """Yield the cell rows of one split of a file's sheets, followed by one log row, all in `DECODED_SCHEMA`."""
    n_rows, error = 0, None
    with open_stored(path) as file:
        try:
            if workbook_id is None:
                raise ValueError(
                    "the file name starts with no workbook ID, or with that of an .xlsx file beside it"
                )
            for row in sheet_rows(file, slice(share, None, shares), null_texts):
                n_rows += 1
                yield workbook_id, *row, None, None, None
        except (MemoryError, StorageError):
            raise
        except Exception as exc:
            # A corrupt file can raise almost any exception from the zip, zlib and XML readers.
            error = f"{type(exc).__name__}: {exc}"
    yield build_log_row(workbook_id, path, n_rows, error)


def build_log_row(
    workbook_id: int | None, path: str, n_rows: int, error: str | None
) -> tuple:
    return workbook_id, None, None, None, None, path, n_rows, error
