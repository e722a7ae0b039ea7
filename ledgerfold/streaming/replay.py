"""Backfill helpers that replay stored billing data through a job in batches, in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import or_empty
from ledgerfold.model import SHEET_KEY
from ledgerfold.operators.skew import join_salted, number_rows, collect_salts, tile_salt
from ledgerfold.sinks.documents import raise_on_write_failure, write_documents
from ledgerfold.streaming.maintained import StreamingTotals
from ledgerfold.streaming.workbook_stream import WorkbookIntake
from ledgerfold.workspace import new_temp_path, write_temp_table

DEFAULT_NUM_BATCHES = 3
# This many four-byte characters plus an ID prefix still fit within the file name length limit.
MAX_NAME_CHARS = 58


def split_by_arrival_time(
    df: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive `received_at` ranges with roughly equal row counts."""
    arrival_micros = F.unix_micros("received_at")
    boundaries = df.agg(
        F.percentile_approx(arrival_micros, [n / batches for n in range(1, batches)])
    ).first()[0]
    batch_dfs, remaining_df = [], df
    for boundary in sorted(set(boundaries or [])):
        within_boundary = F.col("received_at") <= F.timestamp_micros(F.lit(boundary))
        batch_dfs.append(remaining_df.filter(within_boundary))
        remaining_df = df.filter(~within_boundary)
    return [*batch_dfs, remaining_df]


def split_into_sheet_batches(
    ledger_df: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split a ledger into batches of whole sheets, ordered by the arrival time of each sheet's last row."""
    sheets_df = ledger_df.groupBy(*SHEET_KEY).agg(
        F.max("received_at").alias("complete_at"), collect_salts(tile_salt())
    )
    sheets_df = number_rows(sheets_df, [], ["complete_at", *SHEET_KEY], "place")
    batch_id = F.floor((F.col("place") - 1) * batches / max(sheets_df.count(), 1))
    batched_df = join_salted(
        ledger_df,
        sheets_df.select(*SHEET_KEY, "salts", batch_id.alias("batch")),
        SHEET_KEY,
        tile_salt(),
    )
    stored_df = write_temp_table(batched_df, "sheet-batches", "batch")
    return [stored_df.filter(F.col("batch") == n).drop("batch") for n in range(batches)]


def export_workbooks(files_df: DataFrame, output_dir: str) -> None:
    """Write the `content` of each stored workbook to `output_dir` under its sanitized `file_name`.

    Slashes and control characters are replaced, long names are truncated from the left, and the workbook ID is added
    as a prefix unless the name already starts with it. Each task writes to its own subdirectory.
    """
    id_string = F.col("workbook_id").cast("string")
    safe_name = F.right(
        F.regexp_replace(or_empty("file_name"), r"[/\\\p{Cc}]", "_"),
        F.lit(MAX_NAME_CHARS),
    )
    file_name = F.when(
        F.regexp_extract(safe_name, "^-?[0-9]+", 0) == id_string, safe_name
    ).otherwise(F.concat_ws("_", id_string, safe_name))
    output_df = files_df.select(
        file_name.alias("file_name"), F.col("content").alias("piece")
    )
    raise_on_write_failure(
        write_documents(output_df, [], output_dir, subfolder=F.spark_partition_id())
    )


def replay_rows(
    ledger_df: DataFrame, job: StreamingTotals, batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Stream a ledger table through a job, stopping and restarting the job between batches."""
    input_dir = new_temp_path(job.spark, "inbox")
    for batch_df in split_by_arrival_time(ledger_df, batches):
        batch_df.write.mode("append").parquet(input_dir)
        job.start(
            job.spark.readStream.schema(ledger_df.schema).parquet(input_dir)
        ).awaitTermination()


def simulate_workbook_arrivals(
    files_df: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[str]:
    """Export a table of .xlsx files to a new directory in batches, yielding the directory after each batch."""
    input_dir = new_temp_path(files_df.sparkSession, "inbox")
    for batch_df in split_by_arrival_time(files_df, batches):
        export_workbooks(batch_df, input_dir)
        yield input_dir


def replay_workbooks(
    files_df: DataFrame, job: WorkbookIntake, batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay a table of .xlsx files through an ingestion job, as `replay_rows` does for ledger rows."""
    for input_dir in simulate_workbook_arrivals(files_df, batches):
        job.take_in(input_dir)
