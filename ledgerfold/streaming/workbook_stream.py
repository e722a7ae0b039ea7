"""Incremental ingestion of .xlsx workbooks from an input directory into a table of cell rows.

Spark's file source skips files that are empty, have an old modification time, have accented names that the JVM's
locale cannot represent, or are resent under a known name. The stream therefore does not read the directory directly.
Each *delivery* (version) of a file is recorded in a journal, which serves as the streaming source. The stream decodes
the files and appends their rows through Spark's file sink, which writes every batch exactly once, no matter when the
job is stopped.
"""

import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import flat_map
from ledgerfold.operators.skew import filter_tiles
from ledgerfold.sources import workbook_files
from ledgerfold.sources.folders import scan_files_with_mtime, get_file_info
from ledgerfold.workspace import (
    checkpoint,
    resolve_filesystem,
    qualify_path,
    write_temp_table,
)

FILE_MISSING_ERROR = "the file was gone before it could be read"

_FILE_SCHEMA = {"path": "string", "length": "bigint", "modified": "bigint"}
# `scan` is a sequence number that increments with each directory scan that finds new deliveries.
_JOURNAL_SCHEMA = {
    "delivery": "bigint",
    "workbook_id": "bigint",
    **_FILE_SCHEMA,
    "scan": "bigint",
}
_DECODED_SCHEMA = {"delivery": "bigint", **workbook_files.DECODED_SCHEMA}


class MissingWorkbookError(RuntimeError):
    """Raised when a workbook that was sent is missing from the ingestion log."""


class WorkbookIntake:
    """Ingests workbooks into a table of cell rows and logs an `error` for each unreadable one.

    A file counts as a delivery when it is new or its length or modification time has changed. The latest delivery of
    a workbook takes precedence, regardless of file name; ties within a scan are broken by latest modification time. A
    corrupt or partially copied file can therefore be fixed by resending it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def take_in(self, input_dir: str) -> None:
        """Scan `input_dir` recursively, append new deliveries to the journal, and ingest all pending entries."""
        journal_df = self._table("journal", _JOURNAL_SCHEMA)
        new_deliveries_df = checkpoint(self._deliveries_in(input_dir, journal_df))
        if not new_deliveries_df.isEmpty():
            new_deliveries_df.write.mode("append").parquet(f"{self.folder}/journal")
        journal_stream = self.spark.readStream.schema(journal_df.schema).parquet(
            f"{self.folder}/journal"
        )
        num_tasks = max(
            workbook_files.estimate_task_count(new_deliveries_df),
            self.spark.sparkContext.defaultParallelism,
        )
        (
            flat_map(
                workbook_files.distribute_splits(journal_stream, num_tasks, "delivery"),
                _decode_delivery,
                _DECODED_SCHEMA,
            )
            .withColumn("part", workbook_files.part())
            .writeStream.partitionBy("part")
            .trigger(availableNow=True)
            .start(
                f"{self.folder}/decoded",
                "parquet",
                checkpointLocation=f"{self.folder}/stream",
            )
            .awaitTermination()
        )

    def watch(
        self,
        input_dir: str,
        stop_event: threading.Event,
        poll_interval_seconds: float = 60,
    ) -> None:
        """Poll `input_dir` with `take_in` until `stop_event` is set."""
        self.take_in(input_dir)
        while not stop_event.wait(poll_interval_seconds):
            self.take_in(input_dir)

    def deliveries(self) -> DataFrame:
        """Return every ingested journal entry with its `n_rows` count, any `error`, and an `is_current` flag."""
        grouped_log = self._decoded("log").groupBy("delivery", "path")
        ingested_df = self._table("journal", _JOURNAL_SCHEMA).join(
            grouped_log.agg(
                F.sum("n_rows").alias("n_rows"), F.min("error").alias("error")
            ),
            ["delivery", "path"],
        )
        workbook_window = Window.partitionBy(
            "workbook_id", F.when(F.isnull("workbook_id"), F.col("path"))
        )
        latest_first = [
            F.col("error").eqNullSafe(FILE_MISSING_ERROR),
            F.desc("scan"),
            F.desc("modified"),
        ]
        ties_window = workbook_window.orderBy(*latest_first).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        duplicate_error = F.when(
            F.count("*").over(ties_window) > 1, workbook_files.DUPLICATE_ID_ERROR
        )
        is_current = (
            F.row_number().over(workbook_window.orderBy(*latest_first, "path")) == 1
        )
        return ingested_df.withColumns(
            {"error": F.coalesce("error", duplicate_error), "is_current": is_current}
        )

    def log(self) -> DataFrame:
        """Return the current delivery of each workbook, and of each file that has no workbook ID."""
        return self.deliveries().filter("is_current").drop("is_current")

    def quarantine(self) -> DataFrame:
        return self.log().filter(F.col("error").isNotNull())

    def cells(self) -> DataFrame:
        """Return the cell rows of readable workbooks, excluding rows from superseded or partially read deliveries."""
        is_invalid = (F.col("n_rows") > 0) & (
            ~F.col("is_current") | F.isnotnull("error")
        )
        invalid_df = write_temp_table(
            self.deliveries().filter(is_invalid).select("workbook_id", "delivery"),
            "void-deliveries",
        )
        cells_df = self._decoded("cells")
        return (
            cells_df
            if invalid_df.isEmpty()
            else filter_tiles(cells_df, invalid_df, keep=False)
        ).select(*model.CELL_ROWS_SCHEMA)

    def workbooks(self) -> workbook_files.DecodedWorkbooks:
        """Return a snapshot of the ingested workbooks, so that workbook jobs can run without rereading the files.

        Later deliveries do not affect the snapshot. If ingestion has never run for this directory, raise an error
        rather than report an empty year.
        """
        get_file_info(f"{self.folder}/stream")
        log_df = checkpoint(self.log())
        readable_df = log_df.filter(F.isnull("error")).select("workbook_id", "delivery")
        cells_df = filter_tiles(self._decoded("cells"), readable_df, keep=True)
        return workbook_files.DecodedWorkbooks(
            cells_df.select(*model.CELL_ROWS_SCHEMA),
            log_df.select(*workbook_files.FILE_LOG_SCHEMA),
        )

    def require_logged(self, manifest_df: DataFrame) -> None:
        """Raise `MissingWorkbookError` unless every `workbook_id` in the sender's manifest is in the log."""
        if (
            missing_row := manifest_df.select("workbook_id")
            .join(self._decoded("log"), "workbook_id", "left_anti")
            .first()
        ):
            raise MissingWorkbookError(
                f"Workbook {missing_row.workbook_id} was sent but is not in {self.folder}"
            )

    def summary(self) -> DataFrame:
        """Return the counts of stored sheets, rows and non-null cells for each logged workbook."""
        count_exprs = {
            "sheets": F.count_distinct("sheet_no"),
            "n_rows": F.count("*"),
            "n_cells": F.sum(F.array_size(F.array_compact("cells"))),
        }
        counts_df = (
            self.cells()
            .groupBy("workbook_id")
            .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        )
        logged_df = self.log().select(
            "workbook_id", F.col("error").isNull().alias("readable")
        )
        return logged_df.join(counts_df, "workbook_id", "left").fillna(
            dict.fromkeys(count_exprs, 0)
        )

    def _deliveries_in(self, input_dir: str, journal_df: DataFrame) -> DataFrame:
        """Return files that are new or differ from the latest journal entry for their path.

        A file that disappeared before it could be read is treated as new when it reappears.
        """
        missing_df = self._decoded("log").filter(F.col("error") == FILE_MISSING_ERROR)
        entries_df = journal_df.join(missing_df, ["delivery", "path"], "left_anti")
        latest_df = entries_df.groupBy("path").agg(
            *[F.max_by(name, "scan").alias(name) for name in ("length", "modified")]
        )
        scan_id = F.lit((journal_df.agg(F.max("scan")).first()[0] or 0) + 1).cast(
            "bigint"
        )
        listing_df = workbook_files.extract_workbook_ids(
            scan_files_with_mtime(self.spark, input_dir)
        )
        changed_df = listing_df.join(latest_df, list(_FILE_SCHEMA), "left_anti")
        return changed_df.withColumns(
            {"scan": scan_id, "delivery": F.xxhash64("path", scan_id)}
        ).select(*_JOURNAL_SCHEMA)

    def _decoded(self, partition: str) -> DataFrame:
        return self._table("decoded", _DECODED_SCHEMA | {"part": "string"}).filter(
            F.col("part") == partition
        )

    def _table(self, name: str, schema: model.ColumnTypes) -> DataFrame:
        filesystem, path = resolve_filesystem(f"{self.folder}/{name}")
        filesystem.create_dir(path)
        return self.spark.read.schema(model.to_ddl(schema)).parquet(
            f"{self.folder}/{name}"
        )


def _decode_delivery(
    delivery: int, workbook_id: int | None, path: str, shares: int, share: int
) -> Iterator[tuple]:
    try:
        for row in workbook_files.share_rows(workbook_id, path, shares, share):
            yield delivery, *row
    except FileNotFoundError:
        yield delivery, *workbook_files.build_log_row(
            workbook_id, path, 0, FILE_MISSING_ERROR
        )
