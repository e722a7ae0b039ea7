"""Persist a run's findings and metrics. Findings can scale with the input, so they are written to tables, not logs."""

import logging
import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.folders import list_folders_with_marker
from ledgerfold.workspace import (
    resolve_filesystem,
    materialize_with_metrics,
    qualify_path,
    write_table,
)

log = logging.getLogger(__name__)


class RunResultStore:
    """Stores one run's result tables in `<output>/runs/<time>-<token>`. Results of earlier runs are preserved."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = qualify_path(spark, output)
        self.folder = f"{self.output}/runs/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def keep(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a result table and return a DataFrame that reads it back."""
        return write_table(df, f"{self.folder}/{table_name}")

    def warn(
        self, table_name: str, findings_df: DataFrame, otherwise: str = "none"
    ) -> DataFrame:
        """Write a findings table and log its row count and location, or log `otherwise` if it is empty."""
        saved_df, metrics = materialize_with_metrics(
            findings_df, partial(self.keep, table_name), found=F.count("*")
        )
        if finding_count := metrics["found"]:
            log.warning(
                "%s: %d, listed in %s/%s",
                table_name,
                finding_count,
                self.folder,
                table_name,
            )
        else:
            log.info("%s: %s", table_name, otherwise)
        return saved_df

    def note(self, table_name: str, metrics_df: DataFrame) -> Row:
        """Write a single-row metrics table, then log and return the row."""
        row = self.keep(table_name, metrics_df).first()
        log.info(
            "%s: %s, kept in %s/%s", table_name, row.asDict(), self.folder, table_name
        )
        return row

    def mark(self, table_name: str, label: str) -> None:
        """Add a marker file to a saved table so that later runs with the same output can find it."""
        fs, marker_path = resolve_filesystem(f"{self.folder}/{table_name}/_{label}")
        fs.open_output_stream(marker_path, compression=None).close()

    def last_marked(self, table_name: str, label: str) -> str | None:
        """Return the path of this table in the latest run that marked it with `label`, or None if no run did."""
        run_dirs = list_folders_with_marker(
            f"{self.output}/runs", f"{table_name}/_{label}"
        )
        return f"{run_dirs[-1]}/{table_name}" if run_dirs else None


def find_latest_run(spark: SparkSession, output: str, table_name: str) -> str:
    """Return the directory of the latest run under `output` that successfully wrote the given table."""
    runs_root = f"{qualify_path(spark, output)}/runs"
    if not (run_dirs := list_folders_with_marker(runs_root, f"{table_name}/_SUCCESS")):
        raise FileNotFoundError(f"No run in {runs_root} has left a {table_name}")
    return run_dirs[-1]
