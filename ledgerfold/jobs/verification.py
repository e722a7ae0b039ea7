"""Verify statement files against their run's checksums, e.g. after copying them to the print shop or the portal."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.frames import flat_map
from ledgerfold.operators.statements import STATEMENT_FOLDER
from ledgerfold.sinks.findings import find_latest_run
from ledgerfold.sources.folders import map_files
from ledgerfold.sources.stored_file import open_stored
from ledgerfold.workspace import qualify_path

INTACT = "intact"


def verify_statements(spark: SparkSession, output: str) -> DataFrame:
    """Return `holder_id`, `path` and `finding` for each file in the latest completed run's manifest or in the folder.

    A file in the manifest is 'intact', 'altered' or 'missing'. Any other file is 'stray' and has no holder.
    """
    output, run_folder = qualify_path(spark, output), find_latest_run(
        spark, output, "manifest"
    )
    manifest, files_df = (
        spark.read.parquet(f"{run_folder}/{table}") for table in ("manifest", "files")
    )
    expected_df = manifest.join(files_df, "file_name").select(
        "holder_id", "path", "sha256"
    )
    actual_df = map_files(
        spark,
        f"{output}/{STATEMENT_FOLDER}",
        _hash_file,
        {"path": "string", "found": "string"},
    )
    joined_df = expected_df.join(
        actual_df.withColumn("path", F.substr("path", F.lit(len(output) + 2))),
        "path",
        "full",
    )
    return _classify_files(joined_df)


def verify_listed(expected_df: DataFrame, folder: str) -> DataFrame:
    """Like `verify_statements`, for files given by `holder_id`, `sha256` and a `path` relative to a qualified folder.

    Each file is opened directly by path. The folder is never listed, so other files in it add no cost.
    """

    def hash_expected_file(holder_id: str, path: str, sha256: str) -> Iterator[tuple]:
        try:
            yield holder_id, path, sha256, _digest(f"{folder}/{path}")
        except FileNotFoundError:
            yield holder_id, path, sha256, None

    columns = ["holder_id", "path", "sha256"]
    partitioned_df = expected_df.select(columns).repartition(
        expected_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return _classify_files(
        flat_map(
            partitioned_df,
            hash_expected_file,
            dict.fromkeys([*columns, "found"], "string"),
        )
    )


def _classify_files(files_df: DataFrame) -> DataFrame:
    finding = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("sha256"), "stray")
        .when(F.col("found") != F.col("sha256"), "altered")
        .otherwise(INTACT)
    )
    return files_df.select("holder_id", "path", finding.alias("finding"))


def _hash_file(path: str) -> Iterator[tuple[str, str]]:
    yield path, _digest(path)


def _digest(path: str) -> str:
    with open_stored(path) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()
