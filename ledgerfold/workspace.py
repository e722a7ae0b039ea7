"""Shared storage for intermediate results, and filesystem access from tasks.

Nothing here is stored on executor-local disk, so losing an executor only requires rerunning its active tasks.
"""

import os
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Connecting to a remote filesystem is slow, so a task reuses one connection for all its files.
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path under the shared directory."""
    return qualify_path(
        spark, f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Return `materialize(rows)` and the aggregate `metrics`, which are observed in the same pass over the data."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_temp_table(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Like `checkpoint`, but writes Parquet to get column pruning, partition pruning and accurate size statistics."""
    return write_table(rows, new_temp_path(rows.sparkSession, prefix), *partition_by)


def write_bucketed_table(rows: DataFrame, prefix: str, bucket_col: str) -> DataFrame:
    """Write shuffled rows to a table bucketed by a new `bucket_col`, whose value increases with the partition ID.

    Grouping by that column needs no shuffle. Spark only reads bucketing metadata from its catalog, so the table is
    registered there until it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"ledgerfold_{uuid.uuid4().hex}"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        num_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Pick keys with distinct hashes; otherwise some buckets would get several partitions and others none.
    candidates_df = spark.range(32 * num_partitions, numPartitions=1)
    bucket_keys_df = candidates_df.groupBy(F.pmod(F.hash("id"), num_partitions)).agg(
        F.min("id").alias("id")
    )
    keyed_df = rows.withColumn(
        bucket_col,
        bucket_keys_df.agg(F.sort_array(F.collect_list("id"))).scalar()[
            F.spark_partition_id()
        ],
    )
    keyed_df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=new_temp_path(spark, prefix)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, so that Spark and Arrow resolve it to the same location."""
    uri_match = _URI_PATTERN.fullmatch(path)
    if uri_match and (uri_match["host"] or uri_match["scheme"] == "file"):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if uri_match and default_fs.startswith(f"{uri_match['scheme']}:"):
        path = uri_match["path"] or ""
    elif not uri_match and default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a full URI in place of {path!r}")
    return f"{default_fs.rstrip('/')}{path.rstrip('/')}"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a fully qualified URI, and the path within that filesystem."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups(default="")
    root_uri = (
        "file:///"
        if scheme == "file"
        else f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path
