"""Spark session configuration tuned for the billing jobs. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes; with the default cache size of 100, many are compiled twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB because a year of streaming state does not fit in executor heap memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders the full plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Batch runs favor throughput over short GC pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the master set by `spark-submit`, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName("ledgerfold").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    deployment_settings = LOCAL_SETTINGS if local_cores else CLUSTER_SETTINGS
    return builder.config(map={**deployment_settings, **(settings or {})}).getOrCreate()
