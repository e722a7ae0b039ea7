"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.expressions import row_key
from ledgerfold.workspace import resolve_filesystem, new_temp_path

log = logging.getLogger(__name__)

# Applied while a step is written: clean up the shuffle files that its table makes redundant, and cap each Arrow batch
# at two blocks of text.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}
# Rows can be megabytes in size, so check the row group size starting from the first row.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
BLOOM_FILTER_WORDS = 1 << 20
SAMPLE_HASH_RANGE = 1 << 48


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a table in shared storage and read it back, so the result survives executor loss."""
    return write_and_reload(rows, new_temp_path(rows.sparkSession, purpose))


@contextmanager
def stored_for_now(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit. Use for large tables that are not read after the block."""
    path = new_temp_path(rows.sparkSession, purpose)
    table = write_and_reload(rows, path)
    try:
        yield table
    finally:
        delete_table(path)


def delete_table(temp_path: str) -> None:
    """Delete a table that this run wrote to a path from `new_temp_path`."""
    try:
        filesystem, path = resolve_filesystem(temp_path)
        filesystem.delete_dir(path)
    except (OSError, ValueError) as error:
        log.warning(
            "%s is no longer needed but could not be removed: %s", temp_path, error
        )


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `STEP_SETTINGS` for the duration of the block. These settings do not affect results."""
    # Skip settings that a step in another thread has already applied; that step will restore them.
    previous = {
        name: old
        for name, new in STEP_SETTINGS.items()
        if (old := spark.conf.get(name)) != new
    }
    for name in previous:
        spark.conf.set(name, STEP_SETTINGS[name])
    try:
        yield
    finally:
        for name, old in previous.items():
            spark.conf.set(name, old)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back."""
    with step_settings(rows.sparkSession):
        rows.write.options(**TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of about `limit` rows and never more, or all rows if they are within the limit."""
    row_hash = F.pmod(F.xxhash64(*rows.columns), F.lit(SAMPLE_HASH_RANGE))
    fraction = 2 * limit / max(rows.count(), 1)
    return (
        rows.filter(row_hash < fraction * SAMPLE_HASH_RANGE)
        .orderBy(row_hash, *rows.columns)
        .limit(limit)
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches for `keys` and definite non-matches, so only the former need a shuffle.

    Broadcasts a Bloom filter of at most `BLOOM_FILTER_WORDS` words. Too many keys raise the false positive rate, but
    never cause false negatives.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_six_bits(key_hash, pos)
        )
        for pos in (58, 52)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probes = rows.withColumns({"filter_word": word_index, "filter_mask": mask})
    probed = probes.join(F.broadcast(bloom_filter), "filter_word", "left")
    might_match = (
        F.col("filter_bits")
        .bitwiseAND(F.col("filter_mask"))
        .eqNullSafe(F.col("filter_mask"))
    )
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def _extract_six_bits(key_hash: Column, position: int) -> Column:
    return F.shiftright(key_hash, position).bitwiseAND(63).cast("int")


def deterministic_any_value(struct_col: str) -> Column:
    """Return an aggregate that deterministically picks one value of a struct column, regardless of its field types."""
    return F.min_by(struct_col, F.xxhash64(F.col(struct_col).cast("string"))).alias(
        struct_col
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is marked `kept`, with all their columns. Repeated rows are deduplicated."""
    affected_keys = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(
        affected_keys.filter(~F.col("kept") | (F.col("rows") > 1)), "thinned-documents"
    )
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("document"))
    candidates, unaffected = split_by_keys(keyed, affected_keys.select("row_key"))
    retained = candidates.join(
        affected_keys.filter(~F.col("kept")), "row_key", "left_anti"
    )
    return unaffected.unionByName(
        retained.groupBy("row_key").agg(deterministic_any_value("document"))
    ).select("document.*")


def with_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value_col` within each group. Keys must be non-null, and `order_by` must have no ties.

    Avoids a window over a whole group: rows are summed within range partitions of roughly equal size, and only the
    partition totals are combined. Range boundaries are sampled, so the partitions are materialized before being read
    twice.
    """
    sliced = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )
    slice_keys = ["slice", *group_by]
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy(*slice_keys).agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        *slice_keys,
        F.coalesce(F.sum("total").over(preceding_slices), F.lit(0)).alias("carried"),
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(offsets, slice_keys).select(
        *rows.columns,
        (F.col("carried") + F.sum(value_col).over(running_window)).alias(output_col),
    )
