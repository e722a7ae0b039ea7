"""Partitioned tables and grouped shuffles for workloads with one record per token.

An n-gram costs far more as a separate row than as an element of a vector. Tables therefore store one row of vectors per
*shard* of bounded size, and shuffles use one row per pair of source and destination shards. Spark groups these rows by
shard, and the task handling a group reads that shard's partition directly, so the partition is never shuffled. More
shards mean shorter vectors; in the worst case this degrades to one row per record.

Vectors that users may want to query are stored as array columns. Intermediate vectors are *packed* as raw bytes, which
the JVM only has to copy.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import lengths_to_offsets, is_run_start
from ledgerfold.llm.batches import flatten_texts, unflatten_texts
from ledgerfold.llm.tables import TABLE_OPTIONS, step_settings
from ledgerfold.workspace import resolve_filesystem, new_temp_path

Records = dict[str, np.ndarray]
# Maps each vector's name to its Spark element type.
ColumnTypes = dict[str, str]

SHARD_RECORDS = 1 << 20
PORTION_BYTES = 24 << 20

_NUMPY_TYPES = {
    "boolean": "?",
    "byte": "u1",
    "int": "<i4",
    "long": "<i8",
    "float": "<f4",
    "double": "<f8",
}
_WRITE_OPTIONS = TABLE_OPTIONS | {
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


def estimate_num_shards(spark: SparkSession, records: int) -> int:
    """Return a shard count large enough to keep shards small and use all cores."""
    return max(-(-records // SHARD_RECORDS), spark.sparkContext.defaultParallelism)


def message_schema(types: ColumnTypes) -> str:
    """Return the schema of message rows: destination `shard`, `sender`, number of `records` and packed vectors."""
    return "shard long, sender long, records long" + "".join(
        f", {name} binary" for name in types
    )


def to_records(rows: pa.Table, types: ColumnTypes) -> Records:
    """Concatenate each vector column of `rows` into a single NumPy array."""

    def flatten_column(column: pa.Array, kind: str) -> np.ndarray:
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy(zero_copy_only=False)
        return flatten_texts(column)[0].view(_NUMPY_TYPES[kind])

    return {
        name: flatten_column(rows[name].combine_chunks(), types[name])
        for name in rows.column_names
        if name in types
    }


def _to_vector_array(
    values: np.ndarray, bounds: np.ndarray, kind: str, packed: bool = True
) -> pa.Array:
    values = np.ascontiguousarray(values, _NUMPY_TYPES[kind])
    if packed:
        return unflatten_texts(values.view(np.uint8), bounds * values.itemsize)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


@dataclass(frozen=True)
class Shards:
    """A Parquet table of vectors, partitioned by `shard`. Vectors in `packed` are binary; the rest are arrays."""

    folder: str
    types: ColumnTypes
    packed: list[str]

    @classmethod
    def new(
        cls, spark: SparkSession, purpose: str, *packed: str, **types: str
    ) -> "Shards":
        return cls(new_temp_path(spark, purpose), types, list(packed))

    @property
    def schema(self) -> str:
        spark_types = {
            name: "binary" if name in self.packed else f"array<{kind}>"
            for name, kind in self.types.items()
        }
        return "shard long" + "".join(
            f", {name} {spark_type}" for name, spark_type in spark_types.items()
        )

    def row(self, shard: int, records: Records) -> pa.RecordBatch:
        """Serialize a shard as the row that `add` expects. Its vectors may differ in length. Runs on executors."""
        vectors = {
            name: _to_vector_array(
                records[name],
                np.array([0, len(records[name])]),
                kind,
                name in self.packed,
            )
            for name, kind in self.types.items()
        }
        return pa.record_batch({"shard": [shard]} | vectors)

    def add(self, df: DataFrame, mode: str = "append") -> None:
        with step_settings(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS).partitionBy("shard").mode(mode).parquet(
                self.folder
            )

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)

    def read(self, shard: int, *columns: str) -> Records:
        """Read a shard, optionally only the given `columns`. A missing shard reads as empty. Runs on executors."""
        filesystem, path = resolve_filesystem(f"{self.folder}/shard={shard}")
        for file_info in filesystem.get_file_info(
            FileSelector(path, allow_not_found=True)
        ):
            if file_info.extension == "parquet":
                with filesystem.open_input_file(file_info.path) as file:
                    return to_records(
                        pq.ParquetFile(file).read(
                            list(columns) or None, use_threads=False
                        ),
                        self.types,
                    )
        return {
            name: np.zeros(0, _NUMPY_TYPES[self.types[name]])
            for name in columns or self.types
        }


def map_shards(
    shards: DataFrame, func: Callable[[int], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each `shard` ID in parallel across the cluster and return the resulting rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(
            len,
            (func(shard) for batch in batches for shard in batch["shard"].to_pylist()),
        )

    return shards.repartition(_num_tasks(shards.sparkSession)).mapInArrow(
        process_partition, schema
    )


def apply_by_shard(
    df: DataFrame, func: Callable[[int, Iterator[pa.Table]], Iterable], schema: str
) -> DataFrame:
    """Group rows by `shard` and stream each group to `func` in chunks, so that hot keys need no extra memory."""

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from func(key[0].as_py(), _coalesce_batches(batches))

    return (
        df.repartition(_num_tasks(df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(process_group, schema)
    )


def _num_tasks(spark: SparkSession) -> int:
    """Return an explicit task count. Spark would size tasks by their input rows, ignoring the shards they read."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 4,
    )


def split_into_waves(shards: DataFrame, num_waves: int) -> list[DataFrame]:
    """Split shard IDs into `num_waves` groups. When written sequentially, each frees its shuffle files for the next."""
    return [
        shards.filter(F.col("shard") % num_waves == wave) for wave in range(num_waves)
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) > PORTION_BYTES:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


class Outbox:
    """Outgoing records for `shards`, deduplicated by `hashes`. `sent` holds the index of one record per hash."""

    def __init__(
        self, records: Records, hashes: np.ndarray, shards: np.ndarray
    ) -> None:
        # Sorting values is much faster than argsort, so pack the shard, hash and index into a single integer.
        index_bits = len(hashes).bit_length()
        shard_shift = 62 - int(shards.max(initial=0)).bit_length()
        self._order = hashes & ((1 << shard_shift) - (1 << index_bits))
        self._order |= shards << shard_shift
        self._order |= np.arange(len(hashes))
        self._order.sort()
        self._order &= (1 << index_bits) - 1
        self._records, self._shards, self._opens = (
            records,
            shards,
            is_run_start(hashes.take(self._order)),
        )
        self.sent = self._order[self._opens]

    def copies(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self._opens), append=len(self._opens))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-record `values` over each group of duplicates, returning one total per sent record."""
        return np.add.reduceat(values.take(self._order), np.flatnonzero(self._opens))

    def rows(
        self, sender: int, types: ColumnTypes, **extra_vectors: np.ndarray
    ) -> pa.RecordBatch:
        """Build `message_schema` rows containing the distinct records and any `extra_vectors` aligned with them."""
        shards = self._shards.take(self.sent)
        shard_starts = np.flatnonzero(is_run_start(shards))
        records = {
            name: column.take(self.sent) for name, column in self._records.items()
        } | extra_vectors
        return _build_message_batch(
            shards[shard_starts],
            np.full(len(shard_starts), sender),
            np.append(shard_starts, len(shards)),
            records,
            types,
        )

    def answers(self, replies: Iterable[pa.Table], types: ColumnTypes) -> Records:
        """Align the `build_replies` rows from all shards with the original records."""
        reply_indices = np.empty(len(self._order), np.int32)
        reply_indices[self._order] = np.cumsum(self._opens, dtype=np.int32) - 1
        sorted_replies = to_records(pa.concat_tables(replies).sort_by("sender"), types)
        return {
            name: column.take(reply_indices) for name, column in sorted_replies.items()
        }


def build_replies(
    requests: pa.Table, responses: Records, types: ColumnTypes
) -> pa.RecordBatch:
    """Build `message_schema` rows that route one response per `Outbox.rows` record back to its sender."""
    shards, senders, sizes = (
        requests[name].to_numpy() for name in ("shard", "sender", "records")
    )
    return _build_message_batch(
        senders, shards, lengths_to_offsets(sizes), responses, types
    )


def _build_message_batch(
    destinations: np.ndarray,
    senders: np.ndarray,
    bounds: np.ndarray,
    records: Records,
    types: ColumnTypes,
) -> pa.RecordBatch:
    vectors = {
        name: _to_vector_array(records[name], bounds, kind)
        for name, kind in types.items()
    }
    return pa.record_batch(
        {"shard": destinations, "sender": senders, "records": np.diff(bounds)} | vectors
    )
