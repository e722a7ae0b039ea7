"""Block storage for documents. Tasks process whole blocks, so the documents never need to be shuffled."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import lookup_indices
from ledgerfold.llm.batches import iter_blocks, flatten_texts
from ledgerfold.llm.expressions import to_utf8
from ledgerfold.llm.shards import Records, Shards, apply_by_shard, map_shards
from ledgerfold.llm.tables import delete_table, materialize

BLOCK_BYTES = 8 << 20
ROW_BITS = 33

PACKED_COLUMNS = ("text", "carried")
VECTOR_TYPES = {"text": "byte", "bounds": "long", "row": "long", "carried": "byte"}

BlockProcessor = Callable[[int, Records, pa.Table], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Aggregator:
    """A per-key aggregation: a NumPy ufunc with identity `neutral` within a block, a Spark aggregate across blocks."""

    function: np.ufunc
    neutral: int
    aggregate: Callable[[str], Column]

    def per_key(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's index into the distinct keys, the distinct keys, and their aggregated values."""
        codes, distinct_keys = pd.factorize(keys)
        totals = np.full(len(distinct_keys), self.neutral)
        self.function.at(totals, codes, values)
        return codes, distinct_keys, totals

    def over_corpus(
        self, keys: np.ndarray, values: np.ndarray, global_totals: pa.Table
    ) -> np.ndarray:
        """Return the corpus-wide aggregate for the key of each row that a block emitted in `BlockTable.pool`."""
        codes, distinct_keys, totals = self.per_key(keys, values)
        indices = lookup_indices(global_totals["key"].to_numpy(), distinct_keys)
        totals[indices >= 0] = global_totals["total"].to_numpy()[indices[indices >= 0]]
        return totals[codes]


SUM = Aggregator(np.add, 0, F.sum)
MIN = Aggregator(np.minimum, 2**63 - 1, F.min)


@dataclass(frozen=True)
class BlockTable:
    """A table with one shard per block, and a DataFrame of the block `addresses`."""

    table: Shards
    addresses: DataFrame

    def map(
        self, func: BlockProcessor, schema: str, side_input: DataFrame
    ) -> DataFrame:
        """Call `func(address, block, rows)` for each block, with the `side_input` rows that match its `address`."""
        table = self.table

        def process_block(
            address: int, chunks: Iterator[pa.Table]
        ) -> Iterable[pa.RecordBatch]:
            return func(
                address,
                table.read(address),
                pa.concat_tables(chunks).drop_null().drop_columns("shard"),
            )

        rows = side_input.withColumnRenamed("address", "shard").unionByName(
            self.addresses, allowMissingColumns=True
        )
        return apply_by_shard(rows, process_block, schema)

    def pool(
        self,
        extract_pairs: Callable[[Records], tuple[np.ndarray, np.ndarray]],
        aggregator: Aggregator,
    ) -> DataFrame:
        """Aggregate key-value pairs across blocks. Return a `key`'s `total` for each `address` whose local value differs.

        Values are pre-aggregated per block, so even a key found in every document is shuffled only once per block.
        """
        table = self.table

        def aggregate_block(address: int) -> pa.RecordBatch:
            _, keys, values = aggregator.per_key(*extract_pairs(table.read(address)))
            return pa.record_batch(
                {"address": np.full(len(keys), address), "key": keys, "value": values}
            )

        # The aggregate and the join read the same columns with the same filters, so Spark reuses this shuffle.
        partials = map_shards(
            self.addresses, aggregate_block, "address long, key long, value long"
        ).repartition("key")
        is_shared = (F.min("address") != F.max("address")).alias("is_shared")
        totals = (
            partials.groupBy("key")
            .agg(aggregator.aggregate("value").alias("total"), is_shared)
            .where("is_shared")
        )
        updates = partials.join(totals.hint("shuffle_hash"), "key").where(
            ~F.equal_null("total", "value")
        )
        return updates.select("address", "key", "total")


@contextmanager
def document_blocks(docs: DataFrame, *carried: Column | str) -> Iterator[BlockTable]:
    """Write the documents to a temporary block table that is deleted when the context exits.

    Each block holds the UTF-8 `text` of whole documents, their offsets in `bounds`, a `row` number per document that
    is unique in the corpus and increases in read order, and the `carried` columns (see `get_passthrough_columns`).
    """
    table = Shards.new(
        docs.sparkSession, "document-blocks", *PACKED_COLUMNS, **VECTOR_TYPES
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << ROW_BITS
        for batch in iter_blocks(batches, BLOCK_BYTES):
            passthrough = _serialize_batch(batch.drop_columns("text"))
            vectors = (
                *flatten_texts(batch["text"]),
                next_row + np.arange(len(batch)),
                passthrough,
            )
            yield table.row(next_row, dict(zip(VECTOR_TYPES, vectors)))
            next_row += len(batch)

    table.add(
        docs.select(*carried, to_utf8("text").alias("text")).mapInArrow(
            build_blocks, table.schema
        )
    )
    try:
        yield BlockTable(
            table,
            materialize(
                table.table(docs.sparkSession).select("shard").hint("rebalance"),
                "addresses",
            ),
        )
    finally:
        delete_table(table.folder)


def get_passthrough_columns(block: Records) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(block["carried"].tobytes()).read_next_batch()
    return dict(zip(batch.column_names, batch.columns))


def _serialize_batch(batch: pa.RecordBatch) -> np.ndarray:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return np.frombuffer(sink.getvalue(), np.uint8)
