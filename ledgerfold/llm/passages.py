"""Extend repeats found within segments into maximal repeats over the full texts.

The pieces of a passage share a *pattern*: they occur in the same documents at the same offsets (`lag`) from their first
occurrence. Adjacent pieces with the same pattern are merged without reading the text. Gaps remain where part of a
passage also occurs elsewhere, so the merged spans are then extended in both directions for as long as the surrounding
bytes match across all occurrences.
"""

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.batches import iter_rows
from ledgerfold.llm.blocks import BlockTable
from ledgerfold.llm.shards import Records
from ledgerfold.llm.tables import materialize, stored_for_now
from ledgerfold.operators.skew import join_salted, hash_salt, collect_salts

# Number of bytes initially compared on each side of a span, and the multiplier applied when all of them match.
INITIAL_CONTEXT_BYTES = 64
CONTEXT_GROWTH_FACTOR = 32

_PIECE_KEY = ("first_row", "first_start", "length")
_PATTERN_KEY = ("first_row", "pattern")
_SPAN_KEY = (*_PATTERN_KEY, "first_start", "length")
_CONTEXT_SCHEMA = "address long, first_row long, pattern long, first_start long, length long, before binary, after binary"


def extend_repeats(occurrences: DataFrame, blocks: BlockTable) -> DataFrame:
    """Extend each repeat to the longest string that surrounds all of its occurrences.

    The input must contain every occurrence of each repeat. Repeats that extend to the same string are deduplicated.
    Within a document, patterns are identified by a 64-bit hash.
    """
    with_lag = occurrences.withColumn("lag", F.col("start") - F.col("first_start"))
    pattern = F.bit_xor(F.xxhash64("row", "lag")).alias("pattern")
    with stored_for_now(
        with_lag.groupBy(*_PIECE_KEY).agg(pattern, collect_salts(_salt())),
        "repeat-pieces",
    ) as pieces:
        first_pieces = pieces.groupBy(*_PATTERN_KEY).agg(
            F.min(F.struct("first_start", "length", "salts")).alias("piece")
        )
        with_pattern = join_salted(
            with_lag, first_pieces.select(*_PATTERN_KEY, "piece.*"), _PIECE_KEY, _salt()
        )
        with stored_for_now(
            with_pattern.drop("first_start", "start", "length"), "repeat-places"
        ) as locations:
            extended = join_salted(
                locations,
                _find_maximal_spans(pieces, locations, blocks),
                _PATTERN_KEY,
                _salt(),
            )
            with_start = extended.withColumn(
                "start", F.col("first_start") + F.col("lag")
            )
            return materialize(with_start.select(occurrences.columns), "repeats")


def _salt() -> Column:
    return hash_salt("address")


def _find_maximal_spans(
    spans: DataFrame, locations: DataFrame, blocks: BlockTable
) -> DataFrame:
    finished = []
    context_bytes = INITIAL_CONTEXT_BYTES
    while True:
        occurrences = join_salted(locations, _merge_spans(spans), _PATTERN_KEY, _salt())
        extended = materialize(
            _extended(
                _read_shared_context(occurrences, blocks, context_bytes), context_bytes
            ),
            "repeat-spans",
        )
        finished.append(extended.filter(~F.col("growing")))
        spans = extended.filter("growing")
        context_bytes = context_bytes * CONTEXT_GROWTH_FACTOR
        if spans.isEmpty():
            return _merge_spans(reduce(DataFrame.union, finished))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each pattern's overlapping or adjacent spans. They all lie in one document, which bounds the window size."""
    window = Window.partitionBy(*_PATTERN_KEY).orderBy("first_start")
    end = F.col("first_start") + F.col("length")
    is_contiguous = F.col("first_start") <= F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumns(
            {
                "end": end,
                "opening": F.when(is_contiguous, None).otherwise(F.col("first_start")),
            }
        )
        .withColumn("chain", F.max("opening").over(window))
        .groupBy(*_PATTERN_KEY, "chain")
        .agg(
            (F.max("end") - F.col("chain")).alias("length"),
            F.first("salts").alias("salts"),
        )
        .withColumnRenamed("chain", "first_start")
    )


def _read_shared_context(
    occurrences: DataFrame, blocks: BlockTable, context_bytes: int
) -> DataFrame:
    """For each span and block, return the bytes `before` (reversed) and `after` the span that its occurrences share."""

    def compare_contexts(
        address: int, block: Records, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        text = block["text"].tobytes()
        bounds = block["bounds"].tolist()
        base_row = int(block["row"][0])
        shared = {}
        for *span, row, lag in iter_rows(rows.to_batches()):
            (*_, first_start, length), doc_index = span, row - base_row
            start = bounds[doc_index] + first_start + lag
            before = text[max(start - context_bytes, bounds[doc_index]) : start][::-1]
            after = text[
                start
                + length : min(start + length + context_bytes, bounds[doc_index + 1])
            ]
            shared[*span] = [
                *map(
                    _common_prefix,
                    shared.get((*span,), (before, after)),
                    (before, after),
                )
            ]
        keys = {
            name: pa.array([span[i] for span in shared], pa.int64())
            for i, name in enumerate(_SPAN_KEY)
        }
        before, after = (
            pa.array([sides[i] for sides in shared.values()], pa.binary())
            for i in (0, 1)
        )
        yield pa.record_batch(
            {
                "address": pa.repeat(address, len(shared)),
                **keys,
                "before": before,
                "after": after,
            }
        )

    return blocks.map(
        compare_contexts,
        _CONTEXT_SCHEMA,
        occurrences.select("address", *_SPAN_KEY, "row", "lag"),
    )


def _common_prefix(so_far: bytes, other: bytes) -> bytes:
    return so_far if other.startswith(so_far) else commonprefix([so_far, other])


def _extended(contexts: DataFrame, context_bytes: int) -> DataFrame:
    """Extend each span by the context common to all blocks. It is still `growing` if either side matched in full."""
    prefix_lengths = (
        common_prefix_length(side, context_bytes).alias(side)
        for side in ("before", "after")
    )
    extensions = contexts.groupBy(*_SPAN_KEY).agg(
        *prefix_lengths, collect_salts(_salt())
    )
    return extensions.select(
        *_PATTERN_KEY,
        (F.col("first_start") - F.col("before")).alias("first_start"),
        (F.col("before") + F.col("length") + F.col("after")).alias("length"),
        "salts",
        (F.greatest("before", "after") == context_bytes).alias("growing"),
    )


def common_prefix_length(column: str, limit: int) -> Column:
    """Return an aggregate for the longest common prefix length, found by binary search on the min and max strings."""
    min_value = F.min(column)
    max_value = F.max(column)

    def try_extend(length: Column, step: Column) -> Column:
        candidate = length + step
        matches = (candidate <= F.length(min_value)) & (
            F.substring(min_value, 1, candidate) == F.substring(max_value, 1, candidate)
        )
        return F.when(matches, candidate).otherwise(length)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(min(limit.bit_length(), 31)))]),
        F.lit(0),
        try_extend,
    )
