"""Find repeated passages in a corpus using suffix arrays, and remove all but the first occurrence of each.

Building a single suffix array over the whole corpus would shuffle every byte a hundred times. Instead:

1. Texts are split into overlapping segments such that identical windows of `min_length` bytes have the same anchor.
2. Anchors are counted. A segment with a unique anchor cannot share a window, so it is not shuffled. Each block of
   documents deduplicates its other segments and emits each once, with a list of its locations.
3. The remaining distinct segments are partitioned by anchor. Skewed anchors are split by resegmenting with longer
   seeds; in the last step the seed is the window itself, so no anchor remains skewed.
4. Each task sorts the suffixes of its segments and scans the longest-common-prefix (LCP) intervals for maximal repeats.
5. Joining back to the segment locations yields every occurrence of every repeat.

Hashes are only used to select candidates. Repeats are matched on the raw bytes, with no false negatives. They are
maximal within segments, so a long passage is found as a chain of overlapping repeats. That is enough to remove it. To
list it, `extend_repeats` merges the chain into one group, and `find_nested_repeats` finds the longer repeats among its
occurrences.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    run_indices,
    positions_in_run,
)
from ledgerfold.llm.batches import flatten_texts, unflatten_texts
from ledgerfold.llm.blocks import (
    SUM,
    BlockTable,
    get_passthrough_columns,
    document_blocks,
)
from ledgerfold.llm.nested_repeats import find_nested_repeats
from ledgerfold.llm.passages import extend_repeats
from ledgerfold.llm.shards import Records
from ledgerfold.llm.suffix_array import (
    build_enhanced_suffix_array,
    find_maximal_intervals,
    split_segments,
    build_substring_matrix,
)
from ledgerfold.llm.tables import materialize, stored_for_now

MIN_LENGTH = 100
# Maximum number of distinct segments per anchor, and the approximate number per suffix array.
BUCKET_SEGMENTS = 2048
SEGMENTS_PER_BATCH = 1 << 17
LAST_RANK = 2**63 - 1

_SEGMENTS_SCHEMA = (
    "anchor long, segment binary, shift long, address long, frequent boolean, "
    "places array<struct<rank: long, row: long, start: long, doc_id: long>>"
)
_MEMBERS_SCHEMA = (
    "anchor long, digest long, offset long, length long, is_whole boolean, n_occurrences long, own_row long, "
    "own_start long, first_doc_id long, first_row long, first_start long"
)
_REMOVAL_SCHEMA = "doc_id long, n_bytes long, kept_bytes binary, spans array<struct<start: long, length: long>>"


def find_maximal_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, nested: bool = True
) -> DataFrame:
    """Return each occurrence of each maximal repeat: `doc_id`, `start` and `length` in UTF-8 bytes, `n_occurrences`.

    A maximal repeat cannot be extended by a byte on either side without losing an occurrence. Its occurrences share a
    `repeat_id` and reference the earliest one through `first_doc_id` and `first_start`. Null text is treated as empty.
    ID ordering and memory use for long texts are the same as in `remove_repeats`.

    Among n near duplicates, every span between two edits is a maximal repeat, so the output can have O(n^3) rows. If
    `nested` is false, a repeat may be omitted when each of its `min_length`-byte windows also occurs outside it. The
    remaining repeats, called *passages*, cover the same bytes.
    """
    columns = (
        "n_occurrences",
        "first_doc_id",
        "first_start",
        "doc_id",
        "start",
        "length",
    )
    with document_blocks(docs, F.col("doc_id").cast("long")) as blocks:
        with _repeats_in_segments(blocks, min_length) as segment_repeats:
            occurrences = _expand_occurrences(segment_repeats, F.col("places")).select(
                "address", "row", "first_row", *columns
            )
            passages = extend_repeats(occurrences, blocks)
        repeats_df = find_nested_repeats(passages, blocks) if nested else passages
    return repeats_df.select(
        F.concat_ws("-", "first_row", "first_start", "length").alias("repeat_id"),
        *columns
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every `min_length`-byte window that also starts earlier in the same document or in one with a smaller ID.

    Returns each row's `doc_id`, `n_bytes`, the maximal removed `spans`, the `kept_bytes`, and those bytes decoded as
    `text`, where a character split by a removal becomes U+FFFD. Null IDs sort last, and rows with the same ID are taken
    in read order. Texts shorter than `min_length` are unchanged. A long text is never split across blocks, and its task
    needs about 10 times the text's size in memory.
    """
    is_first = (F.col("row") == F.col("first_row")) & (
        F.col("start") == F.col("first_start")
    )
    has_first_copy = (F.col("first.row") == F.col("own_row")) & (
        F.col("first.start") == F.col("own_start")
    )
    # In later copies of a segment, the whole-segment repeat already covers every repeat nested in it.
    uncovered_locations = F.when(F.col("is_whole"), F.col("places")).when(
        has_first_copy, F.slice("places", 1, 1)
    )
    with document_blocks(docs, F.col("doc_id").cast("long")) as blocks:
        with _repeats_in_segments(blocks, min_length) as segment_repeats:
            duplicates_df = _expand_occurrences(
                segment_repeats, uncovered_locations
            ).filter(~is_first)
            spans_to_remove = materialize(
                duplicates_df.select("address", "row", "start", "length"),
                "later-occurrences",
            )
        deduplicated_df = materialize(
            blocks.map(_remove_spans, _REMOVAL_SCHEMA, spans_to_remove), "cut-texts"
        )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _expand_occurrences(found: DataFrame, places: Column) -> DataFrame:
    exploded_df = found.withColumn("places", places).select("*", F.inline("places"))
    return exploded_df.withColumn(
        "start", F.col("start") + F.col("shift") + F.col("offset")
    )


@contextmanager
def _repeats_in_segments(blocks: BlockTable, window: int) -> Iterator[DataFrame]:
    """Yield each block's segments joined to the repeats they contain. The result is only valid inside the context."""
    seed, *longer_seeds = max(min(window // 3, 32), 1), window - window // 8, window
    anchor_counts = blocks.pool(
        partial(_emit_anchor_counts, window=window, seed=seed), SUM
    )
    emit_segments = partial(_emit_shared_segments, window=window, seed=seed)
    with stored_for_now(
        _with_segment_metadata(
            blocks.map(emit_segments, _SEGMENTS_SCHEMA, anchor_counts)
        ),
        "segments",
    ) as shared_segments:
        balanced_segments, all_segments = _split_skewed_buckets(
            shared_segments, window, longer_seeds
        )
        with stored_for_now(
            _find_segment_repeats(balanced_segments, window), "repeat-members"
        ) as repeat_members:
            yield all_segments.join(repeat_members, ["anchor", "digest"])


def _emit_anchor_counts(
    block: Records, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    _, _, anchors, _ = split_segments(block["text"], block["bounds"], window, seed)
    return anchors, np.ones_like(anchors)


def _emit_shared_segments(
    address: int, block: Records, pooled: pa.Table, window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    starts, ends, anchors, doc_idx = split_segments(
        block["text"], block["bounds"], window, seed
    )
    counts = SUM.over_corpus(anchors, np.ones_like(anchors), pooled)
    doc_ids = get_passthrough_columns(block)["doc_id"]
    ranks = doc_ids.fill_null(LAST_RANK).to_numpy()
    for indices in _split_into_batches(np.flatnonzero(counts > 1)):
        encoded = _slices(
            block["text"], starts[indices], ends[indices]
        ).dictionary_encode()
        indices = indices[
            np.lexsort((ranks[doc_idx[indices]], encoded.indices.to_numpy()))
        ]
        location_offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy()))
        batch_doc_idx = doc_idx[indices]
        fields = (
            ranks[batch_doc_idx],
            block["row"][batch_doc_idx],
            starts[indices] - block["bounds"][batch_doc_idx],
            doc_ids.take(batch_doc_idx),
        )
        locations = pa.StructArray.from_arrays(
            fields, ["rank", "row", "start", "doc_id"]
        )
        first_indices = indices[location_offsets[:-1]]
        yield pa.record_batch(
            {
                "anchor": anchors[first_indices],
                "segment": encoded.dictionary,
                "shift": np.zeros_like(first_indices),
                "address": np.full(len(first_indices), address),
                "frequent": counts[first_indices] > BUCKET_SEGMENTS,
                "places": pa.ListArray.from_arrays(
                    location_offsets.astype(np.int32), locations
                ),
            }
        )


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + SEGMENTS_PER_BATCH]
        for start in range(0, len(indices), SEGMENTS_PER_BATCH)
    ]


def _slices(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract substrings of `text`. The ranges must be in ascending order."""
    matrix, mask = build_substring_matrix(
        text[starts[0] : ends[-1]], starts - starts[0], ends - starts
    )
    return unflatten_texts(matrix[mask], lengths_to_offsets(ends - starts))


def _digest() -> Column:
    """Return a hash that identifies a segment among the few that share its anchor."""
    return F.xxhash64("segment").alias("digest")


def _with_segment_metadata(segments_df: DataFrame) -> DataFrame:
    """Add `digest` and `first`. A row's `places` are sorted earliest first; its segment starts `shift` bytes after each."""
    first = F.col("places")[0]
    return segments_df.select(
        "*",
        _digest(),
        first.withField("start", first.start + F.col("shift")).alias("first"),
    )


def _split_skewed_buckets(
    segments_df: DataFrame, window: int, longer_seeds: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Resegment skewed anchors so that each has at most `BUCKET_SEGMENTS` distinct segments.

    Returns the balanced segments, which cover the same windows as the input, and the union of all rounds' segments.
    """
    balanced_dfs, all_segments = [], segments_df
    for seed in longer_seeds:
        frequent_df = segments_df.filter("frequent")
        bucket_sizes = (
            frequent_df.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        skewed_anchors = materialize(
            bucket_sizes.filter(F.col("count") > BUCKET_SEGMENTS), "crowded-anchors"
        )
        if skewed_anchors.isEmpty():
            break
        balanced_dfs += segments_df.filter(~F.col("frequent")), frequent_df.join(
            skewed_anchors, "anchor", "left_anti"
        )
        skewed_df = frequent_df.join(skewed_anchors, "anchor", "left_semi").drop(
            "digest", "first"
        )
        segments_df = materialize(
            _with_segment_metadata(
                skewed_df.mapInArrow(
                    partial(_resegment, window=window, seed=seed), _SEGMENTS_SCHEMA
                )
            ),
            "segments",
        )
        all_segments = all_segments.unionByName(segments_df)
    return reduce(DataFrame.unionByName, balanced_dfs, segments_df), all_segments


def _resegment(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, bounds = flatten_texts(batch["segment"])
        starts, ends, anchors, parent_idx = split_segments(text, bounds, window, seed)
        for indices in _split_into_batches(np.arange(len(starts))):
            parent_columns = dict(
                zip(batch.column_names, batch.take(parent_idx[indices]).columns)
            )
            child_columns = {
                "anchor": anchors[indices],
                "segment": _slices(text, starts[indices], ends[indices]),
                "shift": parent_columns["shift"].to_numpy()
                + starts[indices]
                - bounds[parent_idx[indices]],
            }
            yield pa.record_batch(parent_columns | child_columns)


def _find_segment_repeats(segments_df: DataFrame, window: int) -> DataFrame:
    """Find the repeats that occur in each distinct segment.

    Segments are deduplicated after repartitioning by anchor. Those with frequent anchors are also pre-aggregated.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("anchor", "segment").agg(
            F.sum("copies").alias("copies"), F.min("first").alias("first")
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_bucket_repeats(batch, window) for batch in _batch_by_anchor(batches)
        )

    rare_df, frequent_df = (
        segments_df.filter(condition).select(
            "anchor", "segment", F.size("places.row").alias("copies"), "first"
        )
        for condition in (~F.col("frequent"), F.col("frequent"))
    )
    distinct_df = deduplicate(
        rare_df.union(deduplicate(frequent_df)).repartition("anchor")
    ).sortWithinPartitions("anchor")
    return distinct_df.select(
        "anchor", "segment", _digest(), "copies", "first.*"
    ).mapInArrow(scan_partition, _MEMBERS_SCHEMA)


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, without splitting an anchor across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        anchors, start = rows["anchor"].to_numpy(), 0
        for stop in np.unique(
            np.searchsorted(anchors, anchors[BUCKET_SEGMENTS::BUCKET_SEGMENTS])
        ):
            yield rows.slice(start, stop - start)
            start = stop
        pending = [rows.slice(start)]
    yield from pending


def _find_bucket_repeats(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    text, bounds = flatten_texts(batch["segment"])
    anchor, digest, copies, rank, row, start = (
        batch[name].to_numpy()
        for name in ("anchor", "digest", "copies", "rank", "row", "start")
    )
    sizes = np.diff(bounds)
    is_bucket_start = is_run_start(anchor)
    # If an anchor has only one segment, its inner suffixes only match their own copies and are never left-maximal.
    n_suffixes = np.where(
        is_bucket_start & np.roll(is_bucket_start, -1), 1, sizes - window + 1
    )
    # A second entry for a segment's longest suffix represents all later copies of that segment.
    duplicated = np.flatnonzero(copies > 1)
    suffix_segment = np.append(run_indices(n_suffixes), duplicated)
    offset = np.append(positions_in_run(n_suffixes), np.zeros_like(duplicated))
    suffix_order, lcp = build_enhanced_suffix_array(
        text, bounds[suffix_segment] + offset, sizes[suffix_segment] - offset
    )
    preceding_bytes = np.where(
        offset > 0,
        text[bounds[suffix_segment] + offset - 1],
        256 + np.arange(len(suffix_segment)),
    )
    interval_starts, interval_stops, lengths = find_maximal_intervals(
        lcp, preceding_bytes[suffix_order], window
    )

    repeat = run_indices(interval_stops - interval_starts)
    suffix = suffix_order[
        interval_starts[repeat] + positions_in_run(interval_stops - interval_starts)
    ]
    is_duplicate = suffix >= n_suffixes.sum()
    repeat = repeat[~is_duplicate]
    segment = suffix_segment[suffix[~is_duplicate]]
    offset = offset[suffix[~is_duplicate]]
    group_starts = np.flatnonzero(is_run_start(repeat))
    earliest = np.lexsort(
        (start[segment] + offset, row[segment], rank[segment], repeat)
    )[group_starts][repeat]
    return pa.record_batch(
        {
            "anchor": anchor[segment],
            "digest": digest[segment],
            "offset": offset,
            "length": lengths[repeat],
            "is_whole": lengths[repeat] == sizes[segment],
            "n_occurrences": np.add.reduceat(copies[segment], group_starts)[repeat],
            "own_row": row[segment],
            "own_start": start[segment],
            "first_doc_id": batch["doc_id"].take(segment[earliest]),
            "first_row": row[segment[earliest]],
            "first_start": start[segment[earliest]] + offset[earliest],
        }
    )


def _remove_spans(
    _: int, block: Records, removed: pa.Table
) -> Iterator[pa.RecordBatch]:
    text, bounds = block["text"], block["bounds"]
    doc_idx = removed["row"].to_numpy() - block["row"][0]
    starts = bounds[doc_idx] + removed["start"].to_numpy()
    order = np.argsort(starts)
    doc_idx, starts = doc_idx[order], starts[order]
    max_ends = np.maximum.accumulate(starts + removed["length"].to_numpy()[order])
    is_span_start = is_run_start(doc_idx) | (starts > np.roll(max_ends, 1))
    doc_idx = doc_idx[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [len(text)]])
    kept_bytes = text[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_idx], ends - starts], ["start", "length"]
    )
    yield pa.record_batch(
        {
            **get_passthrough_columns(block),
            "n_bytes": np.diff(bounds),
            "kept_bytes": unflatten_texts(
                kept_bytes, bounds - lengths_to_offsets(ends - starts)[span_offsets]
            ),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )
