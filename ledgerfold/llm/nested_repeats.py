"""Find all maximal repeats by descending the LCP interval tree from the repeated passages.

If an interval is left-diverse (its suffixes are preceded by different bytes), so is every enclosing interval. Every
maximal repeat therefore starts where a passage does, and only the suffixes at those positions need sorting. A *group*
is a set of suffixes that share their first `depth` bytes. Each pass reads more of every suffix and runs a distributed
sort on the group's distinct continuations, its *leaves*. The common prefixes of adjacent leaves define the intervals.
A leaf that may still contain a maximal repeat becomes a group in the next pass, which reads a much larger context.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import is_run_start
from ledgerfold.llm.batches import BATCH_BYTES
from ledgerfold.llm.blocks import BlockTable
from ledgerfold.llm.passages import (
    INITIAL_CONTEXT_BYTES,
    CONTEXT_GROWTH_FACTOR,
    common_prefix_length,
)
from ledgerfold.llm.shards import Records
from ledgerfold.llm.tables import materialize, stored_for_now
from ledgerfold.operators.skew import (
    join_salted,
    number_rows,
    hash_salt,
    collect_salts,
    prepare_for_skew_join,
    with_group_aggregates,
)

_GROUP_KEY = ["group_row", "group_start", "depth"]
_LEAF_KEY = [*_GROUP_KEY, "digest"]
# Column order matters: the minimum of this struct is the earliest suffix.
_SUFFIX_COLUMNS = ["lacks_id", "rank", "row", "start", "address"]
_CONTEXT_SCHEMA = (
    "group_row long, group_start long, depth long, lacks_id boolean, rank long, row long, start long, address long, "
    "before binary, after binary"
)


def find_nested_repeats(passages: DataFrame, blocks: BlockTable) -> DataFrame:
    """Given passage occurrences, return the occurrences of all maximal repeats, with the same columns.

    Within a group, strings are identified by a 64-bit hash.
    """
    ranked = passages.withColumns(
        {"lacks_id": F.isnull("doc_id"), "rank": F.coalesce("doc_id", F.lit(0))}
    )
    shortest = ranked.groupBy(_SUFFIX_COLUMNS).agg(
        F.min(F.struct("length", "first_row", "first_start")).alias("passage")
    )
    suffixes = shortest.select("passage.*", *_SUFFIX_COLUMNS).toDF(
        "depth", "group_row", "group_start", *_SUFFIX_COLUMNS
    )
    results, context_bytes = [], INITIAL_CONTEXT_BYTES
    while not (results and suffixes.isEmpty()):
        with stored_for_now(
            _with_context(suffixes, blocks, context_bytes), "continued-suffixes"
        ) as contexts:
            leaves = _sort_leaves(contexts)
            occurrences = _expand_occurrences(
                contexts, _find_maximal_intervals(leaves, context_bytes)
            )
            results.append(
                materialize(occurrences.select(passages.columns), "nested-repeats")
            )
            suffixes = materialize(
                _regroup_unresolved(contexts, leaves, context_bytes),
                "undecided-suffixes",
            )
        context_bytes *= CONTEXT_GROWTH_FACTOR
    return reduce(DataFrame.union, results)


def _with_context(
    suffixes: DataFrame, blocks: BlockTable, context_bytes: int
) -> DataFrame:
    """Add the byte `before` each suffix and up to `context_bytes` bytes `after` its depth, clipped to the document."""

    def read_context(
        address: int, block: Records, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        text = block["text"].tobytes()
        bounds = block["bounds"]
        doc_index = rows["row"].to_numpy() - block["row"][0]
        starts = bounds[doc_index] + rows["start"].to_numpy()
        prefix_ends = starts + rows["depth"].to_numpy()
        ends = np.minimum(prefix_ends + context_bytes, bounds[doc_index + 1])
        spans = {
            "before": (np.maximum(starts - 1, bounds[doc_index]), starts),
            "after": (prefix_ends, ends),
        }
        batch_starts = np.flatnonzero(
            is_run_start(np.cumsum(ends - prefix_ends) // BATCH_BYTES)
        )
        for indices in np.split(np.arange(len(rows)), batch_starts)[1:]:
            batch = rows.take(indices).append_column(
                "address", pa.repeat(address, len(indices))
            )
            for name, (span_starts, span_ends) in spans.items():
                strings = [
                    text[start:end]
                    for start, end in zip(
                        span_starts[indices].tolist(), span_ends[indices].tolist()
                    )
                ]
                batch = batch.append_column(name, pa.array(strings, pa.binary()))
            yield from batch.to_batches()

    return blocks.map(
        read_context, _CONTEXT_SCHEMA, suffixes.select(*_GROUP_KEY, *_SUFFIX_COLUMNS)
    ).withColumn("digest", F.xxhash64("after"))


def _is_diverse(min_byte: Column, max_byte: Column) -> Column:
    """Check whether two or more occurrences differ in an adjacent byte. A document boundary never matches."""
    return (min_byte != max_byte) | (F.length(min_byte) == 0)


def _sort_leaves(contexts: DataFrame) -> DataFrame:
    leaves = contexts.groupBy(*_LEAF_KEY, "after").agg(
        F.count("*").alias("size"),
        F.min("before").alias("least_before"),
        F.max("before").alias("greatest_before"),
        F.min(F.struct(*_SUFFIX_COLUMNS)).alias("earliest"),
        collect_salts(hash_salt("address")),
    )
    return number_rows(leaves, _GROUP_KEY, ["after"], "place")


def _find_branch_lengths(leaves: DataFrame, context_bytes: int) -> DataFrame:
    """For each leaf's `place`, return the `lengths` at which its group branches, up to the leaf's deepest branch."""
    position = F.col("place")
    length = F.length("after")
    adjacent_pairs = leaves.withColumn(
        "place", F.explode(F.array(position, position + 1))
    ).groupBy(*_GROUP_KEY, "place")
    lcps = adjacent_pairs.agg(
        F.when(F.count("*") == 2, common_prefix_length("after", context_bytes)).alias(
            "length"
        )
    ).dropna()
    terminal_branches = leaves.filter(
        (F.col("size") > 1) & (length < context_bytes)
    ).select(*_GROUP_KEY, "place", length)
    branches = lcps.withColumn(
        "place", F.explode(F.array(position - 1, position))
    ).union(terminal_branches)
    per_group = branches.groupBy(_GROUP_KEY).agg(
        F.collect_set("length").alias("lengths")
    )
    per_leaf = (
        branches.groupBy(*_GROUP_KEY, "place")
        .agg(F.max("length").alias("deepest"))
        .join(prepare_for_skew_join(per_group), _GROUP_KEY)
    )
    return per_leaf.withColumn(
        "lengths", F.filter("lengths", lambda x: x <= F.col("deepest"))
    )


def _find_maximal_intervals(leaves: DataFrame, context_bytes: int) -> DataFrame:
    """Return one row per leaf and enclosing maximal repeat. The repeat ends `length` bytes past the group's depth."""
    length = F.col("length")
    prefixes = (
        leaves.join(_find_branch_lengths(leaves, context_bytes), [*_GROUP_KEY, "place"])
        .withColumn("length", F.explode("lengths"))
        .withColumn("prefix", F.xxhash64(F.substring("after", 1, length)))
        .withColumn("next", F.substring("after", length + 1, 1))
        .drop("after", "lengths")
    )
    is_maximal = _is_diverse(
        F.min("least_before"), F.max("greatest_before")
    ) & _is_diverse(F.min("next"), F.max("next"))
    aggregates = (
        F.sum("size").alias("n_occurrences"),
        F.min("earliest").alias("first"),
        is_maximal.alias("is_maximal"),
    )
    return with_group_aggregates(
        prefixes, [*_GROUP_KEY, "length", "prefix"], hash_salt("place"), *aggregates
    ).filter("is_maximal")


def _expand_occurrences(contexts: DataFrame, intervals: DataFrame) -> DataFrame:
    return join_salted(
        contexts, intervals, _LEAF_KEY, hash_salt("address")
    ).withColumns(
        {
            "doc_id": F.when(~F.col("lacks_id"), F.col("rank")),
            "length": F.col("depth") + F.col("length"),
            "first_doc_id": F.when(~F.col("first.lacks_id"), F.col("first.rank")),
            "first_row": F.col("first.row"),
            "first_start": F.col("first.start"),
        }
    )


def _regroup_unresolved(
    contexts: DataFrame, leaves: DataFrame, context_bytes: int
) -> DataFrame:
    """Regroup suffixes that match others over the entire context, keying each new group by its earliest suffix."""
    is_unresolved = (F.col("size") > 1) & (F.length("after") == context_bytes)
    groups = leaves.filter(
        is_unresolved & _is_diverse(F.col("least_before"), F.col("greatest_before"))
    )
    members = join_salted(
        contexts,
        groups.select(*_LEAF_KEY, "earliest", "salts"),
        _LEAF_KEY,
        hash_salt("address"),
    )
    return members.select(
        "earliest.row",
        "earliest.start",
        F.col("depth") + context_bytes,
        *_SUFFIX_COLUMNS
    ).toDF(*_GROUP_KEY, *_SUFFIX_COLUMNS)
