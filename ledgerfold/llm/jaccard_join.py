"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using parity sketches.

1. Sketches are split into parts per size band, and each part's frequency is counted across the corpus.
2. By the pigeonhole principle, linked sets share one of their rarest parts. Most documents have enough unique parts to
   rule out any match, and are filtered out here.
3. The buckets of the remaining parts are merged into *cells* by their minimum member, so that a group of duplicates is
   compared a few times rather than once per part.
4. Within a cell, candidate pairs are filtered by the Hamming bound and then verified against their words.
5. The connected components of the resulting links are the clusters.

Cells are partitioned into *tiles*, and no task processes more than two tiles of a cell. A large cell is first
hash-partitioned twice with different seeds, which connects a large cluster of near duplicates at linear cost. Every
text outside the cell's main component is then compared with every other tile, so no link between components is missed.
Pages generated from one template would all fall outside it and need an all-pairs comparison, but an exact bound prunes
them: two texts cannot be linked if each has too many shingles that are unique to its own component.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import (
    lengths_to_offsets,
    lexical_argsort,
    sliding_uint64,
    is_run_start,
    run_indices,
)
from ledgerfold.llm.batches import iter_blocks, flatten_texts, map_rows, unflatten_texts
from ledgerfold.llm.blocks import (
    MIN,
    PACKED_COLUMNS,
    SUM,
    VECTOR_TYPES,
    BlockTable,
    get_passthrough_columns,
    document_blocks,
)
from ledgerfold.llm.expressions import nulls_last, row_key, to_utf8
from ledgerfold.llm.parity_sketch import SketchParts, SimilarityConfig, Sketches, Tile
from ledgerfold.llm.shards import Records, Shards
from ledgerfold.llm.tables import filter_kept_documents, materialize, stored_for_now
from ledgerfold.operators.graph import connected_components
from ledgerfold.operators.skew import (
    hash_salt,
    prepare_for_skew_join,
    with_group_aggregates,
)

TILE_TEXTS = 2048
TILE_BYTES = 4 << 20
# With at most this many tiles outside a cell's main component, pairing them all is cheaper than counting shingles.
FEW_TILES = 4

# Bit flags for a tile's kind. Two tiles that share a flag cannot produce a new link.
_INSIDE, _GUEST = 1, 2
_NUM_TILE_KINDS = 4
_PROBE_TYPES = VECTOR_TYPES | {"key": "long", "owner": "long", "n_shingles": "long"}
_SKETCH_SCHEMA = "doc_id long, row_key string, node binary, row long, n_shingles long, cells array<long>, text binary"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `row_key` for each input row.

    Only ASCII letters are lowercased. A text with fewer words than the shingle size forms a single shingle; a null or
    blank text has no shingles and matches nothing. `component_id` is the smallest ID in the component, and is null only
    if all its IDs are null. Duplicate rows are all counted, and exactly one row per component, with that ID, is marked
    `kept`. Each text is sketched and verified whole in a single task, using about 40 times its size in memory.
    """
    sketches_df = _compute_sketches(docs, similarity)
    with stored_for_now(_get_candidate_texts(sketches_df), "suspects") as texts:
        components = _find_components(texts, similarity)
    singleton_id = F.when(
        F.col("n_shingles") == 0, F.col("row").cast("string").cast("binary")
    )
    clustered_df = sketches_df.drop("cells", "text").join(components, "node", "left")
    clustered_df = materialize(
        clustered_df.withColumn(
            "component", F.coalesce(singleton_id, "component", "node")
        ),
        "components",
    )
    representative = F.min(F.struct(*nulls_last("doc_id"), "row_key", "row")).alias(
        "leader"
    )
    return with_group_aggregates(
        clustered_df,
        ["component"],
        hash_salt("row"),
        representative,
        F.count("*").alias("size"),
    ).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns. Duplicate rows with no words appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def find_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `text_id`, `n_links`) per row, and all links between distinct texts as (`text_id`, `other_id`).

    Identical texts share a `text_id`, and `n_links` is the number of other texts linked to it. Unlike the clusters, the
    output is quadratic in the size of a near-duplicate cluster, although no task processes more than two tiles of it.
    """
    sketches_df = _compute_sketches(docs, similarity)
    with stored_for_now(_get_candidate_texts(sketches_df), "suspects") as texts:
        num_tiles = _num_tiles(F.col("cell_load"))
        members = _get_cell_members(texts).withColumn("component", F.col("node"))
        replicated_df = members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        tile_pairs = _with_tile_pair(
            replicated_df, F.pmod(F.xxhash64("node"), num_tiles), F.col("partner")
        )
        links = _find_component_links(
            tile_pairs.filter(_is_cross_tile() | (num_tiles == 1)),
            texts,
            similarity,
            Tile.all_links,
        )
        links = materialize(links.toDF("text_id", "other_id").distinct(), "links")
    degrees = (
        links.select(F.explode(F.array(*links.columns)).alias("node"))
        .groupBy("node")
        .count()
    )
    link_counts_df = sketches_df.join(
        prepare_for_skew_join(degrees), "node", "left"
    ).fillna({"count": 0})
    return (
        link_counts_df.select("doc_id", "node", "count").toDF(
            "doc_id", "text_id", "n_links"
        ),
        links,
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's shingle count and `cells`, plus its text if it has cells. Identical texts share a `node`."""
    node = F.unhex(F.substring(F.sha2(to_utf8("text"), 256), 1, 32)).alias("node")
    probes = Shards.new(
        docs.sparkSession,
        "rarest-parts",
        *PACKED_COLUMNS,
        "key",
        "owner",
        **_PROBE_TYPES,
    )
    with document_blocks(
        docs, F.col("doc_id").cast("long"), row_key().alias("row_key"), node
    ) as blocks:
        part_counts = blocks.pool(
            partial(_emit_part_counts, similarity=similarity), SUM
        )
        probes.add(
            blocks.map(
                partial(_select_rarest_parts, similarity=similarity, probes=probes),
                probes.schema,
                part_counts,
            )
        )
    probe_table = BlockTable(probes, blocks.addresses)
    return materialize(
        probe_table.map(
            _assign_cells, _SKETCH_SCHEMA, probe_table.pool(_emit_part_labels, MIN)
        ),
        "sketched",
    )


def _emit_part_counts(
    block: Records, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    keys = SketchParts(Sketches(block["text"], block["bounds"], similarity)).keys
    return keys, np.ones_like(keys)


def _select_rarest_parts(
    address: int,
    block: Records,
    pooled: pa.Table,
    similarity: SimilarityConfig,
    probes: Shards,
) -> Iterator[pa.RecordBatch]:
    sketches = Sketches(block["text"], block["bounds"], similarity)
    parts = SketchParts(sketches)
    keys, doc_indices = parts.rarest(
        SUM.over_corpus(parts.keys, np.ones_like(parts.keys), pooled)
    )
    lengths = np.diff(block["bounds"])
    has_probes = np.bincount(doc_indices, minlength=len(lengths)) > 0
    block |= {
        "text": block["text"][np.repeat(has_probes, lengths)],
        "bounds": lengths_to_offsets(lengths * has_probes),
    }
    yield probes.row(
        address,
        block | {"key": keys, "owner": doc_indices, "n_shingles": sketches.sizes},
    )


def _emit_part_labels(block: Records) -> tuple[np.ndarray, np.ndarray]:
    digests, bounds = flatten_texts(get_passthrough_columns(block)["node"])
    return block["key"], sliding_uint64(digests)[bounds[block["owner"]]]


def _assign_cells(_: int, block: Records, pooled: pa.Table) -> Iterator[pa.RecordBatch]:
    doc_indices = block["owner"]
    cells = MIN.over_corpus(*_emit_part_labels(block), pooled)
    order = lexical_argsort([doc_indices, cells])
    distinct_indices = order[is_run_start(doc_indices[order], cells[order])]
    cell_offsets = np.searchsorted(
        doc_indices[distinct_indices], np.arange(len(block["bounds"]))
    ).astype(np.int32)
    yield pa.record_batch(
        {
            **get_passthrough_columns(block),
            "row": block["row"],
            "n_shingles": block["n_shingles"],
            "cells": pa.ListArray.from_arrays(cell_offsets, cells[distinct_indices]),
            "text": unflatten_texts(block["text"], block["bounds"]),
        }
    )


def _get_candidate_texts(sketches_df: DataFrame) -> DataFrame:
    return (
        sketches_df.filter(F.size("cells") > 0)
        .select("node", "cells", "text")
        .dropDuplicates(["node"])
    )


def _get_cell_members(texts: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `cell`, with its own `load` and the cell's total, used to size tiles."""
    load = F.greatest(F.length("text"), F.lit(TILE_BYTES // TILE_TEXTS)).alias("load")
    members = with_group_aggregates(
        texts.select("node", load, F.explode("cells").alias("cell")),
        ["cell"],
        hash_salt("node"),
        F.count("*").alias("texts"),
        F.sum("load").alias("cell_load"),
    )
    return materialize(members.filter(F.col("texts") > 1), "cell-members")


def _find_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `component` of each `node` that has at least one link."""
    members = _get_cell_members(texts)
    num_tiles = _num_tiles(F.col("cell_load"))
    tile_keys = [
        F.array(F.lit(seed), F.pmod(F.xxhash64("node", "cell", F.lit(seed)), num_tiles))
        for seed in (0, 1)
    ]
    tiled_df = members.withColumn(
        "meeting",
        F.explode(
            F.when(num_tiles > 1, F.array(*tile_keys)).otherwise(F.array(tile_keys[0]))
        ),
    )
    components = connected_components(
        _find_component_links(
            tiled_df.withColumn("component", F.col("node")), texts, similarity
        )
    )
    large_cells = members.filter(num_tiles > 1)
    if large_cells.isEmpty():
        return components
    labeled_df = large_cells.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    tile_pairs = _remaining_meetings(
        _assign_tile_kinds(materialize(labeled_df, "large-cells"), texts, similarity)
    )
    new_links = materialize(
        _find_component_links(tile_pairs, texts, similarity), "links"
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.unionByName(new_links))
    )


def _num_tiles(load: Column) -> Column:
    return F.ceil(load / TILE_BYTES)


def _assign_tile_kinds(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that may link to another component in their cell, each with its tile `kind`.

    A text is flagged `_INSIDE` if it belongs to the cell's main component. It is flagged `_GUEST` if it shares too few
    shingles with other components to link to any of their texts that is at least as large.
    """
    component_loads = members.groupBy("cell", "component").agg(
        F.sum("load").alias("load")
    )
    main_components = component_loads.groupBy("cell").agg(
        F.max(F.struct("load", "component")).alias("main")
    )
    num_outside_tiles = _num_tiles(F.col("cell_load") - F.col("main.load"))
    kind = F.when(F.col("component") == F.col("main.component"), _INSIDE).otherwise(0)
    flagged_df = materialize(
        members.join(prepare_for_skew_join(main_components), "cell")
        .filter(num_outside_tiles > 0)
        .withColumn("kind", kind),
        "divided-cells",
    )
    if (oversized_cells := flagged_df.filter(num_outside_tiles > FEW_TILES)).isEmpty():
        return flagged_df
    num_shared = F.col("shared")
    num_shingles = F.col("n_shingles")
    percent = similarity.percent
    candidates_df = oversized_cells.join(
        _count_shared_shingles(oversized_cells, texts, similarity), "node"
    ).filter(100 * num_shared >= percent * num_shingles)
    kind = F.col("kind") + F.when(
        (100 + percent) * num_shared < 2 * percent * num_shingles, _GUEST
    ).otherwise(0)
    reclassified_df = candidates_df.withColumn("kind", kind).select(flagged_df.columns)
    return materialize(
        flagged_df.filter(num_outside_tiles <= FEW_TILES).union(reclassified_df),
        "divided-cells",
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node`'s `n_shingles` and the number `shared` with other components. Nodes with none are omitted."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, TILE_BYTES):
            sketches = Sketches(*flatten_texts(block["text"]), similarity)
            metadata = block.drop_columns("text").append_column(
                "n_shingles", pa.array(sketches.sizes)
            )
            yield metadata.take(run_indices(sketches.sizes)).append_column(
                "shingle", pa.array(sketches.bits)
            )

    member_texts = (
        members.select("node", "component").distinct().join(texts.drop("cells"), "node")
    )
    shingles = member_texts.mapInArrow(
        explode_shingles, "node binary, component binary, n_shingles long, shingle long"
    )
    component_hash = F.xxhash64("component")
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min(component_hash) != F.max(component_hash)).alias("is_shared")
    )
    shared_shingles = shingles.join(
        materialize(shingle_flags.filter("is_shared"), "shared-shingles"),
        "shingle",
        "left_semi",
    )
    return shared_shingles.groupBy("node", "n_shingles").agg(
        F.count("*").alias("shared")
    )


def _remaining_meetings(members: DataFrame) -> DataFrame:
    """Hash-partition each cell's texts into tiles by kind, and pair all tiles whose kinds can produce a link."""
    kind = F.col("kind")
    other_kind = F.col("other_kind")
    loads_by_kind = [
        F.sum(F.when(kind == kind_id, F.col("load")))
        for kind_id in range(_NUM_TILE_KINDS)
    ]
    tile_counts = members.groupBy("cell").agg(
        F.array(*map(_num_tiles, loads_by_kind)).alias("tiles")
    )
    replicated_df = (
        members.join(prepare_for_skew_join(tile_counts), "cell")
        .select("*", F.posexplode("tiles").alias("other_kind", "other_tiles"))
        .filter(kind.bitwiseAND(other_kind) == 0)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        )
    )
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")[kind])
    return _with_tile_pair(
        replicated_df,
        tile * _NUM_TILE_KINDS + kind,
        F.col("partner") * _NUM_TILE_KINDS + other_kind,
    )


def _with_tile_pair(members: DataFrame, tile: Column, other_tile: Column) -> DataFrame:
    return members.withColumn(
        "meeting", F.array(F.least(tile, other_tile), F.greatest(tile, other_tile))
    )


def _is_cross_tile() -> Column:
    return F.col("meeting")[0] != F.col("meeting")[1]


def _find_component_links(
    tile_pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    link_fn: Callable = Tile.spanning_links,
) -> DataFrame:
    """Compare the texts within each (`cell`, `meeting`) group and return the pairs of components that they link."""

    def link_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0, 1)):
            _, _, components, group_texts = zip(*group)
            component_indices = {
                component: index for index, component in enumerate(components)
            }
            for left, right in link_fn(
                Tile(group_texts, similarity),
                np.array([component_indices[component] for component in components]),
            ):
                yield components[left], components[right]

    tiles = (
        tile_pairs.join(texts, "node")
        .select("cell", "meeting", "component", "text")
        .repartition("cell", "meeting")
    )
    return map_rows(
        tiles.sortWithinPartitions("cell", "meeting", "component"),
        link_partition,
        "node binary, component binary",
    )
