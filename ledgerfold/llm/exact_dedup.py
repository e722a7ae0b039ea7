"""Whitespace-insensitive exact deduplication using composable polynomial fingerprints and byte comparison.

A fingerprint treats the bytes as the coefficients of a polynomial and evaluates it at 256 modulo a prime (Karp and
Rabin, 1987). Since f(ab) = f(a) * 256^len(b) + f(b), the chunks of a very large text can be hashed by different tasks
and their shifted hashes summed. Texts with equal fingerprints are then compared chunk by chunk, so a hash collision
adds runtime but never causes a document to be dropped.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.batches import flat_map
from ledgerfold.llm.expressions import nulls_last, or_empty, row_key, to_utf8
from ledgerfold.llm.tables import filter_kept_documents, split_by_keys, materialize
from ledgerfold.operators.skew import hash_salt, with_group_aggregates

WHITE_SPACE = b" \t\n\v\f\r"
# A safe prime, so that the powers of 256 do not repeat within any text.
PRIME = (1 << 62) - 10565
CHUNK_BYTES = 1 << 16

_FINGERPRINT_COLUMNS = ["fingerprint", "n_bytes"]
_CHUNK_KEY = [*_FINGERPRINT_COLUMNS, "bytes_after"]
_FINGERPRINT_SCHEMA = "doc_id long, row_key string, n_chars long, text_sha256 string, n_bytes long, fingerprint long"
_CHUNK_SCHEMA = "row_key string, bytes_after long, chunk binary"


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key`.

    Texts are compared, and `text_sha256` is computed, after removing ASCII whitespace; null and blank texts form one
    group. The row with the most code points is kept, with ties broken by smallest ID, nulls last. Identical rows are
    all counted, and exactly one row per group is marked `kept`.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        F.length(or_empty("text")).alias("n_chars"),
        to_utf8("text").alias("text"),
    )
    fingerprints = _compute_fingerprints(texts, chunk_bytes, prime).withColumn(
        "row", F.monotonically_increasing_id()
    )
    fingerprints = _resolve_hash_collisions(
        materialize(fingerprints, "fingerprints"), texts, chunk_bytes
    )
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"), *nulls_last("doc_id"), "row_key", "row"
    )
    grouped = with_group_aggregates(
        fingerprints,
        [*_FINGERPRINT_COLUMNS, "variant"],
        hash_salt("row"),
        F.min(sort_key).alias("best"),
        F.count("*").alias("size"),
    )
    return grouped.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def shifted_hash(chunk: bytes, bytes_after: int, prime: int = PRIME) -> int:
    """Return a chunk's contribution to the fingerprint of a text in which `bytes_after` bytes follow it."""
    return int.from_bytes(chunk) % prime * pow(256, bytes_after, prime) % prime


def _compute_fingerprints(texts: DataFrame, chunk_bytes: int, prime: int) -> DataFrame:
    """Fingerprint each text. Single-chunk texts are hashed map-side; chunks of longer texts are shuffled first."""

    def hash_document(
        doc_id: int | None, key: str, n_chars: int, text: bytes
    ) -> Iterator[tuple]:
        normalized = text.translate(None, WHITE_SPACE)
        fingerprint = (
            shifted_hash(normalized, 0, prime)
            if len(normalized) <= chunk_bytes
            else None
        )
        yield doc_id, key, n_chars, hashlib.sha256(normalized).hexdigest(), len(
            normalized
        ), fingerprint

    def hash_chunk(key: str, bytes_after: int, chunk: bytes) -> Iterator[tuple]:
        yield key, shifted_hash(chunk, bytes_after, prime)

    chunks = _explode_chunks(
        texts.filter(F.length("text") > chunk_bytes), chunk_bytes
    ).distinct()
    hash_sums = (
        flat_map(chunks, hash_chunk, "row_key string, term long")
        .groupBy("row_key")
        .agg(
            (F.sum(F.col("term").cast("decimal(28,0)")) % prime)
            .cast("long")
            .alias("composed")
        )
    )
    hashed = flat_map(texts, hash_document, _FINGERPRINT_SCHEMA).join(
        materialize(hash_sums, "composed-fingerprints"), "row_key", "left"
    )
    return hashed.withColumn("fingerprint", F.coalesce("fingerprint", "composed")).drop(
        "composed"
    )


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    return flat_map(
        texts.select("row_key", "text"),
        partial(_split_text, chunk_bytes=chunk_bytes),
        _CHUNK_SCHEMA,
    )


def _split_text(key: str, text: bytes, chunk_bytes: int) -> Iterator[tuple]:
    normalized = text.translate(None, WHITE_SPACE)
    for start in range(0, len(normalized), chunk_bytes):
        yield key, max(len(normalized) - start - chunk_bytes, 0), normalized[
            start : start + chunk_bytes
        ]


def _resolve_hash_collisions(
    fingerprints: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add a `variant` column that rows with the same fingerprint share if and only if their normalized bytes match.

    Chunks stream through an aggregate that deduplicates them by offset, so the comparison never needs a whole text in
    one task. Each task emits one copy of a chunk per offset, however many duplicates it reads.
    """
    with_sizes = with_group_aggregates(
        fingerprints, _FINGERPRINT_COLUMNS, hash_salt("row"), F.count("*").alias("size")
    )
    candidates = materialize(
        with_sizes.filter(F.col("size") > 1)
        .select("row_key", *_FINGERPRINT_COLUMNS)
        .distinct(),
        "suspects",
    )
    candidate_texts, _ = split_by_keys(texts, candidates.select("row_key"))
    chunks = _explode_chunks(candidate_texts, chunk_bytes).join(candidates, "row_key")
    distinct_counts = (
        chunks.select(*_CHUNK_KEY, "chunk").distinct().groupBy(*_CHUNK_KEY).count()
    )
    conflicts = materialize(
        distinct_counts.filter(F.col("count") > 1), "disputed-chunks"
    )
    if conflicts.isEmpty():
        return fingerprints.withColumn("variant", F.lit(""))
    chunk_label = F.min("row_key").alias("reading")
    labeled_chunks = with_group_aggregates(
        chunks.join(conflicts, _CHUNK_KEY, "left_semi"),
        [*_CHUNK_KEY, "chunk"],
        hash_salt("row_key"),
        chunk_label,
    )
    variant_key = F.to_json(
        F.sort_array(F.collect_set(F.struct("bytes_after", "reading")))
    ).alias("variant")
    variants = materialize(
        labeled_chunks.groupBy("row_key").agg(variant_key), "variants"
    )
    return fingerprints.join(variants, "row_key", "left").fillna({"variant": ""})
