"""Exact token counts. Very large documents are split into overlapping chunks and encoded in parallel.

Each chunk is encoded with some context from its neighbours on both sides. Adjacent chunks are spliced at a *stable*
token boundary: the tokenizer cannot merge across it, it is too far from either chunk's edge to be affected by it, and
both chunks find it at the same offset and agree on the tokens from there to the last such boundary in the overlap.
Tokens before the boundary come from the left chunk, and tokens after it from the right one. If an overlap has no stable
boundary, for example inside a very long word, the document is retried with wider overlaps, ultimately as a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.batches import iter_blocks, flat_map, map_rows
from ledgerfold.llm.encoders import (
    ENCODERS,
    Encoding,
    JsonEncoder,
    SentencePieceEncoder,
)
from ledgerfold.llm.expressions import or_empty
from ledgerfold.llm.tables import materialize, stored_for_now
from ledgerfold.llm.tokenizer_files import read_tokenizer_file

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 16
BLOCK_BYTES = 8 << 20

TokenizerLoader = Callable[[], JsonEncoder | SentencePieceEncoder]

_CHUNK_SCHEMA = (
    "row long, start long, stop long, lead long, is_last boolean, text string"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using a `.json` or `.model` tokenizer file.

    The count matches the tokenizer library's for the whole text, without added special tokens, truncation or padding.
    A null text has 0 bytes and 0 tokens. Rows are counted independently, regardless of their IDs.
    """
    encoder_cls = ENCODERS.get(PurePath(tokenizer_path).suffix)
    if encoder_cls is None or min(chunk_chars, overlap_chars) < 1:
        raise ValueError(
            f"Give a tokenizer file that ends in {' or '.join(ENCODERS)}, and positive sizes"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path)
    )

    def load_tokenizer() -> JsonEncoder | SentencePieceEncoder:
        return encoder_cls(tokenizer_broadcast.value)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for block in iter_blocks(batches, BLOCK_BYTES):
            tokenizer = tokenizer or load_tokenizer()
            yield block.drop_columns("text").append_column(
                "n_tokens", pa.array(tokenizer.count(block["text"]))
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        F.make_valid_utf8(or_empty("text")).cast("binary").alias("text"),
    )
    is_large = F.col("n_bytes") > chunk_chars
    small_text_counts = texts.filter(~is_large).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    with stored_for_now(
        texts.filter(is_large).withColumn("row", F.monotonically_increasing_id()),
        "huge-texts",
    ) as large_texts:
        return small_text_counts.unionByName(
            _count_in_chunks(large_texts, load_tokenizer, chunk_chars, overlap_chars)
        )


def _count_in_chunks(
    texts: DataFrame, load: TokenizerLoader, chunk_chars: int, overlap: int
) -> DataFrame:
    split = partial(
        _split_into_chunks, chunk_chars=max(chunk_chars, 4 * overlap), overlap=overlap
    )
    chunks = flat_map(texts.select("row", "text"), split, _CHUNK_SCHEMA).repartition(
        "row", "start"
    )
    encode = partial(_encode_chunks, load=load, overlap=overlap)
    chunk_counts = map_rows(
        chunks, encode, "row long, start long, head string, tail string, n_tokens long"
    )
    previous_tail = F.lag("tail", default="").over(
        Window.partitionBy("row").orderBy("start")
    )
    totals = (
        chunk_counts.withColumn(
            "aligned", F.coalesce(F.col("head") == previous_tail, F.lit(False))
        )
        .groupBy("row")
        .agg(F.when(F.bool_and("aligned"), F.sum("n_tokens")).alias("n_tokens"))
    )
    counts = materialize(texts.drop("text").join(totals, "row"), "chunked-counts")
    succeeded = counts.dropna(subset="n_tokens").drop("row")
    failed = counts.filter(F.isnull("n_tokens")).select("row")
    if failed.isEmpty():
        return succeeded
    return succeeded.unionByName(
        _count_in_chunks(
            texts.join(failed, "row"),
            load,
            chunk_chars,
            overlap * OVERLAP_GROWTH_FACTOR,
        )
    )


def _split_into_chunks(
    row: int, encoded: bytes, chunk_chars: int, overlap: int
) -> Iterator[tuple]:
    """Yield overlapping chunks of a text. A remainder no longer than the overlap is merged into the last chunk."""
    text = encoded.decode()
    starts = range(0, max(len(text) - overlap, 1), chunk_chars)
    for start in starts:
        stop = start + chunk_chars
        left_overlap = min(start, overlap)
        yield row, start, stop, left_overlap, start == starts[-1], text[
            start - left_overlap : stop + overlap
        ]


def _encode_chunks(
    chunks: Iterator[tuple], load: TokenizerLoader, overlap: int
) -> Iterator[tuple]:
    tokenizer = None
    for row, start, stop, left_overlap, is_last, text in chunks:
        tokenizer = tokenizer or load()
        encoding = tokenizer.encode(text)
        radius = overlap - tokenizer.reach
        head, start_token = (
            _find_splice_point(encoding, left_overlap, radius) if start else ("", 0)
        )
        tail, end_token = (
            ("", len(encoding.ids))
            if is_last
            else _find_splice_point(encoding, left_overlap + stop - start, radius)
        )
        yield row, start, head, tail, end_token - start_token


def _find_splice_point(
    encoding: Encoding, split_offset: int, radius: int
) -> tuple[str | None, int]:
    """Return the overlap fingerprint that the adjacent chunk must match, and the token index at which to splice."""
    stable_offsets = [
        offset
        for offset in range(split_offset - radius, split_offset + radius)
        if offset in encoding.boundaries
    ]
    if not stable_offsets:
        return None, 0
    first_token = encoding.boundaries[stable_offsets[0]]
    last_token = encoding.boundaries[stable_offsets[-1]]
    return (
        f"{stable_offsets[0] - split_offset}/{hash(tuple(encoding.ids[first_token:last_token]))}",
        first_token,
    )
