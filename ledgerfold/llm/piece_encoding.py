"""SentencePiece encoding with sampled segmentations, and its exact inverse. Neither requires a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.batches import iter_blocks
from ledgerfold.llm.expressions import to_utf8
from ledgerfold.llm.lattice import Pieces
from ledgerfold.llm.tokenizer_files import read_tokenizer_file

BLOCK_BYTES = 3 << 20


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 1.0,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Return each row's `doc_id`, sampled `piece_ids`, `n_pieces` and `lossless` (whether the IDs decode to the text).

    Randomness is derived from `seed`, the row's `key` and the byte offset, so results are deterministic across retries,
    reruns and partitionings. Rows with the same text and the same key (including null) get the same pieces. Use a
    different `seed` for each epoch. A larger `alpha` samples the most likely segmentation more often. Null or empty
    texts produce no pieces. Long texts are processed in chunks, so they need little more memory than their piece IDs.
    """
    model_broadcast = _broadcast_pieces(docs, model_path, alpha)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(**model_broadcast.value)
        for block in iter_blocks(batches, BLOCK_BYTES):
            ids = pieces.sample(block["text"], block["seed"].to_numpy())
            lossless = pc.equal(pieces.spell(ids), block["text"].cast(pa.binary()))
            columns = {
                "piece_ids": ids,
                "n_pieces": ids.value_lengths().cast(pa.int64()),
                "lossless": lossless,
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    row_seed = F.xxhash64(F.lit(seed), key).alias("seed")
    texts = docs.select(
        F.col("doc_id").cast("long"), row_seed, to_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `piece_ids`.

    Null lists, null IDs and control pieces produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    model_broadcast = _broadcast_pieces(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(**model_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pieces.spell(batch["piece_ids"])}
            )

    decoded = encoded.select(F.col("doc_id").cast("long"), "piece_ids").mapInArrow(
        decode, "doc_id long, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _broadcast_pieces(df: DataFrame, model_path: str, alpha: float = 1.0) -> Broadcast:
    """Broadcast the model's fields as a dict, since executors without this package cannot unpickle a `Pieces`."""
    return df.sparkSession.sparkContext.broadcast(
        vars(Pieces.parse(read_tokenizer_file(model_path), alpha))
    )
