"""Encode documents as blocks of word IDs for language model training and scoring."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import lookup_indices, scale_hashes, merge_counts, hash_words
from ledgerfold.llm.batches import iter_blocks, flatten_texts
from ledgerfold.llm.expressions import to_utf8
from ledgerfold.llm.shards import (
    Outbox,
    Shards,
    apply_by_shard,
    map_shards,
    message_schema,
    to_records,
    build_replies,
    estimate_num_shards,
)
from ledgerfold.llm.tables import delete_table, materialize

BLOCK_BYTES = 8 << 20
# Word hash of the end-of-document token, which is also the context for the next document's first word.
END_TOKEN = 0

# Exceeds the number of blocks any task can have. Prime, so that the tasks' first blocks fall into different waves.
_BLOCKS_PER_TASK = 1_000_003
_BLOCK_TYPES = {
    "doc_id": "long",
    "has_id": "boolean",
    "trains": "boolean",
    "lengths": "int",
    "codes": "int",
    "words": "long",
}


@dataclass(frozen=True)
class Vocabulary:
    """Maps each `word` (a 64-bit hash) to an ID, its `number`. Frequent words get small IDs, and 0 is never assigned."""

    words: Shards
    n_shards: int
    number_type: str

    def outbox(self, words: np.ndarray) -> Outbox:
        return Outbox({"word": words}, words, scale_hashes(words, self.n_shards))


@dataclass(frozen=True)
class Corpus:
    """A tokenized corpus: stored `blocks` of whole documents and a table of block IDs (`numbers`).

    A text's tokens are its words, with A to Z lowercased, plus an end token, so a null or blank text has one token.
    Each block stores its documents' `lengths` and their dictionary-encoded tokens: `codes` index into `words`, the IDs
    of the block's distinct words. A text is never split across blocks, and its task needs about 20x its size in memory.
    """

    blocks: Shards
    numbers: DataFrame
    vocabulary: Vocabulary
    n_tokens: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        trains: Column | bool = True,
        vocabulary: Vocabulary | None = None,
    ) -> "Corpus":
        """Build a corpus from `docs`, marking rows where `trains` is true as training data.

        To score it with a model trained on another corpus, pass that corpus's `vocabulary`.
        """
        spark = docs.sparkSession
        trains = F.coalesce(F.lit(trains), F.lit(False)).alias("trains")
        texts = docs.select(
            F.col("doc_id").cast("long"), trains, to_utf8("text").alias("text")
        )
        hashed = Shards.new(
            spark, "hashed-blocks", "codes", "words", **_BLOCK_TYPES, sizes="long"
        )
        hashed.add(texts.mapInArrow(partial(_tokenize_batches, hashed), hashed.schema))
        block_ids = materialize(
            hashed.table(spark).select("shard", "sizes").hint("rebalance"),
            "block-numbers",
        )
        n_tokens, n_words = (
            size or 0
            for size in block_ids.agg(
                *(F.sum(F.col("sizes")[i]) for i in (0, 1))
            ).first()
        )
        vocabulary = vocabulary or _build_vocabulary(hashed, block_ids, n_words)
        blocks = Shards.new(
            spark,
            "numbered-blocks",
            "codes",
            "words",
            **_BLOCK_TYPES | {"words": vocabulary.number_type},
        )
        request_types = {"word": "long"}
        reply_types = {"words": vocabulary.number_type}

        def request_ids(block_id: int) -> pa.RecordBatch:
            return vocabulary.outbox(hashed.read(block_id, "words")["words"]).rows(
                block_id, request_types
            )

        def lookup_ids(
            shard: int, chunks: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            vocab_shard = vocabulary.words.read(shard)
            for requests in chunks:
                indices = lookup_indices(
                    vocab_shard["word"], to_records(requests, request_types)["word"]
                )
                yield build_replies(
                    requests,
                    {"words": np.append(vocab_shard["number"], 0)[indices]},
                    reply_types,
                )

        def encode_block(
            block_id: int, replies: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            block = hashed.read(block_id)
            yield blocks.row(
                block_id,
                block | vocabulary.outbox(block["words"]).answers(replies, reply_types),
            )

        replies = apply_by_shard(
            map_shards(block_ids, request_ids, message_schema(request_types)),
            lookup_ids,
            message_schema(reply_types),
        )
        blocks.add(apply_by_shard(replies, encode_block, blocks.schema))
        delete_table(hashed.folder)
        return cls(blocks, block_ids, vocabulary, n_tokens)


def _tokenize_batches(
    hashed: Shards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, texts in enumerate(iter_blocks(batches, BLOCK_BYTES), first_block_id):
        hashes, n_words = hash_words(*flatten_texts(texts["text"]))
        codes, words = pd.factorize(np.insert(hashes, np.cumsum(n_words), END_TOKEN))
        columns = (
            texts["doc_id"].fill_null(0),
            texts["doc_id"].is_valid(),
            texts["trains"],
            n_words + 1,
            codes,
            words,
        )
        yield hashed.row(
            block_id,
            dict(zip(_BLOCK_TYPES, columns)) | {"sizes": [len(codes), len(words)]},
        )


def _build_vocabulary(hashed: Shards, block_ids: DataFrame, n_words: int) -> Vocabulary:
    """Assign word IDs by ranking words by frequency within each shard and interleaving the ranks across shards."""
    spark = block_ids.sparkSession
    count_types = {"word": "long", "count": "int"}
    words = Shards.new(spark, "vocabulary", word="long", number="long")
    vocabulary = Vocabulary(words, estimate_num_shards(spark, n_words), "long")

    def emit_counts(block_id: int) -> pa.RecordBatch:
        block = hashed.read(block_id, "codes", "words")
        outbox = vocabulary.outbox(block["words"])
        return outbox.rows(
            block_id, count_types, count=np.bincount(block["codes"])[outbox.sent]
        )

    def assign_ids(shard: int, chunks: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        word_counts = merge_counts(to_records(chunk, count_types) for chunk in chunks)
        ranked = word_counts["word"][np.argsort(-word_counts["count"], kind="stable")]
        yield words.row(
            shard,
            {
                "word": ranked,
                "number": np.arange(len(ranked)) * vocabulary.n_shards + shard + 1,
            },
        )

    words.add(
        apply_by_shard(
            map_shards(block_ids, emit_counts, message_schema(count_types)),
            assign_ids,
            words.schema,
        )
    )
    max_id = words.table(spark).agg(F.max(F.array_max("number"))).first()[0] or 0
    return replace(vocabulary, number_type="int") if max_id < 2**31 else vocabulary
