"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.llm.exact_dedup import drop_exact_duplicates
from ledgerfold.llm.jaccard_join import drop_near_duplicates
from ledgerfold.llm.mixing import mix_documents
from ledgerfold.llm.parity_sketch import SimilarityConfig
from ledgerfold.llm.piece_encoding import encode_pieces
from ledgerfold.llm.quality import filter_by_quality
from ledgerfold.llm.queries import (
    PIECE_MODEL,
    TRAINING_MIX,
    fit_quality_model,
    read_table,
)
from ledgerfold.llm.tables import materialize
from ledgerfold.llm.tokenizer_files import get_tokenizer_path

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality model fitted on `labels`."""
    return filter_by_quality(docs, fit_quality_model(spark, docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_documents(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece IDs, validated by round-trip decoding."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
