"""Predefined corpus queries over a directory containing `documents`, `labels` and `pages` as `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.collocations import CollocationConfig, mine_collocations
from ledgerfold.llm.exact_dedup import find_exact_duplicates
from ledgerfold.llm.jaccard_join import find_near_duplicates
from ledgerfold.llm.katz import KatzModel
from ledgerfold.llm.mixing import MixConfig, plan_mix
from ledgerfold.llm.numbered_corpus import Corpus
from ledgerfold.llm.parity_sketch import SimilarityConfig
from ledgerfold.llm.piece_encoding import encode_pieces
from ledgerfold.llm.quality import LikelihoodRatio, evaluate_quality
from ledgerfold.llm.repeats import remove_repeats
from ledgerfold.llm.token_counts import count_tokens
from ledgerfold.llm.tokenizer_files import get_tokenizer_path
from ledgerfold.llm.toxicity import ToxicityModel
from ledgerfold.llm.url_filter import SiteRule, classify_urls, mine_rules
from ledgerfold.llm.warc import index_pages, read_warc, write_warc
from ledgerfold.workspace import new_temp_path

SITE_RULES = (
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=90)
FOLDS, HELD_OUT_FOLD = 7, 2
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
COLLOCATION_CONFIG = CollocationConfig(min_count=30, max_words=4, fragment_percent=80)
PHRASES_PER_LANGUAGE = 2000
LABEL_FOLDS, HELD_OUT_LABELS = 5, 0


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of a row's `doc_id` assigns it to `fold`. Rows with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labels by `doc_id`: `unwanted` is true if any label is low quality or toxic, null if inconclusive."""
    unwanted = (F.col("quality") == 0) | F.col("toxic").eqNullSafe(1)
    return (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(unwanted).alias("unwanted"))
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LikelihoodRatio:
    """Fit a likelihood ratio model on `docs`, using those labelled as acceptable as the trusted set."""
    return LikelihoodRatio.fit(
        docs, load_review_labels(spark, data_dir).filter(~F.col("unwanted"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labels joined on page ID."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_pages = pages.join(
        load_review_labels(spark, data_dir), F.col("page_id") == F.col("doc_id")
    )
    return classify_urls(pages, mine_rules(labelled_pages), SITE_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
        TRAINING_MIX,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, its score against the trusted set, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(docs, fit_quality_model(spark, docs, data_dir))
    return quality_df.select("doc_id", *metric_columns, "base_failed", "kept", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained with one of seven folds held out."""
    corpus = Corpus.of(
        read_table(spark, data_dir, "documents"), trains=~in_fold(HELD_OUT_FOLD, FOLDS)
    )
    scores = (
        KatzModel.fit(corpus).score(corpus).withColumn("held_out", ~F.col("trains"))
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after deduplicating passages of 100+ bytes to their first occurrence."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as a sampled sequence of SentencePiece IDs and report whether the text round-trips."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory, then read them back and index the records."""
    files = write_warc(
        read_table(spark, data_dir, "pages"), new_temp_path(spark, "warc")
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return index_pages(read_warc(files)).select(*columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates (Jaccard >= 0.9 on three-word shingles)."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those with at least 30 occurrences."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"),
        COLLOCATION_CONFIG,
        PHRASES_PER_LANGUAGE,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, training with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(HELD_OUT_LABELS, LABEL_FOLDS)
    scores = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence", "passages"
    )
