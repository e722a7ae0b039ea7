"""Group spelling variants in a corpus: a rare word is a variant of a much more frequent word at edit distance 1.

Near pairs are found with an asymmetric chunk join (Qin et al., "Efficient Exact Edit Similarity Query Processing with
the Asymmetric Signature Scheme", 2011). The shorter word of a pair emits its two halves as *chunks*, and the other word
emits positional *grams*. A single edit affects only one chunk, so the other matches a gram shifted by at most one
position. The shift equals the length difference, so grams that cannot match any chunk are never generated.

The half that may contain the edit is the *window*. A common prefix or suffix would pair up thousands of words, so
oversized buckets are split again: the window is halved, and the unedited half becomes part of the chunk. A bucket is
joined only once it is small or its window is a single letter, in which case the alphabet bounds its size. Everything
runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.llm.expressions import ascii_lower, or_empty
from ledgerfold.llm.tables import materialize
from ledgerfold.operators.skew import prepare_for_skew_join

# ASCII letters in both cases, plus the upper range of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
BUCKET_WORDS = 48
# Spark's Levenshtein distance takes quadratic time, so wider windows are split even if their bucket is small.
WINDOW_LETTERS = 1024

_BUCKET_KEY = ["chunk", "start", "width"]


@dataclass(frozen=True)
class GroupingConfig:
    """Thresholds for grouping spelling variants.

    A word needs at least `min_length` code points and `min_count` occurrences. A canonical form must be at least
    `dominance` times as frequent as its variant.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2:
            raise ValueError(
                f"{self} needs words that are not empty, and forms that are more frequent than variants"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 letters, with A-Z lowercased.

    Null texts yield no words, and duplicate rows are all counted. Each text is processed by a single task, which needs
    roughly ten times the text's size in memory.
    """
    raw_word = F.explode(
        F.regexp_extract_all(
            or_empty("text"), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
        )
    ).alias("word")
    lowercased = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(ascii_lower("word"))
    return docs.select("doc_id", raw_word).withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame, config: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Aggregate `word` occurrences into one row per distinct word, with `form`, `root`, `n`, `n_near` and `form_n`.

    `n` is the word's count and `n_near` its number of neighbours at edit distance 1. `form` is the most frequent
    neighbour (ties broken by code point order) if it meets the `dominance` threshold, and null otherwise. `root` is
    reached by following `form` transitively. Null words are ignored.
    """
    counts = (
        occurrences.filter(F.length("word") >= config.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(counts.filter(F.col("n") >= config.min_count), "words")
    symmetric_pairs = explode_tuples(
        map(F.col, ("word", "other", "other_n")), map(F.col, ("other", "word", "n"))
    )
    neighbours = (
        find_near_pairs(words)
        .select(symmetric_pairs.alias("word", "form", "form_n"))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best"),
        )
    )
    dominant = F.when(
        F.col("best.form_n") >= config.dominance * F.col("n"), F.col("best")
    )
    forms = words.join(neighbours, "word", "left").select(
        "word",
        dominant["form"].alias("form"),
        F.coalesce(dominant["form"], "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        dominant["form_n"].alias("form_n"),
    )
    return _resolve_roots(materialize(forms, "word-forms"), config)


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` once for each pair of distinct words at edit distance 1."""
    entries = _build_candidate_buckets(words).withColumn(
        "window", _window(F.col("shift"))
    )
    chunks = entries.filter(F.col("shift") == 0).drop("shift")
    grams = entries.withColumnsRenamed(
        {"word": "other", "n": "other_n", "window": "other_window"}
    )
    # A letter inserted at a chunk boundary, or next to an identical letter, leaves several chunks matching. To avoid
    # duplicates, only the window that contains the first mismatch emits the pair.
    has_first_mismatch = _is_last_window() | (
        F.col("window") != F.left("other_window", "width")
    )
    is_canonical = F.when(
        F.col("shift") == 0, F.col("window") < F.col("other_window")
    ).otherwise(has_first_mismatch)
    verified = chunks.join(grams, _BUCKET_KEY).filter(
        is_canonical & (F.levenshtein("window", "other_window", 1) == 1)
    )
    return verified.select("word", "n", "other", "other_n")


def _window(shift: Column | int) -> Column:
    return F.substr("word", F.col("start") + 1, F.col("width") + shift)


def _is_last_window() -> Column:
    return F.col("start") == F.length("chunk")


def _split_windows(entries: DataFrame) -> DataFrame:
    """Emit one row per half of each word's window, with the text outside that half as its `chunk`.

    A row with `shift` 0 is both a chunk and the gram for words of equal length. With `shift` 1, it is the gram for
    words that are one letter shorter.
    """
    start = F.col("start")
    width = F.col("width")
    half = F.shiftright("width", 1)
    halves = explode_tuples((start, half), (start + half, width - half)).alias(
        "start", "width"
    )
    chunk = F.concat(
        F.left("word", start), F.substr("word", start + width + F.col("shift") + 1)
    )
    return entries.select("word", "n", "shift", halves).withColumn("chunk", chunk)


def _build_candidate_buckets(words: DataFrame) -> DataFrame:
    """Return the chunks and grams of all buckets that may contain a pair, repeatedly splitting oversized buckets."""
    pending = words.select("word", "n", F.explode(F.lit([0, 1])).alias("shift"))
    pending = pending.withColumns(
        {"start": F.lit(0), "width": F.length("word") - F.col("shift")}
    )
    size, width = F.count("*"), F.col("width")
    has_pairs = (
        (size > 1)
        & (F.min("shift") == 0)
        & (_is_last_window() | (F.min(_window(0)) != F.max(_window(0))))
    )
    is_oversized = (size > BUCKET_WORDS) & (width > 1) | (width > WINDOW_LETTERS)
    finished = []
    while not (finished and pending.isEmpty()):
        entries = _split_windows(pending)
        buckets = (
            entries.groupBy(_BUCKET_KEY)
            .agg(F.when(has_pairs, is_oversized).alias("crowded"))
            .dropna()
        )
        flagged = materialize(
            entries.join(prepare_for_skew_join(buckets), _BUCKET_KEY), "word-chunks"
        )
        finished.append(flagged.filter(~F.col("crowded")).drop("crowded"))
        pending = flagged.filter("crowded")
    return reduce(DataFrame.union, finished)


def _resolve_roots(forms: DataFrame, config: GroupingConfig) -> DataFrame:
    """Resolve each word's root by pointer jumping, where every self-join doubles the number of hops followed.

    Each hop multiplies the word count by at least `dominance`, so the range of counts bounds the chain length.
    """
    min_count, max_count = (
        forms.filter(F.isnotnull("form")).agg(F.min("n"), F.max("form_n")).first()
    )
    hops = 1
    while (
        max_count is not None
        and min_count * config.dominance ** (hops + 1) <= max_count
    ):
        next_roots = forms.filter(F.isnotnull("form")).select(
            F.col("word").alias("root"), F.col("root").alias("beyond")
        )
        updated = forms.join(next_roots, "root", "left").withColumn(
            "root", F.coalesce("beyond", "root")
        )
        forms = materialize(updated.select(forms.columns), "word-forms")
        hops = 2 * hops
    return forms
