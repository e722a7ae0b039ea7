"""Quality rules: repetition measures, and a likelihood ratio between trusted text and the raw corpus.

Words and word pairs are hashed into buckets, and two multinomials over the buckets are counted: one on the trusted
documents, one on all (as in Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A
document's score is the mean log ratio of its n-grams. Everything runs in the JVM, and no text is shuffled.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.expressions import WORD_PATTERN, let, or_empty, split_words
from ledgerfold.llm.tables import bounded_sample

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
# Log ratios are kept as whole numbers of this many parts, so that scores are exact sums.
FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class QualityRules:
    """A document goes if it has too few words, too many of them in repeated windows, or a score below `min_score`.

    A score of 0 says that trusted text and the raw corpus explain the document equally well. As most of a corpus is
    sound, sound documents scatter around 0, and the threshold lies below it.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.2


@dataclass(frozen=True)
class LikelihoodRatio:
    """For each bucket, the natural log of its probability in trusted text over that in the corpus, in `PARTS`."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 4.0,
        max_trusted: int = 500_000,
    ) -> "LikelihoodRatio":
        """Count all of `docs` as the raw corpus, and those whose `doc_id` is in `trusted` as the target.

        At most `max_trusted` IDs are used, which bounds their broadcast. Each target bucket gets `smoothing` extra
        counts and each raw bucket the same share of its total, so a bucket without evidence has the ratio 1. Without
        trusted text, all have.
        """
        ids = bounded_sample(trusted.select("doc_id").dropna().distinct(), max_trusted)
        marked = docs.select("doc_id", "text").join(
            F.broadcast(ids.withColumn("trusted", F.lit(1))), "doc_id", "left"
        )
        grams = marked.select(
            "trusted",
            F.explode(let(_hashes(split_words("text")), _ngrams)).alias("gram"),
        )
        counts = (
            grams.groupBy(_bucket(F.col("gram"), buckets))
            .agg(F.count("trusted"), F.count("*"))
            .collect()
        )
        trusted_share = sum(row[1] for row in counts) / max(
            sum(row[2] for row in counts), 1
        )
        log_ratios = [0] * buckets
        for bucket, target, raw in counts:
            log_ratios[bucket] = round(
                FIXED_POINT_SCALE
                * math.log((target + smoothing) / (raw * trusted_share + smoothing))
            )
        return cls(tuple(log_ratios))

    def score(self, grams: Column) -> Column:
        """The mean log ratio of an array of hashed n-grams; 0 for an empty one."""
        table = F.from_json(
            F.lit(json.dumps(self.log_ratios, separators=(",", ":"))), "array<long>"
        )
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            grams,
            zero,
            lambda so_far, gram: so_far + table[_bucket(gram, len(self.log_ratios))],
        )
        return total / F.greatest(F.size(grams), F.lit(1)) / FIXED_POINT_SCALE


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row: `doc_id`, the measures, `score`, `base_failed` (by the measures alone) and `kept`.

    The measures are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that equal an earlier one)
    and `n_repeat_words` (words within a five-word window that occurs twice or more). A null or blank text has zeros
    throughout and fails as too short. Each row is judged on its own text, whatever its ID. A long text is judged whole
    by one task, which takes some thirty times its bytes.
    """
    return _judged(docs, F.col("doc_id"), model, rules).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    return _judged(docs, F.struct("*"), model, rules).filter("kept").select("carried.*")


def _judged(
    docs: DataFrame, carried: Column, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    text = or_empty("text")

    def measures(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": let(_hash_windows(hashes), _count_words_in_repeats),
        }
        score = let(_ngrams(hashes), model.score).alias("score")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), score
        )

    # Behind a generator, the measures are not computed again for each column and filter that uses them.
    measured = let(
        split_words(text),
        lambda words: let(_hashes(words), lambda hashes: measures(words, hashes)),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        docs.select(carried.alias("carried"), F.inline(F.array(measured)))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= rules.min_score))
    )


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_windows(hashes: Column, width: int = WINDOW_WORDS) -> Column:
    """A 64-bit hash of each run of `width` words."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
    return F.transform(
        starts,
        lambda first, at: F.xxhash64(
            first, *(hashes[at + step] for step in range(1, width))
        ),
    )


def _ngrams(hashes: Column) -> Column:
    return F.concat(hashes, _hash_windows(hashes, 2))


def _bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(windows: Column) -> Column:
    """Sorting brings equal windows together, so that a long text costs n log n."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry.window == F.get(ordered, at - 1).window) | (
                entry.window == F.get(ordered, at + 1).window
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda so_far, words: so_far + words)

    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )
