"""Detect toxic passages as maximal scoring segments, and score each document by their statistical significance.

1. A token's weight is its log-odds ratio between toxic and clean examples under a Dirichlet prior (Monroe et al.,
   "Fightin' Words", 2008), shrunk to its significant part. A small per-token penalty gives neutral text a negative drift.
2. A linear scan finds all maximal scoring segments of a text, regardless of their position or the text's length.
3. In clean text of n tokens, K n exp(-lambda S) segments are expected to score at least S, so the top score follows a
   Gumbel distribution (Karlin and Altschul, 1990). This gives each segment a p-value. K and lambda are estimated from
   the clean examples.
4. A document's *evidence* is the sum of -ln p over its segments. In clean text, its distribution is independent of the
   text's length. A logistic function maps it to the probability that the document is toxic.

Steps 3 and 4 use leave-one-out weights, so each training example is scored as if it were an unseen document.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import is_run_start, run_indices, positions_in_run
from ledgerfold.llm.batches import iter_blocks, flatten_texts
from ledgerfold.llm.expressions import to_utf8
from ledgerfold.llm.parity_sketch import SimilarityConfig, Sketches
from ledgerfold.llm.segments import condense_scores, find_maximal_segments
from ledgerfold.llm.tables import bounded_sample, materialize, stored_for_now
from ledgerfold.llm.words import (
    WordIndex,
    build_byte_table,
    match_byte_table,
    split_byte_ranges,
)

BLOCK_BYTES = 4 << 20
MAX_TOKEN_LETTERS = 64
STEM_WILDCARD = "*"
# Weights are quantized to integer thousandths, so that sums do not depend on which texts share a block.
WEIGHT_UNIT = 0.001
# Number of smallest shingle hashes sampled per example. It is a near-duplicate if earlier examples have at least half.
SAMPLED_SHINGLES = 8

_TOKEN_BYTE_TABLE = build_byte_table(
    {value for value in range(256) if value > 127 or chr(value).isalnum()}
)
# UTF-8 lead bytes and sequence lengths of punctuation and symbols: U+0080-U+00BF, U+2000-U+2FFF and the emoji planes.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_TOKEN_DELIMITER_PATTERN = re.compile(
    rb"[^0-9A-Za-z\x80-\xFF]|[%b]" % bytes(_SYMBOL_LENGTH_BY_LEAD_BYTE)
)
# Indexed by `role`: the leave-one-out weights for clean and toxic examples, then the full weight for any other text.
_WEIGHT_COLUMNS = ("without_clean", "without_toxic", "weight")
_SCAN_SCHEMA = "doc_id long, role int, n_tokens long, segments array<struct<start: long, length: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Uses up to `max_examples` labelled documents and keeps up to `max_tokens` tokens.

    The prior adds `prior_count` pseudo-counts per token, split between toxic and clean in the overall proportions.
    Log-odds ratios are shrunk towards zero by `margin` standard errors. Tokens that shrink to zero pool their counts by
    stem, meaning their first `stem_letters` letters. `toll` is the per-token penalty.
    """

    max_examples: int = 500_000
    max_tokens: int = 100_000
    prior_count: float = 4.0
    margin: float = 2.5
    stem_letters: int = 5
    toll: float = 0.1


@dataclass(frozen=True)
class Lexicon:
    """The tokens that distinguish toxic from clean text. `entries` holds each `token` or wildcard stem and its weights."""

    entries: pa.Table
    training: TrainingConfig

    def scan(self, texts: DataFrame) -> DataFrame:
        """Find the maximal scoring `segments` of each `text`, using the `_WEIGHT_COLUMNS` entry indexed by its `role`."""
        entries_broadcast = texts.sparkSession.sparkContext.broadcast(self.entries)
        training = self.training

        def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(
                Lexicon(entries_broadcast.value, training)._scan_block,
                iter_blocks(batches, BLOCK_BYTES),
            )

        return texts.mapInArrow(scan_blocks, _SCAN_SCHEMA)

    def _scan_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Score tokens one byte range at a time, keeping only the condensed scores, then scan them all in one pass."""
        (data, bounds), roles = flatten_texts(block["text"]), block["role"].to_numpy()
        n_tokens = np.zeros(len(block), np.int64)
        condensed = [np.zeros((3, 0), np.int64)]
        for start, stop in split_byte_ranges(
            data, BLOCK_BYTES, _TOKEN_DELIMITER_PATTERN
        ):
            words, tokens = _tokenize(
                data[start:stop], bounds.clip(start, stop) - start
            )
            token_counts = np.diff(words.firsts)
            positions, scores = condense_scores(
                self._scores(tokens)[np.repeat(roles, token_counts), words.codes]
            )
            condensed.append(
                np.stack(
                    [
                        start + words.starts[positions],
                        start + words.ends[positions],
                        scores,
                    ]
                )
            )
            n_tokens += token_counts
        starts, ends, scores = np.concatenate(condensed, axis=1)

        start_indices, stop_indices, totals = find_maximal_segments(
            scores, np.searchsorted(starts, bounds)
        )
        starts = starts[start_indices]
        ends = ends[stop_indices - 1]
        segment_offsets = np.searchsorted(starts, bounds)
        fields = (
            starts - np.repeat(bounds[:-1], np.diff(segment_offsets)),
            ends - starts,
            totals * WEIGHT_UNIT,
        )
        segments = pa.StructArray.from_arrays(fields, ["start", "length", "score"])
        columns = {
            "n_tokens": n_tokens,
            "segments": pa.ListArray.from_arrays(
                segment_offsets.astype(np.int32), segments
            ),
        }
        return pa.record_batch(
            {"doc_id": block["doc_id"], "role": block["role"]} | columns
        )

    def _scores(self, tokens: pa.Array) -> np.ndarray:
        """Return one row per `_WEIGHT_COLUMNS` entry: each token's weight, falling back to its stem's, minus the penalty."""
        stems = pc.utf8_slice_codeunits(tokens, 0, self.training.stem_letters)
        lookup_keys = tokens, pc.binary_join_element_wise(stems, STEM_WILDCARD, "")
        entry_indices = pc.coalesce(
            *(pc.index_in(keys, self.entries["token"]) for keys in lookup_keys), -1
        ).to_numpy()
        weights = (
            np.stack(
                [
                    np.append(self.entries[name].to_numpy(), 0)
                    for name in _WEIGHT_COLUMNS
                ]
            )
            - self.training.toll
        )
        return np.rint(weights / WEIGHT_UNIT).astype(np.int32)[:, entry_indices]


@dataclass(frozen=True)
class CleanText:
    """Extreme value distribution for clean text: `rate` segments per token (K), with score `decay` rate (lambda)."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scanned: DataFrame) -> "CleanText":
        """Fit by maximum likelihood, smoothed with one pseudo-segment of score 1, the value true log-odds would give."""
        total_score = F.aggregate(
            "segments.score", F.lit(0.0), lambda acc, score: acc + score
        ).cast("decimal(18,3)")
        sums = scanned.agg(
            F.sum("n_tokens"), F.sum(F.size("segments")), F.sum(total_score)
        ).first()
        n_tokens, n_segments, score_sum = (float(value or 0) + 1 for value in sums)
        return cls(n_segments / n_tokens, n_segments / score_sum)

    def surprise(self, score: Column) -> Column:
        """Return -ln p that a clean text of `n_tokens` has a segment scoring at least `score`, even if p underflows."""
        normalized_score = self.decay * score - F.log(self.rate * F.col("n_tokens"))
        return F.when(normalized_score > 30, normalized_score).otherwise(
            -F.log(-F.expm1(-F.exp(-normalized_score)))
        )

    def evidence(self) -> Column:
        return F.aggregate(
            "segments.score", F.lit(0.0), lambda acc, score: acc + self.surprise(score)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that models a document's log-odds of being toxic as `intercept` + `slope` * ln(1 + evidence)."""

    lexicon: Lexicon
    clean_text: CleanText
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1. Conflicting labels resolve to 1.

        Null IDs, null labels and texts without words are ignored. Near-duplicates are reduced to one example, since
        they would otherwise make all their words look toxic. Without any toxic examples, every score is below 0.5.
        Each example is counted by a single task, which needs about twelve times the text's size in memory.
        """
        max_label = F.max(F.col("toxic").cast("boolean")).cast("int").alias("role")
        labels = (
            labels.select(F.col("doc_id").cast("long"), "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(max_label)
        )
        labelled = _select_utf8_texts(docs).join(
            F.broadcast(bounded_sample(labels, training.max_examples)), "doc_id"
        )
        with stored_for_now(labelled, "toxicity-examples") as examples:
            examples = examples.join(
                F.broadcast(
                    materialize(_deduplicate_example_ids(examples), "originals")
                ),
                "doc_id",
                "left_semi",
            )
            lexicon = Lexicon(
                _select_discriminative_tokens(examples, training), training
            )
            scanned = materialize(lexicon.scan(examples), "example-segments")
        clean_text = CleanText.fit(scanned.filter(F.col("role") == 0))
        evidence_bin = F.round(F.log1p(clean_text.evidence()), 2)
        histogram = (
            scanned.groupBy(evidence_bin)
            .agg(F.sum("role"), F.sum(1 - F.col("role")))
            .collect()
        )
        return cls(
            lexicon,
            clean_text,
            *_fit_platt_scaling(*np.array([(0.0, 0, 1), *sorted(histogram)]).T),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory for `load` to read. The `lexicon` is a Parquet table, for easy inspection."""
        spark.createDataFrame(self.lexicon.entries).coalesce(1).write.parquet(
            f"{folder}/lexicon"
        )
        params = {
            "training": asdict(self.lexicon.training),
            "clean_text": asdict(self.clean_text),
        }
        params |= {"intercept": self.intercept, "slope": self.slope}
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(params))).write.text(
            f"{folder}/calibration"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        params = json.loads(spark.read.text(f"{folder}/calibration").first().value)
        lexicon = Lexicon(
            spark.read.parquet(f"{folder}/lexicon").toArrow(),
            TrainingConfig(**params["training"]),
        )
        return cls(
            lexicon,
            CleanText(**params["clean_text"]),
            params["intercept"],
            params["slope"],
        )

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1), `evidence`, `n_tokens` and the significant `passages` for each row.

        Each passage has a `start` and `length` in UTF-8 bytes, a `score` and a `p_value`. Results depend only on the
        text and need no shuffle, so `docs` may be a streaming DataFrame. Null or empty texts get zero evidence and the
        lowest score. A very long text is scanned by a single task, which tokenizes `BLOCK_BYTES` at a time.
        """
        scanned = self.lexicon.scan(
            _select_utf8_texts(docs).withColumn(
                "role", F.lit(_WEIGHT_COLUMNS.index("weight"))
            )
        )
        passages = F.transform(
            "segments",
            lambda seg: seg.withField(
                "p_value", F.exp(-self.clean_text.surprise(seg.score))
            ),
        )
        odds_against = F.exp(-self.intercept - self.slope * F.log1p("evidence"))
        return scanned.withColumn("evidence", self.clean_text.evidence()).select(
            "doc_id",
            (1 / (1 + odds_against)).alias("score"),
            "evidence",
            "n_tokens",
            F.filter(passages, lambda passage: passage.p_value <= significance).alias(
                "passages"
            ),
        )


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8(F.make_valid_utf8("text")).alias("text")
    )


def _tokenize(data: np.ndarray, bounds: np.ndarray) -> tuple[WordIndex, pa.Array]:
    """Return an index of the alphanumeric tokens in the texts delimited by `bounds`, and the distinct tokens lowercased."""
    text = data.tobytes()
    in_token = match_byte_table(text, _TOKEN_BYTE_TABLE).copy()
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    words = WordIndex(text, bounds, in_token)
    return words, pc.utf8_lower(words.distinct.cast(pa.string()))


def _deduplicate_example_ids(examples: DataFrame) -> DataFrame:
    """Return the IDs of the examples that, within their label, are the first to contain most of their sampled shingles."""

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_BYTES):
            sketches = Sketches(*flatten_texts(block["text"]), SimilarityConfig())
            sampled = np.flatnonzero(
                positions_in_run(sketches.sizes) < SAMPLED_SHINGLES
            )
            doc_indices = run_indices(sketches.sizes)[sampled]
            columns = {
                "shingle": sketches.bits[sampled],
                "drawn": np.minimum(sketches.sizes, SAMPLED_SHINGLES)[doc_indices],
            }
            yield pa.record_batch(
                {name: block[name].take(doc_indices) for name in ("doc_id", "role")}
                | columns
            )

    shingles = examples.mapInArrow(
        sample_shingles, "doc_id long, role int, shingle long, drawn long"
    )
    first_seen = shingles.groupBy("role", "shingle").agg(
        F.min(F.struct("doc_id", "drawn")).alias("first")
    )
    return (
        first_seen.groupBy("first")
        .count()
        .filter(2 * F.col("count") > F.col("first.drawn"))
        .select("first.doc_id")
    )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's document frequency among the clean and the toxic examples of each block."""
    for block in iter_blocks(batches, BLOCK_BYTES):
        words, tokens = _tokenize(*flatten_texts(block["text"]))
        tokens = tokens.dictionary_encode()
        pairs = np.sort(
            run_indices(np.diff(words.firsts)) << 32
            | tokens.indices.to_numpy()[words.codes]
        )
        doc_indices, token_ids = np.divmod(pairs[is_run_start(pairs)], 1 << 32)
        counts = np.bincount(
            2 * token_ids + block["role"].to_numpy()[doc_indices],
            minlength=2 * len(tokens.dictionary),
        )
        yield pa.record_batch(
            {"token": tokens.dictionary, "clean": counts[::2], "toxic": counts[1::2]}
        )


def _select_discriminative_tokens(
    examples: DataFrame, training: TrainingConfig
) -> pa.Table:
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = (
        examples.mapInArrow(_count_examples, "token string, clean long, toxic long")
        .groupBy("token")
        .agg(*sums)
    )
    with stored_for_now(counts, "token-examples") as counts:
        vocab_size, *class_totals = (
            value or 0 for value in counts.agg(F.count("*"), *sums).first()
        )
        priors = [
            training.prior_count * (total + 1) / (sum(class_totals) + 2)
            for total in class_totals
        ]

        def compute_weight(clean: Column, toxic: Column) -> Column:
            smoothed = [
                F.greatest(count, F.lit(0)) + prior
                for count, prior in zip((clean, toxic), priors)
            ]
            odds = [
                count / (total + prior * (vocab_size + 1) - count)
                for count, total, prior in zip(smoothed, class_totals, priors)
            ]
            log_odds_ratio = F.log(odds[1] / odds[0])
            std_error = F.sqrt(1 / smoothed[0] + 1 / smoothed[1])
            return F.signum(log_odds_ratio) * F.greatest(
                F.abs(log_odds_ratio) - training.margin * std_error, F.lit(0.0)
            )

        clean = F.col("clean")
        toxic = F.col("toxic")
        token = F.col("token")
        keep_unstemmed = (compute_weight(clean, toxic) != 0) & (
            F.length(token) <= MAX_TOKEN_LETTERS
        )
        stem = F.concat(
            F.substring(token, 1, training.stem_letters), F.lit(STEM_WILDCARD)
        )
        pooled = counts.groupBy(
            F.when(keep_unstemmed, token).otherwise(stem).alias("token")
        ).agg(*sums)
        weights = (
            compute_weight(clean - 1, toxic),
            compute_weight(clean, toxic - 1),
            compute_weight(clean, toxic),
        )
        significant = pooled.withColumns(dict(zip(_WEIGHT_COLUMNS, weights))).filter(
            F.greatest(*map(F.abs, _WEIGHT_COLUMNS)) > 0
        )
        top_tokens = significant.orderBy(
            F.desc(F.abs("weight") * (clean + toxic)), "token"
        ).limit(training.max_tokens)
        return top_tokens.select("token", *_WEIGHT_COLUMNS).toArrow()


def _fit_platt_scaling(
    evidence_bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. Platt's soft targets keep them finite for separable classes."""
    bin_counts = toxic + clean
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    features = np.stack([np.ones_like(evidence_bins), evidence_bins])
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = features * (
            bin_counts * probabilities * (1 - probabilities)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (targets - bin_counts * probabilities)
        )
        coefficients += step / max(1, np.abs(step).max())
    if coefficients[1] <= 0:
        return float(np.log(targets.sum() / (bin_counts - targets).sum())), 0.0
    return float(coefficients[0]), float(coefficients[1])
