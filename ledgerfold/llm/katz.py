"""Score documents with a Katz backoff n-gram model trained on the corpus itself.

The model follows Katz, "Estimation of Probabilities from Sparse Data" (1987). A seen n-gram hw has the probability
c*(hw) / c(h), where c* is its Good-Turing discounted count. An unseen one has the probability of w given the shorter
context h', times a backoff weight that assigns exactly the leftover probability mass to the unseen words:

    weight(h) = (1 - sum of P(w | h) over seen w) / (1 - sum of P(w | h') over seen w)

Each order has a counts table and a weights table, both partitioned by context, so that a shard can sum locally over the
words that follow its contexts. A skewed context is *split*: its n-grams are distributed across all shards, and Spark
aggregates the partial sums. Each block of documents looks up its n-grams by sending requests to the shards.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm import shards
from ledgerfold.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    run_indices,
    lookup_indices,
    scale_hashes,
    scramble,
    merge_counts,
)
from ledgerfold.llm.numbered_corpus import Corpus, Vocabulary
from ledgerfold.llm.shards import (
    Outbox,
    Records,
    Shards,
    ColumnTypes,
    apply_by_shard,
    map_shards,
    split_into_waves,
    message_schema,
    to_records,
)
from ledgerfold.llm.tables import materialize
from ledgerfold.workspace import qualify_path

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Added to each context's count, so that a context with only undiscounted n-grams still reserves mass for unseen words.
RESERVED_COUNT = 0.01
# Subtracted from a count when Good-Turing gives no valid discount, as happens with small or heavily duplicated data.
FALLBACK_DISCOUNT = 0.5
# Contexts sampled at least this many times are split. This only balances the shards and does not affect probabilities.
SPLIT_SAMPLE_HITS = 64
MAX_SPLIT_CONTEXTS = 1 << 18

# The ID of all out-of-vocabulary words. In a counts table, it holds the total count of a context's pruned n-grams.
_NO_WORD = 0
_SUM_TYPES = {"total": "long", "seen": "double", "lower": "double"}
_SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order: their `counts`, keyed by columns w0, w1, etc., and each context's log10 backoff weight.

    `split` lists the hashes of the skewed contexts, whose total counts and weights are stored alongside. `spectrum` is
    the count of counts: the number of n-grams with each count up to `MAX_DISCOUNTED_COUNT` + 1, plus an overflow bin.
    """

    n: int
    n_shards: int
    split: list[int]
    counts: Shards
    weights: Shards
    spectrum: Sequence[int] = ()
    split_totals: Sequence[int] = ()
    split_weights: Sequence[float] = ()

    def outbox(
        self, words: Sequence[np.ndarray], wave: int = 0, num_waves: int = 1
    ) -> Outbox:
        """Route n-grams to their shards, keeping only those whose shard belongs to the given wave."""
        context_hashes, ngram_hashes = _hashes(words)
        shard_ids = scale_hashes(
            np.where(
                lookup_indices(self.split, context_hashes) < 0,
                context_hashes,
                ngram_hashes,
            ),
            self.n_shards,
        )
        selected = (
            np.flatnonzero(shard_ids % num_waves == wave)
            if num_waves > 1
            else slice(None)
        )
        return Outbox(
            {f"w{i}": column[selected] for i, column in enumerate(words)},
            ngram_hashes[selected],
            shard_ids[selected],
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting, scaled so that the mass taken from the low counts equals the singleton mass."""
        n = np.array(self.spectrum, float)
        count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            turing_counts = (count + 1) * n[count + 1] / n[count]
            raw_discounts = (count - turing_counts) / (
                1 - (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1]
            )
        discounts = np.pad(
            np.where(
                (raw_discounts > 0) & (raw_discounts < count),
                raw_discounts,
                FALLBACK_DISCOUNT,
            ),
            1,
        )
        return counts - discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    @property
    def word_types(self) -> ColumnTypes:
        return {f"w{i}": self.counts.types["w0"] for i in range(self.n)}

    def look_up(
        self,
        requesters: DataFrame,
        get_outbox: Callable[[int], Outbox],
        reply_types: ColumnTypes,
    ) -> DataFrame:
        """Look up each requesting `shard`'s outbox, replying with the requested subset of `seen`, `count` and `value`.

        `value` is the log10 probability of a seen n-gram, or the log10 backoff weight of an unseen n-gram's context.
        """

        def build_requests(requester: int) -> pa.RecordBatch:
            return get_outbox(requester).rows(requester, self.word_types)

        def handle_requests(
            shard: int, chunks: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            local_shard = _NgramShard(self, shard)
            totals = local_shard.totals()
            weights = np.append(
                self.weights.read(shard, "weight")["weight"], np.float32(0)
            )
            for column, global_values in (
                (totals, self.split_totals),
                (weights, self.split_weights),
            ):
                column[local_shard.split_contexts] = np.array(global_values)[
                    local_shard.split_places
                ]
            for requests in chunks:
                words = list(to_records(requests, self.word_types).values())
                context_hashes, ngram_hashes = _hashes(words)
                rows = lookup_indices(local_shard.grams, ngram_hashes)
                is_seen = (rows >= 0) & (words[-1] != _NO_WORD)
                rows, counts, values = (
                    rows[is_seen],
                    np.zeros(len(rows), np.int64),
                    np.empty(len(rows)),
                )
                counts[is_seen] = seen_counts = local_shard.counts[rows]
                values[is_seen] = np.log10(
                    self.discounted(seen_counts)
                    / (totals[local_shard.context_of[rows]] + RESERVED_COUNT)
                )
                values[~is_seen] = weights[
                    lookup_indices(local_shard.contexts, context_hashes[~is_seen])
                ]
                yield shards.build_replies(
                    requests,
                    {"seen": is_seen, "count": counts, "value": values},
                    reply_types,
                )

        return apply_by_shard(
            map_shards(requesters, build_requests, message_schema(self.word_types)),
            handle_requests,
            message_schema(reply_types),
        )


class _NgramShard:
    """One shard of an order's counts, sorted so that each context's n-grams are contiguous."""

    def __init__(self, order: NgramTable, shard: int) -> None:
        *self.words, self.counts = order.counts.read(
            shard, *order.word_types, "count"
        ).values()
        context_hashes, self.grams = _hashes(self.words)
        is_context_start = is_run_start(context_hashes)
        self._starts = np.flatnonzero(is_context_start)
        self.context_of = np.cumsum(is_context_start, dtype=np.int32) - 1
        self.contexts = context_hashes[self._starts]
        split_indices = lookup_indices(order.split, self.contexts)
        self.split_contexts = np.flatnonzero(split_indices >= 0)
        self.split_places = split_indices[self.split_contexts]

    def totals(self) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(self.counts)[np.append(self._starts, len(self.counts))]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values by context, excluding pruned n-grams."""
        return np.bincount(self.context_of, values * (self.words[-1] != _NO_WORD))


@dataclass(frozen=True)
class KatzModel:
    """A backoff model with `orders` from 1 up. Weights are computed as float64 and stored as float32, as in ARPA files."""

    vocabulary: Vocabulary
    orders: Sequence[NgramTable]
    train_tokens: int

    @classmethod
    def fit(cls, corpus: Corpus, min_counts: Sequence[int] = (1, 1, 1)) -> "KatzModel":
        """Count all n-grams in the training documents, building one order per entry of `min_counts`.

        An n-gram below its order's minimum count is pruned, and its mass goes to the backoff. The default is an
        unpruned trigram model; (1, 1, 2) gives a smaller model without singleton trigrams.
        """
        if min_counts[0] != 1 or list(min_counts) != sorted(min_counts):
            raise ValueError("min_counts must start at 1 and never fall")
        spark, orders = corpus.numbers.sparkSession, []
        for n, (skewed_contexts, min_count) in enumerate(
            zip(_find_skewed_contexts(corpus, len(min_counts)), min_counts), 1
        ):
            orders.append(
                _compute_backoff_weights(
                    spark,
                    _count_ngrams(corpus, n, skewed_contexts, min_count),
                    orders[-1] if orders else None,
                )
            )
        unigrams = (
            orders[0].counts.table(spark).select(F.explode("count").alias("count"))
        )
        return cls(
            corpus.vocabulary, orders, unigrams.agg(F.sum("count")).first()[0] or 0
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Copy the model from the shared folder to a new folder that `load` can read."""
        for source, target in zip(
            self._tables(), self._moved_to(qualify_path(spark, folder))._tables()
        ):
            target.add(source.table(spark), "error")
        spark.range(1).select(F.lit(json.dumps(asdict(self)))).write.text(
            f"{folder}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        def deserialize(constructor: Callable, fields: dict) -> Vocabulary | NgramTable:
            return constructor(
                **{
                    name: Shards(**value) if isinstance(value, dict) else value
                    for name, value in fields.items()
                }
            )

        layout = json.loads(spark.read.text(f"{folder}/layout").first().value)
        orders = [deserialize(NgramTable, order) for order in layout["orders"]]
        model = cls(
            deserialize(Vocabulary, layout["vocabulary"]),
            orders,
            layout["train_tokens"],
        )
        return model._moved_to(qualify_path(spark, folder))

    def score(self, corpus: Corpus) -> DataFrame:
        """Return `doc_id`, `trains`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

        Both scores are log10 probabilities of the whole text: `score` under this model, `base_score` under a unigram
        model with add-one smoothing. Both treat all out-of-vocabulary words as a single word.
        """
        if corpus.vocabulary != self.vocabulary:
            raise ValueError("The corpus must be numbered with the model's vocabulary")
        scores = materialize(
            self._scores_from(len(self.orders), corpus, None), "scores"
        )
        return scores.withColumn("train_tokens", F.lit(self.train_tokens).cast("long"))

    def _scores_from(self, n: int, corpus: Corpus, state: Shards | None) -> DataFrame:
        """Back off recursively from order `n`. Each `open` token adds its n-gram's value and stays open if it is unseen."""
        if n == 1:
            return self._final_scores(corpus, state)
        order = self.orders[n - 1]
        blocks = corpus.blocks
        reply_types = {"seen": "boolean", "value": "float"}
        next_state = Shards.new(
            corpus.numbers.sparkSession,
            "open-tokens",
            "open",
            open="boolean",
            score="double",
        )

        def prepare_lookup(block_id: int) -> tuple[Records, np.ndarray, Outbox]:
            block = _read_block(blocks, block_id, state)
            ends = np.flatnonzero(_is_ngram_end(block, n) & block["open"])
            # Append a dummy n-gram, so that a block with nothing to look up still gets a reply and is not dropped.
            return (
                block,
                ends,
                order.outbox(_extract_ngrams(block, n, np.append(ends, 0))),
            )

        def update_state(
            block_id: int, replies: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            block, ends, outbox = prepare_lookup(block_id)
            results = outbox.answers(replies, reply_types)
            is_open = block["open"].copy()
            is_open[ends] = ~results["seen"][:-1]
            yield next_state.row(
                block_id,
                {
                    "open": is_open,
                    "score": _accumulate_scores(block, ends, results["value"][:-1]),
                },
            )

        for block_ids in split_into_waves(corpus.numbers, _num_waves(n)):
            replies = order.look_up(
                block_ids, lambda block_id: prepare_lookup(block_id)[-1], reply_types
            )
            next_state.add(apply_by_shard(replies, update_state, next_state.schema))
        return self._scores_from(n - 1, corpus, next_state)

    def _final_scores(self, corpus: Corpus, state: Shards | None) -> DataFrame:
        """Score the unigram base case. Out-of-vocabulary words get the mass discounted from the known words."""
        order = self.orders[0]
        blocks = corpus.blocks
        reply_types = {"count": "long", "value": "float"}
        smoothed_total = self.train_tokens + sum(order.spectrum) + 1

        def score_block(
            block_id: int, replies: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            block = _read_block(blocks, block_id, state)
            counts, values = (
                order.outbox([block["words"]]).answers(replies, reply_types).values()
            )
            codes = block["codes"]
            ends = np.flatnonzero(block["open"])
            starts = lengths_to_offsets(block["lengths"])[:-1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_id"], mask=~block["has_id"]),
                    "trains": block["trains"],
                    "n_tokens": block["lengths"].astype(np.int64),
                    "n_known": np.add.reduceat(
                        (counts > 0).take(codes), starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10((counts + 1) / smoothed_total).take(codes), starts
                    ),
                    "score": _accumulate_scores(block, ends, values[codes[ends]]),
                }
            )

        replies = order.look_up(
            corpus.numbers,
            lambda block_id: order.outbox([blocks.read(block_id, "words")["words"]]),
            reply_types,
        )
        return apply_by_shard(replies, score_block, _SCORES_SCHEMA)

    def _tables(self) -> list[Shards]:
        return [
            self.vocabulary.words,
            *(
                table
                for order in self.orders
                for table in (order.counts, order.weights)
            ),
        ]

    def _moved_to(self, folder: str) -> "KatzModel":
        def relocate(
            owner: Vocabulary | NgramTable, prefix: str, *table_names: str
        ) -> Vocabulary | NgramTable:
            return replace(
                owner,
                **{
                    name: replace(
                        getattr(owner, name), folder=f"{folder}/{prefix}{name}"
                    )
                    for name in table_names
                },
            )

        orders = [
            relocate(order, f"{order.n}-gram-", "counts", "weights")
            for order in self.orders
        ]
        return replace(
            self, vocabulary=relocate(self.vocabulary, "", "words"), orders=orders
        )


def _hashes(words: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the contexts and of the full n-grams, used as partition keys and lookup keys."""
    context_hashes = np.zeros(len(words[0]), np.int64)
    factors = scramble(np.arange(len(words)) + 1) | 1
    for column, factor in zip(words[:-1], factors):
        context_hashes += column * factor
    return context_hashes, words[-1] * factors[-1] + context_hashes


def _read_block(blocks: Shards, block_id: int, state: Shards | None) -> Records:
    """Read a block with each document's running `score` and the mask of `open` (unresolved) tokens, initially all."""
    block = blocks.read(block_id)
    return block | (
        state.read(block_id)
        if state
        else {"open": np.ones(len(block["codes"]), bool), "score": 0.0}
    )


def _accumulate_scores(
    block: Records, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each document's running score plus the values of its tokens in `ends`."""
    doc_indices = run_indices(
        np.diff(np.searchsorted(ends, lengths_to_offsets(block["lengths"])))
    )
    return block["score"] + np.bincount(doc_indices, values, len(block["lengths"]))


def _is_ngram_end(block: Records, n: int, training: bool = False) -> np.ndarray:
    """Return a mask of the tokens with at least n - 1 preceding tokens, counting the document start as one."""
    lengths = block["lengths"]
    is_end = np.repeat(block["trains"] | (not training), lengths)
    for position in range(n - 2):
        is_end[lengths_to_offsets(lengths)[:-1][lengths > position] + position] = False
    return is_end


def _extract_ngrams(block: Records, n: int, ends: np.ndarray) -> list[np.ndarray]:
    """Return the n-grams ending at `ends`. `np.roll` wraps the block's last end marker to before its first word."""
    tokens = block["words"].take(block["codes"])
    return [np.roll(tokens, lag)[ends] for lag in reversed(range(n))]


def _num_waves(n: int) -> int:
    """Return the number of shuffle waves. Longer n-grams need more, because they use more shuffle disk space."""
    return max(n - 1, 1)


def _find_skewed_contexts(corpus: Corpus, max_order: int) -> list[list[int]]:
    """Return, for each order, the contexts estimated from a sample to fill more than an eighth of a shard."""
    blocks = corpus.blocks
    sample_rate = SPLIT_SAMPLE_HITS / max(
        shards.SHARD_RECORDS / 8, corpus.n_tokens / MAX_SPLIT_CONTEXTS
    )

    def sample_contexts(block_id: int) -> pa.RecordBatch:
        block = blocks.read(block_id)
        rng = np.random.default_rng(block_id)
        ends = rng.integers(
            len(block["codes"]), size=rng.poisson(sample_rate * len(block["codes"]))
        )
        words = _extract_ngrams(block, max_order, ends)
        context_hashes = [_hashes(words[-n:])[0] for n in range(1, max_order + 1)]
        return pa.record_batch(
            {
                "length": np.repeat(range(max_order), len(ends)),
                "context": np.concatenate(context_hashes),
            }
        )

    context_counts = (
        map_shards(corpus.numbers, sample_contexts, "length long, context long")
        .groupBy("length", "context")
        .count()
    )
    frequent_df = context_counts.filter(F.col("count") >= SPLIT_SAMPLE_HITS).orderBy(
        F.desc("count"), "length", "context"
    )
    skewed_rows = frequent_df.limit(max_order * MAX_SPLIT_CONTEXTS).collect()
    return [
        [row.context for row in skewed_rows if row.length == length]
        for length in range(max_order)
    ]


def _count_ngrams(
    corpus: Corpus, n: int, skewed_contexts: list[int], min_count: int
) -> NgramTable:
    spark = corpus.numbers.sparkSession
    blocks = corpus.blocks
    message_types = {f"w{i}": corpus.vocabulary.number_type for i in range(n)} | {
        "count": "int"
    }
    order = NgramTable(
        n,
        (
            shards.estimate_num_shards(spark, corpus.n_tokens)
            if n > 1
            else corpus.vocabulary.n_shards
        ),
        skewed_contexts,
        Shards.new(
            spark,
            f"{n}-gram-counts",
            **message_types | {"count": "long", "spectrum": "long"},
        ),
        Shards.new(
            spark, f"{n}-gram-weights", weight="float", split="int", **_SUM_TYPES
        ),
    )

    def emit_partial_counts(wave: int, block_id: int) -> pa.RecordBatch:
        block = blocks.read(block_id)
        is_end = _is_ngram_end(block, n, training=True)
        if n == 1:
            counts = np.bincount(block["codes"][is_end], minlength=len(block["words"]))
            outbox = order.outbox([block["words"][counts > 0]])
            return outbox.rows(
                block_id, message_types, count=outbox.sums(counts[counts > 0])
            )
        outbox = order.outbox(_extract_ngrams(block, n, is_end), wave, _num_waves(n))
        return outbox.rows(block_id, message_types, count=outbox.copies())

    def aggregate_counts(
        shard: int, chunks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        ngrams = merge_counts(to_records(chunk, message_types) for chunk in chunks)
        count_of_counts = np.bincount(
            np.minimum(ngrams["count"], MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        retained_ngrams = (
            _prune_rare_ngrams(ngrams, order, min_count) if min_count > 1 else ngrams
        )
        yield order.counts.row(shard, retained_ngrams | {"spectrum": count_of_counts})

    for wave in range(_num_waves(n)):
        partial_counts = map_shards(
            corpus.numbers,
            partial(emit_partial_counts, wave),
            message_schema(message_types),
        )
        order.counts.add(
            apply_by_shard(partial_counts, aggregate_counts, order.counts.schema)
        )
    count_of_counts = order.counts.table(spark).agg(
        *(F.sum(F.col("spectrum")[count]) for count in range(MAX_DISCOUNTED_COUNT + 3))
    )
    return replace(
        order, spectrum=[num_ngrams or 0 for num_ngrams in count_of_counts.first()]
    )


def _prune_rare_ngrams(ngrams: Records, order: NgramTable, min_count: int) -> Records:
    """Merge each context's rare n-grams into `_NO_WORD`. A context with no other n-grams has weight 1 and needs no row."""
    last_column = f"w{order.n - 1}"
    ngrams = merge_counts(
        [
            ngrams
            | {
                last_column: np.where(
                    ngrams["count"] < min_count, _NO_WORD, ngrams[last_column]
                )
            }
        ]
    )
    context_hashes, _ = _hashes([ngrams[name] for name in order.word_types])
    keep_mask = np.isin(
        context_hashes, context_hashes[ngrams[last_column] != _NO_WORD]
    ) | (lookup_indices(order.split, context_hashes) >= 0)
    return {name: column[keep_mask] for name, column in ngrams.items()}


def _log_backoff_weights(
    total_count: np.ndarray, discounted_count: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    return np.log10(
        (1 - discounted_count / (total_count + RESERVED_COUNT)) / (1 - lower_order_mass)
    ).astype(np.float32)


def _compute_backoff_weights(
    spark: SparkSession, order: NgramTable, lower_order: NgramTable | None
) -> NgramTable:
    """Compute and store the backoff weights. Each shard looks up its shorter-context probabilities in `lower_order`."""
    reply_types = {"value": "double"}

    def build_suffix_outbox(shard: int) -> Outbox:
        return lower_order.outbox(
            list(order.counts.read(shard, *list(order.word_types)[1:]).values())
        )

    def compute_shard_weights(
        shard: int, replies: Iterable[pa.Table] = ()
    ) -> pa.RecordBatch:
        local_shard = _NgramShard(order, shard)
        lower_order_probs = (
            10
            ** lower_order.outbox(local_shard.words[1:]).answers(replies, reply_types)[
                "value"
            ]
            if lower_order
            else 0.0
        )
        sums = (
            local_shard.totals(),
            local_shard.sums(order.discounted(local_shard.counts)),
            local_shard.sums(lower_order_probs),
        )
        partial_sums = {
            name: values[local_shard.split_contexts]
            for name, values in zip(_SUM_TYPES, sums)
        }
        return order.weights.row(
            shard,
            {"weight": _log_backoff_weights(*sums), "split": local_shard.split_places}
            | partial_sums,
        )

    for shard_ids in split_into_waves(
        spark.range(order.n_shards).toDF("shard"), _num_waves(order.n)
    ):
        if lower_order:
            replies = lower_order.look_up(shard_ids, build_suffix_outbox, reply_types)
            order.weights.add(
                apply_by_shard(
                    replies,
                    lambda *args: [compute_shard_weights(*args)],
                    order.weights.schema,
                )
            )
        else:
            order.weights.add(
                map_shards(shard_ids, compute_shard_weights, order.weights.schema)
            )

    partial_sums = order.weights.table(spark).select(
        F.inline(F.arrays_zip("split", *_SUM_TYPES))
    )
    aggregated = partial_sums.groupBy("split").sum(*_SUM_TYPES).toArrow()
    sums = np.zeros((len(_SUM_TYPES), len(order.split)))
    sums[:, aggregated["split"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return replace(
        order,
        split_totals=sums[0].astype(np.int64).tolist(),
        split_weights=_log_backoff_weights(*sums).tolist(),
    )
