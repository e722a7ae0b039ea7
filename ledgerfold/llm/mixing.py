"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each document has an expected copy count of `target / source size`. These counts are accumulated per source and shifted
by one random offset, and a document is emitted once for each integer in its interval of the cumulative sum. Its actual
count is therefore the expected count rounded up or down. Because documents are sorted by size, the rounding errors
cancel: a source deviates from its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.expressions import split_words
from ledgerfold.llm.tables import materialize, with_running_total
from ledgerfold.operators.skew import join_salted, hash_salt, collect_salts

# Expected copy counts are summed as fixed-point integers so that results do not depend on summation order.
FIXED_POINT_SCALE = 10**12
EXACT_INTEGER_TYPE = "decimal(28,0)"


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration: `budget` times the corpus word count is allocated to sources in proportion to `weights`.

    `weights` is either a mapping by source name (unlisted sources get zero) or a sequence that is cycled over the
    sources in code point order, nulls last. Each source is capped at `max_epochs` times its word count, and the excess
    is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and number of `copies`.

    Null is treated as a separate source. A text with no words has size 0 and is sampled like any other, unless its
    entire source has no words. Duplicate rows are sampled independently. Results are deterministic regardless of input
    partitioning. Each text is split into words by a single task, which needs about 10x the text's size in memory.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key"),
        F.size(split_words("text")).cast("long").alias("size"),
        _content_key().alias("content_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    sizes = materialize(sizes, "document-sizes")
    salt = hash_salt("row")
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), collect_salts(salt)
    )
    targets = _with_targets(
        materialize(_with_weights(sources, config.weights), "sources"), config
    ).drop("source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    expected = join_salted(sizes, targets, ["source_key"], salt).withColumns(
        {
            "expected": (rate * FIXED_POINT_SCALE).cast(EXACT_INTEGER_TYPE),
            "lot": F.xxhash64(F.lit(config.seed), "doc_id"),
        }
    )
    cumulative = with_running_total(
        expected,
        ["source_key"],
        ["size", "lot", "content_key", "row"],
        "expected",
        "so_far",
    )
    end = F.col("so_far") + F.pmod(
        F.xxhash64(F.lit(config.seed), "source_key"), F.lit(FIXED_POINT_SCALE)
    )
    copies = _whole_copies(end) - _whole_copies(end - F.col("expected"))
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "content_key",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each full row repeated the number of times given by `plan_mix`."""
    plan = (
        plan_mix(docs, config)
        .filter(F.col("copies") > 0)
        .select("content_key", "copies")
    )
    keyed = docs.select(
        _content_key().alias("content_key"), F.struct("*").alias("document")
    )
    # Exact duplicates are interchangeable, so keep one and emit it for all of their copies.
    sampled = keyed.dropDuplicates(["content_key"]).join(
        plan.groupBy("content_key", "copies").count(), "content_key"
    )
    return _repeat_rows(sampled, F.col("copies") * F.col("count")).select("document.*")


def _repeat_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row `n_copies` times (must be positive), exploding in chunks to bound the array size."""
    chunks = df.withColumn(
        "left", F.explode(F.sequence(n_copies, F.lit(1), F.lit(-chunk_size)))
    )
    return chunks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(chunk_size))))
    )


def _content_key() -> Column:
    """Hash the entire row using both its JSON and its string representation.

    JSON preserves field boundaries but rounds timestamps and repairs invalid UTF-8. A string cast does the opposite.
    """
    row = F.struct("*")
    return F.unhex(
        F.md5(F.concat(F.to_json(row), F.hex(F.xxhash64(row.cast("string")))))
    )


def _whole_copies(scaled_copies: Column) -> Column:
    return F.call_function("div", scaled_copies, F.lit(FIXED_POINT_SCALE))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_running_total(
        sources.withColumn("one", F.lit(1)), [], ["source_key"], "one", "rank"
    )
    index = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[index].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            ).drop("weight")
        level = next_level
