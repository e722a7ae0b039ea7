"""Match misspelled dental markers to holders using an exact edit-distance join."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import folded
from ledgerfold.operators import dental, health
from ledgerfold.operators.skew import prepare_for_skew_join
from ledgerfold.workspace import checkpoint, run_concurrently, write_temp_table

MAX_DISTANCE = 2
NUM_SEGMENTS = 5
# Buckets with more reference strings than this are split further before being joined to the probes.
MAX_BRUTE_FORCE_SIZE = 100

# All placements of two edits: the two segments edited, and the change in length of each.
_EDITED_SEGMENT_COMBINATIONS = list(combinations(range(NUM_SEGMENTS), MAX_DISTANCE))
_LENGTH_DELTAS = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
_LENGTH_DELTA_PAIRS = [
    (first, second)
    for first, second in product(_LENGTH_DELTAS, _LENGTH_DELTAS)
    if abs(first) + abs(second) <= MAX_DISTANCE
]


def fuzzy_join(
    probes: DataFrame,
    references: DataFrame,
    join_keys: Sequence[str],
    max_bucket_size: int = MAX_BRUTE_FORCE_SIZE,
) -> DataFrame:
    """Return all pairs of `probe` and `known` strings with equal `join_keys` and an edit `distance` of at most 2.

    If at most `max_bucket_size` reference strings share the same `join_keys`, a probe is compared with all of them.

    Otherwise each reference string is split into five segments. Two edits affect at most two segments, so the other
    three appear unchanged in the probe, offset by the change in length of the edited ones. Both sides get a blocking
    key for each choice of three, as in Pass-Join (Li et al., 2011) but with three segments per key.

    If a bucket is still too large, as with names that contain the same long note, its strings differ only in the two
    remaining segments. These are split and keyed in the same way until every bucket is small enough or its strings
    are all close to each other anyway. No match is missed, and a shared substring alone does not produce a pair.
    """
    bucket_keys = [*join_keys, "key"]
    probes = probes.withColumns({"rest": F.col("probe"), "key": F.lit(0)})
    references = references.withColumns({"rest": F.col("known"), "key": F.lit(0)})
    candidate_pairs = []
    while True:
        bucket_sizes = (
            references.filter(F.length("rest") > MAX_DISTANCE)
            .groupBy(*bucket_keys)
            .count()
        )
        hot_keys = write_temp_table(
            bucket_sizes.filter(F.col("count") > max_bucket_size), "crowded-keys"
        )
        ready_probes, ready_references = (
            df.join(hot_keys, bucket_keys, "left_anti").drop("rest")
            for df in (probes, references)
        )
        # Force a sort-merge join: Spark's size estimates ignore the many keys per string and would allow a broadcast.
        candidate_pairs.append(
            ready_probes.join(ready_references.hint("merge"), bucket_keys).drop("key")
        )
        if hot_keys.isEmpty():
            break
        probes, references = (
            write_temp_table(
                df.join(hot_keys, bucket_keys, "left_semi").distinct(), "crowd"
            )
            for df in (probes, references)
        )
        probes, references = _with_blocking_keys(
            probes, _LENGTH_DELTA_PAIRS
        ), _with_blocking_keys(references, [(0, 0)])
    return (
        reduce(DataFrame.unionByName, candidate_pairs)
        .distinct()
        .withColumn("distance", F.levenshtein("probe", "known", MAX_DISTANCE))
        .filter(F.col("distance") >= 0)
    )


def _with_blocking_keys(
    rows: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit one row per edit placement in `rest`. Unedited parts are hashed into `key`; edited parts become the new `rest`."""
    placements = ", ".join(
        f"struct{segments + deltas}"
        for segments, deltas in product(_EDITED_SEGMENT_COMBINATIONS, length_deltas)
    )
    first, second, first_delta, second_delta = map(
        F.col, ("first", "second", "first_growth", "second_growth")
    )
    total_delta = first_delta + second_delta
    reference_length = F.length("rest") - total_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * reference_length / NUM_SEGMENTS).cast("int")

    offsets = [
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + total_delta,
    ]
    bounds = [
        F.lit(0),
        *[F.col(f"cut_{n}") for n in range(len(offsets))],
        F.length("rest"),
    ]
    parts = [
        F.substr("rest", begin + 1, end - begin) for begin, end in pairwise(bounds)
    ]
    blocking_key = F.xxhash64("key", reference_length, first, second, *parts[0::2])
    return (
        rows.select(
            "*",
            F.expr(f"inline(array({placements}))").alias(
                "first", "second", "first_growth", "second_growth"
            ),
        )
        .withColumns({f"cut_{n}": offset for n, offset in enumerate(offsets)})
        .filter((bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4]))
        .withColumns({"key": blocking_key, "rest": F.concat(*parts[1::2])})
        .select(*rows.columns)
    )


def _get_first_family_months(health_ledger: DataFrame) -> DataFrame:
    """Return each holder's first family-month per workbook, which is enough to resolve their name. Amounts are set to 0."""
    first_month = F.min(F.struct("sheet_idx", "first_row", "holder_name")).alias(
        "first"
    )
    first_months = (
        health.family_months(health_ledger)
        .groupBy("workbook_id", "holder_id")
        .agg(first_month)
    )
    return first_months.select(
        "workbook_id",
        "holder_id",
        "first.*",
        F.lit(0).alias("consult"),
        F.lit(0).alias("premium"),
    )


def suggest_holders(
    register: DataFrame, health_ledger: DataFrame, dental_lines: DataFrame
) -> DataFrame:
    """For each unmatched dental family, suggest the sponsor's holder with the closest name, ignoring accents and case.

    Ties go to the holder whose ID matches the marker's, then to the smallest ID. Names are deduplicated
    before comparison, so a common name costs no more than a rare one.
    """
    sponsors = register.select("workbook_id", "sponsor_id")
    families = checkpoint(_get_first_family_months(health_ledger))
    holders = checkpoint(
        health.holder_totals(families).select("holder_id", "holder_name")
    )

    def deduplicate_per_sponsor(rows: DataFrame, *columns: str) -> DataFrame:
        per_workbook = rows.select("workbook_id", *columns).distinct()
        return (
            per_workbook.join(sponsors, "workbook_id")
            .select("sponsor_id", *columns)
            .distinct()
        )

    candidates = (
        deduplicate_per_sponsor(families, "holder_id")
        .join(holders, "holder_id")
        .select("sponsor_id", "holder_id", folded("holder_name").alias("known"))
    )
    unmatched = (
        deduplicate_per_sponsor(
            dental_lines.filter(F.col("section_name") != ""), *dental.FAMILY_KEY
        )
        .join(dental.with_family_key(holders), list(dental.FAMILY_KEY), "left_anti")
        .withColumn("probe", folded("section_name"))
    )
    candidates, unmatched = run_concurrently(
        register.sparkSession,
        lambda: checkpoint(candidates),
        lambda: checkpoint(unmatched),
    )

    distinct_names = candidates.groupBy("sponsor_id", "known").agg(
        F.count("*").alias("namesakes"), F.min("holder_id").alias("first_id")
    )
    best_matches = (
        fuzzy_join(
            unmatched.select("sponsor_id", "probe").distinct(),
            checkpoint(distinct_names),
            ["sponsor_id"],
        )
        .groupBy("sponsor_id", "probe")
        .agg(
            F.min(F.struct("distance", "first_id")).alias("best"),
            F.sum("namesakes").alias("candidates"),
        )
    )
    by_marker_id = candidates.withColumnRenamed("holder_id", "section_id")
    marker_id_is_nearest = F.levenshtein("probe", "known", MAX_DISTANCE) == F.col(
        "best.distance"
    )
    return (
        unmatched.join(prepare_for_skew_join(best_matches), ["sponsor_id", "probe"])
        .join(by_marker_id, ["sponsor_id", "section_id"], "left")
        .select(
            "sponsor_id",
            *dental.FAMILY_KEY,
            F.when(marker_id_is_nearest, F.col("section_id"))
            .otherwise(F.col("best.first_id"))
            .alias("holder_id"),
            "best.distance",
            "candidates",
        )
    )
