"""Record linkage that infers a tax ID for rows without a valid one from the rows that have one.

Rows are first deduplicated into *mentions*: the distinct representations of a person within a workbook. Each
mention has several match keys, such as its normalized name or its card. A key resolves to an ID if all identified
mentions with that key agree on it; a key shared by different people resolves to none. Each mention therefore has
at most one candidate per key, and no pairwise comparison is needed, however common a name is.

The reliability of each combination of keys is learned. A sample of identified mentions have their ID masked and
are linked like the unidentified ones; the label is whether a candidate matches the masked ID.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples, union_ledgers
from ledgerfold.functions.tax_ids import (
    ID_LENGTH,
    clean_id,
    extract_digits,
    is_personal,
)
from ledgerfold.functions.text import folded, stripped
from ledgerfold.learning import patterns
from ledgerfold.model import LEDGER_ORDER
from ledgerfold.operators.skew import (
    join_salted,
    hash_salt,
    collect_salts,
    prepare_for_skew_join,
    tile_salt,
    with_group_aggregates,
)
from ledgerfold.workspace import checkpoint

# Particles that are often omitted from Portuguese names.
PARTICLES = ("da", "das", "de", "do", "dos", "e")
ID_TAIL_DIGITS = 8

# Sampling rates (1 in N): identified mentions whose ID is masked, and people among those held out for testing.
MASK_ONE_IN = 4
TEST_ONE_IN = 3
# To mimic real malformed IDs, 1 in N masked IDs keeps its leading digits, and 1 in N keeps its trailing digits.
PARTIAL_MASK_ONE_IN = 8

_MENTION_COLUMNS = ("ledger", "workbook_id", "name", "digits", "family_code", "card")
_CONTEXT_FEATURES = (
    "has_rival",
    "name_is_shared",
    "name_is_short",
    "name_is_abbreviated",
)


@dataclass(frozen=True)
class PersonLinks:
    """The `links` for unidentified rows, the fitted `model`, and one row of held-out `quality` metrics."""

    links: DataFrame
    model: patterns.PatternModel
    quality: DataFrame


def link_people(ledgers: dict[str, DataFrame], threshold: float = 0.9) -> PersonLinks:
    """Propose a tax ID for each named row whose ID is missing, malformed or a placeholder.

    `status` is 'linked' if the best candidate's `score` reaches `threshold`, 'review' if it is lower but at
    least 0.5, and 'unknown' if there is no such candidate.
    """
    default_codes = {"family_code": F.lit(""), "card": F.lit("")}
    rows = union_ledgers(
        {
            name: df if "card" in df.columns else df.withColumns(default_codes)
            for name, df in ledgers.items()
        },
        *LEDGER_ORDER,
        extract_digits("tax_id").alias("digits"),
        *[stripped(column).alias(column) for column in ("name", "family_code", "card")],
    ).filter(F.col("name") != "")
    mentions = checkpoint(_build_mentions(rows))
    candidates = checkpoint(
        _find_candidates(
            mentions.join(
                prepare_for_skew_join(_sponsors(mentions)), "workbook_id", "left"
            )
        )
    )

    examples = candidates.withColumn("label", F.col("candidate") == F.col("true_id"))
    features = [
        *[column for column in candidates.columns if column.startswith("same_")],
        *_CONTEXT_FEATURES,
    ]
    model = patterns.fit(patterns.count_patterns(examples, features), features)
    likely_matches = candidates.withColumn("score", model.score()).filter(
        F.col("score") >= 0.5
    )
    best_matches = likely_matches.groupBy("mention").agg(
        F.max(F.struct("score", "candidate")).alias("best")
    )
    score = F.col("best.score")
    status = (
        F.when(score >= threshold, "linked")
        .when(score < threshold, "review")
        .otherwise("unknown")
    )
    predictions = mentions.join(best_matches, "mention", "left").withColumn(
        "status", status
    )

    unidentified = predictions.filter(F.col("true_id").isNull()).select(
        *_MENTION_COLUMNS, "salts", "status", "best"
    )
    links = join_salted(
        rows.filter(~is_personal(clean_id("digits"))),
        unidentified,
        _MENTION_COLUMNS,
        tile_salt(),
    ).select(
        "ledger",
        *LEDGER_ORDER,
        "name",
        "status",
        F.col("best.candidate").alias("tax_id"),
        "best.score",
    )
    return PersonLinks(
        links,
        model,
        _compute_metrics(predictions.filter(F.col("hidden") & F.col("held_out"))),
    )


def _build_mentions(rows: DataFrame) -> DataFrame:
    """Deduplicate rows into mentions, adding name `words`, the `true_id` if valid, and masking and holdout flags."""

    def sample_one_in(n: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n)) == 0

    # Strip notes in parentheses or after a semicolon, which are not part of the name.
    clean_name = F.regexp_replace("folded", r"\([^)]*\)?|;.*", " ")
    words = F.filter(
        F.split(clean_name, r"[^\p{L}\p{N}]+"), lambda word: ~word.isin("", *PARTICLES)
    )
    return (
        rows.groupBy(*_MENTION_COLUMNS)
        .agg(collect_salts(tile_salt()))
        .withColumns(
            {
                "mention": F.unhex(F.md5(F.to_json(F.struct(*_MENTION_COLUMNS)))),
                "true_id": F.when(is_personal(clean_id("digits")), F.col("digits")),
                "folded": folded("name"),
            }
        )
        .withColumns(
            {
                "words": words,
                "hidden": F.col("true_id").isNotNull()
                & sample_one_in(MASK_ONE_IN, "mention"),
                "held_out": sample_one_in(TEST_ONE_IN, "true_id"),
                "keeps_head": sample_one_in(PARTIAL_MASK_ONE_IN, "mention", "name"),
                "keeps_tail": sample_one_in(PARTIAL_MASK_ONE_IN, "mention", "ledger"),
            }
        )
    )


def _sponsors(mentions: DataFrame) -> DataFrame:
    """Infer a proxy for each workbook's `sponsor`: the health workbook in which most of its people appear."""
    identified = mentions.filter(F.col("true_id").isNotNull() & ~F.col("hidden"))
    primary_workbook = F.min(F.struct(F.col("ledger") != "health", "workbook_id"))[
        "workbook_id"
    ]
    return (
        with_group_aggregates(
            identified,
            ["true_id"],
            hash_salt("mention"),
            primary_workbook.alias("sponsor"),
        )
        .groupBy("workbook_id", "sponsor")
        .count()
        .groupBy("workbook_id")
        .agg(F.max(F.struct("count", "sponsor"))["sponsor"].alias("sponsor"))
    )


def _build_match_keys() -> dict[str, Column]:
    """Return the match key expressions by name. A key is null for mentions that lack its inputs."""
    first_name = F.get("words", 0)
    last_name = F.get("words", F.array_size("words") - 1)
    full_name = F.when(first_name.isNotNull(), F.array_join("words", " "))
    workbook_key = F.concat_ws(" ", "ledger", "workbook_id")
    n_digits = F.length("digits")

    def composite_key(*parts: Column | str) -> Column:
        return F.concat(*[piece for part in parts for piece in (part, F.lit("|"))])

    def null_if_empty(column: str) -> Column:
        return F.when(F.col(column) != "", F.col(column))

    def id_substring(keep_flag: str, length: int, start: int) -> Column:
        is_usable = (~F.col("hidden") | F.col(keep_flag)) & (n_digits >= length)
        return F.when(is_usable, F.substring("digits", start, length))

    return {
        "spelling": F.upper("name"),
        "words": full_name,
        "outer_words": composite_key(first_name, last_name),
        "sponsor_words": composite_key("sponsor", full_name),
        "sponsor_initial": composite_key(
            "sponsor", first_name, F.substring(last_name, 1, 1)
        ),
        "sponsor_sound": composite_key(
            "sponsor", F.soundex(first_name), F.soundex(last_name)
        ),
        "family": composite_key(
            workbook_key, null_if_empty("family_code"), first_name, last_name
        ),
        "card": composite_key(workbook_key, null_if_empty("card"), first_name),
        "id_head": composite_key(id_substring("keeps_head", ID_LENGTH, 1), first_name),
        "id_tail": composite_key(
            id_substring("keeps_tail", ID_TAIL_DIGITS, -ID_TAIL_DIGITS), first_name
        ),
    }


def _find_candidates(mentions: DataFrame) -> DataFrame:
    """Return the candidate IDs of each unidentified or masked mention, with an agreement flag per match key."""
    keys = _build_match_keys()
    mention_keys = mentions.select(
        "mention",
        "true_id",
        "hidden",
        "held_out",
        (F.array_size("words") < 3).alias("name_is_short"),
        F.exists("words", lambda word: F.length(word) == 1).alias(
            "name_is_abbreviated"
        ),
        explode_tuples(*keys.items()).alias("key", "value"),
    ).filter(F.col("value").isNotNull())

    true_id = F.col("true_id")
    is_masked = F.col("hidden")
    needs_lookup = true_id.isNull() | is_masked
    salt = hash_salt("mention")

    def id_range(ids: Column) -> Column:
        return F.struct(F.min(ids).alias("low"), F.max(ids).alias("high"))

    # Masked mentions are matched only against unmasked ones. Unidentified mentions are matched against all.
    index = mention_keys.groupBy("key", "value").agg(
        id_range(true_id).alias("all_ids"),
        id_range(F.when(~is_masked, true_id)).alias("open_ids"),
        collect_salts(F.when(needs_lookup, salt)),
    )
    ids = F.when(is_masked, F.col("open_ids")).otherwise(F.col("all_ids"))
    vote = F.when(
        ids["low"] == ids["high"], F.struct("key", ids["low"].alias("candidate"))
    )
    votes = (
        join_salted(mention_keys.filter(needs_lookup), index, ["key", "value"], salt)
        .groupBy(
            "mention", "true_id", "held_out", "name_is_short", "name_is_abbreviated"
        )
        .agg(
            F.map_from_entries(F.collect_list(vote)).alias("votes"),
            F.bool_or(
                (F.col("key") == "words") & ~ids["low"].eqNullSafe(ids["high"])
            ).alias("name_is_shared"),
        )
        .withColumn("named", F.array_distinct(F.map_values("votes")))
        .withColumn("candidate", F.explode("named"))
    )
    agreements = {
        f"same_{key}": F.col("votes")[key].eqNullSafe(F.col("candidate"))
        for key in keys
    }
    return votes.withColumns(
        agreements | {"has_rival": F.array_size("named") > 1}
    ).drop("votes", "named")


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall. The many people with no other mention to link to count as false negatives."""
    is_linked = F.col("status") == "linked"
    true_positives = F.count_if(
        is_linked & (F.col("best.candidate") == F.col("true_id"))
    )
    return predictions.agg(
        F.count("*").alias("tested"),
        F.try_divide(true_positives, F.count_if(is_linked)).alias("precision"),
        F.try_divide(true_positives, F.count("*")).alias("recall"),
    )
