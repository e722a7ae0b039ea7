"""Predict a family's holder when its rows do not specify one, improving on consolidation's first-row heuristic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.functions.money import or_zero
from ledgerfold.functions.text import name_key, stripped
from ledgerfold.learning import patterns
from ledgerfold.model import LEDGER_ORDER
from ledgerfold.operators import health
from ledgerfold.operators.skew import tile_salt, with_group_aggregates
from ledgerfold.workspace import checkpoint


@dataclass(frozen=True)
class RoleScores:
    """The `scores` of each member row, the fitted `model`, and a single row of holdout metrics in `quality`."""

    scores: DataFrame
    model: patterns.PatternModel
    quality: DataFrame


def _build_features() -> dict[str, Column]:
    """Build boolean features that compare a row with its family's other rows in the same sheet.

    No feature uses the relationship column, from which the label is derived.
    """
    row_idx = F.col("row_idx")
    premium = F.col("premium")
    card = F.col("card")
    family_size = F.col("members")
    is_first = row_idx == F.col("first_row")
    is_last = row_idx == F.col("last_row")
    has_lowest_card = card == F.col("lowest_card")
    is_reverse_order = F.col("lowest_card_row") > F.col("highest_card_row")
    return {
        "alone": family_size == 1,
        "in_couple": family_size == 2,
        "in_crowd": family_size > 8,
        "first": is_first,
        "last": is_last,
        "first_of_backward_list": is_first & is_reverse_order,
        "last_of_backward_list": is_last & is_reverse_order,
        "no_card": card.isNull(),
        "first_without_card": is_first & card.isNull(),
        "first_card": has_lowest_card,
        "first_of_all_cards": has_lowest_card & (F.col("cards") == family_size),
        "pays_most": premium == F.col("highest_premium"),
        "pays_least": premium == F.col("lowest_premium"),
        "pays_above_mean": premium * family_size > F.col("family_premium"),
    }


def score_roles(health_ledger: DataFrame, is_holdout: Column) -> RoleScores:
    """Predict each member row's probability of being the holder, training on labelled rows outside the holdout set."""
    role = name_key("relationship")
    card = stripped("card")
    members_df = health.filter_member_rows(health_ledger).select(
        *LEDGER_ORDER,
        "family_code",
        or_zero("premium").alias("premium"),
        # Compare by length first, so that card numbers sort numerically.
        F.when(
            card != "", F.struct(F.length(card).alias("length"), card.alias("text"))
        ).alias("card"),
        is_holdout.alias("held_out"),
        F.when(role != "", role == health.HOLDER_ROLE).alias("label"),
    )
    with_family_stats = with_group_aggregates(
        members_df,
        health.FAMILY_MONTH_KEY,
        tile_salt(),
        F.count("*").alias("members"),
        F.min("row_idx").alias("first_row"),
        F.max("row_idx").alias("last_row"),
        F.count("card").alias("cards"),
        F.min("card").alias("lowest_card"),
        F.min(F.when(F.col("card").isNotNull(), F.struct("card", "row_idx")))[
            "row_idx"
        ].alias("lowest_card_row"),
        F.max(F.struct("card", "row_idx"))["row_idx"].alias("highest_card_row"),
        F.min("premium").alias("lowest_premium"),
        F.max("premium").alias("highest_premium"),
        F.sum("premium").alias("family_premium"),
    )
    features = _build_features()
    feature_cols = [
        feature.eqNullSafe(True).alias(name) for name, feature in features.items()
    ]
    examples = checkpoint(
        with_family_stats.select(*LEDGER_ORDER, "held_out", "label", *feature_cols)
    )

    pattern_counts = patterns.count_patterns(examples, list(features))
    model = patterns.fit(pattern_counts, list(features))
    auc_values = [
        patterns.area_under_roc(pattern_counts, score)
        for score in (model.score(), F.col("first"))
    ]
    return RoleScores(
        examples.select(
            *LEDGER_ORDER,
            "held_out",
            F.col("label").alias("is_holder"),
            model.score().alias("score"),
        ),
        model,
        create_literal_df(
            health_ledger.sparkSession, "auc double, first_row_auc double", [auc_values]
        ),
    )
