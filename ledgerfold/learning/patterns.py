"""Logistic regression on boolean features, trained on aggregated counts.

Regardless of the number of examples, k boolean features allow only 2^k patterns. A single aggregation counts
the examples per pattern, and the model is fitted with these counts as sample weights. This is equivalent to
fitting on the individual examples, but scans the data once instead of once per iteration.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.workspace import checkpoint

MAX_FEATURES = 20
REGULARIZATION = 1e-4


@dataclass(frozen=True)
class PatternModel:
    """A model of the positive class's log-odds: the intercept plus the weight of each feature that is true."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the probability of the positive class, computed from the feature columns."""
        terms = [
            F.when(F.col(name), weight).otherwise(0.0)
            for name, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def count_patterns(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the `count` of labelled examples, grouped by the features, `label` and `held_out`."""
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"More than {MAX_FEATURES} features would allow too many patterns"
        )
    return checkpoint(
        examples.filter(F.col("label").isNotNull())
        .groupBy(*features, "label", "held_out")
        .count()
    )


def fit(pattern_counts: DataFrame, features: Sequence[str]) -> PatternModel:
    """Fit a model on the non-holdout patterns. If either class is absent, only the smoothed base rate is learned."""
    # A single sorted partition keeps floating-point sums deterministic, regardless of how the examples were stored.
    train_df = (
        pattern_counts.filter(~F.col("held_out"))
        .coalesce(1)
        .sortWithinPartitions(*features, "label")
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return PatternModel(
            math.log(
                (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1)
            ),
            {},
        )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION, tol=1e-4)
    model = estimator.fit(
        assembled_df.withColumn("label", F.col("label").cast("double"))
    )
    return PatternModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def area_under_roc(pattern_counts: DataFrame, score: Column) -> float | None:
    """Return the ROC AUC on the holdout set, or None unless it contains both classes.

    This is the probability that a positive example scores above a negative one, with ties counting as half.
    """
    count_exprs = [
        F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(0))
        for label in (True, False)
    ]
    counts_by_score = sorted(
        pattern_counts.filter("held_out").groupBy(score).agg(*count_exprs).collect()
    )
    concordant_pairs = cum_positives = cum_negatives = 0
    for _, positives, negatives in counts_by_score:
        concordant_pairs += positives * (cum_negatives + negatives / 2)
        cum_positives = cum_positives + positives
        cum_negatives = cum_negatives + negatives
    return (
        concordant_pairs / (cum_positives * cum_negatives)
        if cum_positives and cum_negatives
        else None
    )
