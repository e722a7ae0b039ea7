"""Evaluate the ML models on held-out data."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df, union_ledgers
from ledgerfold.functions.tax_ids import clean_id, is_personal
from ledgerfold.functions.text import is_blank
from ledgerfold.learning import patterns
from ledgerfold.learning.holder_role import score_roles
from ledgerfold.learning.person_matches import link_people
from ledgerfold.model import LEDGER_ORDER, PLAN_KINDS
from ledgerfold.operators import health
from ledgerfold.plans import auditing
from ledgerfold.sources.tables import read_ledgers, read_table
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def role_scores(spark, sample_dir):
    return auditing.learn_holder_role(spark, sample_dir)


def test_role_model_has_high_auc_on_held_out_rows(role_scores):
    test_pdf = pd.DataFrame(
        role_scores.where("held_out").dropna().toArrow().to_pydict()
    )
    holder_count = test_pdf.is_holder.sum()
    u_statistic = (
        test_pdf.score.rank()[test_pdf.is_holder].sum()
        - holder_count * (holder_count + 1) / 2
    )
    assert u_statistic / holder_count / (len(test_pdf) - holder_count) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, role_scores):
    is_held_out = F.col("workbook_id") % auditing.HOLD_OUT_ONE_IN == 0
    arbitrary_label = F.when(F.col("row_idx") % 2 == 0, "Titular").otherwise("x")
    noisy_relationship = F.when(is_held_out, arbitrary_label).otherwise(
        F.col("relationship")
    )
    ledger_df = (
        read_table(spark, sample_dir, "health_ledger")
        .withColumn("relationship", noisy_relationship)
        .repartition(3)
    )
    result = score_roles(ledger_df, is_held_out)
    assert sorted(collect_tuples(result.scores.drop("is_holder"))) == sorted(
        collect_tuples(role_scores.drop("is_holder"))
    )
    assert result.quality.first().auc == pytest.approx(0.5, abs=0.1)


def test_scores_all_member_rows_without_labels(spark, odd_dir):
    ledger_df = read_table(spark, odd_dir, "health_ledger")
    scores_df = score_roles(
        ledger_df.withColumn("relationship", F.lit(" ")), F.lit(False)
    ).scores
    assert collect_tuples(scores_df.groupBy("is_holder", "score").count()) == [
        (None, 0.5, health.filter_member_rows(ledger_df).count())
    ]


def test_auc_counts_ties_as_half(spark):
    score_counts = [(0.1, False, 3), (0.5, False, 1), (0.5, True, 2), (0.9, True, 2)]
    df = create_literal_df(
        spark, "score double, label boolean, count bigint", score_counts
    ).withColumn("held_out", F.lit(True))
    assert patterns.area_under_roc(df, F.col("score")) == (2 * 3.5 + 2 * 4) / 16


def test_record_linkage_recovers_masked_ids(spark, sample_dir):
    ledgers = read_ledgers(spark, sample_dir, *PLAN_KINDS)
    is_masked = (
        is_personal(clean_id("tax_id"))
        & ~is_blank("name")
        & (F.hash(*LEDGER_ORDER) % 20 == 0)
    )
    ground_truth_df = union_ledgers(
        ledgers, *LEDGER_ORDER, F.when(is_masked, clean_id("tax_id")).alias("true_id")
    ).dropna()
    masked_ledgers = {
        kind: df.withColumn("tax_id", F.when(~is_masked, F.col("tax_id")))
        for kind, df in ledgers.items()
    }

    result = link_people(masked_ledgers)
    test_rows = ground_truth_df.join(
        result.links, ["ledger", *LEDGER_ORDER], "left"
    ).collect()
    is_correct = [
        row.tax_id == row.true_id for row in test_rows if row.status == "linked"
    ]
    assert all(row.status for row in test_rows)
    assert sum(is_correct) / len(is_correct) > 0.98
    assert sum(is_correct) / len(test_rows) > 0.9
    assert result.quality.first().precision > 0.9


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_returns_one_result_per_named_row_without_valid_id(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    ledger_df = union_ledgers(
        read_ledgers(spark, data_dir, *PLAN_KINDS), *LEDGER_ORDER, "name", "tax_id"
    )
    expected_df = ledger_df.where(
        ~is_blank("name") & ~is_personal(clean_id("tax_id"))
    ).drop("name", "tax_id")
    assert_same_rows(
        auditing.learn_person_matches(spark, data_dir).select(*expected_df.columns),
        expected_df,
    )
