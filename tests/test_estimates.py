"""Test that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerfold.operators import identities
from ledgerfold.plans import auditing, auditing_sql, reporting, reporting_sql
from tests.support import run_reference_sql, collect_tuples


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_reference_sql(data_dir, sql).to_pylist()]


def test_approx_covered_lives_within_error_bound(spark, data_dir):
    estimates = sorted(collect_tuples(reporting.approx_covered_lives(spark, data_dir)))
    for estimate, exact in zip(
        estimates,
        sorted(query_exact_rows(data_dir, reporting_sql.EXACT_COVERED_LIVES)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_spend_quantiles_are_observed_totals_within_rank_error(spark, data_dir):
    totals = dict(query_exact_rows(data_dir, reporting_sql.SORTED_POSITIVE_TOTALS))
    quantiles = collect_tuples(reporting.approx_spend_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in quantiles) == [
        (c, pct) for c in sorted(totals) for pct in (25, 50, 75, 90, 99)
    ]
    for category, pct, holder_count, amount in quantiles:
        ranks = range(
            bisect_left(totals[category], amount) + 1,
            bisect_right(totals[category], amount) + 1,
        )
        assert holder_count == len(totals[category])
        assert any(
            abs(rank - holder_count * pct / 100) <= 0.001 * holder_count + 1
            for rank in ranks
        )


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        tax_id for tax_id, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for tax_id, n_rows, valid_rows in estimates:
        assert (
            valid_rows == total
            and exact_counts[tax_id] >= 0.001 * total
            and abs(n_rows - exact_counts[tax_id]) <= 0.001 * total
        )


def test_frequent_tax_ids(spark, data_dir):
    exact_counts = dict(query_exact_rows(data_dir, auditing_sql.EXACT_TAX_ID_COUNTS))
    assert_frequency_estimates(
        collect_tuples(auditing.frequent_tax_ids(spark, data_dir)), exact_counts
    )


def test_frequent_tax_ids_when_cardinality_exceeds_sketch_capacity(spark):
    # ID k appears in about 2k rows for k up to 400; roughly 250,000 other IDs appear once each.
    ids_df = spark.range(400_000, numPartitions=7).selectExpr("id * 7919 % 400000 AS n")
    ledger_df = ids_df.selectExpr(
        "lpad(IF(n < 170000, floor(sqrt(n)), n), 11, '0') AS tax_id"
    )
    estimates = collect_tuples(identities.find_frequent_ids(ledger_df))
    assert estimates
    assert_frequency_estimates(
        estimates, Counter(ledger_df.toArrow()["tax_id"].to_pylist())
    )
