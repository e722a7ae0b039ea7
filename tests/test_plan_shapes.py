"""Test physical plan properties that affect query scalability."""

import re

import pytest

from ledgerfold.plans import auditing, ledgers, printing, reporting, sheets, updates

QUERIES_WITHOUT_CHECKPOINTS = [
    ledgers.clean_member_keys,
    ledgers.trace_health_rows,
    ledgers.health_charge_lines,
    ledgers.dental_sections,
    ledgers.consolidate_holders,
    sheets.map_columns,
    sheets.detect_layout_changes,
    printing.statement_detail_rows,
    printing.statement_file_names,
    reporting.year_over_year,
    reporting.health_monthly_report,
    reporting.billing_rollup,
    reporting.top_spenders,
    auditing.annual_only_holders,
    auditing.unmatched_dental_sections,
    auditing.compare_dental_outputs,
    auditing.name_variants,
    updates.restated_holders,
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", QUERIES_WITHOUT_CHECKPOINTS, ids=lambda query: query.__name__
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(plan_of, query):
    assert not re.findall(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition",
        plan_of(query),
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (printing.validate_records, 0),
        (printing.statement_pages, 0),
        (printing.statement_summary_rows, 0),
        (printing.statement_detail_rows, 0),
        (ledgers.family_month_totals, 1),
        (reporting.coverage_spells, 1),
        (ledgers.health_holder_totals, 2),
        (auditing.suggest_holder_ids, 2),
    ],
)
def test_shuffle_count(plan_of, query, expected):
    assert count_shuffles(plan_of(query)) == expected


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    totals_plan = plan_of(ledgers.health_holder_totals)
    assert "PushedFilters: [IsNotNull(name), IsNotNull(tax_id)]" in totals_plan
    assert not re.search("ReadSchema: .*(card|sheet:|received_at)", totals_plan)
    assert not re.search(
        "ReadSchema: .*(name|ref):", plan_of(printing.validate_records)
    )


def test_top_spenders_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(reporting.top_spenders))
