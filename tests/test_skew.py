"""Tests that the skew-safe operators match plain windows and joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.model import HEALTH_AMOUNT_COLUMNS
from ledgerfold.operators import dental, health, reports, skew
from ledgerfold.sources.tables import read_table
from tests.support import assert_same_rows, shuffled_rows, collect_tuples

NUM_ROWS = 200_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Return a session with auto-broadcast joins disabled and 32 shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_single_sheet_df(spark, **columns):
    """Build a DataFrame for one large sheet with its rows out of order."""
    position_exprs = {
        "workbook_id": "1L",
        "sheet_idx": "0",
        "sheet": "'JAN 2025'",
        "row_idx": f"id * 7919 % {NUM_ROWS} - 50",
    }
    df = spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        *[f"{expr} AS {name}" for name, expr in position_exprs.items()]
    )
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_forward_fill_crosses_all_null_blocks_but_not_sheets(spark):
    sheet_df = make_single_sheet_df(
        spark,
        rare="IF(row_idx IN (3, 8191, 8192, 90000), row_idx, NULL)",
        never="CAST(NULL AS INT)",
    )
    df = sheet_df.union(
        sheet_df.filter("row_idx > 50000").withColumn("sheet_idx", F.lit(1))
    )
    window = Window.partitionBy("workbook_id", "sheet_idx").orderBy("row_idx")
    expected_df = df.withColumn("rare", F.last("rare", ignorenulls=True).over(window))
    assert_same_rows(skew.forward_fill(df, "rare", "never"), expected_df)


@pytest.mark.parametrize("gap", [10_000, 2**31 + 1, 2**50 - 1])
def test_forward_fill_handles_row_index_gaps_of_any_size(spark, gap):
    df = spark.range(-8000, 8000, numPartitions=5).selectExpr(
        "1L AS workbook_id",
        "INT(pmod(id, 2)) AS sheet_idx",
        f"id * {gap} AS row_idx",
        "IF(id IN (-7001, -2, 6000), id, NULL) AS rare",
        "IF(id % 7 = 0, id, NULL) AS common",
    )
    window = Window.partitionBy("workbook_id", "sheet_idx").orderBy("row_idx")
    expected_df = df.withColumns(
        {c: F.last(c, ignorenulls=True).over(window) for c in ("rare", "common")}
    )
    assert_same_rows(skew.forward_fill(df, "rare", "common"), expected_df)


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_number_rows_matches_row_number(as_on_a_cluster, keys):
    group_expr = "IF(id % 3 = 0, '5', STRING(id % 100)) AS group"
    df = as_on_a_cluster.range(20_000).selectExpr(group_expr, "md5(STRING(id)) AS text")
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy("text"))
    )
    numbered_df = skew.number_rows(df, keys, ["text"], "place")
    assert_same_rows(numbered_df, expected_df)
    assert get_max_partition_size(numbered_df) < 20_000 / 4


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_number_rows_shuffles_once_and_balances_partitions(as_on_a_cluster, keys):
    df = as_on_a_cluster.range(20_000).selectExpr(
        "id % 3 = 0 AS group", "md5(STRING(id)) AS text"
    )
    with shuffled_rows(as_on_a_cluster) as shuffle_row_counts:
        numbered_df = skew.number_rows(df, keys, ["text"], "place")
        assert len(set(collect_tuples(numbered_df, *keys, "place"))) == 20_000
    assert shuffle_row_counts == [20_000]
    assert get_max_partition_size(numbered_df.filter("place > 0")) < 1.5 * 20_000 / 32
    assert not as_on_a_cluster.catalog.listTables(pattern="ledgerfold*")


def test_number_rows_is_correct_with_bucketing_disabled(as_on_a_cluster):
    as_on_a_cluster.conf.set("spark.sql.sources.bucketing.enabled", "false")
    numbered_df = skew.number_rows(
        as_on_a_cluster.range(999).selectExpr("id DIV 100 AS key", "id"),
        ["key"],
        ["id"],
        "n",
    )
    assert sorted(collect_tuples(numbered_df, "id", "n")) == [
        (n, n % 100 + 1) for n in range(999)
    ]


def test_skewed_family_spans_partitions_and_resolves_to_one_holder(as_on_a_cluster):
    amount_exprs = dict.fromkeys(HEALTH_AMOUNT_COLUMNS, "CAST(1 AS DECIMAL(18,6))")
    ledger_df = make_single_sheet_df(
        as_on_a_cluster,
        name="'n'",
        tax_id="lpad(row_idx + 100, 11, '0')",
        relationship="IF(row_idx IN (150000, 180000), 'Titular', NULL)",
        family_code="'0'",
        card="''",
        **amount_exprs,
    )
    counted_df = health.filter_counted_rows(ledger_df)
    assert collect_tuples(counted_df.groupBy("holder_id", "first_row").count()) == [
        ("00000150100", -50, NUM_ROWS)
    ]
    assert get_max_partition_size(counted_df) < NUM_ROWS / 5


def test_skewed_section_spans_partitions(as_on_a_cluster):
    ledger_df = make_single_sheet_df(
        as_on_a_cluster,
        user_id="IF(row_idx = -50, 'Usuário Responsável: A', '1')",
        name="'n'",
        relationship="''",
        tax_id="''",
        amount="CAST(1 AS DECIMAL(18,6))",
    )
    lines_df = dental.extract_member_lines(reports.filter_reportable_rows(ledger_df))
    assert collect_tuples(dental.aggregate_by_family(lines_df)) == [
        ("A", "", NUM_ROWS - 1, NUM_ROWS - 1)
    ]
    assert get_max_partition_size(lines_df) < NUM_ROWS / 5


def test_filtering_by_workbook_avoids_partition_skew(as_on_a_cluster):
    df = make_single_sheet_df(as_on_a_cluster, workbook_id="IF(row_idx < 0, 2L, 1L)")
    workbook_ids_df = create_literal_df(
        as_on_a_cluster, "workbook_id bigint", [[2], [3]]
    )
    matched_df, unmatched_df = (
        skew.filter_tiles(df, workbook_ids_df, keep=keep) for keep in (True, False)
    )
    assert (matched_df.count(), unmatched_df.count()) == (50, NUM_ROWS - 50)
    assert get_max_partition_size(unmatched_df) < NUM_ROWS / 5


def test_prepare_for_skew_join_lets_aqe_split_skewed_partition(as_on_a_cluster):
    as_on_a_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    as_on_a_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_single_sheet_df(
        as_on_a_cluster,
        key="IF(row_idx % 2 = 0, 0, row_idx)",
        text="md5(STRING(row_idx))",
    )
    lookup_df = df.groupBy("key").count()

    def count_hot_key_partitions(joined_df):
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.max("count").alias("hottest"), F.max("text")
        )
        return sum(row.hottest > 1 for row in partition_stats_df.collect())

    assert count_hot_key_partitions(df.join(lookup_df, "key")) == 1
    assert (
        count_hot_key_partitions(df.join(skew.prepare_for_skew_join(lookup_df), "key"))
        > 2
    )


def test_family_rows_for_one_year_stay_in_one_partition(as_on_a_cluster, sample_dir):
    counted_df = health.filter_counted_rows(
        read_table(as_on_a_cluster, sample_dir, "health_ledger")
    )
    family_partitions_df = counted_df.select(
        "workbook_id", "family_code", F.spark_partition_id()
    ).distinct()
    assert (
        family_partitions_df.groupBy("workbook_id", "family_code")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
