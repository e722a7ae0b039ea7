import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerfold.llm import queries
from ledgerfold.llm.mixing import FIXED_POINT_SCALE, MixConfig, mix_documents, plan_mix
from ledgerfold.llm.tables import with_running_total
from tests.llm.corpora import read_sample_rows, table, words
from tests.support import assert_same_rows, collect_tuples

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def assert_systematic_sampling(plan):
    """Assert that copy counts round the sampling rate and each source is within one document's size of its target."""
    docs_by_source = defaultdict(list)
    for source, source_size, target, size, copies in collect_tuples(
        plan, "source", "source_size", "target", "size", "copies"
    ):
        docs_by_source[source, source_size, target].append((size, copies))
    for (_, source_size, target), docs in docs_by_source.items():
        rate = target / source_size if source_size else 0
        assert sum(size for size, _ in docs) == source_size
        assert {copies for _, copies in docs} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(copies for _, copies in docs) - rate * len(docs)) < 1
        assert abs(sum(size * copies for size, copies in docs) - target) <= max(docs)[0]
    return {source: target for source, _, target in docs_by_source}


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"": 0, "B": 1000, "a": 100, "\uffee": 400, "😀": 2000, None: 500}
    rows = [
        (n, "w\t" * (size // 20), source)
        for source, size in sizes.items()
        for n in range(20)
    ]
    # Of the 6000-word budget, three sources are capped at 200, 800 and 1000; the two with weight 1 split the rest.
    targets = {"": 0, "B": 2000, "a": 200, "\uffee": 800, "😀": 2000, None: 1000}
    assert assert_systematic_sampling(
        plan_mix(
            table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), MixConfig((3, 1, 2), 1.5, 2)
        )
    ) == pytest.approx(targets)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice(["web", "web", "books", "spam"]))
        for n in range(300)
    ]
    rows += [
        (None, None, None),
        (None, "x", None),
        *[(7, "said again", "books")] * 9,
        (8, "long " * 3000, "web"),
    ]
    docs = table(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    config = MixConfig({"web": 1, "books": 1, None: 1}, budget=0.7, max_epochs=3)
    plan = plan_mix(
        table(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(7), config
    )
    targets = assert_systematic_sampling(plan)
    assert (targets["spam"], targets[None], targets["web"]) == (0, 3, targets["books"])
    planned_copies = Counter()
    for *doc_key, copies in collect_tuples(plan, "doc_id", "size", "source", "copies"):
        planned_copies[*doc_key] += copies
    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(
            (n, len(words(text)), source)
            for n, text, source in collect_tuples(mixed_df, *docs.columns[:3])
        )
        == planned_copies
    )


def test_copy_counts_match_reference_prefix_sum(spark):
    # All sizes are distinct, so the documents sort in ID order. The last document is 6 MB.
    rows = [
        (n, "w " * size, "web") for n, size in enumerate([*range(1, 200), 3_000_004])
    ]
    offset = (
        spark.range(1)
        .select(F.pmod(F.xxhash64(F.lit(5), F.lit("0web")), F.lit(FIXED_POINT_SCALE)))
        .first()[0]
    )
    cumulative_copies = [
        (offset + n * 11 * FIXED_POINT_SCALE // 8) // FIXED_POINT_SCALE
        for n in range(len(rows) + 1)
    ]
    plan = plan_mix(
        table(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        MixConfig([1], budget=11 / 8, max_epochs=2, seed=5),
    )
    assert sorted(collect_tuples(plan, "doc_id", "copies")) == [
        (n, cumulative_copies[n + 1] - cumulative_copies[n]) for n in range(len(rows))
    ]


def test_rows_differing_by_one_microsecond_remain_distinct(spark):
    docs = spark.range(2).selectExpr(
        "7L AS doc_id",
        "'same' AS text",
        "'web' AS source",
        "timestamp_micros(id) AS at",
    )
    assert_same_rows(mix_documents(docs, MixConfig([1])), docs)


def test_running_total_matches_window_sum_on_skewed_groups(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 4 = 0, id % 50, 0) AS group", "id", "id % 7 AS value"
    )
    result_df = with_running_total(df, ["group"], ["id"], "value", "total")
    assert_same_rows(
        result_df,
        df.withColumn(
            "total", F.sum("value").over(Window.partitionBy("group").orderBy("id"))
        ),
    )


def test_source_mix_query(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    sizes = {doc_id: len(words(text)) for doc_id, text in read_sample_rows(sample_dir)}
    assert (
        dict(
            collect_tuples(
                result_df.filter("taken = size * copies AND copies <= 2"),
                "doc_id",
                "size",
            )
        )
        == sizes
    )
    assert sum(assert_systematic_sampling(result_df).values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
