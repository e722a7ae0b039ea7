"""Identity resolution: tax IDs with several names, members shared between holders, and placeholder IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import union_ledgers
from ledgerfold.functions.money import sum_amounts
from ledgerfold.functions.tax_ids import clean_id, is_personal
from ledgerfold.functions.text import folded, stripped
from ledgerfold.operators import health
from ledgerfold.operators.graph import connected_components
from ledgerfold.operators.skew import hash_salt, with_group_aggregates
from ledgerfold.workspace import checkpoint

SKETCH_MERGE_GROUPS = 1024


def find_name_variants(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Return tax IDs with several name spellings, the distinct counts per normalization, and the most common spelling."""
    spellings = (
        union_ledgers(ledgers, "tax_id", stripped("name").alias("name"))
        .filter(F.col("name") != "")
        .groupBy(clean_id("tax_id").alias("tax_id"), "name")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("name_folded", folded("name"))
        .filter(is_personal(F.col("tax_id")))
    )
    return (
        spellings.groupBy("tax_id")
        .agg(
            F.count("*").alias("spellings"),
            F.count_distinct(F.upper("name")).alias("name_keys"),
            F.count_distinct("name_folded").alias("folded_forms"),
            F.min(F.struct(-F.col("n_rows"), "name"))["name"].alias("usual_name"),
            F.max("n_rows").alias("usual_rows"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(F.col("spellings") > 1)
    )


def build_memberships(health_ledger: DataFrame) -> DataFrame:
    """Return the amount billed per member and holder, for members with a personal tax ID."""
    return (
        health.filter_counted_rows(health_ledger)
        .groupBy(clean_id("tax_id").alias("member_id"), "holder_id")
        .agg(sum_amounts(health.billed_amount()).alias("amount"))
        .filter(is_personal(F.col("member_id")))
    )


def find_shared_members(health_ledger: DataFrame) -> DataFrame:
    """Return the members charged to several holders, each of whom could deduct the expense."""
    return (
        build_memberships(health_ledger)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("holders"),
            F.sort_array(F.collect_list("holder_id")).alias("holder_ids"),
            F.bool_or(F.col("holder_id") == F.col("member_id")).alias("is_holder"),
            sum_amounts("amount").alias("amount"),
        )
        .filter(F.col("holders") > 1)
    )


def assign_households(health_ledger: DataFrame) -> DataFrame:
    """Assign each holder to a household: the connected component of holders linked by shared members.

    Each of a member's holders gets one edge to the smallest holder ID, which connects them without generating all pairs.
    """
    memberships = checkpoint(
        build_memberships(health_ledger)
        .filter(is_personal(F.col("holder_id")))
        .drop("amount")
    )
    edges = with_group_aggregates(
        memberships,
        ["member_id"],
        hash_salt("holder_id"),
        F.min("holder_id").alias("smallest"),
    )
    components = connected_components(edges.select("holder_id", "smallest"))
    sized_components = with_group_aggregates(
        components, ["component"], hash_salt("node"), F.count("*").alias("holders")
    )
    # Every holder is a member of their own family.
    holders = memberships.filter(F.col("member_id") == F.col("holder_id"))
    return holders.join(
        sized_components, F.col("holder_id") == F.col("node"), "left"
    ).select(
        "holder_id",
        F.coalesce("component", "holder_id").alias("household_id"),
        F.coalesce("holders", F.lit(1)).alias("holders"),
    )


def find_frequent_ids(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every valid ID found on at least `min_share` of the rows with a valid ID, and none below half that share.

    Uses a single pass with a frequent-items sketch. Tasks shuffle fixed-size sketches instead of IDs, and the sketches
    are merged in two stages so that no task receives all of them. Tracking m items bounds the count error at 3.5 / m
    of the total row count, which is well within the margin around the threshold used here.
    """
    top_k = int(2 / min_share)
    max_tracked = int(20 / min_share)
    merged_sketch = (
        ledger.select(
            clean_id("tax_id").alias("tax_id"), F.spark_partition_id().alias("task")
        )
        .filter(F.col("tax_id") != "")
        .groupBy(F.col("task") % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(tax_id, {max_tracked})").alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        # Group by a constant so that tasks without a sketch emit nothing; Spark cannot serialize an empty merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("n_rows").alias("valid_rows"),
        )
    )
    top_ids = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "tax_id", "n_rows"
    )
    return merged_sketch.select(top_ids, "valid_rows").filter(
        F.col("n_rows") >= 0.75 * min_share * F.col("valid_rows")
    )
