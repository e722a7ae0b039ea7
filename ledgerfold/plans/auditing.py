"""Data quality queries that detect dropped amounts, duplicates and identity conflicts affecting statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.learning.holder_role import score_roles
from ledgerfold.learning.person_matches import link_people
from ledgerfold.operators import (
    annual,
    controls,
    dental,
    follow_ups,
    health,
    identities,
    matching,
)
from ledgerfold.plans.common import new_record, read_billing
from ledgerfold.sources.tables import read_ledgers, read_table

# Hold out one in every N workbooks as the test set for the role model.
HOLD_OUT_ONE_IN = 5


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts and amounts of all three ledgers by outcome: counted, or the reason for dropping."""
    return controls.reconcile_ledgers(
        *read_ledgers(spark, data_dir, "health", "dental", "annual").values()
    )


def unmatched_dental_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dental families that match no holder, with the reason and the unmatched amount."""
    billing = read_billing(spark, data_dir)
    return controls.find_unmatched_families(
        billing.health_rows, billing.dental_lines, billing.annual_rows
    )


def suggest_dental_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely holder for each unmatched dental family."""
    return matching.suggest_holders(
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "health_ledger"),
        dental.extract_member_lines(read_table(spark, data_dir, "dental_ledger")),
    )


def compare_dental_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders whose dental amount differs between the statement and the dental report."""
    return controls.find_dental_discrepancies(
        *read_ledgers(spark, data_dir, "health", "dental").values()
    )


def check_dental_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dental sheet's footer total with the sum of its rows."""
    return controls.check_footer_totals(read_table(spark, data_dir, "dental_ledger"))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and duplicate months of each monthly workbook."""
    return controls.month_coverage(read_ledgers(spark, data_dir, "health", "dental"))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health rows that are duplicated within a sheet."""
    return controls.find_duplicate_charges(read_table(spark, data_dir, "health_ledger"))


def holder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families whose holder changes between sheets, which splits their year across several statements."""
    return controls.find_holder_changes(
        health.family_months(read_table(spark, data_dir, "health_ledger"))
    )


def explain_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund rows that make a holder's lines differ from their total, with their workbook positions."""
    return follow_ups.find_mismatch_refunds(
        read_table(spark, data_dir, "health_ledger")
    )


def suggest_holder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family-months with an invalid or placeholder holder ID, with the holder's ID from another sheet."""
    return follow_ups.suggest_holder_ids(read_table(spark, data_dir, "health_ledger"))


def annual_only_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders found only in the annual ledger, with their row count as health plan dependants."""
    annual_rows = annual.filter_valid_rows(read_table(spark, data_dir, "annual_ledger"))
    return controls.find_annual_only_holders(
        read_table(spark, data_dir, "health_ledger"), annual_rows
    )


def members_under_many_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose charges appear on more than one holder's statement."""
    return identities.find_shared_members(read_table(spark, data_dir, "health_ledger"))


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group holders into households based on shared members."""
    return identities.assign_households(read_table(spark, data_dir, "health_ledger"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax IDs that have more than one name spelling in the ledgers."""
    return identities.find_name_variants(
        read_ledgers(spark, data_dir, "health", "dental", "annual")
    )


def frequent_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax IDs that occur on enough health rows to be considered placeholders."""
    return identities.find_frequent_ids(read_table(spark, data_dir, "health_ledger"))


def learn_holder_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to score how likely each member row is to be its family's holder, and report holdout metrics."""
    result = score_roles(
        read_table(spark, data_dir, "health_ledger"),
        F.col("workbook_id") % HOLD_OUT_ONE_IN == 0,
    )
    new_record(spark, "holder-role").note("quality", result.quality)
    return result.scores


def learn_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tax ID for each ledger row without a usable one, and report holdout metrics."""
    result = link_people(read_ledgers(spark, data_dir, "health", "dental", "annual"))
    new_record(spark, "person-matches").note("quality", result.quality)
    return result.links
