"""Queries for ledger consolidation and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.model import LEDGER_ORDER
from ledgerfold.operators import annual, dental, health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.plans.common import read_billing
from ledgerfold.sources.tables import read_ledgers, read_table


def clean_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the name, tax ID and codes of each health row."""
    return health.normalize_member_keys(read_table(spark, data_dir, "health_ledger"))


def family_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holder and total charges per family and monthly sheet."""
    return health.family_months(read_table(spark, data_dir, "health_ledger")).select(
        *health.FAMILY_MONTH_KEY,
        "holder_row",
        "holder_id",
        "holder_name",
        "by_role",
        "members",
        "consult",
        "premium"
    )


def trace_health_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each health row with its holder, or the reason it is excluded from statements."""
    return health.trace_rows(read_table(spark, data_dir, "health_ledger"))


def health_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive consult and premium charges from the health rows, with their holder IDs."""
    lines = health.build_charge_lines(
        health.filter_counted_rows(read_table(spark, data_dir, "health_ledger"))
    )
    return lines.select(*LEDGER_ORDER, "category", "holder_id", "name", "ref", "amount")


def health_holder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly health plan totals for each holder's family."""
    family_months = health.family_months(read_table(spark, data_dir, "health_ledger"))
    return health.holder_totals(family_months).select(*health.HEALTH_TOTAL_COLUMNS)


def dental_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family section of the dental sheets with its member count and total amount."""
    return dental.sections(read_table(spark, data_dir, "dental_ledger"))


def dental_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declarable dental rows, each assigned to the family of the preceding section marker."""
    return dental.extract_member_lines(
        read_table(spark, data_dir, "dental_ledger")
    ).drop("sheet")


def annual_holder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the second insurer's valid annual amounts per tax ID."""
    return annual.aggregate_by_holder(
        annual.filter_valid_rows(read_table(spark, data_dir, "annual_ledger"))
    ).drop("first_seen")


def consolidate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all three ledgers into one row of category totals per plan holder."""
    return read_billing(spark, data_dir).holders()


def consolidate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all three ledgers into numbered detail lines per holder."""
    return read_billing(spark, data_dir).lines()


def holder_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record of totals and detail lines per holder."""
    return read_billing(spark, data_dir).records()


def holder_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each holder a sequence number for printing and mailing."""
    ledgers = read_ledgers(spark, data_dir, "health", "annual")
    return Billing.from_ledgers(
        ledgers["health"], annual_ledger=ledgers["annual"]
    ).holder_order()
