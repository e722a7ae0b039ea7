"""Annual reporting queries: aggregates by beneficiary, month, sponsor and provider, and year-over-year comparisons."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators import analytics, dental, health, records, reports
from ledgerfold.plans.common import CURRENT_YEAR_SETTINGS, ledger_run, read_billing
from ledgerfold.settings import RunSettings
from ledgerfold.sources.tables import read_ledgers, read_table


def dental_report(
    spark: SparkSession, data_dir: str, settings: RunSettings = CURRENT_YEAR_SETTINGS
) -> DataFrame:
    """The dental beneficiaries by month and family over the whole ledger, exported as CSV.

    Absent workbooks and sheets are reported first, and end the run if its settings are strict.
    """
    return ledger_run(spark, data_dir, settings, "dental").dental_report()


def dental_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the beneficiaries, families and money of the dental report."""
    reportable_df = reports.filter_reportable_rows(
        read_table(spark, data_dir, "dental_ledger")
    )
    return reports.summarize_dental_report(
        reports.aggregate_beneficiaries(reportable_df)
    )


def health_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly health plan charges for each member of each family."""
    return reports.build_health_report(read_table(spark, data_dir, "health_ledger"))


def provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement totals per provider, for reconciliation against the provider's own filing."""
    return analytics.compute_provider_totals(
        read_billing(spark, data_dir).holders(),
        read_table(spark, data_dir, "providers"),
    )


def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up charges by sponsor, category and month, with subtotals and a grand total."""
    return analytics.compute_billing_rollup(
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "health_ledger"),
        dental.extract_member_lines(read_table(spark, data_dir, "dental_ledger")),
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders by health spending for each sponsor."""
    family_months_df = health.family_months(
        read_table(spark, data_dir, "health_ledger")
    )
    return analytics.rank_top_spenders(
        read_table(spark, data_dir, "workbooks"), family_months_df
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holder's grand total with the total in their stored prior-year record."""
    prior_accounts = records.build_accounts_from_records(
        read_table(spark, data_dir, "prior_records")
    )
    return analytics.compare_year_over_year(
        read_billing(spark, data_dir).holders(), prior_accounts
    )


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's coverage periods, defined as consecutive billed months."""
    return analytics.compute_coverage_periods(
        read_table(spark, data_dir, "health_ledger")
    )


def approx_covered_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct member count for each plan, per month and for the full year."""
    return analytics.estimate_covered_lives(
        read_ledgers(spark, data_dir, "health", "dental")
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of annual spending per holder for each category."""
    return analytics.estimate_spend_quantiles(read_billing(spark, data_dir).holders())
