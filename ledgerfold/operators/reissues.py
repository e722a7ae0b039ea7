"""Health sheet corrections. Each reissue replaces a whole sheet, and only the highest revision is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import TOTAL
from ledgerfold.model import HEALTH_LEDGER_SCHEMA, HEALTH_REISSUES_SCHEMA, SHEET_KEY
from ledgerfold.operators import health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.skew import filter_tiles, prepare_for_skew_join
from ledgerfold.workspace import run_concurrently, write_temp_table


def get_latest_revisions(reissues: DataFrame) -> DataFrame:
    """Return the highest `revision` of each reissued sheet, regardless of arrival order."""
    return reissues.groupBy(*SHEET_KEY).agg(F.max("revision").alias("revision"))


def select_revision_rows(reissues: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the given revision of each sheet."""
    return filter_tiles(
        reissues.select(*HEALTH_REISSUES_SCHEMA), revisions, keep=True
    ).distinct()


def list_corrected_sheets(health_ledger: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the position and name of every sheet in the ledger after corrections are applied."""
    latest_sheets = reissues.groupBy(*SHEET_KEY).agg(
        F.max(F.struct("revision", "sheet"))["sheet"].alias("sheet")
    )
    return (
        health_ledger.select(*SHEET_KEY, "sheet")
        .distinct()
        .join(latest_sheets, list(SHEET_KEY), "left_anti")
        .unionByName(latest_sheets)
    )


def apply_corrections(health_ledger: DataFrame, reissues: DataFrame) -> DataFrame:
    """Upsert the latest revision of each reissued sheet into the ledger."""
    revisions = write_temp_table(get_latest_revisions(reissues), "latest-revisions")
    unchanged_rows = filter_tiles(
        health_ledger.select(*HEALTH_LEDGER_SCHEMA),
        revisions.select(*SHEET_KEY),
        keep=False,
    )
    return unchanged_rows.unionByName(
        write_temp_table(
            select_revision_rows(reissues, revisions).drop("revision"), "new-sheets"
        )
    )


def get_affected_billing(
    billing: Billing, reissues: DataFrame
) -> tuple[Billing, Billing]:
    """Return the full-year billing, before and after corrections, of each holder in a replaced or new sheet."""
    spark = reissues.sparkSession
    ledger = billing.health_rows.select(*HEALTH_LEDGER_SCHEMA)
    revisions = write_temp_table(get_latest_revisions(reissues), "latest-revisions")
    old_sheets, new_sheets = run_concurrently(
        spark,
        lambda: write_temp_table(
            filter_tiles(ledger, revisions.select(*SHEET_KEY), keep=True),
            "replaced-sheets",
        ),
        lambda: write_temp_table(
            select_revision_rows(reissues, revisions).drop("revision"), "new-sheets"
        ),
    )
    holder_id_dfs = [
        health.family_months(sheets).select("holder_id")
        for sheets in (old_sheets, new_sheets)
    ]
    affected_holders = write_temp_table(
        holder_id_dfs[0].union(holder_id_dfs[1]).distinct(), "affected-holders"
    )

    def filter_affected(df: DataFrame, id_column: str) -> DataFrame:
        return df.join(affected_holders.toDF(id_column), id_column, "left_semi")

    families = filter_affected(
        health.aggregate_family_months_with_salts(ledger), "holder_id"
    ).join(revisions, list(SHEET_KEY), "left_anti")
    other_sheets, dental_lines = run_concurrently(
        spark,
        lambda: write_temp_table(
            health.filter_counted_rows(ledger, families).select(*HEALTH_LEDGER_SCHEMA),
            "affected-rows",
        ),
        lambda: write_temp_table(
            filter_affected(billing.dental_lines, "section_id"), "affected-dental-lines"
        ),
    )
    annual_rows = filter_affected(billing.annual_rows, "tax_id")
    return tuple(
        Billing(other_sheets.unionByName(sheets), dental_lines, annual_rows)
        for sheets in (old_sheets, new_sheets)
    )


def find_restated_holders(health_ledger: DataFrame, reissues: DataFrame) -> DataFrame:
    """Find the holders who are added, removed or have different health totals after corrections are applied.

    Holders are determined per sheet, so the ledger is read once: unchanged sheets count toward both old and new totals.
    """
    revisions = get_latest_revisions(reissues)
    original = (
        health.family_months(health_ledger)
        .join(prepare_for_skew_join(revisions), list(SHEET_KEY), "left")
        .select(
            "holder_id",
            "consult",
            "premium",
            F.lit(True).alias("old"),
            F.col("revision").isNull().alias("new"),
        )
    )
    corrected = health.family_months(select_revision_rows(reissues, revisions)).select(
        "holder_id",
        "consult",
        "premium",
        F.lit(False).alias("old"),
        F.lit(True).alias("new"),
    )

    def sum_category(version: str, category: str) -> Column:
        return (
            F.sum(F.when(F.col(version), F.col(category)))
            .cast(TOTAL)
            .alias(f"{version}_{category}")
        )

    total_keys = [
        (version, category)
        for category in ("consult", "premium")
        for version in ("old", "new")
    ]
    change_type = (
        F.when(F.col("old_consult").isNull(), "added")
        .when(F.col("new_consult").isNull(), "removed")
        .when(
            F.array("old_consult", "old_premium")
            != F.array("new_consult", "new_premium"),
            "changed",
        )
    )
    return (
        original.unionByName(corrected)
        .groupBy("holder_id")
        .agg(*[sum_category(version, category) for version, category in total_keys])
        .select(
            "holder_id",
            change_type.alias("change"),
            *[f"{version}_{category}" for version, category in total_keys],
        )
        .filter(F.col("change").isNotNull())
    )
