"""Find the holders whose statements are on hold because a sponsor that bills them sent incomplete data.

An absent or rejected workbook contributes no rows, so it cannot identify the holders whose totals are incomplete. They
are inferred from the sponsor's other workbooks: a late dental workbook may affect anyone in that sponsor's health
workbook. If the workbook was valid in an earlier run, the holders it billed then are affected too.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.skew import prepare_for_skew_join
from ledgerfold.workspace import write_temp_table


def find_held_holders(
    billing: Billing, register: DataFrame, faulty_workbooks: DataFrame
) -> DataFrame:
    """Return the holder IDs of the families, dental sections and annual rows of sponsors with a faulty workbook.

    `waits_for` is the faulty workbook with the lowest ID, and `fault` is its status. A register without a `sponsor_id`
    column is treated as a single sponsor; a workbook with a null sponsor forms its own group. A consolidated billing
    already maps workbooks to holders, so no monthly ledger is rescanned.
    """
    blocked = write_temp_table(
        _find_blocked_workbooks(register, faulty_workbooks), "waiting-workbooks"
    )
    return _first_cause_per_holder(
        billing.workbooks().join(blocked, "workbook_id").select("holder_id", "cause.*")
    )


def add_previously_billed_holders(
    held_holders: DataFrame, previously_billed: DataFrame, faulty_workbooks: DataFrame
) -> DataFrame:
    """Add every holder previously billed by a faulty workbook to `held_holders`, regardless of who bills them now."""
    faults = prepare_for_skew_join(
        faulty_workbooks.select("workbook_id", F.col("status").alias("fault"))
    )
    additional_holds = previously_billed.join(faults, "workbook_id").withColumnRenamed(
        "workbook_id", "waits_for"
    )
    return _first_cause_per_holder(held_holders.unionByName(additional_holds))


def _first_cause_per_holder(holds: DataFrame) -> DataFrame:
    first_cause = F.min(F.struct("waits_for", "fault")).alias("cause")
    return holds.groupBy("holder_id").agg(first_cause).select("holder_id", "cause.*")


def _find_blocked_workbooks(
    register: DataFrame, faulty_workbooks: DataFrame
) -> DataFrame:
    """Return all workbooks of sponsors with a faulty workbook, with the sponsor's first faulty one as the `cause`."""
    sponsor_id = F.col("sponsor_id") if "sponsor_id" in register.columns else F.lit(0)
    sponsor_key = F.struct(
        sponsor_id.alias("sponsor"),
        F.when(sponsor_id.isNull(), F.col("workbook_id")).alias("alone"),
    )
    workbooks = register.select("workbook_id", sponsor_key.alias("sender"))
    cause = F.min(
        F.struct(
            F.col("workbook_id").alias("waits_for"), F.col("status").alias("fault")
        )
    ).alias("cause")
    causes = (
        workbooks.join(faulty_workbooks.select("workbook_id", "status"), "workbook_id")
        .groupBy("sender")
        .agg(cause)
    )
    return workbooks.join(prepare_for_skew_join(causes), "sender").select(
        "workbook_id", "cause"
    )
