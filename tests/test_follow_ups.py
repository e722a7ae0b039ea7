"""Test tracing warnings and missing statements to their source rows. All names and IDs are synthetic."""

from decimal import Decimal

from ledgerfold.operators import follow_ups
from tests.support import make_df, collect_tuples

ANA = "01234567890"
ANA_MISTYPED = "01234567891"
RUI = "98765432100"
FILLER = "000.000.000-00"


def row(sheet_idx, tax_id, name="Ana", row_idx=2, **overrides):
    position = {
        "workbook_id": 1,
        "sheet_idx": sheet_idx,
        "row_idx": row_idx,
        "sheet": "",
    }
    return position | {"name": name, "tax_id": tax_id, "family_code": "7"} | overrides


def test_refunds_are_listed_only_when_their_sum_exceeds_tolerance(spark):
    ledger_rows = [
        row(0, ANA, consult="-0.01", premium=100),
        row(1, ANA, premium=100, retro="-100.01"),
        row(1, RUI, "Rui", row_idx=3, premium="-0.01"),
        row(2, ANA, premium=100, retro=-30),
        row(3, "123", premium=-50),
    ]
    refunds_df = follow_ups.find_mismatch_refunds(
        make_df(spark, "health_ledger", ledger_rows)
    )
    assert sorted(
        collect_tuples(refunds_df, "holder_id", "category", "name", "amount", "gap")
    ) == [
        (ANA, "premium", name, Decimal("-0.01"), Decimal("0.02"))
        for name in ("Ana", "Rui")
    ]


def test_suggests_id_from_nearest_sheet_with_same_holder(spark):
    ledger_rows = [
        row(0, "123"),
        row(1, ANA, " ANA"),
        row(2, RUI, "Rui"),
        row(3, FILLER),
        row(4, "?"),
        row(5, ANA_MISTYPED),
        row(6, "?", "Eva"),
        row(7, "?", " "),
        row(8, RUI, ""),
    ]
    suggestions_df = follow_ups.suggest_holder_ids(
        make_df(spark, "health_ledger", ledger_rows)
    )
    assert sorted(
        collect_tuples(
            suggestions_df, "sheet_idx", "fault", "likely_id", "seen_in_sheet_idx"
        )
    ) == [
        (0, "invalid", ANA, 1),
        (3, "filler", ANA, 1),
        (4, "invalid", ANA_MISTYPED, 5),
        (6, "invalid", None, None),
        (7, "invalid", None, None),
    ]
