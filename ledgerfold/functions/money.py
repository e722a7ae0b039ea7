"""Parse, sum and format monetary amounts as exact decimals."""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.functions.text import WHITE_SPACE_CLASS, or_empty

AMOUNT_TYPE = "decimal(18,6)"
TOTAL = "decimal(28,6)"
CENTS_TYPE = "decimal(28,2)"

# Maximum absolute difference at which two totals still match.
TOLERANCE = Decimal("0.01")

_PADDING = f"[{WHITE_SPACE_CLASS}]*+"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"^{_PADDING}({_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})?){_PADDING}\z"
# Numbers that are zero or underflow to zero, but whose exponent is out of range for a decimal cast: 0e99, 1e-999999.
_ZERO_OR_UNDERFLOW_PATTERN = rf"^{_PADDING}(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?|{_MANTISSA}[eE]-0*[1-9][0-9]{{4}})[0-9]+{_PADDING}\z"


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def add_amounts(*amounts: Column | str) -> Column:
    """Add amounts row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, amounts))


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL`, replacing null with 0."""
    return or_zero(amount).cast(TOTAL)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return cast_to_total(F.sum(amount))


def sum_amount_array(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts, treating null elements and a null array as 0."""
    return cast_to_total(
        F.aggregate(
            amounts, F.lit(0).cast(TOTAL), lambda acc, x: (acc + or_zero(x)).cast(TOTAL)
        )
    )


def exceeds_tolerance(left: Column, right: Column) -> Column:
    """Check whether two totals differ by more than `TOLERANCE`."""
    return F.abs(left - right) > F.lit(TOLERANCE)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2).cast(CENTS_TYPE)


def printed_amount(amount: Column | str) -> Column:
    """Format an amount in Brazilian notation, such as -1.234,50."""
    return F.translate(F.format_number(round_to_cents(or_zero(amount)), 2), ",.", ".,")


def parse_amount(cell: Column | str) -> Column:
    """Parse a text cell as an amount, returning 0 if it is empty and null if it is not a valid number.

    A valid number is ASCII digits with an optional sign, decimal point and exponent, and must fit `AMOUNT_TYPE`.
    Decimal commas are not supported, since '1,500' is ambiguous.
    """
    return F.coalesce(
        F.when(or_empty(cell) == "", 0),
        F.regexp_extract(cell, _NUMBER_PATTERN, 1).try_cast(AMOUNT_TYPE),
        F.when(F.rlike(cell, F.lit(_ZERO_OR_UNDERFLOW_PATTERN)), 0),
    )
