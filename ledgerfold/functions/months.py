"""Month helpers. Sheet names are the only source of month information in the billing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.functions.text import WHITE_SPACE_CLASS, or_empty

# Portuguese month abbreviations, January to December.
MONTHS = (
    "JAN",
    "FEV",
    "MAR",
    "ABR",
    "MAI",
    "JUN",
    "JUL",
    "AGO",
    "SET",
    "OUT",
    "NOV",
    "DEZ",
)
MONTH_NUMBERS = range(1, len(MONTHS) + 1)
NO_MONTH = 0


def monthly_sheet_names(year: int) -> tuple[str, ...]:
    """Return the standard sheet names for a year, such as 'JAN 2025' to 'DEZ 2025'."""
    return tuple(f"{month} {year}" for month in MONTHS)


def sheet_month(sheet: Column | str) -> Column:
    """Parse the month number (1 to 12) from the letters of a sheet name's first word, or return `NO_MONTH`.

    For example, 'jan/25' is January, while 'JANEIRO 2025' and '2025 JAN' do not match.
    """
    prefix_month = F.find_in_set(
        F.substring(sheet, 1, 4), F.lit(",".join(f"{month} " for month in MONTHS))
    )
    first_word = F.regexp_extract(or_empty(sheet), f"[^{WHITE_SPACE_CLASS}]+", 0)
    letters = F.regexp_replace(F.upper(first_word), "[^A-Z]+", "")
    # Fast path: nearly all rows use the standard format, which needs no regex.
    return F.when(prefix_month != NO_MONTH, prefix_month).otherwise(
        F.find_in_set(letters, F.lit(",".join(MONTHS)))
    )
