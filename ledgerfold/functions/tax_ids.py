"""Normalize, validate and format personal tax IDs (CPF), which have eleven digits and arbitrary punctuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.functions.text import or_empty

ID_LENGTH = 11


def extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(or_empty(text), r"\P{Nd}+", "")


def clean_id(tax_id: Column | str) -> Column:
    """Return the ID's digits if there are exactly eleven, else an empty string. No checksum validation or padding."""
    return F.regexp_extract(extract_digits(tax_id), f"^.{{{ID_LENGTH}}}$", 0)


def shown_id(tax_id: Column) -> Column:
    """Format an eleven-character ID as XXX.XXX.XXX-XX, leaving other values unchanged."""
    groups = [F.substring(tax_id, start, 3) for start in (1, 4, 7)]
    formatted = F.concat_ws("-", F.concat_ws(".", *groups), F.substring(tax_id, 10, 2))
    return F.when(F.length(tax_id) == ID_LENGTH, formatted).otherwise(tax_id)


def is_personal(cleaned: Column) -> Column:
    """Check whether a cleaned ID can identify a person: it is neither empty nor a single repeated digit."""
    return cleaned.rlike(r"^(.)(?!\1+$)")
