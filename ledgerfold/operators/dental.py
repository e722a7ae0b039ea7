"""Parse the dental ledger, whose sheets list each family's members under a marker row that names the holder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.money import AMOUNT_TYPE, or_zero, sum_amounts
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.functions.text import (
    WHITE_SPACE_CLASS,
    is_blank,
    name_key,
    or_empty,
    stripped,
)
from ledgerfold.model import LEDGER_ORDER, SHEET_KEY
from ledgerfold.operators.skew import forward_fill

# Labels used in the dental sheets: 'Usuário Responsável: <name> - CPF: <id>' starts a section, guests have
# a dedicated relationship value, and a footer row holds the sheet total.
SECTION_MARKER = "Usuário Responsável:"
MARKER_ID_DELIMITER = " - CPF:"
GUEST_ROLE = "AGREGADO(A)"
FOOTER_LABEL = "TOTAL"

FAMILY_KEY = ("section_name", "section_id")

_MARKER_PATTERN = (
    rf"(?s){SECTION_MARKER}[{WHITE_SPACE_CLASS}]*+(.*?)(?:{MARKER_ID_DELIMITER}(.*)|\z)"
)


def is_marker() -> Column:
    """Return whether a row starts a section. Matching on `SECTION_MARKER` is case- and accent-sensitive."""
    return or_empty("user_id").contains(SECTION_MARKER)


def is_guest() -> Column:
    return name_key("relationship") == GUEST_ROLE


def is_declarable() -> Column:
    """Return whether a row, assuming it is inside a section, is a member whose premium the holder can declare."""
    return ~is_marker() & ~is_blank("name") & ~is_guest()


def parse_section_marker() -> Column:
    """Parse a marker row into a struct of row index, normalized holder name and cleaned ID; null for other rows."""
    name, tax_id = (
        F.regexp_extract("user_id", _MARKER_PATTERN, group_idx) for group_idx in (1, 2)
    )
    section = F.struct(
        "row_idx",
        name_key(name).alias("section_name"),
        clean_id(tax_id).alias("section_id"),
    )
    return F.when(is_marker(), section)


def _assign_sections(dental_ledger: DataFrame) -> DataFrame:
    """Return the marker rows and the declarable rows below them, with `section` forward-filled."""
    rows = dental_ledger.withColumn("section", parse_section_marker())
    return forward_fill(rows, "section", wanted=is_marker() | is_declarable()).filter(
        F.col("section").isNotNull()
    )


def extract_member_lines(dental_ledger: DataFrame) -> DataFrame:
    """Return the declarable rows, each assigned to the nearest preceding marker in its sheet. Refunds are kept."""
    return (
        _assign_sections(dental_ledger)
        .filter(F.col("row_idx") != F.col("section.row_idx"))
        .select(
            *LEDGER_ORDER,
            "sheet",
            "section.section_name",
            "section.section_id",
            stripped("name").alias("name"),
            clean_id("tax_id").alias("tax_id"),
            or_zero("amount").cast(AMOUNT_TYPE).alias("amount"),
        )
    )


def extract_markers(dental_ledger: DataFrame) -> DataFrame:
    """Return the position and family key of every marker row."""
    return (
        dental_ledger.filter(is_marker())
        .select(*SHEET_KEY, parse_section_marker().alias("section"))
        .select(*SHEET_KEY, "section.*")
    )


def sections(dental_ledger: DataFrame) -> DataFrame:
    """Count and sum the member lines of each section, including empty sections."""
    is_line = F.col("row_idx") != F.col("section.row_idx")
    return (
        _assign_sections(dental_ledger)
        .select(
            *SHEET_KEY,
            "section.*",
            is_line.alias("is_line"),
            F.when(is_line, F.col("amount")).alias("amount"),
        )
        .groupBy(*LEDGER_ORDER, *FAMILY_KEY)
        .agg(
            F.count_if("is_line").alias("members"),
            sum_amounts("amount").alias("amount"),
        )
    )


def aggregate_by_family(lines: DataFrame) -> DataFrame:
    """Count and sum each family's member lines across sheets and workbooks."""
    return lines.groupBy(*FAMILY_KEY).agg(
        F.count("*").alias("n_lines"), sum_amounts("amount").alias("amount")
    )


def with_family_key(health_holders: DataFrame) -> DataFrame:
    """Add the join key that matches each health holder to a dental family: ID and normalized name."""
    return health_holders.withColumns(
        {"section_name": F.upper("holder_name"), "section_id": F.col("holder_id")}
    )


def trace_rows(dental_ledger: DataFrame) -> DataFrame:
    """Return every row with its family key, amount and any reason for exclusion from the member lines (`left_out`)."""
    row_level_reason = F.when(is_blank("name"), "no_name").when(is_guest(), "guest")
    rows = dental_ledger.select(
        *LEDGER_ORDER,
        "amount",
        row_level_reason.alias("own_fault"),
        parse_section_marker().alias("section"),
    )
    exclusion_reason = (
        F.when(F.col("section").isNull(), "no_section")
        .when(F.col("row_idx") == F.col("section.row_idx"), "marker")
        .otherwise(F.col("own_fault"))
    )
    return forward_fill(rows, "section").select(
        *LEDGER_ORDER,
        "section.section_name",
        "section.section_id",
        "amount",
        exclusion_reason.alias("left_out"),
    )
