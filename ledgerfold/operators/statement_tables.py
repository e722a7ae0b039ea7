"""Build the formatted rows of the three-column tables on statement pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.functions.money import printed_amount
from ledgerfold.functions.tax_ids import shown_id
from ledgerfold.functions.text import format_cell
from ledgerfold.model import PRINTED_CATEGORIES
from ledgerfold.operators.statements import (
    HEADING_AND_TOTAL_ROW_COUNT,
    GENERATED,
    SECTIONS,
    SUMMARY,
    SUMMARY_ORDER,
    line_count,
    build_pages,
    section_total,
    sum_over_pages,
)
from ledgerfold.workspace import write_temp_table

# Static table headings and labels.
SUMMARY_HEADING = ("NOME DO CONVÊNIO", "C N P J / C P F", "VALOR")
REF_HEADINGS = {
    "consult": "CÓDIGO FAMÍLIA",
    "premium": "CÓDIGO CARTÃO",
    "dental": "CPF",
    "annual": "CPF",
}
AMOUNT_HEADING = "VALOR R$"
TOTAL_LABEL = "TOTAL DE GASTOS"

# Maximum widths, in characters, of names in the first column and codes in the second.
NAME_WIDTH = 45
CODE_WIDTHS = {"consult": 15, "premium": 18}

ROW_COLUMNS = ("row_no", "kind", "col1", "col2", "col3")
# The columns of a planned statement that `build_page_chunks` requires.
LAYOUT_COLUMNS = ("holder_id", "holder_name", "file_name", "page_list")


def with_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider for each row's `category`. The lookup is broadcast: it has four rows, one per printed category."""
    printed_providers = providers.filter(F.col("category").isin(*PRINTED_CATEGORIES))
    return df.join(
        F.broadcast(
            printed_providers.select("category", "label", "heading", "company_id")
        ),
        "category",
        "left",
    )


def _switch_on_row_kind(
    heading: Column | str, line: Column | str, total: Column | str
) -> Column:
    return (
        F.when(F.col("kind") == "heading", heading)
        .when(F.col("kind") == "line", line)
        .otherwise(total)
    )


def _summary_entry(kind: str, category: str | None, amount: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(category).cast("string").alias("category"),
        amount.alias("amount"),
    )


def build_summary_rows(accounts: DataFrame, providers: DataFrame) -> DataFrame:
    """Build the table rows of each summary page. Non-positive categories get no line but count toward the total."""
    grand_total = section_total(SUMMARY)
    lines = [
        F.when(section_total(c) > 0, _summary_entry("line", c, section_total(c)))
        for c in SUMMARY_ORDER
    ]
    entries = F.array(
        _summary_entry("heading", None, grand_total),
        *lines,
        _summary_entry("total", None, grand_total)
    )
    rows = (
        accounts.filter(grand_total > 0)
        .select(
            "holder_id", F.posexplode(F.array_compact(entries)).alias("place", "entry")
        )
        .select("holder_id", "place", "entry.*")
    )
    amount = printed_amount("amount")
    return with_provider(rows, providers).select(
        "holder_id",
        (F.col("place") + 1).alias("row_no"),
        "kind",
        _switch_on_row_kind(
            SUMMARY_HEADING[0], format_cell("label", NAME_WIDTH), TOTAL_LABEL
        ).alias("col1"),
        _switch_on_row_kind(SUMMARY_HEADING[1], format_cell("company_id"), "").alias(
            "col2"
        ),
        _switch_on_row_kind(SUMMARY_HEADING[2], amount, amount).alias("col3"),
    )


def build_heading_and_total_rows(
    accounts: DataFrame, providers: DataFrame
) -> DataFrame:
    """Build the heading and total rows of each category page, using the stored total rather than summing the lines."""
    sections = explode_tuples(
        *[
            (c, REF_HEADINGS[c], section_total(c), line_count(c))
            for c in PRINTED_CATEGORIES
        ]
    )
    account_sections = accounts.select(
        "holder_id", sections.alias("category", "ref_heading", "total", "n_lines")
    )
    heading_and_total = explode_tuples(
        (1, "heading", format_cell("heading"), F.col("ref_heading"), AMOUNT_HEADING),
        (
            (F.col("n_lines") + HEADING_AND_TOTAL_ROW_COUNT).cast("int"),
            "total",
            TOTAL_LABEL,
            "",
            printed_amount("total"),
        ),
    )
    return with_provider(account_sections.filter(F.col("total") > 0), providers).select(
        "holder_id",
        F.col("category").alias("section"),
        heading_and_total.alias(*ROW_COLUMNS),
    )


def build_detail_rows(lines: DataFrame) -> DataFrame:
    """Format detail lines as the table rows between their page's heading and total rows."""
    codes = [
        F.when(F.col("category") == c, format_cell("ref", width))
        for c, width in CODE_WIDTHS.items()
    ]
    return lines.select(
        "holder_id",
        F.col("category").alias("section"),
        (F.col("line_no") + 1).alias("row_no"),
        F.lit("line").alias("kind"),
        format_cell("name", NAME_WIDTH).alias("col1"),
        F.coalesce(*codes, format_cell(shown_id(F.col("ref")))).alias("col2"),
        printed_amount("amount").alias("col3"),
    )


def _page_chunk_number(row_no: Column, rows_per_chunk: int) -> Column:
    return F.ceil(row_no / rows_per_chunk)


def page_chunk_count(rows_per_chunk: int) -> Column:
    """Return the number of page chunks in a planned statement."""
    return sum_over_pages(lambda n_rows: _page_chunk_number(n_rows, rows_per_chunk))


def table_rows(planned: DataFrame, lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Build all table rows, only for the statements that will be generated."""
    to_generate = planned.filter(F.col("status") == GENERATED)
    summaries = build_summary_rows(to_generate, providers).withColumn(
        "section", F.lit(SUMMARY)
    )
    return summaries.unionByName(
        build_heading_and_total_rows(to_generate, providers)
    ).unionByName(build_detail_rows(_filter_printed_lines(planned, lines)))


def _filter_printed_lines(planned: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop lines whose category has no page. The list is small, so it is materialized to avoid shuffling the lines."""

    def has_unprinted_lines(category: str) -> Column:
        return (line_count(category) > 0) & (
            (F.col("status") != GENERATED) | (section_total(category) <= 0)
        )

    categories = F.array_compact(
        F.array(
            *[
                F.when(has_unprinted_lines(category), category)
                for category in PRINTED_CATEGORIES
            ]
        )
    )
    unprinted_categories = write_temp_table(
        planned.select("holder_id", F.explode(categories).alias("category")),
        "pageless-categories",
    )
    return lines.join(unprinted_categories, unprinted_categories.columns, "left_anti")


def build_page_chunks(
    planned: DataFrame,
    table_rows: DataFrame,
    row_text: Column,
    year: int,
    rows_per_chunk: int,
) -> DataFrame:
    """Split the pages of planned statements into chunks, concatenating the `row_text` of their rows into `table`.

    Rows are repartitioned by chunk number before rendering, so a very large statement is spread across the cluster
    even if all its lines came from one stored record. The section is left out of the key so that a typical statement
    stays in one partition and its names are shuffled once rather than once per page.
    """

    def concat_section_rows(section: str) -> Column:
        section_rows = F.collect_list(
            F.when(F.col("section") == section, F.struct("row_no", "text"))
        )
        return F.array_join(F.sort_array(section_rows)["text"], "").alias(section)

    chunk_key = ["holder_id", "leaf_no"]
    tables = (
        table_rows.withColumn(
            "leaf_no", _page_chunk_number(F.col("row_no"), rows_per_chunk)
        )
        .repartition(*chunk_key)
        .withColumn("text", row_text)
        .groupBy(*chunk_key)
        .agg(*map(concat_section_rows, SECTIONS))
    )
    max_chunks = _page_chunk_number(F.array_max("page_list.n_rows"), rows_per_chunk)
    chunks = planned.withColumn(
        "leaf_no", F.explode(F.sequence(F.lit(1), max_chunks))
    ).join(tables, chunk_key)
    passthrough_columns = [
        column for column in ("file_name", "lot") if column in planned.columns
    ]
    table = F.coalesce(
        *[F.when(F.col("section") == section, F.col(section)) for section in SECTIONS]
    )
    return (
        build_pages(chunks, year, *passthrough_columns, "leaf_no", *SECTIONS)
        .withColumns(
            {
                "n_leaves": _page_chunk_number(F.col("n_rows"), rows_per_chunk),
                "table": table,
            }
        )
        .filter((F.col("leaf_no") <= F.col("n_leaves")) & (F.col("table") != ""))
        .drop(*SECTIONS)
    )
