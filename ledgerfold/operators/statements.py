"""Statement planning: eligibility, file names and pages.

All functions take the accounts and flat lines described in `records`.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.tax_ids import shown_id
from ledgerfold.functions.text import WHITE_SPACE_CLASS, concat_text, or_empty
from ledgerfold.model import (
    CATEGORIES,
    HOLDER_COLUMNS,
    HOLDER_SPONSORS_SCHEMA,
    PRINTED_CATEGORIES,
)
from ledgerfold.operators.skew import (
    number_rows,
    hash_salt,
    prepare_for_skew_join,
    with_group_aggregates,
)
from ledgerfold.settings import RunSettings
from ledgerfold.workspace import checkpoint

SUMMARY = "summary"
SECTIONS = (SUMMARY, *PRINTED_CATEGORIES)
SUMMARY_ORDER = ("dental", "consult", "premium", "annual")

# Static statement text.
YEAR_TITLE = "RENDA - ANO BASE {year}"
SECTION_TITLES = {
    SUMMARY: "RESUMO",
    "consult": "CONSULTAS",
    "premium": "MENSALIDADES",
    "dental": "PLANO ODONTOLÓGICO",
    "annual": "PLANO ANUAL",
}
UNNAMED_HOLDER = "Titular"

STATEMENT_FOLDER = "statements"
HEADER_NAME_WIDTH = 50
MAX_FILE_NAME_BYTES = 255
# Each table has one heading row and one total row.
HEADING_AND_TOTAL_ROW_COUNT = 2
# The plan columns that determine a statement's file name and content.
CONTENT_COLUMNS = (*HOLDER_COLUMNS, "lines_hash", "file_name")

GENERATED = "generated"
SKIPPED = "skipped"
HELD = "held"
NO_PAGES = "error_no_pages"
NO_TEMPLATE = "error_no_template"
WRITE_ERROR = "error_write"
WITHDRAWN = "withdrawn"


def section_total(section: str) -> Column:
    """Return the total shown in the last row of a section's table."""
    return F.col("grand_total" if section == SUMMARY else f"total_{section}")


def line_count(section: str) -> Column:
    """Return the number of rows in a section's table, excluding the heading and total."""
    if section == SUMMARY:
        return reduce(
            add,
            [
                (section_total(category) > 0).cast("bigint")
                for category in SUMMARY_ORDER
            ],
        )
    return F.col(f"n_{section}")


def page_list() -> Column:
    """Return an account's pages in order as (section, n_rows) structs, one for each section with a positive total."""

    def page_struct(section: str) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            (line_count(section) + HEADING_AND_TOTAL_ROW_COUNT).alias("n_rows"),
        )

    pages = [
        F.when(section_total(section) > 0, page_struct(section)) for section in SECTIONS
    ]
    return F.filter(F.array(*pages), lambda page: page.isNotNull())


def _ineligibility_reason() -> Column:
    """Return the reason an account gets no statement, or null if it is eligible."""
    has_no_lines = (
        F.greatest(*[f"n_{category}" for category in PRINTED_CATEGORIES]) == 0
    )
    has_no_pages = F.greatest(*map(section_total, SECTIONS)) <= 0
    return F.when((section_total(SUMMARY) <= 0) & has_no_lines, SKIPPED).when(
        has_no_pages, NO_PAGES
    )


def check_eligibility(accounts: DataFrame) -> DataFrame:
    """Flag each account's categories with positive totals and report whether it is eligible for a statement."""
    flags = [
        (section_total(category) > 0).alias(f"has_{category}")
        for category in CATEGORIES
    ]
    return accounts.select(
        "holder_id",
        "grand_total",
        *flags,
        F.coalesce(_ineligibility_reason(), F.lit("due")).alias("outcome"),
    )


def _with_file_name_candidates(holders: DataFrame, settings: RunSettings) -> DataFrame:
    """Add `plain_name` and `name_with_id`, sanitizing the holder's name to prevent path traversal."""
    sanitized_name = F.regexp_replace(
        or_empty("holder_name"), rf"[^\p{{L}}\p{{N}}_\-{WHITE_SPACE_CLASS}]+", ""
    )
    stem = F.btrim(
        F.regexp_replace(sanitized_name, f"[{WHITE_SPACE_CLASS}]+", "_"), F.lit("_")
    )
    suffix = F.lit(f"_IR{settings.year}.{settings.statement_format}")
    return (
        holders.withColumn("stem", F.regexp_replace(stem, "^$", UNNAMED_HOLDER))
        .withColumns(
            {
                "plain_name": F.concat("stem", suffix),
                "name_with_id": F.concat(
                    "stem", F.lit("_"), F.translate("holder_id", ".-/", ""), suffix
                ),
            }
        )
        .drop("stem")
    )


def _with_name_counts(
    holders: DataFrame, name_column: str, is_eligible: Column
) -> DataFrame:
    """Add `claims`: the number of eligible holders with the same value in `name_column`."""
    return with_group_aggregates(
        holders,
        [name_column],
        hash_salt("holder_id"),
        F.count_if(is_eligible).alias("claims"),
    )


def with_file_names(
    holders: DataFrame, settings: RunSettings, is_eligible: Column | bool = True
) -> DataFrame:
    """Add `file_name`. Even with `ids_in_names` off, the ID is included when eligible holders share a name."""
    named_df = _with_file_name_candidates(holders, settings)
    if settings.ids_in_names:
        return named_df.withColumn("file_name", F.col("name_with_id"))
    file_name = F.when(F.col("claims") > 1, F.col("name_with_id")).otherwise(
        F.col("plain_name")
    )
    return (
        _with_name_counts(named_df, "plain_name", F.lit(is_eligible))
        .withColumn("file_name", file_name)
        .drop("claims")
    )


def _resolve_plain_name_collisions(
    named_df: DataFrame, is_eligible: Column
) -> DataFrame:
    """Add the ID to plain names that collide with another holder's ID-suffixed name, repeating until none collide."""
    has_id = F.col("file_name") == F.col("name_with_id")
    while True:
        named_df = checkpoint(named_df)
        names_with_id = named_df.filter(is_eligible & has_id).select("file_name")
        colliding_df = named_df.filter(is_eligible & ~has_id).join(
            names_with_id, "file_name", "left_semi"
        )
        if colliding_df.isEmpty():
            return named_df
        unchanged_df = named_df.join(
            colliding_df.select("holder_id"), "holder_id", "left_anti"
        )
        named_df = unchanged_df.unionByName(
            colliding_df.withColumn("file_name", F.col("name_with_id"))
        )


def _suffix_duplicate_file_names(named_df: DataFrame, is_eligible: Column) -> DataFrame:
    """Make duplicate file names unique: the first holder by ID keeps the name, the rest get .2, .3 before the extension.

    The duplicate check shuffles only names. Full account rows are shuffled only if a duplicate is found.
    """
    is_duplicate = is_eligible & (F.col("claims") > 1)
    suffixed_name = F.regexp_replace(
        "file_name", r"(?s)^(.*?)(\.[^.]*|)\z", concat_text("$1.", F.col("turn"), "$2")
    )
    while True:
        named_df = checkpoint(named_df).dropna(subset="file_name")
        counted_df = _with_name_counts(named_df, "file_name", is_eligible)
        if not counted_df.filter(is_duplicate).count():
            return named_df
        counted_df = checkpoint(counted_df)
        ranked_df = number_rows(
            counted_df.filter(is_duplicate), ["file_name"], ["holder_id"], "turn"
        )
        renamed_df = ranked_df.withColumn(
            "file_name",
            F.when(F.col("turn") > 1, suffixed_name).otherwise(F.col("file_name")),
        )
        named_df = (
            counted_df.filter(~is_duplicate)
            .unionByName(renamed_df.drop("turn"))
            .drop("claims")
        )


def plan_statements(
    accounts: DataFrame, settings: RunSettings, clean_ids: bool = False
) -> DataFrame:
    """Checkpoint each account with its `file_name`, `page_list`, and the `status` it will have unless writing fails.

    File names are made unique. Collisions can arise if accounts supply an `own_file_name`, or if IDs differ only in
    punctuation. Setting `clean_ids` declares that the latter cannot happen.
    """
    has_custom_names = "own_file_name" in accounts.columns
    is_eligible = F.col("status").isNull()
    accounts = accounts.withColumn("status", _ineligibility_reason())
    if settings.ids_in_names:
        named_df = with_file_names(accounts, settings)
    else:
        named_df = _resolve_plain_name_collisions(
            with_file_names(checkpoint(accounts), settings, is_eligible), is_eligible
        )
    if has_custom_names:
        named_df = named_df.withColumn(
            "file_name", F.coalesce("own_file_name", "file_name")
        )
    named_df = named_df.select(
        *accounts.columns, "file_name", page_list().alias("page_list")
    )
    named_df = (
        _suffix_duplicate_file_names(named_df, is_eligible)
        if has_custom_names or not clean_ids
        else checkpoint(named_df)
    )
    is_too_long = F.octet_length("file_name") > MAX_FILE_NAME_BYTES
    status = F.coalesce("status", F.when(is_too_long, WRITE_ERROR).otherwise(GENERATED))
    return named_df.withColumn("status", status)


def with_sponsors(
    planned: DataFrame, sponsors: DataFrame, required_templates: DataFrame | None = None
) -> DataFrame:
    """Add each holder's `sponsor_id`. If templates are given, mark statements missing any as `NO_TEMPLATE`.

    Templates are joined to the narrow sponsors table first, so the accounts are shuffled only once.
    """
    sponsors = sponsors.select(*HOLDER_SPONSORS_SCHEMA)
    if required_templates is None:
        return planned.join(sponsors, "holder_id", "left")
    section_templates = required_templates.filter(F.col("section").isin(*SECTIONS))
    available_sections = section_templates.groupBy("sponsor_id").agg(
        F.collect_set("section").alias("stocked")
    )
    missing_sections = F.array_except(
        "page_list.section", F.coalesce("stocked", F.array())
    )
    status = F.when(
        (F.col("status") == GENERATED) & (F.size(missing_sections) > 0), NO_TEMPLATE
    ).otherwise(F.col("status"))
    sponsors_with_sections = sponsors.join(
        prepare_for_skew_join(available_sections), "sponsor_id", "left"
    )
    return (
        planned.join(sponsors_with_sections, "holder_id", "left")
        .withColumn("status", status)
        .drop("stocked")
    )


def subfolder(settings: RunSettings) -> Column:
    """Return a holder's subfolder in the statement folder, using two hex digits of their ID's MD5 hash per level."""
    levels = [
        F.substring(F.md5("holder_id"), 2 * level + 1, 2)
        for level in range(settings.subfolder_levels)
    ]
    return F.concat_ws("/", *levels) if levels else F.lit(None).cast("string")


def sum_over_pages(metric_fn: Callable[[Column], Column]) -> Column:
    """Apply `metric_fn` to the row count of each page of a planned statement and sum the results."""
    return F.aggregate(
        "page_list.n_rows",
        F.lit(0).cast("bigint"),
        lambda acc, n_rows: acc + metric_fn(n_rows),
    )


def manifest(planned: DataFrame, settings: RunSettings) -> DataFrame:
    """Return one row per planned account with its status and, if generated, file name, page and row counts and `path`.

    The path is relative to the run's output folder, so it stays valid if that is moved, and depends on no other holder.
    """
    is_generated = F.col("status") == GENERATED
    return planned.select(
        "holder_id",
        "holder_name",
        "grand_total",
        "status",
        F.when(is_generated, F.col("file_name")).alias("file_name"),
        F.when(is_generated, F.array_size("page_list")).otherwise(0).alias("pages"),
        F.when(is_generated, sum_over_pages(lambda n_rows: n_rows))
        .otherwise(0)
        .alias("table_rows"),
        F.when(
            is_generated,
            F.concat_ws("/", F.lit(STATEMENT_FOLDER), subfolder(settings), "file_name"),
        ).alias("path"),
    )


def summarize_run(statuses: DataFrame, issues: DataFrame) -> DataFrame:
    """Summarize a run in one row. Failed statements set the exit code to 1; mismatched totals are only warnings."""
    status = F.col("status")
    n_errors = F.count_if(status.isin(NO_PAGES, NO_TEMPLATE, WRITE_ERROR))
    n_issues = F.count("category")
    combined_df = statuses.select("status").unionByName(
        issues.select("category"), allowMissingColumns=True
    )
    return combined_df.agg(
        F.count(status).alias("holders"),
        F.count_if(status == GENERATED).alias("generated"),
        F.count_if(status == SKIPPED).alias("skipped"),
        n_errors.alias("errors"),
        n_issues.alias("issues"),
        (n_issues == 0).alias("validation_ok"),
        (n_errors > 0).cast("int").alias("exit_code"),
    )


def section_title() -> Column:
    """Return the display title for a row's `section`."""
    return F.create_map(
        *[F.lit(text) for pair in SECTION_TITLES.items() for text in pair]
    )[F.col("section")]


def build_pages(accounts: DataFrame, year: int, *passthrough_columns: str) -> DataFrame:
    """Build one row per page, with its header fields and its table's `n_rows`. Reuses `page_list` if present."""
    pages = F.col("page_list") if "page_list" in accounts.columns else page_list()
    exploded_df = accounts.select(
        "holder_id",
        "holder_name",
        *passthrough_columns,
        F.posexplode(pages).alias("place", "page"),
    )
    return exploded_df.select(
        "holder_id",
        (F.col("place") + 1).alias("page_no"),
        "page.section",
        F.substring(or_empty("holder_name"), 1, HEADER_NAME_WIDTH).alias("header_name"),
        shown_id(F.col("holder_id")).alias("header_id"),
        F.lit(YEAR_TITLE.format(year=year)).alias("header_year"),
        "page.n_rows",
        *passthrough_columns,
    )
