"""Resolve the sheets expected in each workbook and map their cells to fields using the headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerfold.functions.months import monthly_sheet_names
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.model import LEDGER_ORDER, SHEET_KEY
from ledgerfold.operators.headers import (
    LAYOUTS,
    LayoutsByKind,
    cell_salt,
    describe_sheets,
)
from ledgerfold.operators.skew import join_salted
from ledgerfold.settings import RunSettings

# Default values for fields whose column is missing from a sheet.
MISSING_COLUMN_DEFAULTS = {"card": "", "retro": "0", "retro_rn": "0"}


def workbook_window() -> WindowSpec:
    """Return a window partitioned by workbook, for data with one row per existing tab and per requested sheet."""
    return Window.partitionBy("workbook_id")


def resolve_requested_sheets(
    register: DataFrame,
    cells: DataFrame,
    settings: RunSettings,
    layouts: LayoutsByKind = LAYOUTS,
) -> DataFrame:
    """Return one row per expected sheet, with its `status` and the metadata from `describe_sheets`.

    Monthly workbooks request a list of sheets, ordered by `sheet_idx`; annual workbooks request their first tab.
    Requests and metadata are unioned so that matching them takes a single shuffle by workbook.
    """
    is_annual = F.col("plan_kind") == "annual"
    expected_sheets = F.when(is_annual, F.array(F.lit(""))).otherwise(
        expected_monthly_sheets(settings)
    )
    requested_sheets = register.filter(F.col("plan_kind").isin(*layouts)).select(
        "workbook_id",
        "plan_kind",
        F.posexplode(expected_sheets).alias("sheet_idx", "sheet"),
    )
    sheet_metadata = describe_sheets(register, cells, layouts)
    description = F.struct(
        *sheet_metadata.drop("workbook_id", "sheet", "sheet_no").columns
    ).alias("description")
    sheet_metadata = sheet_metadata.select(
        "workbook_id", "sheet", F.struct("sheet_no", "sheet").alias("tab"), description
    )
    first_tab = F.col("first_tab.sheet")
    sheet_window = Window.partitionBy("workbook_id", "sheet")
    requests = (
        requested_sheets.unionByName(sheet_metadata, allowMissingColumns=True)
        .withColumn("first_tab", F.min("tab").over(workbook_window()))
        .withColumn("sheet", F.when(is_annual, first_tab).otherwise(F.col("sheet")))
        .withColumn(
            "description", F.first("description", ignorenulls=True).over(sheet_window)
        )
        .filter(F.col("sheet_idx").isNotNull())
        .select(
            *requested_sheets.columns,
            first_tab.isNotNull().alias("has_rows"),
            "description.*",
        )
    )
    status = F.when(F.count("sheet").over(sheet_window) > 1, "twice").when(
        F.col("n_rows").isNull(), "missing"
    )
    return requests.withColumns(
        {
            "status": status.otherwise("ok"),
            "n_rows": F.coalesce("n_rows", F.lit(0)),
            "first_listing": F.col("sheet_idx")
            == F.min("sheet_idx").over(sheet_window),
            "has_families": F.count(F.col("columns")["family_code"]).over(
                workbook_window()
            )
            > 0,
        }
    )


def expected_monthly_sheets(settings: RunSettings) -> Column:
    """Return the ordered sheet names expected in a registered health or dental workbook."""
    if settings.sheets:
        return F.lit(list(settings.sheets))
    registered_sheets = F.when(F.array_size("sheet_list") > 0, F.col("sheet_list"))
    return F.coalesce(
        registered_sheets, F.lit(list(monthly_sheet_names(settings.year)))
    )


def map_cells_to_fields(
    cells: DataFrame, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the rows below the header of each requested sheet, with one string column for each of `fields`."""
    column_indexes = [F.col("columns")[field].alias(f"{field}_at") for field in fields]
    sheets = requests.filter(
        F.col("header_row").isNotNull() & F.col("first_listing")
    ).select(
        *SHEET_KEY,
        "sheet",
        "plan_kind",
        "header_row",
        "has_families",
        "salts",
        *column_indexes,
    )

    def extract_field(field: str) -> Column:
        column_index = F.col(f"{field}_at")
        cell = F.get("cells", column_index)
        if field in MISSING_COLUMN_DEFAULTS:
            return F.when(
                column_index.isNull(), MISSING_COLUMN_DEFAULTS[field]
            ).otherwise(cell)
        if field == "family_code":
            # If a health workbook has no family column, use the tax ID so that each person is a separate family.
            return F.when(F.col("has_families"), cell).when(
                F.col("plan_kind") == "health", clean_id(extract_field("tax_id"))
            )
        return cell

    return (
        join_salted(cells, sheets, ["workbook_id", "sheet"], cell_salt())
        .filter(F.col("row_idx") > F.col("header_row"))
        .select(
            *LEDGER_ORDER,
            "sheet",
            "plan_kind",
            *[extract_field(field).alias(field) for field in fields],
        )
    )


def find_layout_changes(requests: DataFrame) -> DataFrame:
    """Find the column and header row positions that differ from the previous usable sheet in the list."""
    header_position = F.create_map(F.lit("header"), F.col("header_row").cast("int"))
    old_pos = F.col("old_pos")
    new_pos = F.col("new_pos")
    change_type = (
        F.when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        requests.filter((F.col("status") == "ok") & F.col("header_row").isNotNull())
        .withColumn("places", F.map_concat("columns", header_position))
        .withColumn(
            "previous", F.lag("places").over(workbook_window().orderBy("sheet_idx"))
        )
        .filter(F.col("previous").isNotNull())
        .select(*SHEET_KEY, "previous", F.explode("places").alias("field", "new_pos"))
        .withColumn("old_pos", F.col("previous")[F.col("field")])
        .filter(~old_pos.eqNullSafe(new_pos))
        .select(*SHEET_KEY, "field", change_type.alias("change"), old_pos, new_pos)
    )
