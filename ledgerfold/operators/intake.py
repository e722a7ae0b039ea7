"""Validate workbooks and load the accepted ones as typed ledgers."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.frames import explode_tuples
from ledgerfold.functions.money import parse_amount
from ledgerfold.functions.months import NO_MONTH, sheet_month
from ledgerfold.model import (
    HEALTH_AMOUNT_COLUMNS,
    HEALTH_TEXT_COLUMNS,
    LEDGER_ORDER,
    PLAN_KINDS,
    SHEET_KEY,
)
from ledgerfold.operators import dental, health
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.headers import LAYOUTS, LayoutsByKind, cell_salt
from ledgerfold.operators.sheet_requests import (
    map_cells_to_fields,
    workbook_window,
    resolve_requested_sheets,
)
from ledgerfold.operators.skew import join_salted, collect_salts, tile_salt
from ledgerfold.settings import RunSettings
from ledgerfold.workspace import write_temp_table

# Workbook validation faults in priority order. If several apply, the first one listed becomes the status.
FAULT_TYPES = (
    "absent",
    "sheet_twice",
    "sheet_missing",
    "columns_missing",
    "bad_amount",
    "no_month",
)
OK = "ok"

AMOUNT_FIELDS = (*HEALTH_AMOUNT_COLUMNS, "amount")


class WorkbookIngestion:
    """Validate each registered workbook in a table of cell rows and load the valid ones.

    Only the plan kinds in `layouts` are processed. With `months_required`, a workbook is also rejected if a
    requested sheet is not named after a month. Sheet requests, parsed rows and validation results are each
    computed on first use and materialized in the shared folder.
    """

    def __init__(
        self,
        register: DataFrame,
        cells: DataFrame,
        settings: RunSettings,
        layouts: LayoutsByKind = LAYOUTS,
        months_required: bool = False,
    ) -> None:
        self._register = register
        self._cells = cells
        self._settings = settings
        self._layouts = layouts
        self._months_required = months_required
        self._fields = list(
            dict.fromkeys(
                field for layout in layouts.values() for field in layout.fields
            )
        )
        self._amounts = [field for field in self._fields if field in AMOUNT_FIELDS]

    def verdicts(self) -> DataFrame:
        """Return one row per workbook with its `status`, the first sheet with that fault, and any missing headers."""
        return _summarize_workbook_statuses(self._judged)

    def rejected(self) -> DataFrame:
        return self.verdicts().filter(F.col("status") != OK)

    def ledger(self, kind: str) -> DataFrame:
        """Return the typed rows of one plan kind's accepted workbooks. Unparseable amounts that are unused become null."""
        rows = self._rows_of(kind).select(
            *LEDGER_ORDER, "sheet", *self._layouts[kind].fields
        )
        rejected = self._judged.filter(F.col("verdict").isNotNull()).select(
            *SHEET_KEY, "salts"
        )
        return join_salted(rows, rejected, SHEET_KEY, cell_salt(), "left_anti")

    def billing(self) -> Billing:
        return Billing.from_ledgers(
            *[
                self.ledger(kind) if kind in self._layouts else None
                for kind in PLAN_KINDS
            ]
        )

    def health_texts(self) -> tuple[DataFrame, DataFrame]:
        """Return the unparsed rows of health workbooks that pass the sheet and header checks, and the rejected workbooks."""
        validated = _with_validation_result(
            self._requests.filter(F.col("plan_kind") == "health"), "fault"
        )
        rows = map_cells_to_fields(
            self._cells,
            validated.filter(F.col("verdict").isNull()),
            (*HEALTH_TEXT_COLUMNS, *HEALTH_AMOUNT_COLUMNS),
        )
        return rows.drop("plan_kind"), _summarize_workbook_statuses(validated).filter(
            F.col("status") != OK
        )

    def unreadable_amounts(self) -> DataFrame:
        """Return every non-numeric amount cell, flagged as `fatal` if a statement depends on it."""
        raw_amounts = explode_tuples(
            *[(field, F.col(f"unreadable_{field}")) for field in self._amounts]
        )
        return (
            self._rows.filter("suspect")
            .join(
                self._fatal_rows().withColumn("fatal", F.lit(True)),
                list(LEDGER_ORDER),
                "left",
            )
            .select(
                "workbook_id",
                "sheet",
                "row_idx",
                raw_amounts.alias("field", "raw_text"),
                "fatal",
            )
            .filter(F.col("raw_text").isNotNull())
            .fillna({"fatal": False})
        )

    @cached_property
    def _requests(self) -> DataFrame:
        """The requested sheets, each with its `fault` from all checks except amount parsing."""
        fault = (
            F.when(~F.col("has_rows"), "absent")
            .when(F.col("status") == "twice", "sheet_twice")
            .when(F.col("status") == "missing", "sheet_missing")
            .when(F.col("header_row").isNull(), "columns_missing")
        )
        if self._months_required:
            fault = fault.when(sheet_month("sheet") == NO_MONTH, "no_month")
        requests = resolve_requested_sheets(
            self._register, self._cells, self._settings, self._layouts
        )
        return write_temp_table(
            requests.drop("header").withColumn("fault", fault), "requested-sheets"
        )

    @cached_property
    def _rows(self) -> DataFrame:
        """The rows of the requested sheets with parsed amounts. `suspect` rows keep the raw text that failed to parse."""
        raw_columns = {field: f"unreadable_{field}" for field in self._amounts}
        rows = (
            map_cells_to_fields(self._cells, self._requests, self._fields)
            .withColumnsRenamed(raw_columns)
            .withColumns(
                {field: parse_amount(raw) for field, raw in raw_columns.items()}
            )
            .withColumns(
                {
                    raw: F.when(F.col(field).isNull(), F.col(raw))
                    for field, raw in raw_columns.items()
                }
            )
            .withColumn("suspect", F.coalesce(*raw_columns.values()).isNotNull())
        )
        return write_temp_table(rows, "bound-rows", "plan_kind")

    @cached_property
    def _judged(self) -> DataFrame:
        bad_amount_sheets = (
            self._fatal_rows()
            .select(*SHEET_KEY)
            .distinct()
            .withColumn("amount_fault", F.lit("bad_amount"))
        )
        requests = self._requests.drop("columns").join(
            bad_amount_sheets, list(SHEET_KEY), "left"
        )
        return write_temp_table(
            _with_validation_result(requests, "fault", "amount_fault"), "judged-sheets"
        )

    def _rows_of(self, kind: str) -> DataFrame:
        return self._rows.filter(F.col("plan_kind") == kind)

    def _fatal_rows(self) -> DataFrame:
        """Return the positions of suspect rows that a statement would use. This depends only on each row's own sheet."""
        filters = {
            "health": _filter_counted_suspect_rows,
            "dental": _filter_member_suspect_rows,
            "annual": _filter_suspect_rows,
        }
        suspect_sheets = write_temp_table(
            _filter_suspect_rows(self._rows).select(*SHEET_KEY), "suspect-sheets"
        )
        rows = self._rows.join(suspect_sheets, list(SHEET_KEY), "left_semi")
        fatal_by_kind = [
            filters[kind](rows.filter(F.col("plan_kind") == kind)).select(*LEDGER_ORDER)
            for kind in self._layouts
        ]
        return reduce(DataFrame.union, fatal_by_kind)


def _filter_suspect_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("suspect")


def _suspect_row_salts() -> Column:
    """Collect the salts of suspect rows only, so that groups without any are dropped before the join."""
    return collect_salts(F.when(F.col("suspect"), tile_salt()))


def _filter_counted_suspect_rows(rows: DataFrame) -> DataFrame:
    return health.filter_counted_rows(
        _filter_suspect_rows(rows), health.family_months(rows, _suspect_row_salts())
    )


def _filter_member_suspect_rows(rows: DataFrame) -> DataFrame:
    first_marker = F.min(F.when(dental.is_marker(), F.col("row_idx"))).alias(
        "first_marker"
    )
    sheets = rows.groupBy(*SHEET_KEY).agg(first_marker, _suspect_row_salts())
    members = join_salted(
        _filter_suspect_rows(rows).filter(dental.is_declarable()),
        sheets,
        SHEET_KEY,
        tile_salt(),
    )
    return members.filter(F.col("row_idx") > F.col("first_marker"))


def _with_validation_result(requests: DataFrame, *fault_columns: str) -> DataFrame:
    """Add the workbook's `verdict` to each request: its highest-priority fault, ties broken by sheet order, or null."""

    def build_ranked_fault(fault: Column) -> Column:
        priority = F.find_in_set(fault, F.lit(",".join(FAULT_TYPES))).alias("gravity")
        return F.when(
            fault.isNotNull(),
            F.struct(priority, "sheet_idx", fault.alias("fault"), "sheet", "missing"),
        )

    top_fault = F.array_min(
        F.array(*[build_ranked_fault(F.col(column)) for column in fault_columns])
    )
    return requests.withColumn("verdict", F.min(top_fault).over(workbook_window()))


def _summarize_workbook_statuses(validated: DataFrame) -> DataFrame:
    fault = F.col("verdict.fault")
    return validated.filter(F.col("sheet_idx") == 0).select(
        "workbook_id",
        "plan_kind",
        F.coalesce(fault, F.lit(OK)).alias("status"),
        F.when(fault != "absent", F.col("verdict.sheet")).alias("sheet"),
        F.when(fault == "columns_missing", F.col("verdict.missing")).alias("missing"),
    )
