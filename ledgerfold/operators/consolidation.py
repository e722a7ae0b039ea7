"""Consolidate a year of health, dental and annual billing per plan holder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import conform_to_schema, create_literal_df
from ledgerfold.functions.money import add_amounts, cast_to_total, sum_amounts
from ledgerfold.functions.tax_ids import clean_id
from ledgerfold.model import (
    CATEGORIES,
    HOLDER_COLUMNS,
    LEDGER_ORDER,
    SHEET_KEY,
    TOTAL_COLUMNS,
)
from ledgerfold.operators import annual, dental, health
from ledgerfold.operators.records import build_nested_records
from ledgerfold.operators.skew import filter_tiles, number_rows
from ledgerfold.workspace import checkpoint, run_concurrently, write_temp_table

LINE_COLUMNS = ("holder_id", "category", "line_no", "name", "ref", "amount")

# A ledger without workbook or sheet columns is treated as a single sheet of a single workbook.
_SINGLE_SHEET_DEFAULTS = {"workbook_id": 0, "sheet_idx": 0, "sheet": ""}
_HEALTH_DEFAULTS = {
    **_SINGLE_SHEET_DEFAULTS,
    "family_code": None,
    "card": "",
    "retro": 0,
    "retro_rn": 0,
}
_DENTAL_PERSON_KEY = (*dental.FAMILY_KEY, "name", "tax_id")


@dataclass(frozen=True)
class Billing:
    """A year's three billing sources: raw health rows, dental member lines and valid annual rows.

    Monthly rows are aggregated per member and workbook the first time detail lines or `workbooks` are requested.
    The aggregates are cached and reused by later calls for either.
    """

    health_rows: DataFrame
    dental_lines: DataFrame
    annual_rows: DataFrame

    @classmethod
    def from_ledgers(
        cls,
        health_ledger: DataFrame,
        dental_ledger: DataFrame | None = None,
        annual_ledger: DataFrame | None = None,
    ) -> "Billing":
        """Validate the ledger schemas and prepare the sources. A missing `family_code` column defaults to the tax ID."""
        spark = health_ledger.sparkSession

        def conform_or_empty(
            ledger: DataFrame | None, schema: model.ColumnTypes, label: str
        ) -> DataFrame:
            if ledger is None:
                return create_literal_df(spark, model.to_ddl(schema))
            return conform_to_schema(ledger, schema, label, _SINGLE_SHEET_DEFAULTS)

        health_rows = conform_to_schema(
            health_ledger,
            model.HEALTH_LEDGER_SCHEMA,
            "The health ledger",
            _HEALTH_DEFAULTS,
        )
        if "family_code" not in health_ledger.columns:
            health_rows = health_rows.withColumn("family_code", clean_id("tax_id"))
        return cls(
            health_rows,
            dental.extract_member_lines(
                conform_or_empty(
                    dental_ledger, model.DENTAL_LEDGER_SCHEMA, "The dental ledger"
                )
            ),
            annual.filter_valid_rows(
                conform_or_empty(
                    annual_ledger, model.ANNUAL_LEDGER_SCHEMA, "The annual ledger"
                )
            ),
        )

    def union(self, other: "Billing") -> "Billing":
        """Return the union of this billing and one from other workbooks."""

        def union_source(
            left: DataFrame, right: DataFrame, schema: model.ColumnTypes
        ) -> DataFrame:
            return left.select(*schema).unionByName(right.select(*schema))

        return Billing(
            union_source(
                self.health_rows, other.health_rows, model.HEALTH_LEDGER_SCHEMA
            ),
            union_source(
                self.dental_lines, other.dental_lines, model.DENTAL_LINES_SCHEMA
            ),
            union_source(
                self.annual_rows, other.annual_rows, model.ANNUAL_LEDGER_SCHEMA
            ),
        )

    def corrected(
        self, health_ledger: DataFrame, changed_workbooks: DataFrame
    ) -> "Billing":
        """Return a copy with a corrected health ledger, which may differ only for the given `workbook_id` values.

        Cached aggregates for the unchanged workbooks and for the dental plan are reused.
        """
        health_rows = Billing.from_ledgers(health_ledger).health_rows
        return _CorrectedBilling(
            health_rows, self.dental_lines, self.annual_rows, self, changed_workbooks
        )

    def holders(self) -> DataFrame:
        """Return one row of category totals per holder."""
        health_totals = health.holder_totals(health.family_months(self.health_rows))
        return _join_sources(health_totals, self.dental_lines, self.annual_rows).select(
            *HOLDER_COLUMNS
        )

    def lines(self) -> DataFrame:
        """Return each holder's detail lines, one per category, person and code, numbered by first appearance."""
        return self.holders_and_lines()[1]

    def holders_and_lines(self) -> tuple[DataFrame, DataFrame]:
        """Return `holders` and `lines`, computing their shared intermediate results once."""
        holders, lines = self._consolidate_once()
        return holders, _number_lines(lines)

    def accounts(self) -> DataFrame:
        """Return the per-holder figures needed for validation and statement eligibility, at the cost of `holders`.

        Detail lines are not built, so line counts refer to individual charges before they are merged per person.
        """
        sources = _join_sources(
            health.build_holder_accounts(self.health_rows),
            self.dental_lines,
            self.annual_rows,
        )
        listed_totals = {
            f"listed_{category}": F.col(f"total_{category}")
            for category in ("retro", "dental", "annual")
        }
        metric_columns = [
            f"{metric}_{category}"
            for category in CATEGORIES
            for metric in ("n", "listed")
        ]
        return (
            sources.withColumns(listed_totals | {"n_retro": F.lit(0)})
            .select(*HOLDER_COLUMNS, *metric_columns)
            .fillna(0)
        )

    def records(self) -> DataFrame:
        """Return one nested record per holder, with the totals and the five lists of detail lines."""
        holders, lines = self._consolidate_once()
        return build_nested_records(holders, lines, order="appearance")

    def holder_order(self) -> DataFrame:
        """Number all holders by first appearance in the ledgers: health holders first, then annual-only holders."""
        numbered = number_rows(
            self._first_sightings(), [], ["annual_only", *LEDGER_ORDER], "seq"
        )
        return numbered.select("holder_id", "seq", "annual_only")

    def sponsors(self, register: DataFrame) -> DataFrame:
        """Return each holder's `sponsor_id`, taken from the first workbook they appear in."""
        holder_sponsors = self._first_sightings().join(
            register.select("workbook_id", "sponsor_id"), "workbook_id"
        )
        return checkpoint(holder_sponsors.select(*model.HOLDER_SPONSORS_SCHEMA))

    def workbooks(self) -> DataFrame:
        """Return the distinct (`holder_id`, `workbook_id`) pairs of health families, dental sections and annual rows."""
        return (
            self._member_years.select("holder_id", "workbook_id")
            .union(
                self._dental_years.filter(F.col("section_id") != "").select(
                    "section_id", "workbook_id"
                )
            )
            .union(self.annual_rows.select("tax_id", "workbook_id"))
            .distinct()
        )

    def _first_sightings(self) -> DataFrame:
        health_totals = health.holder_totals(health.family_months(self.health_rows))
        annual_totals = annual.aggregate_by_holder(self.annual_rows)
        occurrences = health_totals.select(
            "holder_id", F.lit(False).alias("annual_only"), "first_seen"
        ).unionByName(
            annual_totals.select(
                "holder_id", F.lit(True).alias("annual_only"), "first_seen"
            )
        )
        earliest = occurrences.groupBy("holder_id").agg(
            F.min(F.struct("annual_only", "first_seen.*")).alias("first")
        )
        return earliest.select("holder_id", "first.*")

    @cached_property
    def _member_years(self) -> DataFrame:
        return health.aggregate_member_years(self.health_rows)

    @cached_property
    def _dental_years(self) -> DataFrame:
        lines = self.dental_lines.withColumn(
            "appearance", _line_sort_key(*LEDGER_ORDER)
        )
        return checkpoint(_merge_lines(lines, "workbook_id", *_DENTAL_PERSON_KEY))

    def _consolidate_once(self) -> tuple[DataFrame, DataFrame]:
        spark = self.health_rows.sparkSession
        member_years, dental_years = run_concurrently(
            spark, lambda: self._member_years, lambda: self._dental_years
        )
        health_totals = checkpoint(
            health.holder_totals(member_years).drop("family_months", "first_seen")
        )
        lines = (
            _merge_lines(
                health.build_yearly_charge_lines(member_years),
                "holder_id",
                "category",
                "name",
                "ref",
            )
            .unionByName(
                _build_dental_lines(
                    _merge_lines(dental_years, *_DENTAL_PERSON_KEY), health_totals
                )
            )
            .unionByName(_build_annual_lines(self.annual_rows))
        )
        return (
            _join_sources(health_totals, dental_years, self.annual_rows).select(
                *HOLDER_COLUMNS
            ),
            lines,
        )


@dataclass(frozen=True)
class _CorrectedBilling(Billing):
    earlier: Billing
    changed_workbooks: DataFrame

    @cached_property
    def _member_years(self) -> DataFrame:
        if "_member_years" not in vars(self.earlier):
            return health.aggregate_member_years(self.health_rows)
        changed_ids = write_temp_table(
            self.changed_workbooks.select("workbook_id").distinct(),
            "corrected-workbooks",
        )
        changed_rows = write_temp_table(
            filter_tiles(self.health_rows, changed_ids, keep=True).drop("sheet"),
            "corrected-rows",
        )
        unchanged = self.earlier._member_years.join(
            changed_ids, "workbook_id", "left_anti"
        )
        return unchanged.unionByName(health.aggregate_member_years(changed_rows))

    @property
    def _dental_years(self) -> DataFrame:
        return self.earlier._dental_years


def _join_sources(
    health_totals: DataFrame, dental_lines: DataFrame, annual_rows: DataFrame
) -> DataFrame:
    """Join the sources, pre-aggregating each to one row per join key to avoid skew and fan-out.

    Annual amounts join on ID alone, and an ID missing from the health plan becomes a new holder. Dental
    amounts require a health holder with the same ID and name.
    """
    annual_totals = annual.aggregate_by_holder(annual_rows).select(
        "holder_id",
        F.col("holder_name").alias("annual_name"),
        "total_annual",
        F.col("n_rows").alias("n_annual"),
    )
    dental_totals = dental.aggregate_by_family(dental_lines).withColumnsRenamed(
        {"amount": "total_dental", "n_lines": "n_dental"}
    )
    # `holder_name` is null for annual-only holders until after the dental join, so they match no family.
    return (
        dental.with_family_key(health_totals.join(annual_totals, "holder_id", "full"))
        .join(dental_totals, list(dental.FAMILY_KEY), "left")
        .withColumns(
            {
                "holder_name": F.coalesce("holder_name", "annual_name"),
                "total_retro": F.lit(0),
            }
        )
        .withColumns({column: cast_to_total(column) for column in TOTAL_COLUMNS})
        .withColumn("grand_total", cast_to_total(add_amounts(*TOTAL_COLUMNS)))
    )


def _line_sort_key(*position_columns: str) -> Column:
    """Build a line's sort key within its category. An array keeps the type the same across categories."""
    return F.array(*position_columns)


def _merge_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Group lines by `keys`, summing their amounts and keeping the earliest `appearance`."""
    return lines.groupBy(*keys).agg(
        sum_amounts("amount").alias("amount"), F.min("appearance").alias("appearance")
    )


def _build_dental_lines(
    member_totals: DataFrame, health_totals: DataFrame
) -> DataFrame:
    families = dental.with_family_key(health_totals).select(
        *dental.FAMILY_KEY, "holder_id"
    )
    return member_totals.join(families, list(dental.FAMILY_KEY)).select(
        "holder_id",
        F.lit("dental").alias("category"),
        "name",
        F.col("tax_id").alias("ref"),
        "amount",
        "appearance",
    )


def _build_annual_lines(annual_rows: DataFrame) -> DataFrame:
    """Build the annual detail lines. Names that differ only in case sort next to each other."""
    position_columns = [
        f"{prefix}.{column}"
        for prefix in ("key_first_seen", "first_seen")
        for column in LEDGER_ORDER
    ]
    return annual.aggregate_by_spelling(annual_rows).select(
        F.col("tax_id").alias("holder_id"),
        F.lit("annual").alias("category"),
        "name",
        F.col("tax_id").alias("ref"),
        "amount",
        _line_sort_key(*position_columns).alias("appearance"),
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    numbered = number_rows(lines, ["holder_id", "category"], ["appearance"], "line_no")
    return numbered.withColumn("line_no", F.col("line_no").cast("int")).select(
        *LINE_COLUMNS
    )
