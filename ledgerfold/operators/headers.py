"""Detect each sheet's header row below any title rows, and map fields to column positions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import folded, name_key
from ledgerfold.operators.skew import row_block, hash_salt, collect_salts


@dataclass(frozen=True)
class WorkbookLayout:
    """The expected header layout for one kind of workbook.

    `header_rows` lists the candidate header rows, most likely first. `required` and `optional` map
    fields to their headers, as normalized by `header_key`. `by_fragment` maps additional optional
    fields to a substring of their header, as normalized by `folded`.
    """

    header_rows: tuple[int, ...]
    header_key: Callable[[Column], Column]
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    by_fragment: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.required, *self.optional, *self.by_fragment)


LayoutsByKind = Mapping[str, WorkbookLayout]

# Header positions and column names that the providers use for each kind of sheet.
LAYOUTS: LayoutsByKind = {
    "health": WorkbookLayout(
        header_rows=(1, 0, 2, 3, 4),
        header_key=name_key,
        required={
            "name": "NOME",
            "tax_id": "CPF",
            "relationship": "DEPENDENCIA",
            "premium": "MENSALIDADE",
            "consult": "CONSULTA",
        },
        optional={
            "card": "CARTEIRA",
            "retro": "RETROATIVO",
            "retro_rn": "RETROATIVO RN",
        },
        by_fragment={"family_code": "familia"},
    ),
    "dental": WorkbookLayout(
        header_rows=(18, 0, 1, 2, 3, 4, 5, 10, 15),
        header_key=folded,
        required={
            "user_id": "id do usuario",
            "name": "nome do usuario",
            "relationship": "parentesco",
            "tax_id": "cpf",
            "amount": "mensalidade",
        },
    ),
    "annual": WorkbookLayout(
        header_rows=(1,),
        header_key=name_key,
        required={"name": "NOME", "tax_id": "CPF", "amount": "TOTAL"},
    ),
}

_CANDIDATE_TYPE = "struct<lacking:int,rank:bigint,row_idx:bigint,cells:array<string>>"


def cell_salt() -> Column:
    """Return the salt used to join cell rows to their sheet's metadata."""
    return hash_salt(row_block())


def describe_sheets(
    register: DataFrame, cells: DataFrame, layouts: LayoutsByKind = LAYOUTS
) -> DataFrame:
    """Return one metadata row per sheet of each registered workbook, in a single pass over the cell rows.

    If a header is found, the row has `header_row`, the raw `header` cells, and `columns`, which maps each
    field to its 0-based position or to null. Otherwise, `missing` lists the required headers absent from
    the best candidate row. Only the few candidate header rows are shuffled, regardless of sheet size.
    """

    def select_by_kind(build_expr: Callable[[WorkbookLayout], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("plan_kind") == kind, build_expr(layout))
                for kind, layout in layouts.items()
            ]
        )

    def normalize_headers(row_cells: Column) -> Column:
        return select_by_kind(lambda layout: F.transform(row_cells, layout.header_key))

    candidate_rows = sorted(
        {row for layout in layouts.values() for row in layout.header_rows}
    )
    sheets = cells.groupBy("workbook_id", "sheet").agg(
        F.count("*").alias("n_rows"),
        F.min("sheet_no").alias("sheet_no"),
        collect_salts(cell_salt()),
        F.collect_list(
            F.when(F.col("row_idx").isin(candidate_rows), F.struct("row_idx", "cells"))
        ).alias("top_rows"),
    )
    workbook_kinds = register.filter(F.col("plan_kind").isin(*layouts)).select(
        "workbook_id", "plan_kind"
    )
    layout_columns = {
        "header_rows": select_by_kind(lambda layout: F.lit(list(layout.header_rows))),
        "required": select_by_kind(
            lambda layout: F.lit(list(layout.required.values()))
        ),
    }
    has_header = F.col("missing") == ""
    return (
        sheets.join(workbook_kinds, "workbook_id")
        .withColumns(layout_columns)
        .withColumn("best", _best_header_candidate(normalize_headers))
        .withColumn("keys", normalize_headers(F.col("best.cells")))
        .withColumn("missing", F.array_join(F.array_except("required", "keys"), ","))
        .select(
            "workbook_id",
            "sheet",
            "sheet_no",
            "n_rows",
            "salts",
            F.when(has_header, F.col("best.row_idx")).alias("header_row"),
            "missing",
            F.when(has_header, F.col("best.cells")).alias("header"),
            F.when(has_header, select_by_kind(_column_positions)).alias("columns"),
        )
    )


def _best_header_candidate(normalize_headers: Callable[[Column], Column]) -> Column:
    """Return the candidate row with the fewest missing required headers, breaking ties by `header_rows` order.

    Candidates are evaluated in that order, short-circuiting once one has all required headers.
    Rows in `top_rows` that are not candidates for this kind of sheet get rank 0 and are skipped.
    """

    def make_candidate(*values: Column) -> Column:
        return F.struct(*values).cast(_CANDIDATE_TYPE)

    def rank_candidate(row: Column) -> Column:
        return make_candidate(
            F.lit(0),
            F.array_position("header_rows", row["row_idx"]),
            row["row_idx"],
            row["cells"],
        )

    def update_best(best: Column, row: Column) -> Column:
        missing_count = F.array_size(
            F.array_except("required", normalize_headers(row["cells"]))
        )
        should_skip = (best["lacking"] == 0) | (row["rank"] == 0)
        return F.when(should_skip, best).otherwise(
            F.least(best, row.withField("lacking", missing_count))
        )

    initial_value = make_candidate(
        F.array_size("required"), F.lit(0), F.lit(None), F.array()
    )
    return F.aggregate(
        F.sort_array(F.transform("top_rows", rank_candidate)),
        initial_value,
        update_best,
    )


def _column_positions(layout: WorkbookLayout) -> Column:
    """Map each field to the 0-based position of its leftmost matching header cell."""
    header_names = F.lit([*layout.required.values(), *layout.optional.values()])
    positions = F.transform(
        header_names, lambda header: F.array_position("keys", header)
    )
    for fragment in layout.by_fragment.values():
        positions = F.array_append(positions, _fragment_position(fragment))
    zero_based_positions = F.transform(
        positions, lambda position: F.when(position > 0, position - 1).cast("int")
    )
    return F.map_from_arrays(F.lit(list(layout.fields)), zero_based_positions)


def _fragment_position(fragment: str) -> Column:
    return F.array_position(
        F.transform("best.cells", lambda cell: folded(cell).contains(fragment)), True
    )


def build_column_map(sheets: DataFrame) -> DataFrame:
    """Return one row per described sheet and field with its column index and raw header, both null if not found."""
    fields = sheets.select(
        "workbook_id", "sheet", "header", F.explode("columns").alias("field", "col_idx")
    )
    return fields.select(
        "workbook_id",
        "sheet",
        "field",
        "col_idx",
        F.get("header", "col_idx").alias("header"),
    )
