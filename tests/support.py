"""Helpers to build tables and workbooks for tests, and to compare results."""

import io
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold import model

ARRIVAL_SCHEMA = {"received_at": "timestamp"}
SCHEMAS = {
    "workbooks": {**model.REGISTER_SCHEMA, "sponsor_id": "bigint", "sent_as": "string"},
    "workbook_files": {
        "workbook_id": "bigint",
        "file_name": "string",
        "content": "binary",
        **ARRIVAL_SCHEMA,
    },
    "sheet_rows": model.CELL_ROWS_SCHEMA,
    "health_ledger": model.HEALTH_LEDGER_SCHEMA | ARRIVAL_SCHEMA,
    "dental_ledger": model.DENTAL_LEDGER_SCHEMA | ARRIVAL_SCHEMA,
    "annual_ledger": model.ANNUAL_LEDGER_SCHEMA | ARRIVAL_SCHEMA,
    "health_reissues": model.HEALTH_REISSUES_SCHEMA | ARRIVAL_SCHEMA,
    "prior_records": model.HOLDER_RECORDS_SCHEMA,
    "providers": model.PROVIDERS_SCHEMA,
    "record_sponsors": model.HOLDER_SPONSORS_SCHEMA,
    "statement_templates": model.TEMPLATES_SCHEMA,
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a billing table's schema. Omitted columns are null and amounts are cast to Decimal."""
    column_types = SCHEMAS[table_name]

    def coerce_value(name: str, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and column_types[name].startswith("decimal")
            else value
        )

    schema = to_arrow_schema(StructType.fromDDL(model.to_ddl(column_types)))
    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every billing table to `data_dir` as Parquet and return the path. Tables not in `tables` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring row order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist())) for table in tables
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write row count of each stage that shuffled in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in sorted(stage_ids):
        # In a long-running session, Spark evicts skipped stages from the status store immediately.
        with suppress(Py4JJavaError):
            row_counts += filter(
                None,
                [jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()],
            )


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_xlsx_from_xml(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for name, n in part_numbers.items()
    )
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_elements}</sheets></workbook>'
    sheet_rels = [
        (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in part_numbers.values()
    ]

    def build_rels_xml(rels: Sequence[tuple[str, str, str]]) -> str:
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for rel_id, kind, target in rels
        )
        return f"<Relationships>{entries}</Relationships>"

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", build_rels_xml([("b", "officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_rels_xml([*sheet_rels, ("t", "sharedStrings", "strings.xml")]),
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for name, rows_xml in sheets.items():
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{part_numbers[name]}.xml", sheet_xml)
    return buffer.getvalue()


def build_xlsx_from_cells(cell_rows: Iterable[Mapping]) -> bytes:
    """Build an XLSX workbook from rows that follow the `sheet_rows` table schema."""

    def build_cell_xml(text: str | None) -> str:
        escaped = escape(text or "").replace("\x1f", "_x001F_")
        return f'<c t="inlineStr"><is><t>{escaped}</t></is></c>' if escaped else "<c/>"

    sheets: dict[str, str] = {}
    for row in sorted(
        cell_rows, key=lambda row: (row["sheet_no"], row["sheet"], row["row_idx"])
    ):
        row_xml = f'<row r="{row["row_idx"] + 1}">{"".join(map(build_cell_xml, row["cells"]))}</row>'
        sheets[row["sheet"]] = sheets.get(row["sheet"], "") + row_xml
    return build_xlsx_from_xml(sheets)
