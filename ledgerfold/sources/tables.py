"""Readers for the billing tables, which are stored in one folder as `<table>.parquet`."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import require_columns

REQUIRED_COLUMNS = {
    "workbooks": (*model.REGISTER_SCHEMA, "sponsor_id", "sent_as"),
    "workbook_files": ("workbook_id", "file_name", "content"),
    "sheet_rows": model.CELL_ROWS_SCHEMA,
    "health_ledger": model.HEALTH_LEDGER_SCHEMA,
    "dental_ledger": model.DENTAL_LEDGER_SCHEMA,
    "annual_ledger": model.ANNUAL_LEDGER_SCHEMA,
    "health_reissues": model.HEALTH_REISSUES_SCHEMA,
    "prior_records": model.HOLDER_RECORDS_SCHEMA,
    "providers": model.PROVIDERS_SCHEMA,
    "record_sponsors": model.HOLDER_SPONSORS_SCHEMA,
    "statement_templates": model.TEMPLATES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its required columns, reporting all missing ones at once."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"),
        REQUIRED_COLUMNS[table],
        table,
    )


def read_ledgers(
    spark: SparkSession, data_dir: str, *kinds: str
) -> dict[str, DataFrame]:
    """Read the ledgers of the given plan kinds into a dict keyed by kind, in argument order."""
    return {kind: read_table(spark, data_dir, f"{kind}_ledger") for kind in kinds}


def read_expected_workbooks(
    spark: SparkSession, register_path: str, sent_as: str
) -> DataFrame:
    """Read a workbook register, filtered by `sent_as` if it has that column."""
    register_df = require_columns(
        spark.read.parquet(register_path), model.REGISTER_SCHEMA, "The register"
    )
    return (
        register_df.filter(F.col("sent_as") == sent_as)
        if "sent_as" in register_df.columns
        else register_df
    )


def read_ledger_register(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the workbooks expected in the ledgers, or None if `data_dir` has no register."""
    try:
        return read_expected_workbooks(spark, f"{data_dir}/workbooks.parquet", "ledger")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
