"""Helpers for validating, creating and combining DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.functions.text import normalize_code
from ledgerfold.model import ColumnTypes, to_ddl

ROWS_PER_BATCH = 8192


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` naming `input_name` and every missing column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the required columns {', '.join(missing)}"
        )
    return df


def conform_to_schema(
    df: DataFrame, columns: ColumnTypes, input_name: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Cast an input DataFrame to the expected column types, adding missing columns that have a default."""
    require_columns(df, [name for name in columns if name not in defaults], input_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    column_exprs = {}
    for name, target_type in columns.items():
        if name not in actual_types:
            column_exprs[name] = F.lit(defaults[name]).cast(target_type)
        elif actual_types[name].simpleString() != target_type:
            column = F.col(name)
            column_exprs[name] = (
                normalize_code(column, actual_types[name])
                if target_type == "string"
                else column.cast(target_type)
            )
    return df.withColumns(column_exprs) if column_exprs else df


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Iterable] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no task has to load it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_ledgers(
    ledgers: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union the given columns of several ledgers, adding a `ledger` column with each row's source."""
    tagged_dfs = [
        df.select(F.lit(name).alias("ledger"), *columns) for name, df in ledgers.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def explode_tuples(*tuples: Iterable[Column | str | int]) -> Column:
    """Return a generator expression that emits one row per tuple. Non-Column values are treated as literals."""
    return F.stack(
        F.lit(len(tuples)), *[F.lit(value) for values in tuples for value in values]
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    columns: ColumnTypes,
) -> DataFrame:
    """Apply a Python function to each partition's rows using Arrow batches. Intended for file I/O only."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for chunk in batched(func(input_rows), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], columns: ColumnTypes
) -> DataFrame:
    """Like `map_rows`, but `func` takes the values of a single row and returns zero or more rows."""
    return map_rows(
        df, lambda rows: (result for row in rows for result in func(*row)), columns
    )
