"""Render planned statements as file chunks, in any format that defines expressions for a row and a page chunk."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgerfold.operators import statement_tables
from ledgerfold.sinks.documents import Assembler, concatenate

CHUNK_SORT_COLUMNS = ("page_no", "leaf_no")


@dataclass(frozen=True)
class StatementRenderer:
    """A file format: expressions that render a table `row` and a page chunk (`leaf`), plus the file assembler.

    If files share content, `in_lots` assigns each pending statement a `lot` and also returns each lot's shared chunks.
    """

    rows_per_leaf: int
    row: Column
    leaf: Column
    assemble: Assembler = concatenate
    in_lots: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None

    def pieces(
        self, pending_df: DataFrame, table_rows_df: DataFrame, year: int
    ) -> DataFrame:
        """Render each pending page chunk as a `piece` of its `file_name`, to be written in `CHUNK_SORT_COLUMNS` order."""
        pending_df, shared_chunks_df = (
            self.in_lots(pending_df) if self.in_lots else (pending_df, None)
        )
        page_chunks_df = statement_tables.build_page_chunks(
            pending_df, table_rows_df, self.row, year, self.rows_per_leaf
        )
        rendered_df = page_chunks_df.withColumn("piece", self.leaf)
        return (
            rendered_df
            if shared_chunks_df is None
            else rendered_df.unionByName(shared_chunks_df, allowMissingColumns=True)
        )
