"""Base class for streaming totals. Each micro-batch is written exactly once, to a folder named after its batch ID."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.sinks.batch_tables import BatchTableStore, Table


class StreamingTotals(BatchTableStore, ABC):
    """A flat `table` of totals maintained by one streaming query, whose checkpoint is stored in the same folder.

    Billing rows can arrive weeks late and must still be counted, so no job sets a watermark. State is bounded by
    the billing year instead: start each year in a new folder.
    """

    table: Table
    output_mode = "append"

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the query. Without a `trigger`, it processes all available data and then stops."""
        return (
            self.streamed(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/stream")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._write_once)
            .start()
        )

    def totals(self) -> DataFrame:
        return self.latest(self.table)

    def streamed(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`, with Spark managing any state."""
        return stream_df

    @abstractmethod
    def next_totals(self, batch_df: DataFrame, batch_dir: str) -> DataFrame:
        """Return the totals updated with one micro-batch of `streamed` rows. May write other tables to `batch_dir`."""

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        n_committed = len(self.batches())
        if batch_id == n_committed:
            with self.next_batch() as batch_dir:
                self.table.write(self.next_totals(batch_df, batch_dir), batch_dir)
        elif batch_id == n_committed - 1:
            # The batch was written, but the query stopped before committing it. Consume it so the state store catches up.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The stream is at batch {batch_id}, but {self.folder} holds {n_committed} batches"
            )
