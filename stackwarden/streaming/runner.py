"""Run streaming queries that write to a table store.

These streams have no watermark because logs can arrive days late and must still be counted. State
could therefore never be evicted, so none is kept on executors. History is kept in the store's
Parquet tables, and each micro-batch shuffles only the rows it affects.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stackwarden.sinks.store import Store, Table, Update
from stackwarden.workspace import scratch_scope


def run_stream(writer: DataStreamWriter, state_dir: str, every: str | None) -> None:
    """Run a streaming query, resuming from its checkpoint in `state_dir`.

    Runs indefinitely if `every` is a trigger interval such as '1 minute'. Otherwise, processes the
    available data and returns.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class TableStream:
    """A stream that calls `merge` on each micro-batch to update the `result` and `helpers` tables.

    `present` removes the result table's internal rows and columns on read.
    """

    rows: DataFrame
    merge: Callable[[Update, DataFrame], object]
    result: Table
    helpers: Sequence[Table] = ()
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def run(self, store_dir: str, every: str | None = None) -> DataFrame:
        """Run the stream to update the tables in `store_dir` and return the result."""

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self.merge_batch(store_dir, batch, batch_id)

        writer = self.rows.writeStream.outputMode("update").foreachBatch(merge_batch)
        run_stream(writer, store_dir, every)
        return self.read(store_dir)

    def merge_batch(self, store_dir: str, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Its ID is the transaction version, so replays are idempotent."""
        store = Store(batch.sparkSession, store_dir, [self.result, *self.helpers])
        with scratch_scope(batch.sparkSession), store.update(batch_id) as txn:
            self.merge(txn, batch)

    def read(self, store_dir: str) -> DataFrame:
        """Read the result as of the last committed batch; safe while the stream is running."""
        view = Store(self.rows.sparkSession, store_dir, [self.result]).current()
        return self.present(view.read(self.result))
