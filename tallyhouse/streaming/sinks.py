"""An exactly-once streaming sink for versioned tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage.files import Folder
from tallyhouse.storage.tables import VersionedTable

Merge = Callable[[VersionedTable, DataFrame], DataFrame]
"""A function that takes a target table and a micro-batch and returns the rows to upsert."""


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def showing(self, *columns: Column | str) -> "RunningStream":
        """Return a handle to the same query whose ``read`` selects only ``columns``."""
        return RunningStream(self.query, lambda: self.read().select(*columns))

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return its committed output."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def merge_into_tables(
    stream_df: DataFrame,
    root: str,
    merge_fns: Mapping[VersionedTable, Merge],
    interval: str | None,
) -> RunningStream:
    """Merge each micro-batch into the target tables. The returned handle reads the first table.

    All state lives in the tables rather than in executor memory, so no watermark is needed and
    late data is never dropped. Writes are idempotent: each table commits the batch ID with its
    data and skips batches replayed after a restart.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes all available data and stops, which suits scheduled jobs.
    """
    spark = stream_df.sparkSession
    if max(map(_last_batch_id, merge_fns)) >= 0 and not Folder(spark, root).has(
        "checkpoint"
    ):
        raise FileNotFoundError(
            f"The tables under {root} cannot be resumed without a checkpoint"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_tables = [
            table for table in merge_fns if _last_batch_id(table) < batch_id
        ]
        if len(pending_tables) > 1:
            batch_df.persist()
        try:
            for table in pending_tables:
                table.upsert(merge_fns[table](table, batch_df), last_batch=batch_id)
        finally:
            batch_df.unpersist()

    def read() -> DataFrame:
        table, merge_fn = next(iter(merge_fns.items()))
        if table.exists():
            return table.read()
        return merge_fn(table, spark.createDataFrame([], stream_df.schema))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return RunningStream(
        writer.trigger(**trigger).foreachBatch(process_batch).start(), read
    )


def _last_batch_id(table: VersionedTable) -> int:
    return table.progress().get("last_batch", -1)
