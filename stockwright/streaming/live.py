"""A stored table together with the streaming queries that write to it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwright.sources.stored import StoredTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming table. ``read`` returns the current snapshot, even while ``writers`` are running."""

    read: Callable[[], DataFrame]
    writers: Sequence[DataStreamWriter]
    # Whether each writer consumes the previous one's output, so they must catch up sequentially.
    is_chain: bool = False

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the queries with the given trigger, e.g. ``processingTime="1 minute"``."""
        return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the table."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
                if self.is_chain:
                    queries[-1].awaitTermination()
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def build_merge_writer(
    table: StoredTable, stream: DataFrame, merge_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``merge_fn`` with each micro-batch of updated rows and its label.

    On restart Spark replays the last batch under the same label, so ``merge_fn`` must either be
    idempotent or skip labels that it has already committed.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .foreachBatch(lambda batch_df, batch_id: merge_fn(batch_df, f"batch{batch_id}"))
    )
