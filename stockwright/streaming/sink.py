"""Exactly-once merging of streaming micro-batches into a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright.session import apply_tuning_defaults
from stockwright.sources.schemas import create_empty_df
from stockwright.sources.store import PartitionedTable

# Merges a batch into a table in one final write that records the batch ID as the commit marker.
MergeFunction = Callable[[PartitionedTable, DataFrame, int], None]


def run_merge_stream(
    stream_df: DataFrame,
    table: PartitionedTable,
    merge_fn: MergeFunction,
    interval: str | None = None,
) -> DataFrame:
    """Merge a stream into a table and return the table's rows once the stream terminates.

    Without ``interval``, the stream stops after processing all available files. With one, such as
    ``"5 minutes"``, it polls until stopped. On restart Spark may replay the last batch, which is
    detected by the table's commit marker and skipped. The checkpoint is stored inside the table
    directory so that the two are always moved or deleted together.
    """

    def merge_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists() or batch_id > table.mark():
            merge_fn(table, batch_df, batch_id)

    apply_tuning_defaults(stream_df.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(merge_if_uncommitted).trigger(**trigger)
    writer.start(
        checkpointLocation=f"{table.location.path}/progress"
    ).awaitTermination()
    if not table.exists():
        merge_fn(table, create_empty_df(stream_df.sparkSession, stream_df.schema), -1)
    return table.read()
