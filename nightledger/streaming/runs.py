"""Helpers for running the streaming jobs.

Each job returns a `DataStreamWriter` with no trigger or checkpoint set. `run_available_now` processes the available
input and stops; `start_periodic_query` runs until stopped. Both resume from a checkpoint, which must be kept together
with the job's output tables.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightledger.sources.scratch import scratch_scope, written
from nightledger.sources.warehouse import Table

# Number of micro-batches a table reader may lag behind before the files it reads are deleted.
_RETAINED_VERSIONS = 20

# Partition column for event tables.
DAY = "day_no"


def epoch_day(timestamp_col: str) -> Column:
    """Return the number of days since the Unix epoch in UTC, regardless of the session time zone."""
    return F.floor(F.unix_seconds(timestamp_col) / (24 * 3600))


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all input that has arrived since the checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_periodic_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Start processing new input at a fixed interval."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def build_foreach_batch_writer(
    stream: DataFrame, update_fn: Callable[[DataFrame, str], None], *tables: Table
) -> DataStreamWriter:
    """Build a writer that updates `tables` by calling `update_fn(batch_df, label)` for each micro-batch.

    The batch is materialised, so `update_fn` may read it several times. After a restart, the last batch is replayed
    with the same label. A non-idempotent update must commit the label with its write and skip any table that already
    has it. Labels include the query id stored in the checkpoint, so a query with a new checkpoint skips nothing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            update_fn(written(batch_df, stream.sparkSession), f"{query_id}/{batch_id}")
        for table in tables:
            table.remove_own_superseded(_RETAINED_VERSIONS)

    return stream.writeStream.foreachBatch(process_batch)
