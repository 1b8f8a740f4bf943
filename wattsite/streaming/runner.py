"""Apply a table update to each micro-batch of a stream.

Prices are accepted no matter how late they arrive, so no watermark could evict Spark's streaming
state. The jobs therefore keep their state in date-partitioned tables and read only the time ranges
affected by a batch. Each update ignores data that is already stored and commits atomically, so
replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattsite.sources.store import TableStore

BatchUpdateFn = Callable[[TableStore, DataFrame], None]


def start_stream(
    stream_df: DataFrame,
    root: str,
    update_fn: BatchUpdateFn,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``update_fn`` to the tables under ``root``, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    store = TableStore(stream_df.sparkSession, root)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.transaction():
            update_fn(store, batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/_progress"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def drain_stream(
    stream_df: DataFrame, root: str, update_fn: BatchUpdateFn
) -> TableStore:
    """Process all available data and return the updated table store."""
    start_stream(stream_df, root, update_fn).awaitTermination()
    return TableStore(stream_df.sparkSession, root)
