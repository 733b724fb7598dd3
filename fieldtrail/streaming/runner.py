"""Helpers for starting and awaiting streaming queries.

Every ``start_*`` function in this package accepts a trigger ``interval`` such as ``"1 minute"``.
With an interval, the query runs until stopped. Without one, it uses the ``availableNow`` trigger
to process the available data and then terminates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldtrail.runtime.scratch import scratch_scope
from fieldtrail.sources.tables import SnapshotTable

BatchHandler = Callable[[DataFrame, str], object]
"""Callback that receives a micro-batch and a batch name that is stable across retries."""

# State never expires, so it must be stored off-heap and checkpointed incrementally.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query from its checkpoint, using RocksDB unless the session sets a state store."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        writer_factory(stream_df)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_CONF[key])
    try:
        # The query copies the session config on start, so these keys can be unset afterwards.
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, then clean up the scratch tables it created."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new query never reuses batch names.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{batch_id:010d}-{query_id}")

    def create_writer(df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)

    return start(stream_df, create_writer, checkpoint, interval)


def start_upsert_stream(
    agg_df: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync a table with a streaming aggregation by upserting each micro-batch's updated groups."""

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        # Do not skip a retried batch: Spark commits its state only when the batch is consumed.
        # The rows are running totals, so the upsert is idempotent.
        table.upsert(updates_df)

    return start_foreach_batch(
        agg_df, upsert_batch, checkpoint, interval, output_mode="update"
    )


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise if any of them failed."""
    try:
        queries[0].awaitTermination()
    finally:
        if queries[1:]:
            await_all_streams(*queries[1:])
