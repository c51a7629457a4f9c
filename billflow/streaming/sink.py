"""Streaming sink that writes to a store with exactly one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from billflow.sources.store import Transaction, Store
from billflow.workspace import scratch_scope


@dataclass(frozen=True)
class SinkConfig:
    """Store and checkpoint locations for a streaming query.

    With `until_idle`, the query stops after processing all available data and can be resumed later.
    """

    store: str
    checkpoint: str
    until_idle: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_idle:
            writer = writer.trigger(availableNow=True)
        return writer.start(checkpointLocation=self.checkpoint)


def start_store_sink(
    stream_df: DataFrame,
    destination: SinkConfig,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    """Start a query that runs `process_batch` in one transaction per micro-batch and commits it.

    The commit records the batch ID, so a batch replayed after a crash is not applied twice.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = Store(spark, destination.store)
        if batch_id <= store.last_batches.get(query_id, -1):
            return
        with scratch_scope():
            txn = store.begin()
            process_batch(txn, batch_df)
            txn.mark_batch(query_id, batch_id)
            txn.commit()

    return destination.start(stream_df.writeStream.foreachBatch(commit_batch))
