"""Continuous ingestion of statements from the landing folders."""

from __future__ import annotations

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billflow.operators.classify import Classifier
from billflow.plans.exports import load_files
from billflow.plans.load import DEFAULT_OPTIONS, LoadOptions
from billflow.sources.export_files import FileListing, open_inbox
from billflow.sources.store import Store
from billflow.streaming.sink import SinkConfig
from billflow.workspace import scratch_scope

POLL_INTERVAL_SECONDS = 10
SETTLE_SECONDS = 1.0


def watch_exports(
    spark: SparkSession,
    watched: str,
    destination: SinkConfig,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
    pause_seconds: int = POLL_INTERVAL_SECONDS,
    settle_seconds: float = SETTLE_SECONDS,
) -> StreamingQuery:
    """Mask and load every new or overwritten CSV statement under `watched`.

    Spark's file source processes each path only once, so each batch instead compares the folder
    listing with the load log. The log is committed with the facts, so a restart neither skips nor
    reloads a file. A file modified during the `settle_seconds` wait is deferred to the next batch.

    Folders are listed and files are opened in Spark tasks. A corrupt, oversized, inaccessible or
    deleted file is recorded in the load log and does not fail the stream. Transactions are
    deduplicated against the store instead of streaming state, and there is no watermark because
    uploading a months-old statement is normal use.
    """

    def load_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        wait_start_sql = _utc_now_sql()
        time.sleep(settle_seconds)
        with scratch_scope():
            inbox = open_inbox(spark, watched)
            stable_files_df = inbox.files.where(
                f"arrived_at NOT BETWEEN {wait_start_sql} AND {_utc_now_sql()}"
            )
            load_files(
                FileListing(stable_files_df),
                Store(spark, destination.store),
                classifier,
                options,
            )

    trigger_stream_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = trigger_stream_df.writeStream.foreachBatch(load_new_files)
    return destination.start(
        writer.trigger(processingTime=f"{pause_seconds:d} seconds")
    )


def _utc_now_sql() -> str:
    return f"TIMESTAMP_NTZ '{datetime.now(UTC).replace(tzinfo=None)}'"
