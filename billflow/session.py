"""SparkSession helpers and recommended settings. The jobs do not require any of the settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# IN filters up to this size are pushed down to Parquet by value, larger ones as a min/max range.
KEYS_PER_FILTER = 100

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression dominates short jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load has more codegen stages than the default cache size of 100, and streaming reruns
    # the same stages for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_FILTER),
    # Avoid launching one listing task per folder when there are many small folders.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and sizing come from `spark-submit` or `settings`."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("billflow").config(map=merged).getOrCreate()


def copy_session(spark: SparkSession, changed: Mapping[str, str]) -> SparkSession:
    """Clone the session with runtime config overrides, which apply to scans created from it."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in changed.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override a session's runtime config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
