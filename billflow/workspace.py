"""Shared scratch storage for intermediate results, and helpers for improving parallelism."""

from __future__ import annotations

import contextvars
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from billflow.session import copy_session
from billflow.sources.filesystem import Location

# Masked values make up much of a statement's bytes, and Snappy cannot compress them.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary#trans_hash": False,
}

# A task can write this many output partitions concurrently before it falls back to sorting.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "128"}

_scratch_locations: contextvars.ContextVar[list[Location] | None] = (
    contextvars.ContextVar("scratch_scope", default=None)
)


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billflow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Log and return a unique path under the shared root for a persistent result."""
    folder = _unique_path(spark, purpose)
    logging.getLogger(__name__).info("%s: %s", purpose, folder)
    return folder


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/billflow/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a shared folder, deleted when the enclosing `scratch_scope` or application exits."""
    folder = _unique_path(spark, "scratch")
    scope_locations = _scratch_locations.get()
    location = Location(spark, folder)
    if scope_locations is None:
        location.make_folder()
        location.remove_at_exit()
    else:
        scope_locations.append(location)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a scratch folder and read it back.

    This truncates lineage in a way that survives executor loss, prevents recomputation of results
    that must be evaluated only once, and gives downstream joins an actual size instead of an
    estimate. Unlike a checkpoint, it also supports column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    options = {} if _scratch_locations.get() is None else COMPACT_PARQUET_OPTIONS
    rows.write.options(**options).parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return it with the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = (F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_partitions(
    rows: DataFrame, partition_column: str, *subpartition_columns: str
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Materialize `rows` partitioned by an integer column.

    Return the full DataFrame and one DataFrame per partition value, in ascending order. Each
    partition has its own folder, so reading it does not scan the others. `subpartition_columns`
    partition those folders further, so filters on them can use partition pruning.
    """
    spark = rows.sparkSession
    view_name = f"billflow_{uuid.uuid4().hex}"
    # Use a copy of the session so the setting does not affect writes in other threads.
    rows.createTempView(view_name)
    isolated_df = copy_session(spark, _CONCURRENT_WRITER_CONF).table(view_name)
    spark.catalog.dropTempView(view_name)

    folder = create_scratch_folder(spark)
    observation = Observation()
    metrics = (
        f"collect_set({partition_column}) AS parts",
        f"count_if({partition_column} IS NULL) AS strays",
    )
    writer = isolated_df.observe(observation, *map(F.expr, metrics)).write.options(
        **COMPACT_PARQUET_OPTIONS
    )
    writer.parquet(
        folder, mode="append", partitionBy=[partition_column, *subpartition_columns]
    )
    if null_count := observation.get["strays"]:
        raise ValueError(f"{null_count} rows belong to no part")
    reader = spark.read.schema(rows.drop(partition_column).schema)
    partitions = {
        value: reader.parquet(f"{folder}/{partition_column}={value}")
        for value in sorted(observation.get["parts"])
    }
    return spark.read.schema(rows.schema).parquet(folder), partitions


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Limit disk usage in long jobs: write scratch tables compactly and delete them on exit."""
    scope_locations: list[Location] = []
    token = _scratch_locations.set(scope_locations)
    try:
        yield
    finally:
        _scratch_locations.reset(token)
        for location in scope_locations:
            location.remove()


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def id_columns(rows: DataFrame) -> list[str]:
    """Return the quoted BIGINT column names, which distinguish rows without reading any text."""
    escaped_names = (
        name.replace("`", "``")
        for name, sql_type in rows.dtypes
        if sql_type == "bigint"
    )
    return [f"`{name}`" for name in escaped_names]


def repartition_if_small(rows: DataFrame, core_megabytes: int = 16) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them on its own.

    The threshold is `core_megabytes` per core. A larger scan already has enough input splits and is
    not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_bytes(rows) >= num_cores * core_megabytes * 2**20:
        return rows
    return rows.repartition(num_cores, *id_columns(rows))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small Spark jobs do not leave the cluster idle."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
