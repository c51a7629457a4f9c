"""Backfill a store by replaying an existing table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billflow.functions.sealing import generate_key, encrypt, decrypt
from billflow.sources.filesystem import Location
from billflow.sources.store import Store
from billflow.streaming.sink import SinkConfig
from billflow.workspace import new_folder, create_scratch_folder, repartition_if_small

# Number of rows, sampled by hash, used to estimate the range boundaries between batches.
_BOUNDARY_SAMPLE_SIZE = 1000


def backfill(
    df: DataFrame,
    order_expr: str,
    store: Store,
    start_query: Callable[[DataFrame, SinkConfig], StreamingQuery],
    num_batches: int = 3,
    sealed: Sequence[str] = (),
) -> Store:
    """Replay `df` through a streaming job in batches ordered by the SQL expression `order_expr`.

    For each batch, the query resumes from its checkpoint and runs until idle. Batches are staged
    in scratch files with the `sealed` columns encrypted. Returns the updated store.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    destination = SinkConfig(
        store.location, new_folder(spark, "checkpoint"), until_idle=True
    )

    sample = (
        df.selectExpr(f"{order_expr} AS place")
        .orderBy(F.xxhash64("place"))
        .limit(_BOUNDARY_SAMPLE_SIZE)
    )
    sorted_keys = sample.selectExpr("sort_array(collect_set(place)) AS places")
    lower_bound_exprs = (
        f"get(places, int(size(places) * {n} / {num_batches}))"
        for n in range(num_batches)
    )
    boundaries = sorted_keys.selectExpr(
        f"array({', '.join(lower_bound_exprs)})"
    ).scalar()
    batch_no_expr = " + ".join(
        ["0", *(f"int({order_expr} >= cuts[{n}])" for n in range(1, num_batches))]
    )
    encryption_key = generate_key(spark)
    encrypted_df = df.withColumns(
        {column: encrypt(column, encryption_key) for column in sealed}
    )
    batched_df = repartition_if_small(encrypted_df).withColumn("cuts", boundaries)
    batched_df = batched_df.selectExpr(*df.columns, f"{batch_no_expr} AS instalment")
    batched_df.write.partitionBy("instalment").parquet(f"{scratch_dir}/waiting")

    Location(spark, f"{scratch_dir}/feed").make_folder()
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for batch_no in range(num_batches):
        batch_dir = Location(spark, f"{scratch_dir}/waiting/instalment={batch_no}")
        if batch_dir.exists():
            batch_dir.rename(f"{scratch_dir}/feed/{batch_no}")
            stream_df = reader.parquet(f"{scratch_dir}/feed")
            stream_df = stream_df.withColumns(
                {column: decrypt(column, encryption_key) for column in sealed}
            )
            start_query(stream_df, destination).awaitTermination()
    return Store(spark, store.location)
