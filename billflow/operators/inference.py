"""Batch LLM inference over a column of prompts, run on the executors."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from billflow.operators.ordering import add_row_numbers
from billflow.workspace import materialize

# Takes a prompt and a token limit (None: unlimited); returns a reply or raises. Must be thread-safe.
ChatFn = Callable[[str, int | None], str | None]

# Creates a ChatFn. It is pickled and called once per task, so the client need not be picklable.
ChatFactory = Callable[[], ChatFn]

PROMPTS_PER_TASK = 256
CALLS_PER_TASK = 4


def ask(
    prompts: DataFrame,
    chat_factory: ChatFactory,
    max_tokens: int | None = None,
    prompts_per_task: int = PROMPTS_PER_TASK,
    calls_per_task: int = CALLS_PER_TASK,
) -> DataFrame:
    """Replace the `prompt` column with the model's `reply`, which is null if the call failed.

    Each task handles at most `prompts_per_task` prompts, which limits the paid calls repeated on a
    task retry, and makes up to `calls_per_task` concurrent calls. The replies are materialized so
    that all downstream steps see the same results.
    """
    passthrough_fields = prompts.drop("prompt").schema.fields

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_reply = partial(_call_model, chat_factory(), max_tokens=max_tokens)
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                replies = pa.array(
                    pool.map(get_reply, batch["prompt"].to_pylist()), "string"
                )
                yield batch.drop_columns("prompt").append_column("reply", replies)

    # Prompts are small but the calls are slow, so partition by row count rather than by size.
    numbered = add_row_numbers(materialize(prompts), ["prompt"], "_place")
    count = numbered.count()
    cores = prompts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(cores, count // calls_per_task), math.ceil(count / prompts_per_task)
    )
    partitioned = numbered.repartitionById(
        num_tasks, F.expr(f"int(_place % {num_tasks})")
    ).drop("_place")
    schema = StructType([*passthrough_fields, StructField("reply", StringType())])
    return materialize(partitioned.mapInArrow(infer_batches, schema))


def _call_model(chat: ChatFn, prompt: str, max_tokens: int | None) -> str | None:
    try:
        reply = chat(prompt, max_tokens)
        return None if reply is None else reply.encode(errors="replace").decode()
    except Exception as error:
        logging.getLogger(__name__).warning("model call failed: %s", error)
        return None
