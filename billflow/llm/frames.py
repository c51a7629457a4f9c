"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PASSTHROUGH_PREFIX = "carried:"


def array_literal(value: Any, sql_type: str) -> Column:
    """Return a constant array as a single plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def document_key() -> Column:
    """Return a null-safe join key of `doc_id` and the text hash, shared only by duplicate rows."""
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def salt_sort_order(*sort_columns: str) -> list[Column | str]:
    """Append the partition ID as a salt so a range sort can spread skewed keys across tasks."""
    return [*sort_columns, F.spark_partition_id()]


def add_working_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` and prefix the input columns to avoid name collisions."""
    passthrough_names = (
        _PASSTHROUGH_PREFIX + quote(name).replace(".", "%2E") for name in rows.columns
    )
    return rows.select("*", *working_columns.values()).toDF(
        *passthrough_names, *working_columns
    )


def restore_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Undo `add_working_columns`, keeping `result_columns` in place of any same-named inputs."""
    passthrough_names = [
        name for name in rows.columns if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    original_to_prefixed = {
        unquote(name.removeprefix(_PASSTHROUGH_PREFIX)): name
        for name in passthrough_names
    }
    columns = {
        name.lower() if name.lower() in result_columns else name: original_to_prefixed[
            name
        ]
        for name in original_to_prefixed
    }
    columns |= {name: name for name in result_columns}
    return rows.select(*columns.values()).toDF(*columns)
