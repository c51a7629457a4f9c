"""Concatenate Spark part files into single output files."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import SparkSession

from billflow.sources.filesystem import Location


def concat_part_files(
    spark: SparkSession, part_dirs_by_file: Mapping[str, str]
) -> None:
    """Create each output file from its directory of part files, which must come from one write.

    On a local or mounted disk, tasks copy the parts to their byte offsets in parallel, and the
    driver only reads the part sizes. Other file systems require a single sequential stream.
    """
    copy_specs = []
    for output_file, part_dir in part_dirs_by_file.items():
        target, source = Location(spark, output_file), Location(spark, part_dir)
        if target.exists():
            raise FileExistsError(f"{output_file} exists already")
        part_names = sorted(
            (name for name in source.names() if name.startswith("part-")), key=_place
        )
        local_file = target.mounted
        local_dir = source.mounted
        offset = 0
        if not (local_file and local_dir and part_names):
            target.write_files(f"{part_dir}/{name}" for name in part_names)
            continue
        for name in part_names:
            copy_specs.append(
                {"part": f"{local_dir}/{name}", "file": local_file, "offset": offset}
            )
            offset += Location(spark, f"{part_dir}/{name}").length_and_time()[0]
    if copy_specs:
        num_tasks = min(len(copy_specs), 4 * spark.sparkContext.defaultParallelism)
        copy_specs_df = spark.createDataFrame(
            pa.Table.from_pylist(copy_specs)
        ).repartition(num_tasks)
        copy_specs_df.mapInArrow(_copy_parts, copy_specs_df.schema).write.format(
            "noop"
        ).mode("append").save()


def open_at_offset(path: str, offset: int = 0) -> BinaryIO:
    """Open a file for writing at `offset` without truncating it, so task retries are safe."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    file = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o644), "wb")
    file.seek(offset)
    return file


def _place(name: str) -> tuple[int, int, str]:
    """Return a part file's sort key: task number, then file counter.

    Name length is compared before the name because the counter can exceed its zero padding.
    """
    return int(name.split("-")[1]), len(name), name


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for spec in batch.to_pylist():
            with open(spec["part"], "rb") as source, open_at_offset(
                spec["file"], spec["offset"]
            ) as target:
                shutil.copyfileobj(source, target)
        yield batch
