"""Versioned JSON documents with atomic publishing.

A document's location is a directory of versions, `00000001.json`, `00000002.json` and so on, and
the highest one is current. Each version is written to a hidden staging path and then renamed, so
readers see either the old document or the new one. Earlier versions are retained as history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billflow.sources.filesystem import Location


def get_version_path(location: str, number: int) -> str:
    return f"{location}/{number:08d}.json"


def get_latest_version(spark: SparkSession, location: str) -> int:
    """Return the latest version number, or 0 if nothing has been published.

    Version numbers are contiguous, so an exponential search needs only O(log n) existence checks.
    """

    def version_exists(number: int) -> bool:
        return Location(spark, get_version_path(location, number)).exists()

    low, high = 0, 1
    while version_exists(high):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if version_exists(mid) else (low, mid)
    return low


def get_current_document_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest version, or `location` itself if it is a regular file."""
    if Location(spark, location).is_file():
        return location
    number = get_latest_version(spark, location)
    if not number:
        raise FileNotFoundError(f"no document has been published at {location}")
    return get_version_path(location, number)


def publish_text(spark: SparkSession, text: str, location: str, number: int) -> None:
    """Publish a short string as version `number`. Raises `FileExistsError` if that version exists."""
    staging_file = Location(spark, f"{location}/_draft-{uuid.uuid4().hex}")
    staging_file.write_text(text)
    staging_file.rename(get_version_path(location, number))


def publish_lines(lines_df: DataFrame, location: str) -> str:
    """Publish a single-column DataFrame as the next version, in row order, and return its path.

    Partitions are computed and written in parallel, and the part files are then concatenated.
    """
    spark = lines_df.sparkSession
    staging_dir = f"{location}/_draft-{uuid.uuid4().hex}"
    lines_df.write.text(staging_dir, compression="none")
    part_names = [
        name
        for name in Location(spark, staging_dir).names()
        if name.startswith("part-")
    ]
    part_names.sort(key=lambda name: (int(name.split("-")[1]), name))
    merged_file = Location(spark, f"{staging_dir}/whole")
    merged_file.write_files(f"{staging_dir}/{name}" for name in part_names)
    version_path = get_version_path(location, get_latest_version(spark, location) + 1)
    merged_file.rename(version_path)
    Location(spark, staging_dir).remove()
    return version_path
