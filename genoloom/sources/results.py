"""Publish a job's results so that a rerun replaces them and leaves other files untouched.

Spark writes tables directly to their folder. Named files are written to a hidden staging directory
and then moved to the output folder, where a manifest lists them. Files from the previous run that
the new one doesn't overwrite are archived in ``_superseded/``, which Spark and glob patterns skip.
Files from earlier runs are never deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from genoloom import storage
from genoloom.errors import InputError

_TABLE_MANIFEST = "_published-table.json"
_TABLE_FILE_PATTERN = re.compile(r"(\w+=[^/]*/)*part-[^/]*\.parquet")


@contextmanager
def draft_in(folder: str) -> Iterator[str]:
    """Create a hidden staging directory in ``folder``, and delete it and its contents on exit."""
    staging = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system, path = storage.resolve_filesystem(staging)
    file_system.create_dir(path)
    try:
        yield staging
    finally:
        file_system.delete_dir(path)


def publish(staging: str, folder: str, output_id: str) -> None:
    """Move staged files into ``folder``, replacing those last published under ``output_id``."""
    manifest_path = f"{folder}/_published-{output_id}.json"
    old_files = (
        set(json.loads(storage.read_bytes(manifest_path)))
        if storage.exists(manifest_path)
        else set()
    )
    new_files = set(storage.list_files_recursive(staging))
    # List both sets during the move, so that a rerun after a failure still tracks every file.
    storage.write_bytes(
        manifest_path, json.dumps(sorted(old_files | new_files)).encode()
    )
    archive_files(folder, old_files - new_files)
    storage.map_paths_concurrently(
        lambda name: storage.move(f"{staging}/{name}", f"{folder}/{name}"), new_files
    )
    storage.write_bytes(manifest_path, json.dumps(sorted(new_files)).encode())


def archive_files(folder: str, names: Iterable[str]) -> None:
    """Move files from an earlier run to ``_superseded/``, where readers ignore them."""
    archive_dir = f"{folder}/_superseded/{uuid.uuid4().hex[:12]}"

    def archive_file(name: str) -> None:
        if ".." not in name.split("/") and storage.exists(f"{folder}/{name}"):
            storage.move(f"{folder}/{name}", f"{archive_dir}/{name}")

    storage.map_paths_concurrently(archive_file, names)


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write a plain Parquet table, replacing the previous one, and return it as read from storage.

    A failed write leaves the previous table intact. Raises InputError if the folder contains a table
    that this library didn't write.
    """
    folder = storage.qualify_path(folder)
    schema = df.schema.toNullable()
    old_files = list(
        filter(_TABLE_FILE_PATTERN.fullmatch, storage.list_files_recursive(folder))
    )
    if not storage.exists(f"{folder}/{_TABLE_MANIFEST}"):
        if old_files:
            raise InputError(
                f"{folder} holds a table that was written by something else"
            )
        storage.write_bytes(f"{folder}/{_TABLE_MANIFEST}", b"[]")
    df.write.parquet(folder, "append", partition_by, codec)
    archive_files(folder, old_files)
    if partition_by and not any(
        map(_TABLE_FILE_PATTERN.fullmatch, storage.list_files_recursive(folder))
    ):
        # An empty partitioned table has no data files, so write one to preserve the schema.
        df.limit(0).write.parquet(folder, "append")
    return df.sparkSession.read.schema(schema).parquet(folder).to(schema)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    if not storage.exists(folder):
        raise InputError(f"the table {folder} is absent")
    return spark.read.parquet(folder)
