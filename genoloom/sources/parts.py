"""Crash-safe, append-only tables with one plain Parquet folder per delivery, batch or step.

Spark writes each such *part*, and a commit marker is then added to it. Readers load only committed
parts, so an interrupted write is never visible. Nothing is rewritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoloom import storage
from genoloom.errors import InputError
from genoloom.operators.keyed import latest_per_key
from genoloom.sources.results import archive_files

COMMIT_MARKER = "_complete.json"

_PART_DIR_PATTERN = re.compile("part=([0-9]{10})x[0-9a-f]{8}")

# Numeric copy of the version, since Spark writes timestamps without Parquet statistics.
_VERSION_MICROS_COLUMN = "version_micros"


class PartStore:
    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(folder)
        self.partition_by = list(partition_by)

    def _begun(self) -> list[str]:
        return sorted(
            filter(_PART_DIR_PATTERN.fullmatch, storage.list_dir(self.folder))
        )

    def _is_complete(self, part: str) -> bool:
        return storage.exists(f"{self.folder}/{part}/{COMMIT_MARKER}")

    @property
    def complete(self) -> list[str]:
        """The names of the committed parts, ordered by part number."""
        parts = self._begun()
        return [
            part
            for part, committed in zip(
                parts, storage.map_paths_concurrently(self._is_complete, parts)
            )
            if committed
        ]

    @property
    def last(self) -> str | None:
        return next(filter(self._is_complete, reversed(self._begun())), None)

    @property
    def next_number(self) -> int:
        return (
            int(_PART_DIR_PATTERN.fullmatch(last)[1]) + 1 if (last := self.last) else 0
        )

    def notes(self, part: str) -> dict[str, Any]:
        return json.loads(storage.read_bytes(f"{self.folder}/{part}/{COMMIT_MARKER}"))

    def write(self, df: DataFrame, part_number: int, **metadata: Any) -> None:
        """Append a part. Its commit marker stores ``metadata``, and the schema in case it has no files."""
        path = f"{self.folder}/part={part_number:010}x{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, partitionBy=self.partition_by)
        marker_json = json.dumps(
            metadata | {"schema": df.schema.toNullable().jsonValue()}
        )
        storage.write_bytes(f"{path}/{COMMIT_MARKER}", marker_json.encode())

    def read(self) -> DataFrame:
        return self._read(self.complete)

    def read_last(self) -> DataFrame:
        """Read the latest committed part, for tables in which each part is a full snapshot."""
        return self._read([last] if (last := self.last) else [])

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            raise InputError(f"the table {self.folder} is absent")
        schema = StructType.fromJson(self.notes(parts[-1])["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts)).to(schema)

    def keep_only(self, retained_parts: Collection[str]) -> None:
        """Archive all other parts, markers first, so that plain Parquet readers don't see them either."""
        for part in set(self._begun()).difference(retained_parts):
            archive_files(self.folder, [f"{part}/{COMMIT_MARKER}"])
            files = storage.list_files_recursive(f"{self.folder}/{part}")
            archive_files(self.folder, (f"{part}/{name}" for name in files))


class KeyedStore:
    """A merge-on-read upsert table: each key's current row has the latest ``version`` timestamp.

    A merge reads only stored versions within the incoming batch's time range, and writes only new
    ones. Its cost therefore scales with the batch rather than the store, and merges are idempotent
    and order-independent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.table = PartStore(spark, folder, partition_by)
        self.keys = list(keys)
        self.version = version
        self._identity = [*keys, version]

    def merge(self, batch_df: DataFrame) -> None:
        new_df = latest_per_key(batch_df, self._identity, self.version)
        if part_number := self.table.next_number:
            new_df = new_df.join(
                self._seen_during(batch_df), self._identity, "left_anti"
            )
        df = new_df.select(
            *batch_df.columns, F.unix_micros(self.version).alias(_VERSION_MICROS_COLUMN)
        )
        self.table.write(df.hint("rebalance", *self.table.partition_by), part_number)

    def current(self) -> DataFrame:
        return latest_per_key(self.table.read(), self.keys, self.version).drop(
            _VERSION_MICROS_COLUMN
        )

    def history(self) -> DataFrame:
        """Return each key's version count (``n_versions``) and earliest version (``first_version``)."""
        aggregates = F.count("*").alias("n_versions"), F.min(self.version).alias(
            "first_version"
        )
        return self.table.read().groupBy(self.keys).agg(*aggregates)

    def condense_into(self, folder: str, lasting: Sequence[str] = ()) -> None:
        """Compact into a new single-part store, in which superseded rows keep only their key,
        version, partition and ``lasting`` columns.
        """
        df = self.table.read()
        target = PartStore(self.table.spark, folder, self.table.partition_by)
        if target.last:
            raise InputError(f"{folder} holds a store already")
        history_df = df.select(
            *self._identity, _VERSION_MICROS_COLUMN, *target.partition_by, *lasting
        )
        superseded_df = history_df.join(
            latest_per_key(history_df, self.keys, self.version),
            self._identity,
            "left_anti",
        )
        compacted_df = latest_per_key(df, self.keys, self.version).unionByName(
            superseded_df, allowMissingColumns=True
        )
        target.write(compacted_df.hint("rebalance", *target.partition_by), 0)

    def _seen_during(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored keys and versions within the batch's time range.

        The bounds are literals so that predicate pushdown can skip other parts by Parquet statistics.
        """
        version_micros = F.unix_micros(self.version)
        bounds = batch_df.agg(F.min(version_micros), F.max(version_micros)).first()
        return (
            self.table.read()
            .where(F.col(_VERSION_MICROS_COLUMN).between(*bounds))
            .select(self._identity)
        )
