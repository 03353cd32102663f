"""Spark session setup, shared scratch directories and bounded collection to the driver."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from genoloom import storage
from genoloom.errors import InputError

# Defaults applied to every session unless already configured. Genotype rows are wide and grow more
# than tenfold when decoded, so even small files are worth splitting, and batches are kept small.
_RUNTIME_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings, which can only be set at session startup.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

WORK_UNITS_PER_TASK = 8

_prepared_applications: set[str] = set()
_prepare_lock = threading.Lock()


def build_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_DEFAULTS | (settings or {})
    )
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session for the library without overriding user settings."""
    with _prepare_lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _prepared_applications:
            for key, value in _RUNTIME_DEFAULTS.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
            _ship_package(spark)
            _prepared_applications.add(app_id)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that they don't need it installed."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = storage.qualify_path(
        f"{new_scratch_dir(spark, 'package')}/{package_dir.name}.zip"
    )
    storage.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="genoloom-")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession, work_units: int = 0) -> int:
    """Return the number of tasks for a CPU-bound stage, regardless of its data size.

    If the number of bounded ``work_units`` is given, scale up so that each task gets only a few.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        spark.conf.get(conf_key, "1") if _is_local(spark) else spark.conf.get(conf_key)
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(num_partitions),
        work_units // WORK_UNITS_PER_TASK,
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising InputError if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise InputError(f"more than {limit:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python worker tasks."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def first_row_or_none(df: DataFrame) -> dict[str, Any] | None:
    """Return one row using a single Spark job, or None if the DataFrame is empty."""
    rows = df.limit(1).toArrow().to_pylist()
    return rows[0] if rows else None


def raise_if_any_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise InputError if ``invalid_df`` has any rows, formatting ``message`` with one of them."""
    if invalid_row := first_row_or_none(invalid_df):
        raise InputError(message.format(**invalid_row))


def require_non_empty(**inputs: DataFrame) -> None:
    """Raise InputError if any of the named inputs is empty."""
    empty_flags = run_concurrently(*(df.isEmpty for df in inputs.values()))
    for name, is_empty in zip(inputs, empty_flags):
        if is_empty:
            raise InputError(f"the input '{name.replace('_', ' ')}' is empty")


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_with_prefetch(
    action: Callable[[Any], Any], items: Iterable[Any], max_workers: int
) -> Iterator[Any]:
    """Yield the result of a Spark action on each item, in order, while prefetching the next ones."""
    with_thread_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers) as pool:
        futures = deque()
        for item in items:
            futures.append(pool.submit(with_thread_context(action), item))
            if len(futures) == max_workers:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
