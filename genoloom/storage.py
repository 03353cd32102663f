"""Byte-level access to shared storage, for files that Spark's data sources can't handle.

Paths are resolved the same way as in Spark. Executor tasks have no SparkSession, so they must be
given paths already qualified with :func:`qualify_path`.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

_MAX_CONCURRENT_REQUESTS = 8

# Byte ranges at most _GAP_BYTES apart are coalesced into one read of up to about _FETCH_BYTES.
_GAP_BYTES, _FETCH_BYTES = 256, 8 << 20


def qualify_path(path: str) -> str:
    """Return the path as a URI, using the cluster's default file system if it has no scheme."""
    if _URI_PATTERN.fullmatch(path):
        return path
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a path, and the path within that file system."""
    uri = _URI_PATTERN.fullmatch(qualify_path(path))
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    scheme = "s3" if uri["scheme"] == "s3a" else uri["scheme"]
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{uri['authority'] or ''}/")
    return file_system, root.rstrip("/") + uri["path"]


def _get_file_info(path: str) -> fs.FileInfo:
    file_system, fs_path = resolve_filesystem(path)
    return file_system.get_file_info(fs_path)


def exists(path: str) -> bool:
    return _get_file_info(path).type != fs.FileType.NotFound


def size(path: str) -> int:
    return _get_file_info(path).size


def get_mtime_ns(path: str) -> int:
    return _get_file_info(path).mtime_ns


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(fs_path, compression=None)


def read_bytes(path: str, limit: int | None = None) -> bytes:
    with open_file(path) as file:
        return file.read(limit)


def read_byte_ranges(
    file: pa.NativeFile, spans: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each ``(offset, length)`` range, coalescing nearby ascending reads."""
    pending_ranges, read_start, read_end = [], 0, 0

    def read_pending() -> list[bytes]:
        content = (
            file.read_at(read_end - read_start, read_start) if pending_ranges else b""
        )
        return [
            content[pos - read_start : pos - read_start + length]
            for pos, length in pending_ranges
        ]

    for offset, length in spans:
        if not pending_ranges or not read_start <= offset <= min(
            read_end + _GAP_BYTES, read_start + _FETCH_BYTES
        ):
            yield from read_pending()
            pending_ranges, read_start, read_end = [], offset, offset
        pending_ranges.append((offset, length))
        read_end = max(read_end, offset + length)
    yield from read_pending()


def map_paths_concurrently[T, R](func: Callable[[T], R], files: Iterable[T]) -> list[R]:
    """Apply a short I/O call to each file in a thread pool. Paths must already be qualified."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, files))


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so readers see either the old or the complete new content."""
    temp_path = f"{posixpath.dirname(qualify_path(path))}/_draft-{uuid.uuid4().hex}"
    with create_file(temp_path) as file:
        yield file
    move(temp_path, path)


def write_bytes(path: str, content: bytes) -> None:
    with replacing(path) as file:
        file.write(content)


def move(source: str, target: str) -> None:
    """Move a file within its file system, creating parent directories as needed."""
    file_system, fs_path = resolve_filesystem(target)
    file_system.create_dir(posixpath.dirname(fs_path))
    file_system.move(resolve_filesystem(source)[1], fs_path)


def list_dir(folder: str) -> list[str]:
    """List the names of the files and directories directly under ``folder``."""
    file_system, fs_path = resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def list_files_recursive(folder: str) -> list[str]:
    """List the relative paths of all files under ``folder``, except ``.crc`` and ``_SUCCESS``."""
    file_system, fs_path = resolve_filesystem(folder)
    entries = file_system.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=True)
    )
    return [
        posixpath.relpath(entry.path, fs_path)
        for entry in entries
        if entry.is_file and entry.extension != "crc" and entry.base_name != "_SUCCESS"
    ]
