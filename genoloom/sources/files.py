"""Write sorted rows as single named files, which is what other genetics tools expect.

Each task writes its rows to a part file. On a mounted file system the parts are then copied in
parallel to their offsets in the final file. Object stores and HDFS don't support offset writes, so
there the parts are concatenated sequentially. A file is moved to its final path only when complete.
Large datasets are better written as bounded shards, which need no merge step; see ``shards``.
"""

from __future__ import annotations

import os
import posixpath
import shutil
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.functions.batches import concat_bytes
from genoloom.runtime import task_count
from genoloom.sources import bgzf
from genoloom.sources.results import draft_in, publish

_PART_SCHEMA = pa.schema(
    {
        "output": "int32",
        "name": "string",
        "task": "int32",
        "part": "string",
        "size": "int64",
    }
)
_COPY_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class OutputSpec:
    """An output file, or one file per value if ``name`` is a column. Files named .gz are compressed.

    ``content`` is the data written for each row. Nulls are skipped, but the file is still created.
    """

    name: str | Column
    content: Column
    header: bytes = b""


def text_output(name: str | Column, line: Column, *header: str) -> OutputSpec:
    return OutputSpec(
        name, F.concat(line, F.lit("\n")), "".join(f"{h}\n" for h in header).encode()
    )


def write_lines(rows: DataFrame, path: str, line: Column, *header: str) -> None:
    """Write one text file from globally sorted rows."""
    folder, name = posixpath.split(storage.qualify_path(path))
    write_files(rows, folder, text_output(name, line, *header))


def write_files(
    rows: DataFrame, folder: str, *outputs: OutputSpec, whole: bool = False
) -> None:
    """Write several files in one pass over globally sorted rows.

    They replace all files previously written to this folder for the same outputs. Set ``whole`` only
    if all rows of each file are in one partition; its task then writes the complete file directly.
    """
    folder = storage.qualify_path(folder)
    with draft_in(folder) as staging:
        file_system, assembled_dir = storage.resolve_filesystem(f"{staging}/whole")
        file_system.create_dir(assembled_dir)
        headers = [output.header for output in outputs]
        if whole:
            _run(
                _write_part_files(
                    rows,
                    outputs,
                    partial(_FileWriter, staging=staging, headers=headers),
                )
            )
        else:
            _assemble(
                _write_part_files(rows, outputs, partial(_PartWriter, staging=staging)),
                headers,
                staging,
            )
        for output in outputs:
            _create_empty_if_missing(output, staging)
        names = repr([output.name for output in outputs])
        publish(f"{staging}/whole", folder, f"{zlib.crc32(names.encode()):08x}")


def _create_empty_if_missing(output: OutputSpec, staging: str) -> None:
    if isinstance(output.name, str) and not storage.exists(
        f"{staging}/whole/{output.name}"
    ):
        with storage.create_file(f"{staging}/whole/{output.name}") as file:
            file.write(b"".join(_encode_header_and_trailer(output.name, output.header)))


def _compress_if_gzip(name: str, content: bytes | memoryview) -> bytes | memoryview:
    return bgzf.compress(content) if name.endswith(".gz") else content


def _encode_header_and_trailer(name: str, header: bytes) -> tuple[bytes, bytes]:
    return bytes(_compress_if_gzip(name, header)), (
        bgzf.END_OF_FILE if name.endswith(".gz") else b""
    )


class _PartWriter:
    """Writes one task's rows for one output, starting a new part whenever the file name changes."""

    def __init__(self, output: int, staging: str) -> None:
        self.parts: list[dict[str, Any]] = []
        self._origin = {"output": output, "task": TaskContext.get().partitionId()}
        self._staging = staging
        self._file: pa.NativeFile | None = None

    def write(self, names: pa.Array, contents: pa.Array) -> None:
        runs, start = pc.run_end_encode(names), 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if not self.parts or self.parts[-1]["name"] != name:
                self._start(name)
            content = memoryview(concat_bytes(contents[start:end].drop_null()))
            self.parts[-1]["size"] += self._file.write(_compress_if_gzip(name, content))
            start = end

    def _start(self, name: str) -> None:
        self.close()
        # A retried task writes new parts, and only those listed by the successful attempt are used.
        part = f"{self._staging}/parts/{uuid.uuid4().hex}"
        self._file = storage.create_file(part)
        self.parts.append({**self._origin, "name": name, "part": part, "size": 0})

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


class _FileWriter(_PartWriter):
    """Writes each part as a complete file with header and trailer, and renames it on close."""

    def __init__(self, output: int, staging: str, headers: list[bytes]) -> None:
        super().__init__(output, staging)
        self._header = headers[output]

    def _start(self, name: str) -> None:
        super()._start(name)
        self._file.write(_encode_header_and_trailer(name, self._header)[0])

    def close(self) -> None:
        if self._file is not None:
            name, part = itemgetter("name", "part")(self.parts[-1])
            self._file.write(_encode_header_and_trailer(name, b"")[1])
            self._file.close()
            storage.move(part, f"{self._staging}/whole/{name}")


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _write_part_files(
    rows: DataFrame,
    outputs: Sequence[OutputSpec],
    writer_factory: Callable[[int], _PartWriter],
) -> DataFrame:
    num_outputs = len(outputs)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writers = [writer_factory(output) for output in range(num_outputs)]
        for batch in batches:
            for output, writer in enumerate(writers):
                writer.write(batch[f"name_{output}"], batch[f"content_{output}"])
        for writer in writers:
            writer.close()
            yield pa.RecordBatch.from_pylist(writer.parts, _PART_SCHEMA)

    names = (F.lit(output.name).alias(f"name_{i}") for i, output in enumerate(outputs))
    contents = (
        output.content.alias(f"content_{i}") for i, output in enumerate(outputs)
    )
    schema = "output int, name string, task int, part string, size bigint"
    return rows.select(*names, *contents).mapInArrow(write_parts, schema)


def _supports_offset_writes(folder: str) -> bool:
    return isinstance(storage.resolve_filesystem(folder)[0], fs.LocalFileSystem)


def _assemble(parts: DataFrame, headers: list[bytes], staging: str) -> None:
    num_tasks = task_count(parts.sparkSession)
    if _supports_offset_writes(staging):
        copy_fn = _copy_parts_to_offsets
        parts = parts.selectExpr(
            "*",
            "sum(size) over (partition by name order by task) - size as offset",
            "sum(size) over (partition by name) as total",
        ).repartition(num_tasks, "name", "task")
    else:
        copy_fn = _copy_parts_sequentially
        parts = parts.repartition(num_tasks, "name").sortWithinPartitions(
            "name", "task"
        )

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy_fn(
            headers,
            staging,
            (Row(**part) for batch in batches for part in batch.to_pylist()),
        )
        yield from ()

    _run(parts.mapInArrow(copy_parts, "name string"))


def _copy_parts_to_offsets(
    headers: list[bytes], staging: str, parts: Iterable[Row]
) -> None:
    for part in parts:
        header, trailer = _encode_header_and_trailer(part.name, headers[part.output])
        _, path = storage.resolve_filesystem(f"{staging}/whole/{part.name}")
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            if part.offset == 0:
                file.write(header)
            file.seek(len(header) + part.offset)
            _append_part(part.part, file)
            if part.offset + part.size == part.total:
                file.write(trailer)


def _copy_parts_sequentially(
    headers: list[bytes], staging: str, parts: Iterable[Row]
) -> None:
    for (name, output), file_parts in groupby(parts, itemgetter("name", "output")):
        header, trailer = _encode_header_and_trailer(name, headers[output])
        with storage.create_file(f"{staging}/whole/{name}") as file:
            file.write(header)
            for part in file_parts:
                _append_part(part.part, file)
            file.write(trailer)


def _append_part(part: str, file: Any) -> None:
    with storage.open_file(part) as source:
        shutil.copyfileobj(source, file, _COPY_BUFFER_BYTES)
