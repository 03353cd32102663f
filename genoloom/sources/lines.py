"""Read text files as DataFrames of numbered lines, and read and write their small sample files."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.genome import parse_chromosome
from genoloom.functions.text import WHITESPACE, WHITESPACE_PATTERN
from genoloom.runtime import create_local_df, prepare_session, task_count
from genoloom.sources import bgzf

# Bounds on the input split size for BGZF files, in compressed bytes.
MIN_SPLIT_BYTES = 256 << 10
MAX_SPLIT_BYTES = 32 << 20
MAX_SAMPLE_FILE_BYTES = 512 << 20
CHROMOSOME_PLACEHOLDER = "{chr}"

# Row key for per-chromosome files that sorts by chromosome, then line number.
KEY_FROM_LINE = "shiftleft(bigint(chr), 48) + line_no"

STRIP_CR_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"

_BATCH_BYTES = 16 << 20
_LINES_SCHEMA = "path string, split bigint, sequence bigint, line string"


def read_lines(spark: SparkSession, *patterns: str) -> DataFrame:
    """Read plain or gzipped files with LF or CRLF line endings as ``path, split, sequence, line``.

    Spark reads each gzipped file in a single task, so large BGZF files are split here instead.
    """
    text_df, uris = _open_text(spark, patterns)
    large_bgzf_sizes = {
        uri: storage.size(unquote(uri)) for uri in uris if _is_large_bgzf(unquote(uri))
    }
    lines_df = text_df.where(
        ~F.col("_metadata.file_path").isin(list(large_bgzf_sizes))
    ).selectExpr(
        "_metadata.file_path as path", "_metadata.file_block_start as split", "value"
    )
    if large_bgzf_sizes:
        lines_df = lines_df.unionByName(_read_bgzf_lines(spark, large_bgzf_sizes))
    return lines_df.selectExpr(
        "path",
        "split",
        "monotonically_increasing_id() as sequence",
        f"{STRIP_CR_EXPR} as line",
    )


def list_files(spark: SparkSession, *patterns: str) -> list[str]:
    """Return the qualified paths of the files that :func:`read_lines` would read."""
    return sorted(set(map(unquote, _open_text(spark, patterns)[1])))


def _open_text(
    spark: SparkSession, patterns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    try:
        text_df = prepare_session(spark).read.text(list(patterns), lineSep="\n")
    except AnalysisException as error:
        raise InputError(f"no file matches {', '.join(patterns)}") from error
    # Local URIs have three slashes in inputFiles() but only one in _metadata.file_path.
    return text_df, [uri.replace(":///", ":/", 1) for uri in text_df.inputFiles()]


def compute_split_size(spark: SparkSession, total_bytes: int) -> int:
    """Return the split size in bytes for an input whose stored size is ``total_bytes``."""
    return min(
        max(total_bytes // (4 * task_count(spark)), MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )


def _is_large_bgzf(path: str) -> bool:
    return (
        path.endswith(".gz")
        and storage.size(path) > MIN_SPLIT_BYTES
        and bgzf.is_bgzf(path)
    )


def _read_bgzf_lines(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    split_size = compute_split_size(spark, sum(sizes.values()))
    splits = [
        (uri, start)
        for uri, size in sizes.items()
        for start in range(0, size, split_size)
    ]

    def decompress_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            path = unquote(split["path"])
            start = split["split"]
            for lines in _batch_lines(
                bgzf.read_split_lines(path, start, start + split_size)
            ):
                split_columns = {
                    name: pa.repeat(value, len(lines)) for name, value in split.items()
                }
                yield pa.record_batch(
                    {**split_columns, "value": pa.array(lines, pa.binary())}
                )

    num_tasks = max(task_count(spark), sum(sizes.values()) // MAX_SPLIT_BYTES)
    splits_df = create_local_df(spark, splits, "path string, split bigint").repartition(
        num_tasks
    )
    lines_df = splits_df.mapInArrow(
        decompress_splits, "path string, split bigint, value binary"
    )
    return lines_df.withColumn("value", F.col("value").cast("string"))


def _batch_lines(lines: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for line in lines:
        batch.append(line)
        size += len(line) + 1
        if size > _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    yield batch


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace ``split`` and ``sequence`` with a 1-based ``line_no`` within each file.

    ``lines_df`` has one row per line of :func:`read_lines`. It is checkpointed here, so parse long
    lines first.
    """
    checkpointed_df = lines_df.checkpoint()
    splits_df = checkpointed_df.groupBy("path", "split").agg(
        F.count("*").alias("length"), F.min("sequence").alias("first")
    )
    preceding_lines = "sum(length) over (partition by path order by split) - length"
    offsets_df = splits_df.selectExpr(
        "path", "split", f"{preceding_lines} - first + 1 as shift"
    )
    # Safe to broadcast: one row per input split, no more than Spark itself holds to plan the scan.
    joined_df = checkpointed_df.join(F.broadcast(offsets_df), ["path", "split"])
    return joined_df.selectExpr(
        "* except (split, sequence, shift)", "sequence + shift as line_no"
    )


def read_chromosome_lines(
    spark: SparkSession, pattern: str, chromosomes: Sequence[int] | None = None
) -> DataFrame:
    """Read the lines of files matching a ``{chr}`` pattern, adding ``chr`` from each file's path.

    If ``chromosomes`` is given, only their files are opened, and those without a file are skipped.
    """
    prefix, placeholder, suffix = pattern.rpartition(CHROMOSOME_PLACEHOLDER)
    if not placeholder:
        raise InputError(f"the pattern {pattern} lacks {CHROMOSOME_PLACEHOLDER}")
    path_regex = f"/{re.escape(prefix.rpartition('/')[2])}([^/]*){re.escape(suffix)}$"
    aliases = (
        ["*"]
        if chromosomes is None
        else _find_chromosome_aliases(spark, pattern, path_regex, chromosomes)
    )
    if not aliases:
        return create_local_df(spark, [], f"{_LINES_SCHEMA}, chr int")
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    lines_df = read_lines(
        spark, *(pattern.replace(CHROMOSOME_PLACEHOLDER, alias) for alias in aliases)
    )
    with_chr_df = lines_df.withColumn("chr", F.regexp_extract(path, path_regex, 1))
    return with_chr_df.withColumn("chr", parse_chromosome("chr"))


def _find_chromosome_aliases(
    spark: SparkSession, pattern: str, path_regex: str, chromosomes: Sequence[int]
) -> list[str]:
    """Return the aliases used for these chromosomes in file names, without reading the files."""
    try:
        uris = (
            prepare_session(spark)
            .read.text(pattern.replace(CHROMOSOME_PLACEHOLDER, "*"))
            .inputFiles()
        )
    except AnalysisException:
        return []
    names = {
        match.groups() for uri in uris if (match := re.search(path_regex, unquote(uri)))
    }
    is_requested = parse_chromosome("name").isin(list(chromosomes))
    return [
        row.name
        for row in create_local_df(spark, names, "name string")
        .where(is_requested)
        .collect()
    ]


def chromosome_file(pattern: str) -> Column:
    """Return a file name column that substitutes each row's ``chr`` into the pattern."""
    return F.replace(
        F.lit(pattern), F.lit(CHROMOSOME_PLACEHOLDER), F.col("chr").cast("string")
    )


def require_file(path: str) -> None:
    if not storage.exists(path):
        raise InputError(f"the file {path} is absent")


def split_words(line: str) -> list[str]:
    return [word for word in re.split(WHITESPACE_PATTERN, line) if word]


def read_first_lines(path: str, count: int) -> list[str]:
    """Read the first ``count`` lines of a plain or gzipped file."""
    require_file(path)
    with storage.open_file(path) as raw:
        file = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
        return [
            file.readline().decode("utf-8-sig").rstrip("\r\n") for _ in range(count)
        ]


def read_sample_rows(path: str) -> list[list[str]]:
    """Read a file with one line per sample, splitting each non-blank line on whitespace."""
    require_file(path)
    if storage.size(path) > MAX_SAMPLE_FILE_BYTES:
        raise InputError(f"{path} is too large to be a list of samples")
    lines = storage.read_bytes(path).decode("utf-8-sig").split("\n")
    return [fields for fields in map(split_words, lines) if fields]


def format_sample_rows(
    rows: Iterable[Sequence[Any]], separator: str = " ", line_end: str = "\n"
) -> bytes:
    """Serialise the rows of a sample file. Fields are sanitised as in ``sanitise_field``."""
    whitespace = re.compile(f"[{WHITESPACE}]")
    lines = (
        separator.join(whitespace.sub("_", str(field)) or "." for field in row)
        for row in rows
    )
    return "".join(line + line_end for line in lines).encode()


def write_sample_rows(
    path: str, rows: Iterable[Sequence[Any]], separator: str = " ", line_end: str = "\n"
) -> None:
    storage.write_bytes(path, format_sample_rows(rows, separator, line_end))
