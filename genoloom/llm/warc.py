"""Write WARC archives, convert them to seekable gzip, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. :func:`normalise_archives` decompresses each such file once, writes every record as a separate
gzip member, and adds a sidecar index of the members, so any task can read any record.

Tasks write to a temporary file and rename it to a path that depends only on their input, so task
retries are idempotent and readers never see a partial file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from genoloom import storage
from genoloom.errors import InputError
from genoloom.llm.warc_records import (
    DOUBLE_CRLF,
    Record,
    serialise_record,
    payload_digest,
    iter_records,
)
from genoloom.operators.keyed import build_lookup_table
from genoloom.runtime import task_count

# Schema of the sidecar index: tab-separated, one line per record, with "-" for null.
INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
INDEX_SUFFIX = ".idx"

# Broadcast the duplicate-payload lookup table up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 32 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20
_FILES_SCHEMA = "path string, n_records long"
_NORMALISED_SCHEMA = (
    "source string, path string, n_records long, n_bytes long, fault string"
)
_RECORDS_SCHEMA = (
    "path string, offset long, record_id string, record_type string, url string, page_id long, "
    "refers_to_id string, payload binary, payload_digest string"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime = datetime.fromtimestamp(0, UTC),
    file_bytes: int = 256 << 20,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return each file's ``path, n_records``.

    Pages are deduplicated by payload: the lowest id becomes a response record and the others become
    revisit records. Each file holds about ``file_bytes`` of payloads and is a single gzip stream,
    which compresses best.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Null ids sort last.
    Rows with the same id and payload as the response are also written as responses. Empty input
    produces no files.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    aggs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    canonical_df = (
        build_lookup_table(payloads_df, ["content"], *aggs)
        .where("copies > 1")
        .drop("copies")
    )
    canonical_df = canonical_df.checkpoint()
    estimated_bytes = canonical_df.selectExpr(
        "ifnull(sum(ifnull(octet_length(first.url), 0) + 128), 0)"
    ).first()[0]
    canonical_df = (
        F.broadcast(canonical_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else canonical_df.hint("merge")
    )
    joined_df = payloads_df.join(canonical_df, "content", "left")

    output_dir = storage.qualify_path(folder)
    warc_date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for file_number, first_page in enumerate(pages):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{file_number:03d}.warc.gz"
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            n_records = 0
            n_bytes = 0
            with _atomic_write(path) as file:
                for page in chain([first_page], pages):
                    file.write(compressor.compress(_build_page_record(page, warc_date)))
                    n_records, n_bytes = n_records + 1, n_bytes + len(page["payload"])
                    if n_bytes >= file_bytes:
                        break
                file.write(compressor.flush())
            yield {"path": path, "n_records": n_records}

    return _flat_map_rows(joined_df, write_partition, _FILES_SCHEMA).checkpoint()


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(
    files_df: DataFrame, folder: str, strict: bool = True, compression_level: int = 4
) -> DataFrame:
    """Rewrite each ``path`` with one gzip member per record, and write its sidecar index.

    The input may be single-member gzip, multi-member gzip or uncompressed; records are copied byte
    for byte. Returns ``source, path, n_records, n_bytes, fault``. A corrupt file fails the job
    unless ``strict`` is false, in which case the complete records before the corruption are kept
    and ``fault`` holds the error. Null paths are skipped and duplicate paths are rewritten once.
    """
    output_dir = storage.qualify_path(folder)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                yield _normalise_archive(source, output_dir, strict, compression_level)

    sources_df = files_df.select("path").dropna().distinct()
    repartitioned_df = sources_df.repartition(
        max(1, min(sources_df.count(), 4 * task_count(files_df.sparkSession)))
    )
    return _flat_map_rows(
        repartitioned_df, normalise_partition, _NORMALISED_SCHEMA
    ).checkpoint()


def read_index(files_df: DataFrame) -> DataFrame:
    """Return each normalised file's ``path`` and index entries, for selecting records to read."""

    def read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(
                storage.open_file(path + INDEX_SUFFIX)
            ) as index_file:
                yield from (
                    {"path": path, "line": line.decode()[:-1]} for line in index_file
                )

    lines_df = _flat_map_rows(
        files_df.select("path"), read_index_lines, "path string, line string"
    )
    options = {"sep": "\t", "quote": "", "nullValue": "-", "mode": "FAILFAST"}
    return lines_df.select(
        "path", F.from_csv("line", INDEX_SCHEMA, options).alias("e")
    ).select("path", "e.*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records at the given ``path, offset, length``, including their HTTP payloads.

    Nearby entries go to the same task, while a large file is split across tasks. For a response,
    ``payload_digest`` is computed, and a mismatch with the declared digest raises an error. For a
    revisit, the declared digest is used.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, file_entries in groupby(entries, lambda entry: entry["path"]):
            with storage.open_file(path) as file:
                for entry in file_entries:
                    member = gzip.decompress(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    yield entry | _extract_record_metadata(
                        next(iter_records(io.BytesIO(member)))
                    )

    locations_df = index.select("path", "offset", "length")
    partition_key = F.xxhash64("path", F.shiftright("offset", 20))
    repartitioned_df = locations_df.repartition(
        task_count(index.sparkSession), partition_key
    )
    return _flat_map_rows(
        repartitioned_df.sortWithinPartitions("path", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def resolve_page_records(records: DataFrame) -> DataFrame:
    """Resolve revisit records against the responses they refer to.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each response
    and revisit. A revisit gets the referenced response's size, digest and page id (``refers_to``);
    all three are null if that response isn't in ``records``.
    """
    sized_df = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    pages_df = sized_df.where("record_type in ('response', 'revisit')").drop(
        "payload", "path"
    )
    pages_df = pages_df.checkpoint()
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = pages_df.where("record_type = 'response'")
    targets_df = responses_df.selectExpr(
        "record_id as refers_to_id", "page_id as refers_to", *payload_cols
    )
    revisits_df = pages_df.where("record_type = 'revisit'").drop(*payload_cols)
    resolved_df = revisits_df.join(
        build_lookup_table(targets_df, targets_df.columns), "refers_to_id", "left"
    )
    combined_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return combined_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _build_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    canonical_page = page["first"] or page
    is_revisit = canonical_page["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(canonical_page, page["content"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(canonical_page)
        fields["WARC-Refers-To-Date"] = warc_date
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return serialise_record(
        fields,
        f"{http_prefix}{len(payload)}".encode()
        + DOUBLE_CRLF
        + (b"" if is_revisit else payload),
    )


def _record_id(page: dict, content: bytes) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {content.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _escape_header_value(page["url"] or "about:blank")


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def _normalise_archive(
    source: str, output_dir: str, strict: bool, compression_level: int
) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    path = (
        f"{output_dir}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    )
    n_records, offset, error_message = 0, 0, None
    with (
        _open_decompressed(source) as stream,
        _atomic_write(path + INDEX_SUFFIX) as index,
        _atomic_write(path) as file,
    ):
        try:
            for record in iter_records(stream):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                parts = chain([record.head], record.chunks, [DOUBLE_CRLF])
                member = b"".join(
                    [*map(compressor.compress, parts), compressor.flush()]
                )
                field_names = ("warc-type", "warc-record-id", "warc-target-uri")
                field_values = [
                    _escape_header_value(record.fields.get(name) or "-")
                    for name in field_names
                ]
                file.write(member)
                index.write(
                    "\t".join([str(offset), str(len(member)), *field_values]).encode()
                    + b"\n"
                )
                n_records, offset = n_records + 1, offset + len(member)
        except (InputError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = f"after {n_records} records: {error}"
            if strict:
                raise InputError(f"{source} is damaged {error_message}") from error
    return {
        "source": source,
        "path": path,
        "n_records": n_records,
        "n_bytes": offset,
        "fault": error_message,
    }


def _extract_record_metadata(record: Record) -> dict:
    fields = record.fields
    block = b"".join(record.chunks)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(DOUBLE_CRLF)[2] if is_http else block
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        declared_digest
        if fields.get("warc-type") == "revisit"
        else payload_digest(payload)
    )
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest.upper() != digest.upper()
    ):
        raise InputError(
            f"the payload of {fields.get('warc-record-id')} doesn't fit its digest"
        )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "refers_to_id": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": digest,
    }


@contextmanager
def _open_decompressed(path: str) -> Iterator[io.BufferedIOBase]:
    with io.BufferedReader(storage.open_file(path), 1 << 20) as file:
        yield (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with closing(
        pa.BufferedOutputStream(storage.create_file(temp_path), 1 << 20)
    ) as file:
        yield file
    storage.move(temp_path, path)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a row-yielding function with ``mapInArrow``, emitting batches of bounded size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in rows:
            buffer.append(row)
            buffer_bytes += 512 + len(row.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(lambda batches: batch_rows(func(batches)), schema)
