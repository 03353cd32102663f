"""Tests for WARC round trips and random access to records in normalised archives."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from genoloom.llm import queries, queries_sql, warc
from genoloom.llm.warc_records import serialise_record
from genoloom.runtime import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.made_up import TextGenerator, collect_rows, run_sql

# Synthetic test pages; one payload mimics a WARC record header.
PAGES = [
    (5, "https://example.com/a", "<p>same</p>"),
    (2, "https://example.com/b", "<p>same</p>"),
    (2, "https://example.com/b", "<p>same</p>"),
    (None, "https://example.com/c", "<p>same</p>"),
    (3, None, None),
    (4, 'https://example.com/"x y"\r\nWARC-Type: z', ""),
    (
        6,
        "https://example.com/é",
        "日本\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00",
    ),
    (7, "https://example.com/long", TextGenerator(12).prose(15_000)),
]


def make_pages_df(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 as payload", "2 as content")


def run_normalise_archives(spark, folder: Path, content: bytes, **options):
    (folder / "crawl.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, f"{folder}/*.warc.gz")
    return warc.normalise_archives(
        archives_df.union(archives_df), f"{folder}/out", **options
    )


@pytest.mark.parametrize("broadcast_bytes", [warc.MAX_BROADCAST_BYTES, 0])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", broadcast_bytes)
    archives_df = warc.write_archives(
        make_pages_df(spark, PAGES), f"{tmp_path}/in", file_bytes=10
    )
    normalised_df = warc.normalise_archives(archives_df, f"{tmp_path}/out")
    records_df = warc.read_records(warc.read_index(normalised_df))
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    responses = collect_rows(records_df.where("record_type = 'response'"))
    assert all(row["payload"] == payloads[row["page_id"]] for row in responses)

    def build_expected_row(page_id):
        payload = payloads[page_id]
        target_id = {5: 2, None: 2, 4: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if target_id else "response",
            target_id,
        )

    actual = warc.resolve_page_records(records_df).drop("url").collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page[0]) for page in PAGES
    )


RECORDS = [
    serialise_record(
        {"WARC-Type": "resource", "WARC-Target-URI": f"file:{n}"},
        TextGenerator(n).prose().encode(),
    )
    for n in range(20)
] + [b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n"]


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda raw: gzip.compress(raw[:999]) + gzip.compress(raw[999:]),
    ],
)
def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path, pack):
    normalised_df = run_normalise_archives(spark, tmp_path, pack(b"".join(RECORDS)))
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    content = archive.read_bytes()
    index_text = Path(f"{archive}.idx").read_text()
    byte_ranges = [
        [*map(int, line.split("\t")[:2])] for line in index_text.splitlines()
    ]
    assert [
        gzip.decompress(content[pos : pos + size]) for pos, size in byte_ranges
    ] == RECORDS
    assert (
        sum(size for _, size in byte_ranges)
        == len(content)
        == normalised_df.first().n_bytes
    )
    (row,) = collect_rows(
        warc.read_records(warc.read_index(normalised_df).where("url = 'file:7'"))
    )
    assert row["payload"] == TextGenerator(7).prose().encode()


def test_truncated_archive_raises_if_strict_else_keeps_complete_records(
    spark, tmp_path
):
    # Deliberately truncate the last record.
    truncated = gzip.compress(b"".join(RECORDS[:4])[:-100])
    with pytest.raises(Exception, match="damaged after 3 records"):
        run_normalise_archives(spark, tmp_path, truncated)
    normalised_df = run_normalise_archives(spark, tmp_path, truncated, strict=False)
    assert "cut short" in normalised_df.first().fault
    assert warc.read_records(warc.read_index(normalised_df)).count() == 3


def test_payload_digest_mismatch_raises(spark, tmp_path):
    # The digest is wrong on purpose.
    record = serialise_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"
    )
    with pytest.raises(Exception, match="doesn't fit its digest"):
        warc.read_records(
            warc.read_index(run_normalise_archives(spark, tmp_path, record))
        ).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    archives_df = warc.write_archives(make_pages_df(spark, []), f"{tmp_path}/in")
    normalised_df = warc.normalise_archives(archives_df, f"{tmp_path}/out")
    assert (
        warc.resolve_page_records(
            warc.read_records(warc.read_index(normalised_df))
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_archive_round_trip_matches_reference_sql(spark, larger_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, larger_dir, "pages")
    assert_rows_equal(queries.archive_round_trip(spark, larger_dir), expected)
