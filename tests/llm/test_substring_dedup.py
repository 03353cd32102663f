"""Test suffix arrays and substring deduplication against brute-force implementations."""

from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genoloom.llm import queries, queries_sql, substring_dedup
from genoloom.llm.substring_dedup import remove_repeated_substrings
from genoloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    collect_rows,
    run_sql,
)


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes), st.integers(1, 5)
)
def test_short_suffix_arrays(text, repeats):
    assert_suffix_and_lcp_arrays(text * repeats)


@pytest.mark.parametrize(
    "text", [TextGenerator(0).prose(60).encode() * 2, b"a" * 900, b"abaab" * 400]
)
def test_long_suffix_arrays(text):
    assert_suffix_and_lcp_arrays(text)


def brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def corpus():
    generator = TextGenerator(1)
    passage = generator.prose(3)
    footer = generator.line(9)
    long_text = generator.prose(300)
    texts = [f"{generator.prose(2)} {passage} {generator.line()}" for _ in range(25)]
    texts += [f"{generator.prose(1)}\n{footer}\n{generator.word()}" for _ in range(25)]
    texts += [passage] * 10 + [
        long_text,
        generator.edited(long_text, 40),
        "ab" * 6000,
        "ba" * 5000,
    ]
    texts += [
        generator.line(30) * 2,
        long_text[:49],
        long_text[100:140],
        long_text[140:180],
    ]
    texts += ["é" * 40 + "!", "©" + "é" * 24 + "!"]
    generator.shuffle(texts)
    duplicate_id_text = generator.prose(2)
    return [
        *enumerate(texts, -3),
        *EDGE_CASE_ROWS,
        (None, passage),
        (500, duplicate_id_text),
        (500, duplicate_id_text + "!"),
    ]


@pytest.mark.parametrize(
    ("length", "per_home", "unsalted"),
    [(50, 512, 0.03), (50, 2, 0.03), (50, 2, 1), (13, 4, 0.03), (5, 512, 0.03)],
)
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, length, per_home, unsalted
):
    monkeypatch.setattr(substring_dedup, "MAX_UNSALTED_SHARE", unsalted)
    docs = make_documents_df(spark, corpus()).selectExpr(
        "*", "1 as block", "2 as spans", "3 as version"
    )
    actual = Counter(
        (
            r["doc_id"],
            r["n_bytes"],
            tuple(tuple(s.values()) for s in r["spans"]),
            r["kept_bytes"],
        )
        for r in collect_rows(remove_repeated_substrings(docs, length, per_home))
    )
    assert actual == Counter(brute_force(corpus(), length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result = collect_rows(remove_repeated_substrings(make_documents_df(spark, rows)))
    assert [(row["n_bytes"], row["kept_bytes"]) for row in result] == [(0, b"")] * len(
        rows
    )


def test_rows_with_same_key_stay_in_one_shard(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 25)
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6, 6]
    segments = pa.table({"home": keys, "text": [b"0123456789"] * len(keys)})
    shards = substring_dedup._iter_shards(iter(segments.to_batches(4)))
    assert [shard["home"].to_pylist() for shard in shards] == [
        keys[:7],
        [3, 4, 5],
        [6, 6],
    ]


def test_repeated_substrings_query_matches_sql_and_brute_force(spark, smallest_dir):
    result = queries.repeated_substrings(spark, smallest_dir).checkpoint()
    expected_counts = run_sql(queries_sql.REPEATED_BYTES, smallest_dir, "documents")
    assert_rows_equal(result.drop("kept_sha256"), expected_counts)
    texts = collect_by_doc_id(
        queries.load(spark, smallest_dir, "documents"), "text"
    ).items()
    expected_digests = {
        doc_id: sha256(kept_bytes).hexdigest()
        for doc_id, *_, kept_bytes in brute_force(texts, 50)
    }
    assert collect_by_doc_id(result, "kept_sha256") == expected_digests
