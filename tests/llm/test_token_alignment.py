"""Test token alignment against a reference that encodes whole texts and compares byte ranges."""

import base64
import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from genoloom.llm import queries
from genoloom.llm.token_alignment import align_tokens
from genoloom.llm.vocabularies import TokenizerPair
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, collect_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
A = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
TOKEN_BYTES_A = [
    base64.b64decode(w)
    for w in (FOLDER / "byte_bpe_50k.tiktoken").read_text().split()[::2]
]
TOKENIZER_PAIR = TokenizerPair.load()

EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a block ▁ reads as a blank",
    "  it's   two\n\n lines \r\n\tand\u00a0 \u3000 more ",
    "ﬁ ² e\u0301 \ufffd 𝔘",
]


def token_bytes_b(token_id):
    piece = B.id_to_piece(token_id)
    return (
        bytes([int(piece[3:5], 16)])
        if B.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )


def encode_with_offsets(text):
    """Return the token IDs and end byte offsets for each tokenizer."""
    if text:
        ids = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
        tokens = [TOKEN_BYTES_A[i] for i in ids[0]], [token_bytes_b(i) for i in ids[1]]
        if all(
            b"".join(token_bytes) == (" " + text).encode() for token_bytes in tokens
        ):
            return ids, [
                list(accumulate(map(len, token_bytes))) for token_bytes in tokens
            ]
    return ([], []), ([], [])


def brute_force(rows):
    results, links = [], []
    for doc_id, text in rows:
        (a_ids, b_ids), end_offsets = encode_with_offsets(text)
        a_index, b_index = (
            {end: n for n, end in enumerate([0, *ends])} for ends in end_offsets
        )
        boundaries = sorted(a_index.keys() & b_index.keys())
        groups = [
            (a_ids[a_index[x] : a_index[y]], b_ids[b_index[x] : b_index[y]])
            for x, y in pairwise(boundaries)
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        links.append([(a_group[-1], b_group[-1]) for a_group, b_group in groups])
        digest = serialized and sha256(serialized.encode()).hexdigest()
        results.append((doc_id, len(a_ids), len(b_ids), len(groups), digest))
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (*fields, digest), doc_links in zip(results, links):
        n_best_links = sum(counts[pair] == max_counts[pair[1]] for pair in doc_links)
        yield (
            *fields,
            len(doc_links),
            n_best_links,
            sum(counts[pair] for pair in doc_links),
            digest,
        )


def assert_query_matches_reference(spark, data_dir):
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    actual = (
        tuple(row.values())
        for row in collect_rows(queries.token_alignments(spark, str(data_dir)))
    )
    assert Counter(actual) == Counter(brute_force(row.values() for row in rows))


def test_token_alignments_query_matches_brute_force(spark, smallest_dir):
    assert_query_matches_reference(spark, smallest_dir)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)], [(1, None)], []]
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_query_matches_reference(spark, tmp_path)


def test_overlaps_are_all_pairs_of_tokens_that_share_a_byte(spark):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, None, "日本語 tokenisation"])
    )
    docs_with_collisions = docs.withColumns(
        {"links": F.lit("replaced"), "start": F.lit("mine")}
    )
    for row in collect_rows(align_tokens(docs_with_collisions, TOKENIZER_PAIR)):
        ids, end_offsets = encode_with_offsets(row["text"])
        a_spans, b_spans = (
            list(enumerate(pairwise([0, *ends]))) for ends in end_offsets
        )
        pairs = [({"a": i, "b": j}, x, y) for i, x in a_spans for j, y in b_spans]
        assert (row["a_ids"], row["b_ids"], row["start"]) == (*ids, "mine")
        assert row["overlaps"] == [
            pair for pair, x, y in pairs if x[0] < y[1] and y[0] < x[1]
        ]
        assert row["links"] == [pair for pair, x, y in pairs if x[1] == y[1]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\n\t\r\x1c\x85\u00a0\u2028\u3000▁'sthe1.é日🙂") | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for tokenizer_index, encoding in enumerate(
        TOKENIZER_PAIR.encode(pa.array(texts, pa.string()))
    ):
        actual = [
            encoding.ids[start:stop].tolist()
            for start, stop in pairwise(encoding.offsets)
        ]
        assert actual == [
            encode_with_offsets(text)[0][tokenizer_index] for text in texts
        ]
