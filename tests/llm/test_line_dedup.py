"""Tests for patience diff and line-level deduplication of aligned blocks."""

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from genoloom.llm import line_dedup, queries
from genoloom.llm.line_dedup import remove_aligned_lines
from genoloom.llm.patience import patience_matches
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    collect_rows,
)


@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
def test_matches_pair_equal_items_at_increasing_indices(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert len(patience_matches(left, left)) == len(left)


@given(st.permutations(range(8)))
def test_unique_items_yield_longest_common_subsequence(shuffled):
    increasing_subsequences = (
        c for n in range(9) for c in combinations(shuffled, n) if list(c) == sorted(c)
    )
    assert len(patience_matches(range(8), shuffled)) == max(
        map(len, increasing_subsequences)
    )


def test_unique_items_anchor_repeated_items():
    assert patience_matches("x--A--y", "z----A--w") == [
        (1, 3),
        (2, 4),
        (3, 5),
        (4, 6),
        (5, 7),
    ]


def run_line_dedup(spark, texts):
    result_df = remove_aligned_lines(
        make_documents_df(spark, enumerate(map("\n".join, texts)))
    )
    return [
        text.split("\n")
        for _, text in sorted(collect_by_doc_id(result_df, "text").items())
    ]


def test_removes_duplicate_blocks_only_from_later_documents(spark):
    generator = TextGenerator(4)
    a = generator.lines(4)
    b = generator.lines(3)
    unique_lines = generator.lines(6)
    texts = [
        ["Yes.", *a],
        b,
        [unique_lines[0], *a[1:3], unique_lines[1]],
        [*b[:2], *a[2:], unique_lines[2]],
        [unique_lines[3], "Yes.", unique_lines[4]],
        ["", "Yes.", "", f"  {a[0]}\r", "", unique_lines[5]],
        b,
    ]
    expected = [
        *texts[:2],
        unique_lines[:2],
        unique_lines[2:3],
        texts[4],
        ["", "", unique_lines[5]],
        [""],
    ]
    assert run_line_dedup(spark, texts) == expected


def test_keeps_frequent_passage_only_in_first_document(spark):
    generator = TextGenerator(5)
    passage = generator.lines(2)
    unique_lines = generator.lines(400)
    result = run_line_dedup(spark, [[line, *passage] for line in unique_lines])
    assert result == [
        [unique_lines[0], *passage],
        *([line] for line in unique_lines[1:]),
    ]


def test_selects_alignment_partner_by_rarest_line(spark):
    generator = TextGenerator(6)
    footer = generator.line()
    body = generator.prose(3)
    rows = [(n, f"{generator.line()}\n{footer}") for n in range(5)]
    rows += [(n, f"{body}\n{footer}") for n in (5, 6)]
    blocks = collect_by_doc_id(
        remove_aligned_lines(make_documents_df(spark, rows)), "removed_blocks"
    )
    assert blocks[6] == [{"start": 0, "stop": 4, "partner_id": 5}]


def test_edge_case_rows_pass_through(spark):
    long_text = TextGenerator(7).prose(5000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, long_text),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "7 as version", "'mine' as n_removed_lines"
    )
    result = collect_rows(remove_aligned_lines(docs_df))
    actual = [(row["doc_id"], row["text"]) for row in result]
    assert sorted(actual, key=repr) == sorted([*rows[:-1], (2, "")], key=repr)
    assert {(row["version"], row["n_removed_lines"]) for row in result} == {
        (7, 0),
        (7, 5000),
    }
    assert remove_aligned_lines(docs_df.limit(0)).count() == 0


def test_removes_reordered_duplicate_passages(spark):
    generator = TextGenerator(17)
    p = generator.lines(3)
    q = generator.lines(2)
    unique_lines = generator.lines(4)
    texts = [[*p, *q], *([line, *q, *p] for line in unique_lines)]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *([line] for line in unique_lines),
    ]


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    a, b, long_line = "a" * 30, "b" * 30, "c" * 60
    texts = [
        [a],
        [b],
        [long_line],
        [a, b],
        [a, b, "one"],
        [long_line, a],
        [long_line, a, "two"],
    ]
    assert run_line_dedup(spark, texts) == [*texts[:4], ["one"], [a], ["two"]]


def test_removes_every_occurrence_of_duplicate_passage(spark):
    passage = TextGenerator(18).lines(2)
    texts = [passage, [*passage, "one", *passage, "two", *passage]]
    assert run_line_dedup(spark, texts) == [passage, ["one", "two"]]


def brute_force_dedup(texts, min_bytes=50):
    """Deduplicate by comparing each document with every earlier one at every line offset."""
    line_index, deduplicated = defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        raw_lines = text.split("\n")
        lines = [
            (n, line)
            for n, raw_line in enumerate(raw_lines)
            if (line := raw_line.encode().strip())
        ]
        removed, active_runs = set(), {}
        for line_no, line in lines:
            previous_runs, active_runs = active_runs, {}
            for other_id, position in line_index[line]:
                start, size = previous_runs.get((other_id, position - 1), (line_no, 0))
                active_runs[other_id, position] = start, size + len(line)
            starts = [
                start for start, size in active_runs.values() if size >= min_bytes
            ]
            removed.update(range(min(starts, default=line_no + 1), line_no + 1))
        deduplicated[doc_id] = "\n".join(
            line for n, line in enumerate(raw_lines) if n not in removed
        )
        for position, (_, line) in enumerate(lines):
            line_index[line].append((doc_id, position))
    return deduplicated


@pytest.mark.parametrize("min_bytes", [0, 50, 130])
def test_matches_brute_force_on_shuffled_lines(spark, min_bytes):
    generator = TextGenerator(19)
    line_pool = [
        "",
        " ",
        *(generator.line(n_words) for n_words in (1, 1, 2, 3, 4, 5, 6, 7, 12, 14)),
    ]
    texts = {
        n: "\n".join(generator.choices(line_pool, k=generator.randint(0, 16)))
        for n in range(300)
    }
    result = collect_rows(
        remove_aligned_lines(make_documents_df(spark, texts.items()), min_bytes)
    )
    actual = {row["doc_id"]: row["text"] for row in result}
    assert actual == brute_force_dedup(texts, min_bytes)

    def join_non_blank(lines):
        return "".join(f"<{line}>" for line in lines if line.strip())

    for row in result:
        for block in row["removed_blocks"]:
            lines = texts[row["doc_id"]].split("\n")[block["start"] : block["stop"]]
            assert block["partner_id"] < row["doc_id"]
            assert join_non_blank(lines) in join_non_blank(
                texts[block["partner_id"]].split("\n")
            )


def test_every_removed_line_is_retained_in_an_earlier_document(spark, larger_dir):
    before = collect_by_doc_id(queries.load(spark, larger_dir, "documents"), "text")
    after = collect_by_doc_id(queries.aligned_line_removal(spark, larger_dir), "text")
    seen = set()
    for doc_id in sorted(before):
        lines_before, lines_after = (
            {line.strip() for line in texts[doc_id].split("\n")}
            for texts in (before, after)
        )
        assert lines_before - lines_after <= seen
        assert all(len(line) < 50 for line in lines_after & seen)
        seen |= lines_after
    assert before != after == brute_force_dedup(before)


def test_removes_only_lines_aligned_by_patience_diff(monkeypatch):
    earlier = pa.table(
        {"doc_id": [1], "version": [0], "sizes": [[60] * 3], "hashes": [[1, 2, 3]]}
    )
    run_hashes = line_dedup._hash_minimal_runs(
        earlier["sizes"], earlier["hashes"], 50
    ).values.field("run")
    candidate = {
        "partner": {"doc_id": 1, "version": 0},
        "named_by": run_hashes.to_pylist(),
    }
    reversed_copy = {"doc_id": 2, "hashes": [3, 2, 1], "partners": [candidate]}
    later = pa.Table.from_pylist([earlier.to_pylist()[0] | reversed_copy])
    assert line_dedup._align_documents(later, earlier, 50)["keep"].to_pylist() == [
        [False] * 3
    ]
    monkeypatch.setattr(line_dedup, "patience_matches", lambda *_: [])
    assert len(line_dedup._align_documents(later, earlier, 50)) == 0
