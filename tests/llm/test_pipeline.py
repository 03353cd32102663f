"""Test that each pipeline stage applies its filtering and leaves clean documents unchanged."""

from collections import Counter
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from genoloom.llm.corpus import select_training_labels
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    collect_rows,
)

CLEAN_DOC_IDS = [n for n in range(400) if n % 4]
JUNK, COPY, QUOTER, NEAR_COPY, LEAK = range(400, 405)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    generator = TextGenerator(13)
    root = tmp_path_factory.mktemp("corpus")
    texts, benchmark_text = [
        generator.prose() if n % 4 else generator.junk() for n in range(401)
    ], generator.line(20)
    texts += [texts[1], f"{generator.prose()}\n{texts[2]}", texts[3].replace("\n", " ")]
    texts += [f"{generator.prose()} {generator.edited(benchmark_text, 1)}"]
    rows = [
        {
            "accepted": "mine",
            "given": 1,
            "copy": 0,
            "doc_id": n,
            "text": text,
            "n_chars": len(text or ""),
        }
        | {"source": [None, "a", "b"][(n or 0) % 3]}
        for n, text in [*enumerate(texts), *EDGE_CASE_ROWS]
    ]
    tables = {
        "documents": rows,
        "labels": [{"doc_id": n, "quality": int(n % 4 > 0)} for n in range(400)],
        "benchmark": [{"item_id": 0, "text": benchmark_text}],
    }
    for name, table_rows in tables.items():
        pq.write_table(pa.Table.from_pylist(table_rows), root / f"{name}.parquet")
    return str(root)


def test_each_stage_removes_its_target_document(spark, folder):
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    original = before = collect_by_doc_id(input_docs, "text")
    for (_, stage), target_id in zip(
        corpus_pipeline.STAGES, [JUNK, COPY, NEAR_COPY, LEAK]
    ):
        docs = stage(spark, docs, folder).checkpoint()
        after = collect_by_doc_id(docs, "text")
        assert docs.dtypes == input_docs.dtypes
        assert target_id in before and target_id not in after
        assert all(after[n] == original[n] for n in CLEAN_DOC_IDS)
        before = after
    assert f"{after[QUOTER]}\n{original[2]}" == original[QUOTER]
    for row in collect_rows(docs):
        assert (row["accepted"], row["n_chars"]) == ("mine", len(row["text"] or ""))


def test_pipeline_emits_at_most_two_copies_per_document(spark, folder):
    mixed = collect_rows(corpus_pipeline.run(spark, folder))
    assert {row["copy"] for row in mixed} == {1, 2}
    assert len(mixed) == pytest.approx(1.5 * len(CLEAN_DOC_IDS), rel=0.1)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs.where("doc_id > 9000 or doc_id is null"), folder)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert {(row["doc_id"], row["text"]) for row in collect_rows(result)} <= set(
        EDGE_CASE_ROWS
    )
    assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("line_dedup", []),
        ("near_dedup", [*EDGE_CASE_ROWS[1:3], EDGE_CASE_ROWS[6]]),
        ("decontamination", []),
    ],
)
def test_stage_drops_only_expected_edge_case_rows(spark, folder, name, dropped):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(
        "doc_id > 9000 or doc_id is null"
    )
    output_rows = collect_rows(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))
    actual = Counter((row["doc_id"], row["text"]) for row in output_rows)
    assert actual == Counter(EDGE_CASE_ROWS) - Counter(dropped)
    assert {(row["given"], row["copy"]) for row in output_rows} == {(1, 0)}


def test_training_labels_exclude_held_out_documents(spark):
    labels = spark.range(-50, 50).selectExpr("id as doc_id", "1 as quality")
    training_labels = collect_by_doc_id(
        select_training_labels(labels, "quality"), "label"
    )
    assert set(training_labels) == {
        n for n in range(-50, 50) if crc32(str(n).encode()) % 5
    }
