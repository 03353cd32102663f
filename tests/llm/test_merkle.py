"""Test Merkle manifests and proofs against a pure-Python reference implementation."""

from hashlib import sha256
from itertools import batched, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoloom.llm import merkle, queries
from genoloom.runtime import create_local_df
from tests.llm.made_up import EDGE_CASE_ROWS, collect_rows, has_python_operator

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
RESULT_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof_sha256")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row[name] for name in merkle.DOCUMENT_FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each input node's proof as (left, right) siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for proof, pos in zip(proofs, positions):
            group = groups[pos // fanout]
            proof.append((group[: pos % fanout], group[pos % fanout + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def brute_force(rows, fanout=8):
    def shard_key(row):
        return row["lang"] is not None, (row["lang"] or "").encode()

    def sort_key(row):
        return (
            shard_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            compute_leaf_hash(row),
        )

    shards = [
        list(shard) for _, shard in groupby(sorted(rows, key=sort_key), shard_key)
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in shard], fanout)
        for shard in shards
    ]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    for shard, (subroot, leaf_proofs), shard_proof in zip(shards, trees, shard_proofs):
        for row, leaf_proof in zip(shard, leaf_proofs):
            siblings = (
                node
                for left, right in leaf_proof + shard_proof
                for node in left + right
            )
            values = (
                row["doc_id"],
                compute_leaf_hash(row),
                subroot,
                root,
                digest(*siblings),
            )
            yield row | dict(
                zip(RESULT_COLUMNS, values), proof=leaf_proof + shard_proof
            )


def listed(rows, columns=RESULT_COLUMNS):
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)


def table(spark, sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 10007 - 5000, "s", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]
    return create_local_df(spark, rows, SCHEMA).repartition(3)


def assert_proofs(docs, fanout=8):
    proofs = merkle.verify_dataset(merkle.build_manifest(docs, fanout=fanout), docs)
    actual = collect_rows(proofs.withColumn("proof_sha256", merkle.proof_digest()))
    assert listed(actual) == listed(brute_force(collect_rows(docs), fanout))
    assert all(row["verified"] for row in actual)


def test_manifest_proofs_query_matches_brute_force(spark, larger_dir):
    result = queries.manifest_proofs(spark, larger_dir)
    expected = brute_force(pq.read_table(f"{larger_dir}/documents.parquet").to_pylist())
    assert listed(collect_rows(result)) == listed(expected)
    assert not has_python_operator(result)


@pytest.mark.parametrize(
    "sizes, fanout",
    [
        ({"en": 1}, 8),
        (
            {
                None: 9,
                "": 1,
                "Z": 8,
                "a": 65,
                "é": 64,
                "～": 2,
                "🙂": 1,
                "b": 1,
                "c": 3,
            },
            8,
        ),
        ({"en": 28, "de": 1, "fr": 3, "es": 4}, 3),
    ],
)
def test_proofs_across_shard_sizes_and_fanouts(spark, monkeypatch, sizes, fanout):
    monkeypatch.setattr(merkle, "MAX_BUCKET_RANKS", 16)
    assert_proofs(table(spark, sizes), fanout)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (n, None, "en", None, text)
        for n, text in [*EDGE_CASE_ROWS, (9007, "the same id")]
    ]
    colliding_columns = dict.fromkeys(
        ["leaf", "rank", "shard", "copy", "row", "id"], F.lit("mine")
    )
    assert_proofs(create_local_df(spark, rows, SCHEMA).withColumns(colliding_columns))


def test_empty_table_has_no_root(spark):
    docs = table(spark, {})
    manifest = merkle.build_manifest(docs)
    assert manifest.root is None
    assert merkle.verify_dataset(manifest, docs).count() == 0


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    docs = table(spark, {"en": 20, "de": 1})
    merkle.write_manifest(merkle.build_manifest(docs), str(tmp_path))
    manifest = merkle.read_manifest(spark, str(tmp_path))
    ids = {row["n_chars"]: row["doc_id"] for row in collect_rows(docs)}
    changed = docs.withColumn(
        "text", F.expr("if(n_chars in (3, 20), lower(text), text)")
    )
    tampered = changed.where("n_chars != 5").union(
        create_local_df(spark, [(99999, *[None] * 4)], SCHEMA)
    )

    failed = collect_rows(
        merkle.verify_dataset(manifest, tampered).where("not verified")
    )
    is_missing_by_id = {row["doc_id"]: row["folded_root"] is None for row in failed}
    assert is_missing_by_id == {ids[3]: False, ids[20]: False, ids[5]: True}
    unlisted = collect_rows(merkle.find_unlisted_rows(manifest, tampered))
    assert {row["doc_id"] for row in unlisted} == {ids[3], ids[20], 99999}


def test_manifest_diff_reports_added_removed_and_changed_documents(spark):
    def make_manifest(rows):
        docs = create_local_df(
            spark, [(n, None, "en", 1, text) for n, text in rows], SCHEMA
        )
        return merkle.build_manifest(docs)

    old = make_manifest(
        [(1, "same"), (2, "gone"), (3, None), (4, "twice"), (4, "twice"), (None, "a")]
    )
    new = make_manifest(
        [(1, "same"), (3, ""), (4, "twice"), (5, "new"), (None, "b"), (None, "b")]
    )
    assert set(merkle.diff_manifests(old, new).collect()) == {
        (2, 0, 1, "removed"),
        (3, 1, 1, "changed"),
        (4, 0, 1, "removed"),
        (5, 1, 0, "added"),
        (None, 2, 1, "changed"),
    }
    assert merkle.diff_manifests(new, new).isEmpty()
