"""Test secret candidate extraction and the random forest classifier. All credentials are fake."""

import string
from itertools import combinations

import numpy as np
import pytest

from genoloom.llm import queries
from genoloom.llm.forest import fit_forest, forest_to_sql
from genoloom.llm.secret_scan import (
    build_common_word_dictionary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
    with_dictionary_coverage,
)
from genoloom.runtime import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    collect_rows,
    has_python_operator,
)

WORDS = "water house garden yellow market winter simple letter".split()


def files(spark, count: int, seed: int):
    """Generate documents with a secret (even IDs) or a false positive (odd IDs).

    False positives are distinguishable by their value, variable name or file path.
    """
    generator = TextGenerator(seed)

    def random_string(alphabet: str = string.ascii_letters + string.digits) -> str:
        return "".join(generator.choices(alphabet, k=generator.randint(24, 40)))

    def make_case(n: int) -> tuple[str, str]:
        return [
            (f"password={random_string()}", "app/main.py"),
            (f"password={random_string()}", "tests/fixture.py"),
            (f'token = "{random_string("0123456789abcdef")}"', "app/main.py"),
            (f'checksum = "{random_string("0123456789abcdef")}"', "app/main.py"),
            (random_string(), None),
            ("".join(generator.choices(WORDS, k=5)), None),
        ][n % 6]

    cases = enumerate(map(make_case, range(count)))
    rows = [
        (n, f"{generator.line()} {text} {generator.line()}", path)
        for n, (text, path) in cases
    ]
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def test_candidates_include_offsets_and_context(spark):
    values = ["hunter2hunter2", "A1b2C3d4E5f6G7h8I9j0K", "s3cr3tpw"]
    text = f"🙂 pwd = '{values[0]}' and {values[1]}, see ftp://me:{values[2]}@host x=1"
    docs = make_documents_df(spark, [(1, text), (1, text), *EDGE_CASE_ROWS[:5]])
    docs = docs.selectExpr("*", "'p' as source", "0 as value", "0 as path")
    candidates = collect_rows(find_candidates(docs))
    assert sorted((row["start"], row["value"]) for row in candidates) == [
        (text.index(value), value) for value in values
    ]
    assert all(
        row["before"] + row["value"] + row["after"] in text for row in candidates
    )


def test_forest_sql_expression_captures_feature_interaction(spark):
    points = np.random.default_rng(3).normal(size=(2500, 3))
    labels = ((points[:, 0] > 0) & (points[:, 1] < 0.5)).astype(int)
    score_sql = forest_to_sql(fit_forest(points[:2000], labels[:2000]), "abc")
    held_out = create_local_df(
        spark, points[2000:].tolist(), "a double, b double, c double"
    )
    assert (
        held_out.selectExpr(
            f"avg(int(({score_sql} > 0.5) = (a > 0 and b < 0.5)))"
        ).first()[0]
        > 0.98
    )


def test_rejects_false_positives_without_python_udfs(spark):
    labelled = find_candidates(files(spark, 900, 0)).selectExpr(
        "*", "1 - doc_id % 2 as label"
    )
    findings = scan_secrets(files(spark, 300, 1), fit_secret_model(labelled, WORDS))
    predictions = collect_by_doc_id(findings, "is_secret")
    assert np.mean([predictions[n] == (n % 2 == 0) for n in range(300)]) >= 0.98
    assert not has_python_operator(findings)


def test_flags_every_candidate_without_training_labels(spark):
    rows = [*EDGE_CASE_ROWS, (None, "password=abcdef123456")]
    docs = make_documents_df(spark, rows).selectExpr("*", "string(null) as source")
    unlabelled = find_candidates(docs).selectExpr("*", "int(null) as label")
    model = fit_secret_model(unlabelled)
    findings = collect_rows(scan_secrets(docs, model))
    assert {row["doc_id"]: row["hint"] for row in findings} == {
        9006: "xxxx",
        None: "ab",
    }
    assert all(
        row["score"] == pytest.approx(0.5) and row["is_secret"] for row in findings
    )
    assert scan_secrets(docs.limit(0), model).count() == 0


def test_dictionary_selects_words_by_document_frequency(spark):
    texts = [
        "a tree and rock .",
        "a tree and rock .",
        "a tree moss moss moss moss .",
        None,
    ]
    actual = collect_rows(
        build_common_word_dictionary(
            make_documents_df(spark, enumerate([*texts, " größe ", " größe "]))
        )
    )
    assert sorted(row["word"] for row in actual) == ["größe", "rock", "tree"]


def test_coverage_counts_characters_matched_by_large_dictionary(spark):
    generator = TextGenerator(3)
    words = {word for word in generator.words(9000) if len(word) >= 4}
    values = [
        "🙂_".join("".join(generator.words(2)).title() for _ in range(3))
        for _ in range(50)
    ]
    candidates = create_local_df(
        spark, zip([*values, values[0], "12345678"]), "value string"
    )
    actual = collect_rows(
        with_dictionary_coverage(
            candidates, create_local_df(spark, zip(words), "word string")
        )
    )
    assert len(words) > 2000 and len(actual) == 52
    for row in actual:
        value = row["value"].lower()
        spans = [
            range(a, b)
            for a, b in combinations(range(len(value) + 1), 2)
            if value[a:b] in words
        ]
        assert row["covered"] == len(set().union(*spans))


def test_extracts_value_with_long_variable_name_as_context(spark):
    text = (
        "DATABASE_ADMIN_PASSWORD=7f3a9c1e5b0d2846 and bWFkZSB1cCBmb3IgdGhlIHRlc3Q=, too"
    )
    candidates = collect_rows(
        find_candidates(make_documents_df(spark, [(1, text)]), "doc_id").orderBy(
            "start"
        )
    )
    assert [row["value"] for row in candidates] == [text[:23], text[24:40], text[45:73]]
    assert [row["before"] for row in candidates] == ["", text[:24], text[13:45]]


@pytest.mark.parametrize("rows", [[], [(None, "password=abcdef123456"), (1, None)]])
def test_secret_findings_query_trains_on_findings_table(spark, tmp_path, rows):
    labelled = find_candidates(files(spark, 60, 0)).selectExpr(
        "*", "1 - doc_id % 2 as label"
    )
    labelled.write.parquet(f"{tmp_path}/findings.parquet")
    docs = make_documents_df(spark, rows).selectExpr("*", "'app/main.py' as source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_rows(queries.secret_findings(spark, str(tmp_path)))
    assert [(row["doc_id"], row["start"]) for row in findings] == [(None, 9)] * bool(
        rows
    )
