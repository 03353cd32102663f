"""Test the quality classifier and learned rules on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from genoloom.llm import queries, queries_sql, random_indexing
from genoloom.llm.corpus import sample_labelled_examples
from genoloom.llm.decision_list import learn_rules
from genoloom.llm.network import fit_mlp, fit_temperature, sigmoid
from genoloom.llm.quality_classifier import fit_quality_model, score_quality
from genoloom.llm.quality_rules import (
    FEATURES,
    apply_quality_rules,
    fit_quality_rules,
    with_text_statistics,
)
from genoloom.llm.tokens import Texts
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    collect_rows,
    run_sql,
    has_python_operator,
)


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents, every fourth one low quality, and labels for the first 400."""
    generator = TextGenerator(10)
    rows = [
        (n, generator.prose(generator.randint(5, 9)) if n % 4 else generator.junk())
        for n in range(600)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [(9001, None), (None, 1)]
    colliding_columns = "3 as label", "4 as words", "5 as kept"
    return make_documents_df(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", *colliding_columns
    ), make_labels_df(spark, labels)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_mlp(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.08)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["we count stones daily"]
    vectors = random_indexing.learn_word_vectors(
        make_documents_df(spark, enumerate(texts * 3))
    )
    cat, dog, stones = vectors.pooled(pa.array(["cat", "dog", "stones"]))[:, :48]
    assert cat @ dog == pytest.approx(1) and abs(cat @ stones) < 0.6
    long_text = " ".join(texts * 3000)
    batch_features = vectors.pooled(pa.array([texts[0], "", long_text, texts[2]]))
    np.testing.assert_allclose(
        batch_features[2], vectors.pooled(pa.array([long_text]))[0], atol=1e-4
    )


def test_word_vectors_are_independent_of_partitioning(graded, monkeypatch):
    docs = graded[0].repartition(12)
    expected = random_indexing.learn_word_vectors(docs, rows=1024).table
    monkeypatch.setattr(random_indexing, "DOCUMENTS_PER_PIECE", 1)
    monkeypatch.setattr(random_indexing, "TOKENS_PER_TABLE", 1)
    for partitioned_docs in (docs, docs.coalesce(1)):
        assert (
            random_indexing.learn_word_vectors(partitioned_docs, rows=1024).table
            == expected
        ).all()


def test_classifier_generalizes_to_unseen_documents(graded):
    docs, labels = graded
    scored = collect_rows(score_quality(docs, fit_quality_model(docs, labels)))
    assert len(scored) == 600 + len(EDGE_CASE_ROWS)
    assert all(0 <= row["quality_score"] <= 1 and row["label"] == 3 for row in scored)
    predictions = {row["doc_id"]: row["accepted"] for row in scored}
    assert np.mean([predictions[n] == (n % 4 > 0) for n in range(400, 600)]) >= 0.99
    scores = {row["doc_id"]: row["quality_score"] for row in scored}
    assert scores[9001] == pytest.approx(scores[9002])


def reference_score(model, text):
    """Compute the expected score by pooling per-token vectors and applying both MLP layers."""
    embeddings = model.vectors.table.astype(float)
    net = model.network
    hashes = Texts.of(pa.array([text or ""])).terms_and_marks().hashes().tolist()
    vectors = [
        embeddings[(token_hash >> 32) * len(embeddings) >> 32] for token_hash in hashes
    ]
    mean, std = (
        pool(vectors or 0 * embeddings[:1], axis=0) for pool in (np.mean, np.std)
    )
    similarities = [
        np.mean([a @ b for a, b in zip(vectors, vectors[lag:])] or 0)
        for lag in (1, 2, 3)
    ]
    pooled = np.array(
        [*mean, *std, *similarities, np.linalg.norm(mean), np.log1p(len(vectors))]
    )
    hidden = (
        (pooled - net.centre) / net.scale @ net.hidden_weights + net.hidden_biases
    ).clip(0)
    return sigmoid((hidden @ net.output_weights + net.output_bias[0]) / net.temperature)


def test_scores_match_reference_with_capped_training_sample(graded):
    docs, labels = graded
    assert sample_labelled_examples(docs, labels, 100).count() == 100
    model = fit_quality_model(docs, labels, max_examples=100)
    for row in collect_rows(score_quality(docs, model)):
        assert row["quality_score"] == pytest.approx(
            reference_score(model, row["text"]), abs=2e-3
        )


def test_scores_are_constant_with_fewer_than_two_classes(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    for train_docs, labels, expected in (
        (docs.limit(0), [], 0.5),
        (docs, [(9004, 1), (9005, 1)], 0.75),
    ):
        model = fit_quality_model(train_docs, make_labels_df(spark, labels))
        scores = collect_by_doc_id(score_quality(docs, model), "quality_score")
        np.testing.assert_allclose(list(scores.values()), expected)
    assert score_quality(docs.limit(0), model).count() == 0


def test_rule_learning_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(2)
    train, test = (dict(zip("abcd", rng.random((4, 3000)))) for _ in range(2))

    def true_labels(x):
        return (x["a"] > 0.7) & (x["b"] <= 0.5) | (x["c"] > 0.9)

    rules = learn_rules(train, true_labels(train) ^ (rng.random(3000) < 0.03))
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == true_labels(test)
    ).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_rule_learning_scales_to_many_rules_and_conditions():
    rng = np.random.default_rng(3)
    train, test = (rng.random((22, 8000)) for _ in range(2))

    def true_labels(x):
        return (x[:16] > 0.98).any(axis=0) | (x[16:] > 0.25).all(axis=0)

    rules = learn_rules(dict(enumerate(train)), true_labels(train))
    assert len(rules) >= 17 and max(len(rule.conditions) for rule in rules) >= 6
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == true_labels(test)
    ).mean() > 0.99


def test_rules_reject_unseen_low_quality_documents_without_python_udfs(graded):
    docs, labels = graded
    rules = fit_quality_rules(docs, labels)
    result = apply_quality_rules(docs, rules)
    with_features = result.selectExpr(
        "base_failed", "kept", *(f"{sql} as {name}" for name, sql in FEATURES.items())
    )
    for row in collect_rows(with_features):
        assert row["kept"] != (
            row["base_failed"] or any(rule.holds(row) for rule in rules)
        )
    is_kept_by_id = collect_by_doc_id(result, "kept")
    assert np.mean([is_kept_by_id[n] == (n % 4 > 0) for n in range(400, 600)]) >= 0.99
    assert not any(is_kept_by_id[doc_id] for doc_id, _ in EDGE_CASE_ROWS)
    assert result.where("words = 4").count() == 600 + len(EDGE_CASE_ROWS)
    assert not has_python_operator(result)


@pytest.mark.parametrize("known", [[], [(9004, 0), (9005, 0)], [(9004, 1)]])
def test_learns_no_rules_with_fewer_than_two_classes(spark, known):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert fit_quality_rules(docs, make_labels_df(spark, known)) == []
    assert apply_quality_rules(docs.limit(0), []).count() == 0


def test_computes_statistics_for_short_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc": (7, 7, 0, 0, 6),
        "🙂# <é>\x0bz": (2, 7, 3, 0, 0),
        "x\n\n \nx\nx\r\n \nx": (4, 4, 0, 2, 4),
    }
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    actual = with_text_statistics(make_documents_df(spark, enumerate(expected))).select(
        "text", *columns
    )
    assert {row[0]: row[1:] for row in actual.collect()} == expected


def test_quality_queries_are_accurate_on_held_out_labels(spark, larger_dir):
    labels = queries.load(spark, larger_dir, "labels")
    scores = (
        queries.quality_scores(spark, larger_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    assert scores.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97

    rule_results = queries.quality_verdicts(spark, larger_dir)
    expected_statistics = run_sql(queries_sql.BASE_STATISTICS, larger_dir, "documents")
    assert_rows_equal(rule_results.drop("kept", "rejected_by"), expected_statistics)
    held_out_results = rule_results.where("not base_failed").join(scores, "doc_id")
    assert (
        held_out_results.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.95
    )
