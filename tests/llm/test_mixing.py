"""Test target sizes, sampling rates and copy counts for source mixing."""

from collections import Counter

import pytest

from genoloom.llm import mixing, queries
from genoloom.llm.mixing import (
    mix_sources,
    assign_round_robin_weights,
    compute_sampling_rates,
    with_copy_counts,
)
from genoloom.runtime import create_local_df
from tests.llm.made_up import collect_rows, has_python_operator


def make_corpus_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def reference_target_sizes(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            s: max_repeats * sizes[s]
            for s in pending
            if shares[s] > max_repeats * sizes[s]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def test_assigns_weights_to_sources_in_code_point_order(spark):
    sources = ["", "B", "a", "a10", "a2", "é", "￿", "🙂", None]
    docs = make_corpus_df(spark, [(1, "", source) for source in sources[::-1] * 2])
    assert dict(assign_round_robin_weights(docs, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


@pytest.mark.parametrize("budget", [0.2, 1.5, 1.99, 3])
def test_redistributes_excess_budget_from_capped_sources(spark, budget):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 0, "e": 450, None: 2000}
    docs = make_corpus_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    rates = compute_sampling_rates(
        docs, assign_round_robin_weights(docs, [5, 2, 1]), budget, max_repeats=2
    )
    expected = reference_target_sizes(sizes, dict(zip(sizes, [5, 2, 1] * 2)), budget, 2)
    assert dict(rates.select("source", "target").collect()) == pytest.approx(expected)


def test_copy_counts_match_rates_regardless_of_join_strategy(spark, monkeypatch):
    docs = make_corpus_df(spark, [(n, "two words", "abc"[n % 3]) for n in range(9000)])
    weights = create_local_df(
        spark, [("a", 9), ("b", 1), ("z", 5)], "source string, weight int"
    )
    rates = compute_sampling_rates(docs, weights)
    mixed = mix_sources(docs, rates)
    assert not has_python_operator(mixed)
    rows = sorted(mixed.select("doc_id", "copy", "source").collect())
    sampled_counts = Counter(row[1:] for row in rows)
    expected = {(1, "a"): 3000, (2, "a"): 3000, (3, "a"): 2100, (1, "b"): 900}
    assert sampled_counts == pytest.approx(expected, abs=100)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    without_broadcast = mix_sources(docs.repartition(5), rates).select(
        "doc_id", "copy", "source"
    )
    assert sorted(without_broadcast.collect()) == rows
    assert (
        sorted(
            mix_sources(docs, rates, seed=1).select(without_broadcast.columns).collect()
        )
        != rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, "w " * 100_000, None),
        *[(3, "x y", "a")] * 2,
    ]
    docs = make_corpus_df(spark, rows).selectExpr(
        "*", "'mine' as rate", "'mine' as size"
    )
    actual = collect_rows(with_copy_counts(docs, queries.default_sampling_rates(docs)))
    assert sorted(row["size"] for row in actual) == [0, 0, 2, 2, 100_000]
    assert {row["rate"] for row in actual} == {"mine"}
    copies = {row["source"]: row["copies"] for row in actual}
    assert copies["a"] == 2 and copies["b"] == 0 and copies[None] in (1, 2)
    assert (
        mix_sources(
            docs.limit(0), queries.default_sampling_rates(docs.limit(0))
        ).count()
        == 0
    )


def test_source_mix_query_approximately_matches_budget(spark, larger_dir):
    rows = collect_rows(queries.source_mix(spark, larger_dir))
    sizes = {
        row["source"]: row["source_size"]
        for row in sorted(rows, key=lambda r: r["source"])
    }
    assert sum(sizes.values()) == sum(row["size"] for row in rows)
    expected = reference_target_sizes(
        sizes, dict(zip(sizes, [5, 2, 1] * len(sizes))), 1.5, 2
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(expected)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(expected.values()), rel=0.05
    )
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
