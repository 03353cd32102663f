"""Test that BagMinHash is unbiased and duplicate clusters match an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from genoloom.llm import near_dedup
from genoloom.llm.bagminhash import EMPTY_HASH, WeightedSets, compute_signatures
from genoloom.llm.corpus import WORD_PATTERN
from genoloom.llm.near_dedup import drop_near_duplicates, cluster_duplicates
from genoloom.llm.tokens import lengths_to_offsets
from genoloom.operators.graph import connected_components
from genoloom.runtime import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    collect_rows,
)


def make_bags(*bags: dict) -> WeightedSets:
    return WeightedSets(
        np.array([element for bag in bags for element in bag], np.uint64),
        np.array([weight for bag in bags for weight in bag.values()], np.int64),
        lengths_to_offsets([len(bag) for bag in bags]),
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1], [10]),
        ([3, 20], [30, 7]),
        ([5, 0, 6], [7, 4, 0]),
        ([1000, 1, 1], [700, 1, 300]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(a, b):
    trials, signature_size = 300, 64
    bags = [
        {
            1000 * trial + element: weight
            for element, weight in enumerate(weights)
            if weight
        }
        for trial in range(trials)
        for weights in (a, b)
    ]
    signatures = compute_signatures(make_bags(*bags), signature_size)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = weighted_jaccard(Counter(bags[0]), Counter(bags[1]))
    variance = expected * (1 - expected) / signature_size
    assert abs(estimates.mean() - expected) < 4 * np.sqrt(variance / trials)
    assert estimates.var() == pytest.approx(variance, rel=0.35)


def test_signature_is_independent_of_other_bags_in_batch():
    small = {7: 3}
    large = dict.fromkeys(range(50_000), 2)
    signatures = compute_signatures(make_bags(large, {}, small), 32)
    assert (signatures[2] == compute_signatures(make_bags(small), 32)[0]).all()
    assert (signatures[1] == EMPTY_HASH).all() and (signatures[::2] < EMPTY_HASH).all()


def brute_force(rows):
    def count_shingles(text):
        words = re.findall(WORD_PATTERN, text or "")
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    clusters = {doc_id: doc_id for doc_id, _ in bags}
    for (a, left), (b, right) in combinations(bags, 2):
        if clusters[a] != clusters[b] and weighted_jaccard(left, right) >= 0.8:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                key: low if value == high else value for key, value in clusters.items()
            }
    return clusters


def corpus():
    generator = TextGenerator(2)
    base = generator.prose(12)
    passage = generator.prose(8)
    chain = [generator.prose(12)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 3))
    texts = chain + [base] * 15 + [generator.edited(base, n % 7) for n in range(70)]
    texts += [f"{passage} {generator.line(n)}" for n in range(1, 60)]
    texts += [generator.prose() for _ in range(20)] + [
        "la " * n for n in (20, 100, 110)
    ]
    generator.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (700, generator.prose()), (700, base)]


@pytest.mark.parametrize("strip", [near_dedup.STRIP_DOCUMENTS, 7])
def test_clusters_match_brute_force(spark, monkeypatch, strip):
    monkeypatch.setattr(near_dedup, "STRIP_DOCUMENTS", strip)
    monkeypatch.setattr(near_dedup, "CROWDED_STRIPS", 1)
    clusters = cluster_duplicates(make_documents_df(spark, corpus()))
    assert collect_by_doc_id(clusters, "class_id") == brute_force(corpus())


def test_skips_comparing_texts_that_only_share_a_passage(spark):
    generator = TextGenerator(14)
    passage = generator.prose(5)
    texts = [f"{passage} {generator.line(30)}" for _ in range(50)]
    docs = make_documents_df(spark, enumerate([*texts, f"{texts[7]} more"]))
    members = docs.selectExpr("0L as pool", "doc_id")
    isolated_members = near_dedup._find_isolated_members(
        members, docs, near_dedup.SimilarityConfig()
    )
    assert set(collect_by_doc_id(isolated_members, "pool")) == set(range(50)) - {7}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "'mine' as class_id", "*", "1 as weight"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated)) == Counter(
        [9001, 9004, 9005, 9006, 9007, None]
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = list(range(300))
    TextGenerator(3).shuffle(nodes)
    chains = nodes[:200], nodes[200:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    roots = connected_components(create_local_df(spark, edges, "a long, b long"))
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(roots.collect()) == expected
