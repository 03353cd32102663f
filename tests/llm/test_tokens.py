"""Test vectorized tokenization against per-text regex matching."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from genoloom.llm.corpus import WORD_PATTERN, sample_labelled_examples
from genoloom.llm.tokens import Texts, iter_row_slices
from tests.llm.made_up import make_documents_df, make_labels_df, collect_rows

TEXTS = st.lists(st.text("ab é“ .!\n\x00", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_terms_match_regex_tokenization(texts):
    buffer = Texts.of(pa.array(texts, pa.string()))
    for tokens, pattern in ((buffer.words(), WORD_PATTERN), (buffer.terms(), r"\w+")):
        expected = [re.findall(pattern, text) for text in texts]
        strings = tokens.strings().to_pylist()
        assert strings == sum(expected, [])
        assert tokens.counts.tolist() == [len(matches) for matches in expected]
        hashes = tokens.hashes().tolist()
        assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_row_once(texts, size):
    assert (
        sum(
            (
                texts[row_slice]
                for row_slice in iter_row_slices(pa.array(texts, pa.string()), size)
            ),
            [],
        )
        == texts
    )


def test_sampled_examples_are_deduplicated_labelled_and_capped(spark):
    docs = make_documents_df(
        spark, [(n, "a copy" if n < 50 else f"text {n}") for n in range(60)]
    )
    labels = make_labels_df(
        spark, [(n, 1) for n in range(55)] + [(55, None), (56, 7), (None, 0), (99, 0)]
    )
    texts = sorted(
        row["text"] for row in collect_rows(sample_labelled_examples(docs, labels, 100))
    )
    assert texts == ["a copy", *(f"text {n}" for n in range(50, 55))]
    assert sample_labelled_examples(docs, labels, 4).count() == 4
