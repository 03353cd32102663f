"""Document filtering with fixed base checks and a decision list learned from text statistics.

The statistics and rules are row-level Spark expressions, so they need no shuffle and run no
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_examples,
    with_derived_columns,
)
from genoloom.llm.decision_list import Rule, first_matching_rule, learn_rules

# Features available to the rules, as SQL expressions over the statistics columns.
FEATURES = {
    "n_words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
}


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words_sql() -> str:
    """Build SQL that counts words in repeated trigrams, sorting to make duplicates adjacent."""
    num_trigrams = "size(words) - 2"
    shifted_words = ", ".join(
        f"slice(words, {start}, {num_trigrams})" for start in (1, 2, 3)
    )
    trigrams_type = "array<struct<a: string, b: string, c: string, place: int>>"
    sorted_trigrams = f"sort_array(cast(arrays_zip({shifted_words}, sequence(1, {num_trigrams})) as {trigrams_type}))"
    equals_previous = " and ".join(
        f"sorted[i].{field} = sorted[i - 1].{field}" for field in "cba"
    )
    duplicate_indices = f"filter(sequence(1, size(sorted) - 1), i -> {equals_previous})"
    positions = ", ".join(
        f"sorted[{i}].place + {offset}" for i in ("i - 1", "i") for offset in range(3)
    )
    num_covered = f"size(array_distinct(flatten(transform({duplicate_indices}, i -> array({positions})))))"
    return f"if(size(words) < 4, 0, {_let_sql('sorted', sorted_trigrams, num_covered)})"


STATISTICS = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": "regexp_count(whole, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_words_sql(),
    "n_capitals": r"regexp_count(whole, r'\p{Lu}')",
    "n_non_letters": r"regexp_count(whole, r'[^\p{L}\x20\x09-\x0D]')",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns, computed on the full text; all are 0 if it is null or empty.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts the
    lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by a trigram
    that occurs more than once, including its first occurrence.
    """
    fields = ", ".join(f"bigint({expr}) as {name}" for name, expr in STATISTICS.items())
    lines = rf"filter(split(whole, '\n'), line -> line rlike r'{WORD_PATTERN}')"
    body = _let_sql("lines", lines, f"struct({fields})")
    body = _let_sql("words", f"regexp_extract_all(whole, r'{WORD_PATTERN}', 0)", body)
    statistics = F.expr(_let_sql("whole", "coalesce(text, '')", body))
    return with_derived_columns(
        docs, statistics, lambda stats: {name: stats[name] for name in STATISTICS}
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, from at most ``max_examples`` distinct texts.

    ``labels`` has ``doc_id`` and ``label`` columns; nulls are ignored. Unless both classes are
    present, the returned list is empty and rejects nothing.
    """
    example_stats = with_text_statistics(
        sample_labelled_examples(docs, labels, max_examples)
    )
    rows = sorted(
        example_stats.select("version", "label", *_feature_columns().values()).collect()
    )
    training_data = np.array([row[1:] for row in rows], float).reshape(
        -1, 1 + len(FEATURES)
    )
    return learn_rules(
        dict(zip(FEATURES, training_data[:, 1:].T)), wanted=training_data[:, 0] == 0
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    A text fails the base checks if it is too short (including null or empty) or too repetitive.
    It is kept if it passes the base checks and matches no rule.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    check_columns = {
        "base_failed": (F.col("n_words") < min_words) | is_repetitive,
        "rejected_by": first_matching_rule(rules, _feature_columns()),
    }
    checked_docs = with_text_statistics(docs).withColumns(check_columns)
    return checked_docs.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("rejected_by")
    )


def _feature_columns() -> dict[str, Column]:
    return {name: F.expr(expr).cast("double") for name, expr in FEATURES.items()}
