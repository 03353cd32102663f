"""Secret detection in documents, with a random forest to filter out false positives.

High-recall regexes extract candidates. The forest scores each one on its length, character class
transitions, dictionary coverage, document path and surrounding words. Candidate extraction,
features and trees are all Spark expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.functions.batches import evaluate_once
from genoloom.llm.corpus import (
    DOCUMENT_KEY,
    sample_by_hash,
    select_keyed_texts,
    text_or_empty,
)
from genoloom.llm.forest import Tree, fit_forest, forest_to_sql
from genoloom.operators.keyed import build_lookup_table
from genoloom.runtime import create_local_df

# A candidate is a value after "=" or ":", a private key header, or any long token. An "=" after a
# long token is treated as padding unless a value follows it.
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}["']?"""
_ASSIGNED_VALUE_PATTERN = _ASSIGNMENT_PATTERN + r"""(?!//)[^\s"',;@]{6,}+"""
CANDIDATE_PATTERN = "|".join(
    [
        _ASSIGNED_VALUE_PATTERN,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        r"(?<![\w+/-])[\w+/-]{20,}+" + f"(?:(?!{_ASSIGNED_VALUE_PATTERN})==?)?",
    ]
)

# Known credential formats. These set a finding's kind and do not affect its score.
SECRET_PATTERNS = {
    "private_key": "^-----BEGIN",
    "aws_access_key": "^(AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": "^gh[pousr]_",
    "slack_token": "^xox[abprs]-",
    "web_token": "^eyJ",
    "hex": "^[0-9a-fA-F]+$",
}

# Keywords that indicate a credential, a non-sensitive identifier or a placeholder.
SECRET_WORDS = (
    "password passwd pwd secret token key credential auth bearer login".split()
)
IDENTIFIER_WORDS = (
    "commit checksum sha md5 hash digest uuid guid etag revision build order".split()
)
PLACEHOLDER_WORDS = (
    "example sample dummy fake test placeholder change replace your here todo".split()
)

# Path patterns for low-risk files (tests, docs, generated files) and for configuration files.
LOW_RISK_PATH_PATTERN = (
    r"test|spec|fixture|mock|example|sample|docs?/|readme|\.md$|\.lock$|vendor"
)
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties|pem)$"
)

CONTEXT_CHARS = 32

# Supported lengths of dictionary words.
WORD_LENGTHS = range(4, 13)

_MIN_MATCH_LENGTH = 7
_FEATURE_EXTRACTION_TASKS = 8


@dataclass(frozen=True)
class SecretModel:
    dictionary: DataFrame
    forest: Sequence[Tree]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return candidate secrets and their context as ``doc_id, path, start, value, before, after``.

    ``start`` is a zero-based code point offset, and ``path_col`` names the column holding the
    document's source path. Texts are searched in full, regardless of length. Null texts produce no
    candidates, and candidates from duplicate rows are deduplicated.
    """
    texts = select_keyed_texts(docs, F.col(path_col).cast("string").alias("path"))
    with_matches = texts.withColumn(
        "matches",
        evaluate_once(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)),
    )
    with_gaps = with_matches.where("size(matches) > 0").withColumn(
        "gaps", evaluate_once(F.split("text", CANDIDATE_PATTERN))
    )
    lookback_sql = (
        f"sequence(greatest(i - {CONTEXT_CHARS // _MIN_MATCH_LENGTH + 1}, 0), i)"
    )
    concat_sql = "k -> concat(gaps[k], if(k < i, matches[k], ''))"
    preceding_text_sql = f"array_join(transform({lookback_sql}, {concat_sql}), '')"
    explode_matches_sql = f"""inline(transform(matches, (found, i) -> struct(
        i as number,
        found,
        char_length(gaps[i]) + char_length(found) as advance,
        right({preceding_text_sql}, {CONTEXT_CHARS}) as gap,
        left(gaps[i + 1], {CONTEXT_CHARS}) as after)))"""
    matches = with_gaps.selectExpr(
        *DOCUMENT_KEY, "path", explode_matches_sql
    ).distinct()

    end_offset = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY, "path").orderBy("number")
    )
    assignment_prefix = F.regexp_extract("found", f"^{_ASSIGNMENT_PATTERN}", 0)
    value = F.substr("found", F.length(assignment_prefix) + 1)
    return matches.select(
        "doc_id",
        "path",
        (end_offset - F.length(value)).alias("start"),
        value.alias("value"),
        F.concat("gap", assignment_prefix).alias("before"),
        "after",
    )


def build_common_word_dictionary(
    docs: DataFrame, min_doc_fraction: float = 0.001
) -> DataFrame:
    """Build a dictionary from the corpus itself, so that it matches the corpus's languages.

    Each ``word`` must occur in at least ``min_doc_fraction`` of the documents, and in at least two.
    """
    word_pattern = rf" (\p{{Ll}}{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}+)(?= )"
    words = F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 1)
    doc_frequencies = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return doc_frequencies.where(
        F.col("count") >= max(min_doc_fraction * docs.count(), 2)
    ).checkpoint()


def with_dictionary_coverage(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``covered``, the number of letters in ``value`` that are part of a dictionary word."""
    min_length = WORD_LENGTHS[0]
    max_length = WORD_LENGTHS[-1]
    hashed = candidates.withColumn("digest", F.xxhash64("value"))
    # Extract the run of letters at each position; any word starting there is a prefix of that run.
    lookahead_sql = (
        rf"regexp_extract_all(lower(value), r'(?s)(?=(\p{{L}}{{0,{max_length}}})).')"
    )
    prefix_lengths = (
        hashed.select("digest", "value")
        .distinct()
        .selectExpr("digest", f"posexplode({lookahead_sql}) as (place, letters)")
        .where(F.length("letters") >= min_length)
        .selectExpr(
            "*", f"explode(sequence({min_length}, char_length(letters))) as size"
        )
    )
    prefixes = prefix_lengths.withColumn("word", F.left("letters", "size"))
    matched_words = prefixes.join(dictionary, "word", "left_semi")
    positions = matched_words.selectExpr(
        "digest", "explode(sequence(place, place + size - 1)) as place"
    )
    coverage = build_lookup_table(
        positions.distinct(), ["digest"], F.count("*").alias("covered")
    )
    return hashed.join(coverage, "digest", "left").fillna(0, "covered").drop("digest")


def fit_secret_model(
    findings: DataFrame,
    dictionary: DataFrame | Sequence[str] = (),
    max_examples: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings with columns ``path, value, before, after, label`` (1 = secret).

    The forest is fitted on at most ``max_examples`` distinct findings, sampled by hash. Rows with
    no label or value are ignored. With no training data, every candidate scores 0.5 and is
    therefore kept for review.
    """
    examples = findings.select(
        "path", "value", "before", "after", F.col("label").cast("int")
    )
    labelled = examples.where("label in (0, 1) and value != ''").distinct()
    sampled = (
        sample_by_hash(labelled, max_examples)
        .repartition(_FEATURE_EXTRACTION_TASKS)
        .checkpoint()
    )
    spark = findings.sparkSession
    features = _feature_columns()
    if not isinstance(dictionary, DataFrame):
        dictionary = create_local_df(spark, zip(dictionary), "word string")
    keywords = create_local_df(
        spark, zip(SECRET_WORDS + IDENTIFIER_WORDS + PLACEHOLDER_WORDS), "word string"
    )
    dictionary = build_lookup_table(dictionary.select("word").union(keywords), ["word"])
    rows = sorted(
        with_dictionary_coverage(sampled, dictionary)
        .select("label", *features)
        .collect()
    )
    training_data = np.array(rows, float).reshape(-1, 1 + len(features))
    return SecretModel(
        dictionary, fit_forest(training_data[:, 1:], training_data[:, 0], seed=seed)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each candidate, returning ``doc_id, path, start, length, kind, hint, score, is_secret``.

    Values are redacted: ``hint`` holds at most the first fifth of the value. Null, empty and
    duplicate rows are handled as in :func:`find_candidates`. A null path matches no path pattern.
    """
    features = _feature_columns()
    candidates = with_dictionary_coverage(
        find_candidates(docs, path_col), model.dictionary
    )
    with_features = candidates.withColumn("features", evaluate_once(F.array(*features)))
    score_sql = forest_to_sql(
        model.forest, [f"features[{index}]" for index in range(len(features))]
    )
    kind_cases = [
        F.when(F.col("value").rlike(pattern), kind)
        for kind, pattern in SECRET_PATTERNS.items()
    ]
    return with_features.withColumn("score", evaluate_once(F.expr(score_sql))).select(
        "doc_id",
        "path",
        "start",
        F.length("value").alias("length"),
        F.coalesce(*kind_cases, F.lit("generic")).alias("kind"),
        F.expr("left(value, least(4, char_length(value) div 5))").alias("hint"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def _feature_columns() -> list[Column]:
    value, length = F.col("value"), F.length("value")
    path, before, after = (
        F.lower(F.ifnull(c, F.lit(""))) for c in ("path", "before", "after")
    )
    key_name = F.regexp_extract(before, r"(\w+)\W*$", 1)
    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "kind_changes": match_rate(
            "|".join(f"{char_class}+" for char_class in char_classes)
        ),
        "digit_letter_changes": match_rate("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "vowel_consonant_changes": match_rate("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "unchanged_steps": match_rate(r"(.)(?=\1)"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digit_share": match_rate("[0-9]"),
        "capital_share": match_rate("[A-Z]"),
        "sign_share": match_rate("[^a-zA-Z0-9]"),
        "dictionary_coverage": F.col("covered") / length,
        "harmless_path": path.rlike(LOW_RISK_PATH_PATTERN),
        "settings_path": path.rlike(CONFIG_PATH_PATTERN),
        "assigned": before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "secret_name": key_name.rlike(_alternation_pattern(SECRET_WORDS)),
        "identifier_name": key_name.rlike(
            _alternation_pattern(IDENTIFIER_WORDS) + r"|(\b|_)id$"
        ),
        "secret_word_near": F.concat(before, after).rlike(
            _alternation_pattern(SECRET_WORDS)
        ),
        "stand_in_word_near": F.concat(before, after).rlike(
            rf"\b({_alternation_pattern(PLACEHOLDER_WORDS)})\b"
        ),
        "stand_in_word_within": F.lower(value).rlike(
            _alternation_pattern(PLACEHOLDER_WORDS)
        ),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _alternation_pattern(words: Sequence[str]) -> str:
    """Build a regex alternation of ``words`` that tries the longest first."""
    return "|".join(
        map(re.escape, sorted(set(words), key=lambda word: (-len(word), word)))
    )
