"""Document toxicity scoring using a lexicon, fuzzy matching and the context of each hit.

The lexicon is a short seed list plus abusive words and stems learned from labelled documents.
Each hit has a *strength*, the probability that the word as spelled is an abusive term, and a
context score that splits the strength between *abuse* and *mention*. A logistic model maps the sums
to a probability; its weights are fitted jointly with the context cue weights. A word that occurs in
more distinct contexts across the corpus than the term it resembles is not treated as a misspelling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    combine_chunks,
    to_list_array,
    to_arrow,
    to_batch,
    vector,
)
from genoloom.llm.abuse_context import (
    CONTEXT_FEATURES,
    IS_UNQUOTED,
    PRIOR_CUE_WEIGHTS,
    abuse_probabilities,
    get_context_indices,
    is_name_calling,
    is_quoted,
)
from genoloom.llm.bagminhash import count_shingles, compute_signatures
from genoloom.llm.corpus import (
    sample_labelled_examples,
    text_or_empty,
    with_derived_columns,
)
from genoloom.llm.lexicon import SUFFIX_WILDCARD, MAX_EDITS, Trie
from genoloom.llm.network import sigmoid
from genoloom.llm.tokens import Texts, Tokens, split_text_batches, text_udf
from genoloom.runtime import collect_bounded

# Common English insults, treated as abusive terms unless the labels indicate otherwise.
SEED_TERMS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dickhead",
        "dumbass",
        "idiot",
        "imbecile",
    ),
    *("jackass", "loser", "moron", "scumbag", "stupid"),
)

# Characters substituted for a letter inside a word.
OBFUSCATION_CHARS = b"*!@$"

# Prefix lengths used as stems to pool evidence across the inflected forms of a term.
STEM_LENGTHS = range(4, 11)

# Priors: the log odds that a seed is a term, the expected number of terms in a vocabulary, the
# fraction of documents containing a term that are toxic, and the log odds that a fuzzy match is a
# misspelling of its term, indexed by edit distance.
_SEED_LOG_ODDS = 3.0
_EXPECTED_TERMS = 100
_TOXIC_SHARE = 0.9
_MISSPELLING_LOG_ODDS = np.array([np.inf, 1.5, 0.0])

# Terms up to this length are often one edit from benign words such as "laser", "lower" or "batch".
# Such matches get a log-odds penalty unless they look obfuscated or are used for name-calling.
_SHORT_TERM_LENGTH = 6
_BENIGN_LOG_ODDS = -6.0

# Prior weights for the intercept, total abuse, abuse density and total mention.
_PRIOR_WEIGHTS = np.array([-3.5, 2.5, 2.0, 0.3])

# Even when toxic documents are rare, a single one can't identify which of its words is abusive.
_MIN_TOXIC_DOCUMENTS = 2

# Minimum number of distinct (previous word, next word) pairs for a word to count as common.
MIN_DISTINCT_CONTEXTS = 20

_SKETCH_SIZE = 11
_SLICE_BYTES = 2 << 20
_HIT_TOTALS_SCHEMA = "length long, sums array<struct<context: long, strength: double>>"
_HIT_TYPE = (
    "struct<place: long, word: string, term: string, edits: long, abuse: double>"
)


@dataclass(frozen=True)
class _TermHits:
    """Lexicon matches in a batch of texts, with the word count of each text."""

    rows: np.ndarray
    places: np.ndarray
    words: pa.Array
    terms: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray
    ordinary: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class _HitTotals:
    """Hit strengths summed by text and context, with the word count of each text."""

    rows: np.ndarray
    contexts: np.ndarray
    strengths: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hits: _TermHits, strengths: np.ndarray) -> _HitTotals:
        keys, group_ids = np.unique(
            hits.rows * len(CONTEXT_FEATURES) + hits.contexts, return_inverse=True
        )
        sums = np.bincount(group_ids, strengths).astype(np.float64)
        return cls(*np.divmod(keys, len(CONTEXT_FEATURES)), sums, hits.lengths)

    def log_odds(
        self, weights: np.ndarray, cue_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity log odds and their gradients for both sets of weights."""
        probs = abuse_probabilities(cue_weights)
        scale = self.lengths.clip(20) / 100
        abuse = self._totals(probs)
        mention = self._totals(1 - probs)
        features = np.array(
            [np.ones(len(abuse)), *np.log1p([abuse, abuse / scale, mention])]
        )
        abuse_grad = weights[1:] @ [
            1 / (1 + abuse),
            1 / (scale + abuse),
            -1 / (1 + mention),
        ]
        cue_grads = [
            abuse_grad * self._totals(probs * (1 - probs) * cue)
            for cue in CONTEXT_FEATURES.T
        ]
        return weights @ features, np.vstack([features, cue_grads])

    def _totals(self, context_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows,
            self.strengths * context_weights[self.contexts],
            len(self.lengths),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their log odds per edit distance, and the feature and cue weights.

    Column 0 of ``odds`` holds the log odds that the term is abusive; the others hold the log odds
    that a word at that edit distance is a misspelling. ``common`` lists benign lookalike words.
    """

    terms: list[str]
    trie: Trie
    odds: np.ndarray
    weights: np.ndarray
    cue_weights: np.ndarray
    common: frozenset[str]

    def hits(self, texts: pa.Array) -> _TermHits:
        buffer, tokens, words = _tokenize_words(texts)
        term_ids, edits = self.trie.nearest(words.dictionary)
        fuzzy_ids = np.flatnonzero(edits > 0)
        is_benign = np.zeros(len(edits), bool)
        fuzzy_matches = list(
            zip(words.dictionary.take(fuzzy_ids).to_pylist(), term_ids[fuzzy_ids])
        )
        is_benign[fuzzy_ids] = [
            _is_likely_benign(word, self.terms[term_id])
            for word, term_id in fuzzy_matches
        ]
        term_ids[fuzzy_ids] = [
            -1 if word in self.common else term_id for word, term_id in fuzzy_matches
        ]
        word_ids = vector(words.indices)
        hit_idx = np.flatnonzero((term_ids >= 0)[word_ids])
        rows = tokens.offsets.searchsorted(hit_idx, "right") - 1
        return _TermHits(
            rows,
            hit_idx - tokens.offsets[rows],
            words.dictionary.take(word_ids[hit_idx]),
            term_ids[word_ids[hit_idx]],
            edits[word_ids[hit_idx]],
            get_context_indices(buffer, tokens, words, hit_idx),
            is_benign[word_ids[hit_idx]]
            & ~is_name_calling(buffer, tokens, words, hit_idx),
            tokens.counts,
        )

    def strengths(
        self, hits: _TermHits, discount: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each hit's probability, excluding its own document's evidence (``discount``)."""
        is_exact = hits.edits == 0
        term_probs = sigmoid(self.odds[hits.terms, 0] - discount * is_exact)
        spelling_log_odds = (
            self.odds[hits.terms, hits.edits] + _BENIGN_LOG_ODDS * hits.ordinary
        )
        return term_probs * np.where(is_exact, 1, sigmoid(spelling_log_odds - discount))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` deduplicated texts with ``labels`` (``doc_id, label``).

    The lexicon contains the lower-case ``seed_terms`` and every credible learned term; a trailing
    ``*`` matches any suffix. Each task holds the full lexicon, so learning more than ``max_terms``
    terms raises an error. Null labels are ignored; with no labels, the model uses only the seeds
    and prior weights. Common words are computed over all of ``docs``, regardless of labels.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    examples = examples.withColumn("text", F.make_valid_utf8("text")).checkpoint()
    examples = _drop_near_duplicates(examples)
    log_odds, evidence = _estimate_term_log_odds(examples, seed_terms, max_terms)
    terms = sorted(log_odds, key=lambda term: (-log_odds[term], term))
    trie = Trie(
        terms, [max_edit_distance(term) * (log_odds[term] > 0) for term in terms]
    )
    spelling_priors = np.tile(_MISSPELLING_LOG_ODDS, (len(terms), 1))
    common_words = _find_common_words(docs, terms, trie, max_terms)
    model = ToxicityModel(
        terms, trie, spelling_priors, _PRIOR_WEIGHTS, PRIOR_CUE_WEIGHTS, common_words
    )
    model.odds[:] += _count_spelling_documents(examples, model) @ evidence
    model.odds[:, 0] = [log_odds[term] for term in terms]

    # Leave-one-out: exclude each example's own evidence so it is scored like an unseen document.
    def compute_hit_totals(texts: pa.Array, batch_labels: pa.Array) -> dict:
        hits = model.hits(texts)
        own_evidence = (
            evidence[vector(batch_labels)[hits.rows]] * IS_UNQUOTED[hits.contexts]
        )
        totals = _HitTotals.of(hits, model.strengths(hits, own_evidence))
        sums = to_arrow({"context": totals.contexts, "strength": totals.strengths})
        return {
            "length": totals.lengths,
            "sums": _group_by_text(sums, totals.rows, len(texts)),
        }

    totals_col = text_udf(compute_hit_totals, _HIT_TOTALS_SCHEMA, _SLICE_BYTES)(
        "text", "label"
    ).alias("amounts")
    totals_df = examples.select("version", "label", totals_col).select(
        "version", "label", "amounts.*"
    )
    table = totals_df.toArrow().sort_by(
        [("version", "ascending"), ("label", "ascending")]
    )
    sums = combine_chunks(table["sums"])
    columns = sums.value_parent_indices(), *sums.flatten().flatten(), table["length"]
    weights, cue_weights = _fit_weights(
        _HitTotals(*map(vector, columns)), vector(table["label"])
    )
    return replace(model, weights=weights, cue_weights=cue_weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, a ``toxic`` flag and a ``toxic_hits`` array.

    Each hit has its word position, the word, the matched term, their edit distance, and the
    probability that its context is abusive. Texts are scored in full; null or empty texts have
    no hits.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_toxicity(texts: pa.Array) -> dict:
        local_model = broadcast_model.value
        hits = local_model.hits(texts)
        strengths = local_model.strengths(hits)
        terms = pa.array(local_model.terms, pa.string()).take(hits.terms)
        fields = dict(place=hits.places, word=hits.words, term=terms, edits=hits.edits)
        reported_idx = np.flatnonzero(strengths >= 0.25)
        hit_structs = to_arrow(
            fields
            | {"abuse": abuse_probabilities(local_model.cue_weights)[hits.contexts]}
        )
        log_odds, _ = _HitTotals.of(hits, strengths).log_odds(
            local_model.weights, local_model.cue_weights
        )
        hits_by_text = _group_by_text(
            hit_structs.take(reported_idx), hits.rows[reported_idx], len(texts)
        )
        return {"score": sigmoid(log_odds), "hits": hits_by_text}

    def build_output_columns(result: Column) -> dict[str, Column]:
        score = result["score"]
        return {
            "toxicity": score,
            "toxic": score >= cutoff,
            "toxic_hits": result["hits"],
        }

    toxicity_udf = text_udf(
        compute_toxicity, f"score double, hits array<{_HIT_TYPE}>", _SLICE_BYTES
    )
    return with_derived_columns(
        docs, toxicity_udf(F.make_valid_utf8(text_or_empty())), build_output_columns
    )


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: zero for short terms, where most edits form other words."""
    return min((len(term.removesuffix(SUFFIX_WILDCARD)) - 1) // 4, MAX_EDITS)


def _is_likely_benign(word: str, term: str) -> bool:
    return len(term) <= _SHORT_TERM_LENGTH and _is_unobfuscated(word, term)


def _is_unobfuscated(word: str, term: str) -> bool:
    """Return whether ``word`` is alphabetic and differs from ``term`` beyond letter repetition."""
    is_elongated = [key for key, _ in groupby(word)] == [
        key for key, _ in groupby(term)
    ]
    return word.isalpha() and not is_elongated


def _group_by_text(values: pa.Array, rows: np.ndarray, num_texts: int) -> pa.Array:
    """Group ``values`` into one list per text. The values must be sorted by ``rows``."""
    offsets = rows.searchsorted(np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _tokenize_words(texts: pa.Array) -> tuple[Texts, Tokens, pa.DictionaryArray]:
    buffer = Texts.of(pc.utf8_lower(texts))
    tokens = buffer.terms(inner=OBFUSCATION_CHARS)
    return buffer, tokens, tokens.strings().dictionary_encode()


def _find_common_words(
    docs: DataFrame, terms: list[str], trie: Trie, max_words: int
) -> frozenset[str]:
    """Find unobfuscated fuzzy matches that occur in more distinct contexts than their term.

    A context is the (previous word, next word) pair, so duplicate texts add none. Fuzzy matches
    used for name-calling are not counted. Each word needs at least ``1 / max_words`` of all
    fuzzy-match contexts, which bounds the result size.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            buffer, tokens, words = _tokenize_words(batch["text"])
            word_ids, (term_ids, edits) = vector(words.indices), trie.nearest(
                words.dictionary
            )
            hit_idx = np.flatnonzero((term_ids >= 0)[word_ids])
            is_targeted = is_name_calling(buffer, tokens, words, hit_idx)
            hit_idx = hit_idx[~is_targeted | (edits[word_ids[hit_idx]] == 0)]
            rows = tokens.offsets.searchsorted(hit_idx, "right") - 1
            bounds = tokens.offsets[rows], tokens.offsets[rows + 1] - 1
            word_columns = {
                name: words.dictionary.take(word_ids[(hit_idx + shift).clip(*bounds)])
                for name, shift in (("before", -1), ("word", 0), ("after", 1))
            }
            yield to_batch(
                **word_columns,
                term=term_ids[word_ids[hit_idx]],
                edits=edits[word_ids[hit_idx]],
            )

    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    occurrences = texts.mapInArrow(
        extract_occurrences,
        "before string, word string, after string, term long, edits long",
    )
    context_counts = (
        occurrences.distinct().groupBy("word", "term", "edits").count().checkpoint()
    )
    exact_counts = (
        context_counts.where("edits = 0")
        .groupBy("term")
        .agg(F.sum("count").alias("proper"))
    )
    fuzzy_counts = context_counts.where("edits > 0")
    min_contexts = max(
        MIN_DISTINCT_CONTEXTS,
        (fuzzy_counts.agg(F.sum("count")).first()[0] or 0) / max_words,
    )
    frequent_words = fuzzy_counts.where(F.col("count") >= min_contexts).join(
        exact_counts, "term", "left"
    )
    candidates = (
        frequent_words.where("count > coalesce(proper, 0)")
        .select("word", "term")
        .collect()
    )
    return frozenset(
        word for word, term_id in candidates if _is_unobfuscated(word, terms[term_id])
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep examples that have the lowest ``version`` per label for most of their MinHash values.

    Otherwise, every word of a toxic text with many near-duplicates would be learned as a term.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(count_shingles(texts, width=3), _SKETCH_SIZE)
        return to_list_array(pa.array(signatures.ravel()), len(texts))

    minhash_col = F.explode(text_udf(compute_minhashes, "array<long>")("text"))
    min_versions = (
        examples.select("version", "label", minhash_col)
        .groupBy("label", "col")
        .min("version")
    )
    votes = min_versions.groupBy(
        "label", F.col("min(version)").alias("version")
    ).count()
    representatives = votes.where(F.col("count") > _SKETCH_SIZE / 2).checkpoint()
    return examples.join(
        F.broadcast(representatives), ["version", "label"], "left_semi"
    )


def _estimate_term_log_odds(
    examples: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> tuple[dict[str, float], np.ndarray]:
    """Return the log odds of seed and learned terms, and the log-likelihood ratio of each label."""
    batch_counts = examples.mapInArrow(
        _count_word_documents, "word string, clean long, toxic long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    word_counts = batch_counts.groupBy("word").agg(*sum_exprs).checkpoint()
    vocab_size, clean_total, toxic_total = (
        word_counts.agg(F.count("*"), *sum_exprs).fillna(0).first()
    )
    base_rate = min((toxic_total + 1) / (clean_total + toxic_total + 2), _TOXIC_SHARE)
    evidence = [
        math.log((1 - _TOXIC_SHARE) / (1 - base_rate)),
        math.log(_TOXIC_SHARE / base_rate),
    ]

    word_counts = word_counts.unionByName(_aggregate_by_stem(word_counts))
    is_seed = F.col("word").isin(list(seed_terms))
    default_prior = math.log(_EXPECTED_TERMS / (vocab_size + 100 * _EXPECTED_TERMS))
    prior = F.when(is_seed, _SEED_LOG_ODDS).otherwise(default_prior)
    scored = word_counts.withColumn(
        "odds",
        prior + word_counts.clean * evidence[0] + word_counts.toxic * evidence[1],
    )
    # Keep borderline words, since they would qualify as terms with one fewer clean document.
    is_credible = (F.col("odds") > evidence[0] - 1) & (
        F.col("toxic") >= _MIN_TOXIC_DOCUMENTS
    )
    candidates = scored.where(is_seed | is_credible).select("word", "odds").checkpoint()
    non_redundant = candidates.where(~is_seed).join(
        _find_redundant_terms(candidates), "word", "left_anti"
    )
    learned = collect_bounded(non_redundant, max_terms, "learned terms").to_pydict()
    seed_log_odds = dict.fromkeys(seed_terms, _SEED_LOG_ODDS) | dict(
        candidates.where(is_seed).collect()
    )
    return seed_log_odds | dict(zip(learned["word"], learned["odds"])), np.array(
        evidence
    )


def _find_redundant_terms(terms: DataFrame) -> DataFrame:
    """Return each ``word`` already covered by a wildcard stem with higher log odds."""
    stems = terms.where(F.col("word").endswith(SUFFIX_WILDCARD)).toDF(
        "stem", "stem_odds"
    )
    stem_exprs = (
        F.concat(F.left("word", F.lit(n)), F.lit(SUFFIX_WILDCARD)) for n in STEM_LENGTHS
    )
    joined = terms.withColumn("stem", F.explode(F.array(*stem_exprs))).join(
        stems, "stem"
    )
    return joined.where("stem_odds > odds").select("word")


def _aggregate_by_stem(word_counts: DataFrame) -> DataFrame:
    """Sum document counts for each group of words sharing a prefix, keyed by its longest stem.

    The highest toxic count in each group is excluded; otherwise every prefix of a term would
    qualify as a stem.
    """
    prefixes = F.array_distinct(
        F.array(*(F.left("word", F.lit(n)) for n in STEM_LENGTHS))
    )
    # Map-side partial aggregation prevents a very common prefix from becoming a hot key.
    exploded = word_counts.withColumn("stem", F.explode(prefixes))
    stem_counts = exploded.groupBy("stem").agg(
        F.sum("clean").alias("clean"),
        (F.sum("toxic") - F.max("toxic")).alias("toxic"),
        F.bit_xor(F.xxhash64("word")).alias("family"),
    )
    supported_stems = stem_counts.where(F.col("toxic") >= _MIN_TOXIC_DOCUMENTS)
    longest_stem = F.concat(F.max("stem"), F.lit(SUFFIX_WILDCARD)).alias("word")
    return (
        supported_stems.groupBy("family", "clean", "toxic")
        .agg(longest_stem)
        .drop("family")
    )


def _count_word_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each word, ignoring quoted occurrences."""
    for batch in split_text_batches(batches, _SLICE_BYTES):
        buffer, tokens, words = _tokenize_words(batch["text"])
        is_unquoted = ~is_quoted(buffer, tokens, np.arange(len(words)))
        row_word_keys = vector(
            pc.unique((tokens.rows() << 32 | vector(words.indices))[is_unquoted])
        )
        bins = (
            2 * (row_word_keys & 0xFFFFFFFF)
            + vector(batch["label"])[row_word_keys >> 32]
        )
        counts = np.bincount(bins, minlength=2 * len(words.dictionary))
        yield to_batch(word=words.dictionary, clean=counts[::2], toxic=counts[1::2])


def _count_spelling_documents(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Count the examples with an unquoted hit, by term, edit distance and label."""
    shape = (*model.odds.shape, 2)

    def extract_hit_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            hits = model.hits(batch["text"])
            cells = (hits.terms * shape[1] + hits.edits) * 2 + vector(batch["label"])[
                hits.rows
            ]
            row_cell_keys = (hits.rows << 32 | cells)[IS_UNQUOTED[hits.contexts]]
            yield to_batch(cell=np.unique(row_cell_keys) & 0xFFFFFFFF)

    cell_counts = (
        examples.mapInArrow(extract_hit_cells, "cell long")
        .groupBy("cell")
        .count()
        .toArrow()
    )
    doc_counts = np.zeros(shape)
    doc_counts.put(vector(cell_counts["cell"]), vector(cell_counts["count"]))
    return doc_counts


def _fit_weights(totals: _HitTotals, labels: np.ndarray) -> list[np.ndarray]:
    """Fit MAP feature and cue weights with a unit-variance Gaussian prior centred on the defaults.

    Each step uses the upper bound on the logistic curvature (Böhning and Lindsay 1988).
    """
    prior = np.append(_PRIOR_WEIGHTS, PRIOR_CUE_WEIGHTS)
    params = prior.copy()
    split_at = [len(_PRIOR_WEIGHTS)]
    for _ in range(1000):
        log_odds, jacobian = totals.log_odds(*np.split(params, split_at))
        gradient = jacobian @ (sigmoid(log_odds) - labels) + params - prior
        params -= np.linalg.solve(
            jacobian @ jacobian.T / 4 + np.eye(len(params)), gradient
        )
    return np.split(params, split_at)
