"""Assign people to populations by genotype likelihood under each population's allele frequencies.

The model is naive Bayes. To avoid overfitting small populations, each population's allele frequency
is shrunk towards the pooled frequency, as implied by drift from a common ancestor (Balding and
Nichols 1995). Training only aggregates counts, so samples are held out by subtracting theirs.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, vector
from genoloom.functions.calls import MISSING, to_call_matrix, calls_to_dosages
from genoloom.functions.text import label
from genoloom.model import Study
from genoloom.operators.cohort_qc import People
from genoloom.operators.matrix import matrix_sum

NUM_FOLDS = 5

# Number of per-label models sent to the tasks at a time.
LABELS_PER_BLOCK = 64

# Weight of the pooled frequency as an allele pseudocount, which suits an Fst of about 0.05.
PRIOR_ALLELES = 20


def _log_allele_frequencies(
    a1_counts: np.ndarray, n_alleles: np.ndarray, pooled_freq: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    p = (a1_counts + PRIOR_ALLELES * pooled_freq) / (n_alleles + PRIOR_ALLELES)
    return np.log(p), np.log1p(-p)


def _allele_counts(calls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each allele per call; both are zero for a missing call."""
    dosages = calls_to_dosages(calls)
    return dosages.astype(np.float64), (2 * (calls != MISSING) - dosages).astype(
        np.float64
    )


def _predict_label(
    scores: np.ndarray, class_sizes: np.ndarray, labels: pa.Array
) -> dict[str, object]:
    """Return the most probable label and its probability, given log likelihoods and class sizes."""
    has_training_data = class_sizes.any(axis=1)
    if not has_training_data.any():
        return {
            "predicted": pa.nulls(len(scores), pa.string()),
            "confidence": np.zeros(len(scores)),
        }
    with np.errstate(divide="ignore"):
        log_posterior = scores + np.log(
            np.where(has_training_data[:, None], class_sizes, 1)
        )
    odds = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
    best_idx = pa.array(log_posterior.argmax(axis=1), mask=~has_training_data)
    return {
        "predicted": labels.take(best_idx),
        "confidence": has_training_data / odds.sum(axis=1),
    }


def assign_populations(study: Study) -> DataFrame:
    """Return a merged study's samples with ``predicted`` and ``confidence``, trained on ``pop``.

    Labelled samples get leave-one-out predictions.
    """
    width = study.width
    labels, membership = study.samples.groups("pop")
    sample_idx, pop_idx = np.nonzero(membership)

    def compute_log_likelihoods(batch: pa.RecordBatch) -> np.ndarray:
        a1_counts, a2_counts = _allele_counts(to_call_matrix(batch["calls"], width))
        n_alleles = a1_counts + a2_counts
        pooled_freq = (a1_counts.sum(axis=1, keepdims=True) + 1) / (
            n_alleles.sum(axis=1, keepdims=True) + 2
        )
        pop_a1_counts = a1_counts @ membership
        pop_totals = n_alleles @ membership
        log_p, log_q = _log_allele_frequencies(pop_a1_counts, pop_totals, pooled_freq)
        scores = a1_counts.T @ log_p + a2_counts.T @ log_q
        a1_counts = a1_counts[:, sample_idx]
        a2_counts = a2_counts[:, sample_idx]
        n_alleles = n_alleles[:, sample_idx]
        log_p, log_q = _log_allele_frequencies(
            pop_a1_counts[:, pop_idx] - a1_counts,
            pop_totals[:, pop_idx] - n_alleles,
            pooled_freq,
        )
        scores[sample_idx, pop_idx] = (a1_counts * log_p + a2_counts * log_q).sum(
            axis=0
        )
        return scores

    scores = matrix_sum(
        study.variants.select("calls"),
        8 * width,
        compute_log_likelihoods,
        membership.shape,
    )
    return study.samples.having(
        **_predict_label(scores, membership.sum(axis=0) - membership, labels)
    ).frame()


def predict_ancestry(people: People, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each person's ``fold``, ``known`` label and out-of-fold ``predicted`` label.

    ``doubtful`` flags people whose known and predicted labels differ. Labels are free text and may
    have high cardinality, so they are modelled in blocks, with a running best prediction per person.
    """
    fold = F.expr(f"int(pmod(person_id, {n_folds})) as fold")
    people_df = people.rows.select(
        "person_id", fold, label("ancestry").alias("known"), "calls"
    )
    labelled_df = people_df.where("known is not null")
    pooled_df = labelled_df.withColumn("known", F.lit(""))
    a1_counts, a2_counts, _ = _training_counts(
        pooled_df, pa.array([""]), people.markers, n_folds
    )
    pooled_freq = (a1_counts + 1) / (a1_counts + a2_counts + 2)

    label_rows = (
        labelled_df.select("known").distinct().orderBy("known").toLocalIterator()
    )
    initial_prediction = (
        "struct(string(null) as label, double('-inf') as best, double('-inf') as total)"
    )
    predictions_df = people_df.withColumn("guess", F.expr(initial_prediction))
    for block_idx, block in enumerate(
        batched((row.known for row in label_rows), LABELS_PER_BLOCK)
    ):
        block_df = labelled_df.where(F.col("known").isin(*block))
        labels = pa.array(block)
        counts = _training_counts(block_df, labels, people.markers, n_folds)
        predictions_df = predictions_df.checkpoint() if block_idx else predictions_df
        predictions_df = predictions_df.withColumn(
            "guess", _update_best_prediction(labels, counts, pooled_freq)
        )
    return predictions_df.selectExpr(
        "person_id",
        "fold",
        "known",
        "guess.label as predicted",
        "if(guess.label is null, 0, exp(guess.best - guess.total)) as confidence",
        "coalesce(known != guess.label, false) as doubtful",
    )


def _training_counts(
    df: DataFrame, labels: pa.Array, n_markers: int, n_folds: int
) -> list[np.ndarray]:
    """Return out-of-fold counts of each allele and of people, by fold and label."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        group_idx = vector(batch["fold"]) * len(labels) + vector(
            pc.index_in(batch["known"], labels)
        )
        allele_counts = _allele_counts(to_call_matrix(batch["calls"], n_markers))
        features = np.hstack([*allele_counts, np.ones((len(batch), 1))])
        return (np.arange(n_folds * len(labels))[:, None] == group_idx) @ features

    fold_counts = matrix_sum(
        df, 4 * n_markers, count_batch, (n_folds, len(labels), 2 * n_markers + 1)
    )
    return np.split(
        fold_counts.sum(axis=0) - fold_counts, [n_markers, 2 * n_markers], axis=2
    )


def _update_best_prediction(
    labels: pa.Array, counts: list[np.ndarray], pooled_freq: np.ndarray
) -> Column:
    """Update ``guess`` (best label, its log posterior, log normaliser) with a block of labels."""
    (a1_counts, a2_counts, class_sizes), n_markers = counts, pooled_freq.shape[-1]
    weights = np.concatenate(
        _log_allele_frequencies(a1_counts, a1_counts + a2_counts, pooled_freq), axis=2
    )
    with np.errstate(divide="ignore"):
        log_priors = np.log(class_sizes[:, :, 0])

    def predict(
        calls: pa.Array, folds: pa.Array, previous: pa.StructArray
    ) -> dict[str, object]:
        features = np.hstack(_allele_counts(to_call_matrix(calls, n_markers)))
        fold_ids = vector(folds)
        scores = log_priors[fold_ids]
        for fold, fold_weights in enumerate(weights):
            scores[fold_ids == fold] += features[fold_ids == fold] @ fold_weights.T
        best_label, best_score, log_total = previous.flatten()
        is_better = scores.max(axis=1) > vector(best_score)
        return {
            "label": pc.if_else(
                is_better, labels.take(scores.argmax(axis=1)), best_label
            ),
            "best": np.maximum(scores.max(axis=1), vector(best_score)),
            "total": np.logaddexp(
                np.logaddexp.reduce(scores, axis=1), vector(log_total)
            ),
        }

    schema = "label string, best double, total double"
    return batch_udf(predict, schema, 2 * n_markers)("calls", "fold", "guess")
