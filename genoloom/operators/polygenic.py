"""Cross-validated polygenic scores: each sample is scored with weights trained on other folds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions import triples
from genoloom.functions.batches import vector
from genoloom.functions.distributions import round_p_value
from genoloom.model import Imputed
from genoloom.operators.association import scan_models
from genoloom.operators.matrix import sample_sums
from genoloom.operators.null_model import Design, NullModel
from genoloom.operators.windows import WINDOW_KEY, Genome
from genoloom.runtime import run_concurrently

NUM_FOLDS = 5
MAX_P_VALUE = 0.0001


@dataclass(frozen=True, eq=False)
class PolygenicScores:
    """Per-fold site ``weights`` and per-sample ``scores`` (``sample_key, fold, n_sites, score``)."""

    weights: DataFrame
    scores: DataFrame


def cross_validated_scores(
    imputed: Imputed,
    design: Design,
    genome: Genome,
    n_folds: int = NUM_FOLDS,
    max_p: float = MAX_P_VALUE,
) -> PolygenicScores:
    """Score each held-out fold using each window's most significant site in the training folds.

    One pass tests the records for all folds; a second reads only the few selected records.
    """
    width, slots = imputed.width, design.slots
    fold_ids = np.arange(len(slots), dtype=np.int32) % n_folds

    def sum_weighted_dosages(batch: pa.RecordBatch) -> list[np.ndarray]:
        non_missing, dosage, _ = triples.dosage_moments(
            triples.to_probability_matrices(batch["probs"], width, slots)
        )
        held_out = vector(batch["fold"])[:, None] == fold_ids
        training_mean = (dosage * ~held_out).sum(axis=1) / (
            non_missing & ~held_out
        ).sum(axis=1)
        dosage = np.where(non_missing, dosage, training_mean[:, None])
        return [held_out.sum(axis=0), vector(batch["beta"]) @ (dosage * held_out)]

    def fit_excluding_fold(fold: int) -> NullModel:
        return design.subset(fold_ids != fold).fit()

    models = dict(
        enumerate(
            run_concurrently(
                *(partial(fit_excluding_fold, fold) for fold in range(n_folds))
            )
        )
    )
    site_columns = [*imputed.identity, "pos", "rsid", "allele_b", "beta", "p_value"]
    test_results = scan_models(
        imputed, models, "fold", "chr", "pos", "rsid", "allele_b"
    )
    lead_site = F.min_by(
        F.struct(*site_columns), F.struct(round_p_value("p_value"), "site_key")
    )
    weights = (
        genome.place(test_results.where(F.col("p_value") < max_p))
        .groupBy("fold", *WINDOW_KEY)
        .agg(lead_site.alias("site"))
        .select("fold", *WINDOW_KEY, "site.*")
        .checkpoint()
    )
    weights_by_site = weights.groupBy(imputed.identity).agg(
        F.expr("collect_list(struct(fold, beta)) as uses")
    )
    weighted_records = imputed.records_of(weights_by_site).selectExpr(
        "probs", "inline(uses)"
    )
    samples = imputed.samples.keep(np.isin(np.arange(width), slots)).having(
        fold=fold_ids
    )
    scores = sample_sums(
        weighted_records,
        samples,
        sum_weighted_dosages,
        n_sites="bigint",
        score="double",
    )
    return PolygenicScores(
        weights, scores.select("sample_key", "fold", "n_sites", "score")
    )
