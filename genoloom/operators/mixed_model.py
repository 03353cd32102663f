"""Linear mixed model for association scans that include related samples (Yang et al. 2014).

The trait covariance is proportional to ``h K + (1 - h) I``, where K is the leave-one-chromosome-out
(LOCO) genetic relationship matrix (GRM). Excluding the tested autosome avoids proximal
contamination. A single pass over the variants computes each chromosome's contribution to K, split
into row bands. One eigendecomposition per chromosome is then reused to estimate ``h`` and to test
all of its sites.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    concat_bytes,
    binary_to_numeric_matrix,
    max_rows_for_cells,
    group_sorted_batches,
    slice_batches,
    spans,
    to_table,
    vector,
)
from genoloom.functions.calls import to_call_matrix, standardise_calls
from genoloom.functions.distributions import chi_square_sf
from genoloom.functions.genome import AUTOSOMES, IS_AUTOSOME
from genoloom.model import Imputed, Study
from genoloom.operators.association import MIN_INFORMATION, analysis_dosages
from genoloom.operators.keyed import group_round_robin
from genoloom.operators.matrix import sum_packed_by_key, sum_partition_terms
from genoloom.operators.null_model import NullModel
from genoloom.operators.ordering import sort_globally
from genoloom.operators.variant_stats import with_statistics
from genoloom.runtime import create_local_df, new_scratch_dir

HERITABILITIES = np.arange(100) / 100

# Each chromosome's task decomposes a samples-by-samples matrix, so larger studies are rejected.
MAX_RELATED_SAMPLES = 8192

_LIKELIHOOD_TOLERANCE = 1e-9
_CELLS_PER_BAND = 1 << 16
_BANDS_SCHEMA = "chr int, band int, cells binary"
_COMPONENTS_SCHEMA = "chr int, heritability double, variance double"


@dataclass(frozen=True, eq=False)
class MixedModel:
    """A linear mixed model fitted per autosome.

    Attributes:
        fixed: the fixed-effects null model.
        components: ``heritability`` and ``variance`` per autosome; null if no fit was possible.
        folder: directory with one whitening matrix per autosome. Each maps a vector to its
            decorrelated generalised least-squares residuals.
    """

    fixed: NullModel
    components: DataFrame
    folder: str


def fit_mixed_model(study: Study, null_model: NullModel) -> MixedModel:
    """Fit by restricted maximum likelihood over ``HERITABILITIES``; ties go to the lowest value."""
    spark = study.samples.spark
    n_samples = len(null_model.slots)
    if n_samples > MAX_RELATED_SAMPLES:
        raise InputError(
            f"beyond {MAX_RELATED_SAMPLES:,} samples, use whole-genome regression"
        )
    whitening_dir = storage.qualify_path(new_scratch_dir(spark, "whitening"))
    if null_model.obstacle:
        return MixedModel(
            null_model,
            create_local_df(spark, zip(AUTOSOMES), _COMPONENTS_SCHEMA),
            whitening_dir,
        )

    def fit_chromosome(bands: pa.Table) -> pa.Table:
        grm = np.frombuffer(concat_bytes(bands.sort_by("band")["cells"]))
        heritability, variance, whitening = _fit_reml(
            grm.reshape(n_samples, n_samples), null_model
        )
        storage.write_bytes(f"{whitening_dir}/{bands['chr'][0]}", whitening.tobytes())
        estimates = {
            "heritability": np.array([heritability]),
            "variance": np.array([variance]),
        }
        return to_table(chr=bands["chr"][:1], **estimates)

    by_chromosome = group_round_robin(
        _loco_relationship_matrices(study, null_model.slots),
        "chr",
        tasks=len(AUTOSOMES),
    )
    return MixedModel(
        null_model,
        by_chromosome.applyInArrow(fit_chromosome, _COMPONENTS_SCHEMA).checkpoint(),
        whitening_dir,
    )


def _loco_relationship_matrices(study: Study, slots: np.ndarray) -> DataFrame:
    """Compute the LOCO GRM for each autosome, in row bands.

    The last element of each band of intermediate sums is its variant count.
    """
    width, n_samples = study.width, len(slots)
    bands = list(spans(n_samples, max_rows_for_cells(_CELLS_PER_BAND, n_samples)))

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        calls = to_call_matrix(batch["calls"], width).take(slots, axis=1)
        z = standardise_calls(calls, vector(batch["a1_freq"])[:, None])
        return np.append(z.T @ z, len(z))

    def sum_by_chromosome(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (chromosome,), chr_batches in group_sorted_batches(batches, ["chr"]):
            total = sum_partition_terms(
                map(compute_cross_products, slice_batches(chr_batches, width, 1 << 24))
            )
            for band_index, rows in enumerate(bands):
                cells = np.append(
                    total[rows.start * n_samples : rows.stop * n_samples], total[-1]
                )
                keys = np.array([[chromosome], [band_index]], np.int32)
                yield pa.record_batch(
                    [*keys, to_binary_array(cells[None])], ["chr", "band", "cells"]
                )

    def compute_loco_band(
        key: tuple[pa.Scalar], _: pa.Table, band_sums: pa.Table
    ) -> pa.Table:
        rows = bands[key[0].as_py()]
        chr_sums = np.zeros((len(AUTOSOMES), (rows.stop - rows.start) * n_samples + 1))
        if len(band_sums):
            chr_sums[vector(band_sums["chr"]) - 1] = binary_to_numeric_matrix(
                band_sums["cells"]
            )
        loco_sums = chr_sums.sum(axis=0) - chr_sums
        means = to_binary_array(loco_sums[:, :-1] / loco_sums[:, -1:].clip(1))
        return to_table(
            chr=np.array(AUTOSOMES, np.int32),
            band=pa.repeat(key[0], len(chr_sums)),
            cells=means,
        )

    variants = with_statistics(study.where(IS_AUTOSOME), equilibrium=False).where(
        "maf > 0"
    )
    grm_variants = variants.select(
        "chr", "variant_key", "a1_freq", "calls"
    ).checkpoint()
    band_sums = sum_packed_by_key(
        sort_globally(grm_variants, ["chr", "variant_key"]).mapInArrow(
            sum_by_chromosome, _BANDS_SCHEMA
        ),
        "chr",
        "band",
    )
    all_bands = create_local_df(
        grm_variants.sparkSession, zip(range(len(bands))), "band int"
    ).groupBy("band")
    return all_bands.cogroup(band_sums.groupBy("band")).applyInArrow(
        compute_loco_band, _BANDS_SCHEMA
    )


def _fit_reml(
    grm: np.ndarray, null_model: NullModel
) -> tuple[float, float, np.ndarray]:
    """Return the REML heritability, variance and whitening matrix for a GRM.

    In the GRM's eigenbasis, the covariance is diagonal for every h (Lippert et al. 2011).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(grm)
    design = eigenvectors.T @ null_model.design()
    trait = eigenvectors.T @ null_model.residuals
    dof = len(trait) - design.shape[1]

    def fit_gls(heritability: float) -> tuple[float, float, np.ndarray, np.ndarray]:
        stddevs = np.sqrt(heritability * eigenvalues + 1 - heritability)
        q, r = np.linalg.qr(design / stddevs[:, None])
        residuals = trait / stddevs - q @ (q.T @ (trait / stddevs))
        variance = residuals @ residuals / dof
        half_log_det = np.log(stddevs).sum() + np.log(np.abs(r.diagonal())).sum()
        return -dof / 2 * np.log(variance) - half_log_det, variance, stddevs, q

    log_likelihoods = np.array(
        [fit_gls(heritability)[0] for heritability in HERITABILITIES]
    )
    best_heritability = HERITABILITIES[
        np.argmax(log_likelihoods >= log_likelihoods.max() - _LIKELIHOOD_TOLERANCE)
    ]
    _, variance, stddevs, q = fit_gls(best_heritability)
    eigenvectors /= stddevs
    return best_heritability, variance, eigenvectors - (eigenvectors @ q) @ q.T


def mixed_scan(imputed: Imputed, model: MixedModel, *columns: str) -> DataFrame:
    """Test each current autosomal record, adding ``columns`` and its chromosome's heritability."""
    width = imputed.width
    null_model = model.fixed
    whitening_dir = model.folder

    def compute_score_terms(
        chromosome: pa.Array, probs: pa.Array
    ) -> dict[str, np.ndarray]:
        chr_numbers = vector(chromosome)
        dosages = analysis_dosages(probs, width, null_model)
        information, score = np.zeros((2, len(chr_numbers)))
        for chr_number in () if null_model.obstacle else np.unique(chr_numbers):
            whitening = _load_matrix(
                f"{whitening_dir}/{chr_number}", len(null_model.slots)
            )
            mask = chr_numbers == chr_number
            whitened = dosages[mask] @ whitening
            information[mask], score[mask] = (whitened**2).sum(axis=1), whitened @ (
                null_model.residuals @ whitening
            )
        return {"information": information, "score": score}

    def compute_p_values(chi2: pa.Array) -> np.ndarray:
        return chi_square_sf(vector(chi2))

    # Sort each partition by chromosome so that a task loads each whitening matrix only once.
    sorted_imputed = Imputed(
        imputed.records.sortWithinPartitions("chr"), imputed.samples
    )
    sums = batch_udf(
        compute_score_terms, "information double, score double", 3 * width
    )("chr", "probs")
    site_scores = sorted_imputed.per_site(
        "chr", *columns, sums.alias("sums"), where=F.expr(IS_AUTOSOME)
    )
    effects = site_scores.join(F.broadcast(model.components), "chr").selectExpr(
        *("site_key", "chr", *columns, "heritability"),
        f"if(sums.information > {MIN_INFORMATION}, sums.information, null) as information",
        "sums.score / information as beta",
        "sqrt(variance / information) as se",
    )
    p_value = batch_udf(compute_p_values, "double")(F.expr("pow(beta / se, 2)"))
    return effects.drop("information").withColumn("p_value", p_value)


@lru_cache(1)
def _load_matrix(path: str, size: int) -> np.ndarray:
    return np.frombuffer(storage.read_bytes(path)).reshape(size, size)
