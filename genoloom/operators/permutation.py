"""Family-wise error rate control using the maximum statistic under permutations of the trait.

Implements the single-step max-T method (Westfall and Young 1993), which accounts for linkage
between sites. Residuals are permuted and the covariates regressed out again (Freedman and Lane
1983). Each site is reduced to a vector once. A block of permutations then takes one matrix product
per batch, and each task emits only its maxima.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_numeric_matrix,
    max_rows_for_cells,
    slice_batches,
    spans,
    to_batch,
    to_table,
    vector,
)
from genoloom.model import Imputed
from genoloom.operators.association import MIN_INFORMATION, analysis_dosages, score_test
from genoloom.operators.keyed import collect_sorted
from genoloom.operators.null_model import NullModel

NUM_PERMUTATIONS = 1000
FAMILYWISE_ERROR_RATE = 0.05

# Maximum number of permuted trait values per pass; these are sent to every task.
CELLS_PER_PASS = 1 << 24


class PermutationResult(NamedTuple):
    """Result of a max-T permutation test.

    Attributes:
        sites: ``site_key, statistic, adjusted_p, threshold`` for each tested site.
        maxima: the maximum statistic (``greatest``) for each ``permutation``.
    """

    sites: DataFrame
    maxima: DataFrame


def permutation_test(
    imputed: Imputed,
    model: NullModel,
    where: Column,
    n_permutations: int = NUM_PERMUTATIONS,
    alpha: float = FAMILYWISE_ERROR_RATE,
) -> PermutationResult:
    """Compute adjusted p-values for the current, testable records that match ``where``.

    The statistic is the sample count times the squared partial correlation. Permutation k orders
    the samples by the SHA-256 of "k:sample_key", so results are reproducible. ``threshold`` is the
    value that a fraction ``alpha`` of the permutation maxima meet or exceed.
    """
    if n_permutations < 1 or (model.weights != 1).any():
        raise InputError("a quantitative trait and at least one permutation are needed")
    spark = imputed.samples.spark
    width = imputed.width
    n_samples = len(model.slots)

    def compute_unit_residuals(probs: pa.Array) -> pa.Array:
        return to_binary_array(
            _unit_residuals(model, analysis_dosages(probs, width, model))
        )

    direction = batch_udf(compute_unit_residuals, "binary", 3 * width)("probs").alias(
        "direction"
    )
    test_results = imputed.per_site(
        direction, score_test(width, model)["p_value"].alias("p"), where=where
    )
    sites = (
        test_results.where("p is not null").select("site_key", "direction").checkpoint()
    )

    sample_residuals = to_table(
        sample_key=imputed.samples["sample_key"][model.slots], residual=model.residuals
    )
    maxima = np.zeros(n_permutations)
    for block in spans(
        0 if model.obstacle else n_permutations,
        max_rows_for_cells(CELLS_PER_PASS, n_samples),
    ):
        traits = _permute_residuals(
            spark.createDataFrame(sample_residuals), block
        ).reshape(-1, n_samples)
        maxima[block] = _max_statistics(sites, _unit_residuals(model, traits))
    sorted_maxima = np.sort(maxima)
    observed = _unit_residuals(model, model.residuals[None])[0]

    def compute_adjusted_p(packed: pa.Array) -> dict[str, np.ndarray]:
        statistic = n_samples * (binary_to_numeric_matrix(packed) @ observed) ** 2
        n_exceedances = n_permutations - sorted_maxima.searchsorted(statistic)
        return {
            "statistic": statistic,
            "adjusted_p": (1 + n_exceedances) / (1 + n_permutations),
        }

    result_col = batch_udf(
        compute_adjusted_p, "statistic double, adjusted_p double", n_samples
    )("direction")
    threshold = F.lit(
        float(sorted_maxima[-math.ceil(round(alpha * n_permutations, 9))])
    )
    adjusted_results = sites.withColumn("own", result_col).select(
        "site_key", "own.*", threshold.alias("threshold")
    )
    permutation_ids = np.arange(1, n_permutations + 1)
    return PermutationResult(
        adjusted_results,
        spark.createDataFrame(to_table(permutation=permutation_ids, greatest=maxima)),
    )


def _unit_residuals(model: NullModel, rows: np.ndarray) -> np.ndarray:
    """Regress out the covariates and scale each row to unit norm; negligible rows become zeros."""
    residuals = model.unexplained(rows)
    squared_norms = (residuals**2).sum(axis=1, keepdims=True)
    return residuals / np.sqrt(
        np.where(squared_norms > MIN_INFORMATION, squared_norms, np.inf)
    )


def _permute_residuals(people: DataFrame, block: slice) -> np.ndarray:
    """Return the permuted residuals for each permutation in ``block``, concatenated."""
    hashed_df = people.selectExpr(
        "residual",
        f"explode(sequence({block.start + 1}, {block.stop})) as permutation",
        "sample_key",
    ).selectExpr("*", "sha2(concat(permutation, ':', sample_key), 256) as draw")
    traits = hashed_df.groupBy("permutation").agg(
        collect_sorted("draw", "residual")["residual"]
    )
    return vector(traits.toArrow().sort_by("permutation")[1].combine_chunks().flatten())


def _max_statistics(sites: DataFrame, traits: np.ndarray) -> np.ndarray:
    n_traits, n_samples = traits.shape

    def compute_partition_maxima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_corr = np.zeros(n_traits)
        for batch in slice_batches(batches, n_traits):
            max_corr = np.maximum(
                max_corr,
                np.abs(binary_to_numeric_matrix(batch["direction"]) @ traits.T).max(
                    axis=0
                ),
            )
        yield to_batch(trait=np.arange(n_traits), correlation=max_corr)

    partition_maxima = sites.select("direction").mapInArrow(
        compute_partition_maxima, "trait bigint, correlation double"
    )
    collected = partition_maxima.groupBy("trait").max("correlation").toArrow()
    max_corr = np.zeros(n_traits)
    max_corr[vector(collected[0])] = vector(collected[1])
    return n_samples * max_corr**2
