"""Missingness, allele frequency and Hardy-Weinberg equilibrium (HWE) of each variant.

All calls for a variant are stored in one row, so these operations need no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, evaluate_once, safe_divide, vector
from genoloom.functions.calls import (
    MISSING,
    a1_frequency,
    to_call_matrix,
    count_true_per_row,
    genotype_counts,
    minor_allele_frequency,
    packed,
    recode_calls,
)
from genoloom.functions.equilibrium import hwe_exact_p_values
from genoloom.functions.genome import CHR_MT, CHR_X, CHR_Y
from genoloom.model import FEMALE, VARIANT_COLUMNS, SampleIndex, Study

_FREQUENCY_SCHEMA = (
    "n_miss bigint, f_miss double, nchrobs bigint, a1_freq double, maf double"
)
_HWE_SCHEMA = (
    "n0 bigint, n1 bigint, n2 bigint, o_het double, e_het double, p_value double"
)


def statistics(
    samples: SampleIndex,
    sample_mask: np.ndarray | None = None,
    equilibrium: bool = True,
) -> Column:
    """Return a struct column of variant statistics over ``sample_mask`` (default: all samples).

    Missingness uses all selected samples. Allele frequency and HWE use founders only, since
    children inherit their parents' alleles. HWE requires diploid calls, so it uses only females on
    X and no samples on Y and MT.
    """
    width = len(samples)
    sample_mask = samples.everyone if sample_mask is None else sample_mask
    founders = sample_mask & samples.founders
    females = founders & (samples["sex"] == FEMALE)

    def variant_statistics(
        packed_calls: pa.Array, chromosomes: pa.Array
    ) -> dict[str, np.ndarray]:
        calls = to_call_matrix(packed_calls, width)
        n_miss = count_true_per_row((calls == MISSING) & sample_mask)
        counts = np.array(genotype_counts(calls, founders))
        result = {
            "n_miss": n_miss,
            "f_miss": safe_divide(n_miss, sample_mask.sum()),
            "nchrobs": 2 * counts.sum(axis=0),
            "a1_freq": a1_frequency(counts),
            "maf": minor_allele_frequency(counts),
        }
        if not equilibrium:
            return result
        on_x = vector(chromosomes) == CHR_X
        counts[:, on_x] = genotype_counts(calls[on_x], females)
        counts[:, np.isin(vector(chromosomes), (CHR_Y, CHR_MT))] = 0
        return result | _hwe_statistics(*counts)

    schema = f"{_FREQUENCY_SCHEMA}, {_HWE_SCHEMA}" if equilibrium else _FREQUENCY_SCHEMA
    return batch_udf(variant_statistics, schema, width)("calls", "chr")


def _hwe_statistics(
    n0: np.ndarray, n1: np.ndarray, n2: np.ndarray
) -> dict[str, np.ndarray]:
    p = a1_frequency((n0, n1, n2))
    return {
        "n0": n0,
        "n1": n1,
        "n2": n2,
        "o_het": safe_divide(n1, n0 + n1 + n2),
        "e_het": 2 * p * (1 - p),
        "p_value": hwe_exact_p_values(n0, n1, n2),
    }


def with_statistics(
    study: Study, sample_mask: np.ndarray | None = None, equilibrium: bool = True
) -> DataFrame:
    """Return the variants with :func:`statistics` fields and the selected samples' packed calls."""
    stats = statistics(study.samples, sample_mask, equilibrium)
    calls = packed(study.width, sample_mask)
    stats_df = study.variants.withColumns({"stats": stats, "calls": calls})
    return stats_df.withColumn("stats", evaluate_once(F.col("stats"))).select(
        *VARIANT_COLUMNS, "stats.*"
    )


def with_minor_allele(study: Study) -> DataFrame:
    """Return the variants with allele frequencies, ``minor_allele`` and ``major_allele``."""
    return with_statistics(study, equilibrium=False).selectExpr(
        "*",
        "coalesce(a1_freq > 0.5, false) as swapped",
        "if(swapped, a2, a1) as minor_allele",
        "if(swapped, a1, a2) as major_allele",
    )


def recode_minor_allele_as_a1(study: Study) -> Study:
    """Recode so that ``a1`` is the founders' minor allele; ``swapped`` flags changed variants."""
    recoded_df = with_minor_allele(study).withColumns(
        {
            "a1": F.col("minor_allele"),
            "a2": F.col("major_allele"),
            "calls": recode_calls(study.width, "swapped"),
        }
    )
    return study.with_variants(recoded_df.select(*VARIANT_COLUMNS, "swapped"))


def statistics_by_group(
    study: Study, groups: Mapping[str, np.ndarray], group_column: str
) -> DataFrame:
    """Return one row of statistics per variant and sample group, in one pass over the calls."""
    pairs = (
        (F.lit(group), statistics(study.samples, mask))
        for group, mask in groups.items()
    )
    stacked = F.stack(
        F.lit(len(groups)), *(column for pair in pairs for column in pair)
    )
    metadata_columns = [
        column for column in study.variants.columns if column != "calls"
    ]
    long_df = study.variants.select(
        *metadata_columns, stacked.alias(group_column, "stats")
    )
    return long_df.select(*metadata_columns, group_column, "stats.*")


def hwe_by_group(study: Study, groups: Mapping[str, np.ndarray]) -> DataFrame:
    """Run :func:`statistics_by_group` with the group as ``test`` and genotype counts as ``geno``."""
    return statistics_by_group(study, groups, "test").selectExpr(
        "*", "concat_ws('/', n2, n1, n0) as geno"
    )
