"""Allele counts within each population of a panel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, to_list_array
from genoloom.functions.calls import to_allele_matrix, haplotypes_to_calls
from genoloom.model import Panel
from genoloom.runtime import create_local_df


def allele_counts_by_population(panel: Panel) -> DataFrame:
    """Return one row per site and known ``pop``, with its ``n_haps`` and ``a1_copies``."""
    n_haplotypes = panel.width
    labels, membership = panel.samples.groups("pop")

    def count_alleles(haps: pa.Array) -> pa.Array:
        counts = haplotypes_to_calls(
            to_allele_matrix(haps, n_haplotypes)
        ) @ membership.astype(np.float32)
        return to_list_array(pa.array(counts.astype(np.int64).ravel()), len(haps))

    population_rows = zip(
        range(len(labels)), labels.to_pylist(), (2 * membership.sum(axis=0)).tolist()
    )
    populations = create_local_df(
        panel.samples.spark, population_rows, "group int, pop string, n_haps bigint"
    )
    counts = F.posexplode(
        batch_udf(count_alleles, "array<bigint>", n_haplotypes)("haps")
    )
    counts_df = panel.sites.select("*", counts.alias("group", "a1_copies"))
    return counts_df.join(F.broadcast(populations), "group").drop("group", "haps")
