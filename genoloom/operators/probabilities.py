"""Summarise imputed genotype probabilities and convert them to hard calls."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions import triples
from genoloom.functions.batches import batch_udf, vector
from genoloom.functions.calls import (
    MISSING,
    to_call_matrix,
    count_true_per_row,
    flip_calls,
)
from genoloom.model import Imputed, Study
from genoloom.operators.alignment import with_array_variant
from genoloom.operators.curves import MAF_EDGES, maf_bin
from genoloom.operators.imputation import NOT_TYPED
from genoloom.operators.ordering import is_median_row, number_rows
from genoloom.runtime import create_local_df

CALL_THRESHOLD = 0.9
USABLE_INFO, GOOD_INFO = 0.4, 0.8


def site_summaries(imputed: Imputed, *columns: str) -> DataFrame:
    """Return ``site_key``, ``columns`` and the ``triples.summary`` fields per current record."""
    summaries = imputed.per_site(
        *columns, triples.summary(imputed.width).alias("summary")
    )
    return summaries.select("site_key", *columns, "summary.*")


def is_malformed(width: int) -> Column:
    """Return whether ``probs`` is null or does not have exactly three values per sample."""
    return F.expr(f"probs is null or size(probs) != {3 * width}")


def hard_calls(imputed: Imputed, threshold: float = CALL_THRESHOLD) -> Study:
    """Return a study of best-guess ``allele_b`` calls, using ``site_key`` as ``variant_key``."""
    calls = triples.to_hard_calls(imputed.width, threshold).alias("calls")
    variants = imputed.per_site(
        "chr", "rsid", "pos", "allele_a", "allele_b", calls
    ).selectExpr(
        "site_key as variant_key",
        "chr",
        "coalesce(rsid, '.') as rsid",
        "0d as cm",
        "pos",
        "allele_b as a1",
        "allele_a as a2",
        "calls",
    )
    return Study(variants, imputed.samples)


def concordance(called_study: Study, array_study: Study) -> DataFrame:
    """Compare two sets of calls on the same samples.

    Returns one row per variant in ``called_study``, with its key as ``site_key``. ``variant_key``,
    ``n_compared`` and ``n_discordant`` are null if no array variant matches on position and alleles.
    """
    width = called_study.width

    def compare_calls(
        packed_calls: pa.Array, packed_array_calls: pa.Array, swapped: pa.Array
    ) -> dict[str, np.ndarray]:
        left = to_call_matrix(packed_calls, width)
        right = flip_calls(to_call_matrix(packed_array_calls, width), vector(swapped))
        both_called = (left != MISSING) & (right != MISSING)
        return {
            "n_compared": count_true_per_row(both_called),
            "n_discordant": count_true_per_row(both_called & (left != right)),
        }

    sites = called_study.packed().variants.withColumnRenamed("variant_key", "site_key")
    array_calls = array_study.packed().variants.selectExpr(
        "variant_key", "calls as array_calls"
    )
    aligned_sites = with_array_variant(sites, array_study.variants, "a1", "a2")
    # Avoid skew: most imputed sites aren't on the array, and null join keys all go to one task.
    join_key = F.expr("coalesce(variant_key, site_key)")
    joined_df = aligned_sites.withColumn("probe", join_key).join(
        array_calls.withColumnRenamed("variant_key", "probe"), "probe", "left"
    )
    compare_udf = batch_udf(
        compare_calls, "n_compared bigint, n_discordant bigint", width
    )
    counts = compare_udf("calls", F.coalesce("array_calls", "calls"), "swapped")
    matched_counts = F.when(F.col("variant_key").isNotNull(), counts)
    return joined_df.withColumn("counts", matched_counts).select(
        "site_key", "calls", "variant_key", "counts.*"
    )


def info_by_frequency(imputed: Imputed) -> DataFrame:
    """Return counts, mean and exact median info per origin and MAF bin, including empty bins."""
    groups = list(product(("imputed", "typed"), range(1, len(MAF_EDGES) + 1)))
    rounded_df = site_summaries(imputed, "snp_id").selectExpr(
        "site_key",
        f"int(snp_id != '{NOT_TYPED}') as typed",
        "round(maf, 9) as maf",
        "round(info, 9) as info",
    )
    group_id = F.expr(f"typed * {len(MAF_EDGES)} - 1") + maf_bin()
    sites = rounded_df.dropna().select("site_key", "info", group_id.alias("group"))
    ranked = number_rows(sites, ["info", "site_key"], "rank", within="group")
    summaries = ranked.rows.groupBy("group").agg(
        F.expr("count(*) as n_sites"),
        F.expr(f"count_if(info >= {USABLE_INFO}d) as n_usable"),
        F.expr(f"count_if(info >= {GOOD_INFO}d) as n_good"),
        F.expr("avg(info) as mean_info"),
        F.avg(F.when(is_median_row(ranked, "rank", "group"), F.col("info"))).alias(
            "median_info"
        ),
    )
    group_rows = ((index, *labels) for index, labels in enumerate(groups))
    all_groups = create_local_df(
        sites.sparkSession, group_rows, "group int, origin string, bin_no int"
    )
    joined_df = all_groups.join(F.broadcast(summaries), "group", "left").drop("group")
    return joined_df.fillna(0, ["n_sites", "n_usable", "n_good"])
