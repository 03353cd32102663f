"""Regional follow-up of association hits: each site's test result and LD with the lead site."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_numeric_matrix,
    safe_divide,
)
from genoloom.functions.distributions import round_p_value
from genoloom.functions.triples import dosage_moments, to_probability_matrices
from genoloom.model import Imputed
from genoloom.operators.keyed import build_lookup_table
from genoloom.operators.regions import RANGE_KEY, Regions

# Squared correlations below this threshold are treated as rounding error.
MIN_R2 = 1e-12

_SITE_KEY = ["chr", "pos", "turn"]
_PAIR_KEY = [*_SITE_KEY, "lead_pos", "lead_turn"]


def describe_regions(tests: DataFrame, imputed: Imputed, regions: Regions) -> DataFrame:
    """Return one row per region and tested site, with regional ``site_no``, ``is_lead`` and ``r2``.

    ``tests`` has ``site_key, chr, pos, rsid, p_value``. Its keys, like those of the records, are
    consecutive in genome order, and the k-th test at a position matches the k-th record there.
    The lead has the lowest p-value rounded to six digits, with ties broken by ``site_key``. ``r2``
    uses the samples with data at both sites, and is null if either dosage is constant among them.
    """
    region_sites = regions.pairs(_with_position_index(tests.checkpoint())).checkpoint()
    sort_key = F.struct(round_p_value("p_value"), "site_key", "pos", "turn")
    lead = F.min(F.when(F.col("p_value").isNotNull(), sort_key)).alias("lead")
    region_leads = build_lookup_table(
        region_sites, RANGE_KEY, F.min("site_key").alias("first_key"), lead
    )
    annotated = region_sites.join(region_leads, RANGE_KEY).selectExpr(
        "*",
        "site_key - first_key + 1 as site_no",
        "site_key <=> lead.site_key as is_lead",
        "lead.pos as lead_pos",
        "lead.turn as lead_turn",
    )
    # Overlapping regions often share a lead, so deduplicate the pairs before computing LD.
    ld = _compute_ld(annotated.select(*_PAIR_KEY).dropna().distinct(), imputed)
    return annotated.join(ld, _PAIR_KEY, "left").select(
        *RANGE_KEY, "site_no", "pos", "rsid", "p_value", "is_lead", "r2"
    )


def _with_position_index(sites: DataFrame) -> DataFrame:
    """Add ``turn``, a zero-based index among the sites at the same position."""
    min_keys = build_lookup_table(
        sites, ["chr", "pos"], F.min("site_key").alias("turn")
    )
    return sites.join(min_keys, ["chr", "pos"]).withColumn(
        "turn", F.expr("site_key - turn")
    )


def _compute_ld(pairs: DataFrame, imputed: Imputed) -> DataFrame:
    width = imputed.width

    def pack_dosages(probs: pa.Array) -> pa.Array:
        has_data, dosage, _ = dosage_moments(to_probability_matrices(probs, width))
        return to_binary_array(np.where(has_data, dosage, np.nan).astype(np.float32))

    def compute_r2(*columns: pa.Array) -> np.ndarray:
        return squared_correlation(
            np.stack(
                [binary_to_numeric_matrix(column, np.float32) for column in columns]
            )
        )

    packed = batch_udf(pack_dosages, "binary", 3 * width)("probs").alias("dosages")
    records = imputed.records.select("site_key", "chr", "pos", packed).checkpoint()
    sites = _with_position_index(records).select(*_SITE_KEY, "dosages")
    leads = sites.toDF("chr", "lead_pos", "lead_turn", "lead_dosages")
    joined = pairs.join(sites, _SITE_KEY).join(leads, leads.columns[:-1])
    return joined.select(
        *_PAIR_KEY,
        batch_udf(compute_r2, "double", 2 * width)("dosages", "lead_dosages").alias(
            "r2"
        ),
    )


def squared_correlation(dosages: np.ndarray) -> np.ndarray:
    """Return the row-wise r2 of two stacked matrices, ignoring columns where either row is NaN."""
    valid = ~np.isnan(dosages).any(axis=0)
    # Shift each row by one of its own values so that a constant row becomes exactly zero.
    row_max = dosages.max(axis=2, where=valid, initial=0, keepdims=True)
    shifted = np.where(valid, dosages.astype(np.float64) - row_max, 0)
    centred = (
        shifted - (shifted.sum(axis=2) / valid.sum(axis=1).clip(1))[..., None]
    ) * valid
    products = np.einsum("aij,bij->abi", centred, centred)
    r2 = safe_divide(products[0, 1] ** 2, products[0, 0] * products[1, 1])
    return np.where(r2 < MIN_R2, 0, np.minimum(r2, 1))
