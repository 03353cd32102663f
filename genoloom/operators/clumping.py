"""Linkage disequilibrium (LD) clumping of associated sites into independent signals.

A strong signal can make thousands of neighbouring sites significant, all in LD with each other,
so candidate pairs are never materialised. Each iteration selects leads from the top-ranked
unassigned candidates in every bin, then compares all candidates against those leads only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_numeric_matrix,
    max_rows_for_cells,
    group_sorted_batches,
    to_batch,
    vector,
)
from genoloom.functions.distributions import round_p_value
from genoloom.functions.genome import IS_AUTOSOME
from genoloom.model import Imputed
from genoloom.operators.association import analysis_dosages, scan
from genoloom.operators.graph import KEPT, OPEN, resolve_independent_set
from genoloom.operators.keyed import build_lookup_table
from genoloom.operators.null_model import NullModel
from genoloom.runtime import first_row_or_none, task_count

CONTENDERS_PER_BIN = 500

_CELLS_PER_BIN = 1 << 23
_BIN_KEY = ["chr", "bin"]
_RANK_SORT_KEYS = [("strength", "ascending"), ("site_key", "ascending")]


@dataclass(frozen=True)
class ClumpingParams:
    """Sites below ``max_p`` are linked if within ``max_distance`` bases and above ``min_r2``."""

    max_p: float = 0.0001
    max_distance: int = 250_000
    min_r2: float = 0.2

    def links(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        in_range = (
            np.abs(vector(left["pos"])[:, None] - vector(right["pos"]))
            <= self.max_distance
        )
        if in_range.size == 0:
            return in_range
        correlation = (
            binary_to_numeric_matrix(left["unit"])
            @ binary_to_numeric_matrix(right["unit"]).T
        )
        return in_range & (correlation**2 > self.min_r2)


def clump(
    imputed: Imputed, model: NullModel, rules: ClumpingParams = ClumpingParams()
) -> DataFrame:
    """Return the autosomal candidates with their ``lead_key`` and that lead's ``clump_size``.

    In ascending p-value order, a candidate becomes a lead unless it is linked to an existing lead,
    in which case it is assigned to the top-ranked lead that it is linked to.
    """
    candidates = _select_candidates(imputed, model, rules)
    unassigned, assignments = candidates, None
    while assignments is None or first_row_or_none(unassigned.select("site_key")):
        matches = _assign_to_leads(
            candidates, _find_definite_leads(unassigned, rules, len(model.slots)), rules
        )
        assignments = (
            matches if assignments is None else assignments.unionByName(matches)
        ).checkpoint()
        unassigned = candidates.join(assignments, "site_key", "left_anti")

    members = assignments.groupBy("site_key").agg(
        F.expr("min(struct(strength, lead_key)).lead_key as lead_key")
    )
    clump_sizes = build_lookup_table(
        members, ["lead_key"], F.expr("count(*) as clump_size")
    )
    clumped = candidates.join(members, "site_key").join(clump_sizes, "lead_key")
    return clumped.select("site_key", "chr", "pos", "p_value", "lead_key", "clump_size")


def _select_candidates(
    imputed: Imputed, model: NullModel, rules: ClumpingParams
) -> DataFrame:
    """Select the significant autosomal sites and add their normalised dosages as ``unit``.

    The dosages are centred and scaled to unit length, so their dot products are correlations.
    """
    width = imputed.width

    def normalise_dosages(probs: pa.Array) -> pa.Array:
        dosage = analysis_dosages(probs, width, model)
        centred = dosage - dosage.mean(axis=1, keepdims=True)
        norm = np.linalg.norm(centred, axis=1, keepdims=True)
        return to_binary_array(centred / np.where(norm > 1e-9, norm, np.inf))

    tested = scan(imputed, model, "chr").where(IS_AUTOSOME)
    significant = tested.where(F.col("p_value") < rules.max_p).select(
        *imputed.identity, "p_value"
    )
    return (
        imputed.records_of(significant)
        .select(
            "site_key",
            "chr",
            "pos",
            "p_value",
            round_p_value("p_value").alias("strength"),
            F.expr(f"pos div {rules.max_distance + 1} as bin"),
            batch_udf(normalise_dosages, "binary", 3 * width)("probs").alias("unit"),
        )
        .checkpoint()
    )


def _replicate_to_nearby_bins(rows: DataFrame, radius: int) -> DataFrame:
    renamed = rows.withColumnRenamed("bin", "home")
    return renamed.selectExpr(
        "*", f"explode(sequence(home - {radius}, home + {radius})) as bin"
    )


def _find_definite_leads(
    unassigned: DataFrame, rules: ClumpingParams, n_samples: int
) -> DataFrame:
    """Return the candidates that are leads regardless of any candidates outside their group.

    The top-ranked candidate overall is always included.
    """
    limit = min(CONTENDERS_PER_BIN, max_rows_for_cells(_CELLS_PER_BIN, n_samples))

    def find_leads(group: pa.Table) -> pa.Table:
        group = group.sort_by(_RANK_SORT_KEYS)
        bin_offset = vector(group["home"]) - vector(group["bin"])
        decidable = np.abs(bin_offset) <= 1
        for cutoff in np.flatnonzero(vector(group["standing"]) == limit):
            decidable[cutoff + 1 :] &= (
                np.abs(bin_offset[cutoff + 1 :] - bin_offset[cutoff]) > 1
            )
        losers, winners = np.nonzero(np.tril(rules.links(group, group), -1))
        state = np.where(decidable, KEPT, OPEN).astype(np.uint8)
        resolve_independent_set(losers, winners, state)
        return group.filter((state == KEPT) & (bin_offset == 0)).select(columns)

    columns = unassigned.columns
    rank_expr = "row_number() over (partition by chr, bin order by strength, site_key) as standing"
    top_candidates = unassigned.selectExpr("*", rank_expr).where(f"standing <= {limit}")
    grouped = _replicate_to_nearby_bins(top_candidates, 2).groupBy(_BIN_KEY)
    return grouped.applyInArrow(find_leads, unassigned.schema.toNullable())


def _assign_to_leads(
    candidates: DataFrame, leads: DataFrame, rules: ClumpingParams
) -> DataFrame:
    """Return ``site_key, lead_key, strength`` for each candidate's top-ranked linked lead.

    A lead is assigned to itself.
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in group_sorted_batches(batches, [*_BIN_KEY, "salt"]):
            lead_batches = []
            for batch in group_batches:
                lead_batches.append(batch.filter(batch["is_lead"]))
                ranked_leads = pa.Table.from_batches(lead_batches).sort_by(
                    _RANK_SORT_KEYS
                )
                sites = batch.filter(~vector(batch["is_lead"]))
                if len(ranked_leads) and len(sites):
                    yield _find_best_leads(sites, ranked_leads, rules)

    n_salts = task_count(candidates.sparkSession)
    sites = candidates.selectExpr(
        "*", f"pmod(xxhash64(site_key), {n_salts}) as salt", "false as is_lead"
    )
    salted_bins = sites.select(*_BIN_KEY, "salt").distinct()
    replicated_leads = (
        _replicate_to_nearby_bins(leads, 1).drop("home").join(salted_bins, _BIN_KEY)
    )
    return (
        sites.unionByName(replicated_leads.selectExpr("*", "true as is_lead"))
        .repartition(*_BIN_KEY, "salt")
        .sortWithinPartitions(*_BIN_KEY, "salt", F.desc("is_lead"))
        .mapInArrow(
            assign_partition, "site_key bigint, lead_key bigint, strength double"
        )
    )


def _find_best_leads(
    sites: pa.RecordBatch, leads: pa.Table, rules: ClumpingParams
) -> pa.RecordBatch:
    site_keys = vector(sites["site_key"])
    lead_keys = vector(leads["site_key"])
    linked = rules.links(sites, leads) | (site_keys[:, None] == lead_keys)
    has_lead = linked.any(axis=1)
    best_index = linked.argmax(axis=1)[has_lead]
    strength = vector(leads["strength"])[best_index]
    return to_batch(
        site_key=site_keys[has_lead], lead_key=lead_keys[best_index], strength=strength
    )
