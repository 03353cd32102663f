"""Unphased imputation from each sample's k nearest panel samples within a window.

Distances are additive over sites, so dense windows are split into consecutive parts and the partial
distances are summed. Untyped sites are then imputed in the same parts, each of which receives the
window's neighbour list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    schema_ddl,
    binary_to_numeric_matrix,
    max_rows_for_cells,
    spans,
    to_batch,
    to_table,
)
from genoloom.functions.calls import (
    to_allele_matrix,
    to_call_matrix,
    haplotypes_to_calls,
)
from genoloom.functions.triples import pack_probabilities, summarise_probabilities
from genoloom.model import PANEL_ORDER, Panel, Study
from genoloom.operators.alignment import typed_links, with_links, with_typed_calls
from genoloom.operators.keyed import group_round_robin, cogroup_with_lookup
from genoloom.operators.ordering import number_rows
from genoloom.operators.windows import WINDOW_KEY, Genome
from genoloom.runtime import task_count

NUM_NEIGHBOURS = 10
SITES_PER_PART = 2048
SAMPLES_PER_STRIP = 1024

_CELLS_PER_PART = 1 << 23
_SITE_COLUMNS = (
    "panel_site_key",
    "chr",
    "window_start",
    "pos",
    "rsid",
    "a0",
    "a1",
    "typed",
)
_SUMMARY_COLUMNS = ("sum_p0", "sum_p1", "sum_p2", "info")
_PART_KEY = ["turn", *WINDOW_KEY, "part"]


def impute_from_neighbours(
    study: Study, panel: Panel, genome: Genome, n_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Impute untyped sites, returning packed ``probs``, their sums and ``info``.

    Windows without typed sites are skipped. The distance ``d`` between two samples is the Manhattan
    distance between their calls at the window's typed sites. Each sample's nearest panel samples
    vote with weight ``1 / (1 + d)``.

    Each task processes a contiguous genomic range, so the output, which is far larger than the
    inputs, is ordered across partitions without a shuffle.
    """
    width, n_haplotypes = study.width, panel.width

    def impute_part(sites: pa.Table, strips: pa.Table) -> pa.Table:
        panel_calls = haplotypes_to_calls(to_allele_matrix(sites["haps"], n_haplotypes))
        one_hot = np.stack([panel_calls == genotype for genotype in range(3)]).astype(
            np.float64
        )
        strip_weights = (
            _neighbour_weights(strip.as_buffer(), n_haplotypes // 2, n_neighbours)
            for strip in strips.sort_by("strip")["nearest"]
        )
        probs = np.concatenate(
            [one_hot @ weights.T for weights in strip_weights], axis=2
        )
        summary = summarise_probabilities(probs)
        return to_table(
            **{name: sites[name] for name in _SITE_COLUMNS},
            **{name: summary[name] for name in _SUMMARY_COLUMNS},
            probs=pack_probabilities(probs),
        )

    links = typed_links(study.variants, panel.sites)
    linked_sites = with_links(genome.place(panel.packed().sites), links).checkpoint()
    part_size = min(SITES_PER_PART, max_rows_for_cells(_CELLS_PER_PART, width))
    sites, n_tasks = _partition_sites(linked_sites, part_size)
    typed_sites = with_typed_calls(sites.where("typed"), study)
    neighbours = _find_nearest_neighbours(
        typed_sites, width, n_haplotypes, n_neighbours, n_tasks
    )
    untyped_sites = sites.where("not typed").select(
        *_SITE_COLUMNS, "turn", "part", "haps"
    )
    parts = cogroup_with_lookup(
        untyped_sites, neighbours, WINDOW_KEY, *_PART_KEY, tasks=n_tasks
    )
    site_fields = schema_ddl(untyped_sites.select(*_SITE_COLUMNS))
    schema = ", ".join(
        [site_fields, *(f"{name} double" for name in _SUMMARY_COLUMNS), "probs binary"]
    )
    return parts.applyInArrow(impute_part, schema)


def _partition_sites(sites: DataFrame, part_size: int) -> tuple[DataFrame, int]:
    """Assign each site to a ``part`` of at most ``part_size`` sites.

    Windows without typed sites are dropped. Also returns the task count; each task processes the
    consecutive parts that share a ``turn`` value.
    """
    numbered = number_rows(sites, PANEL_ORDER, "site_no")
    n_tasks = task_count(sites.sparkSession, numbered.total // part_size)
    typed_windows = sites.where("typed").select(WINDOW_KEY).distinct()
    eligible_sites = numbered.rows.join(F.broadcast(typed_windows), WINDOW_KEY)
    task_id_expr = (
        f"int((site_no - 1) * {n_tasks} div {max(numbered.total, 1)}) as turn"
    )
    return (
        eligible_sites.selectExpr(
            "*", f"(site_no - 1) div {part_size} as part", task_id_expr
        ),
        n_tasks,
    )


def _find_nearest_neighbours(
    typed_sites: DataFrame,
    width: int,
    n_haplotypes: int,
    n_neighbours: int,
    n_tasks: int,
) -> DataFrame:
    """Find the nearest panel samples, with one row per window and ``strip`` (block of samples).

    Each neighbour in ``nearest`` is encoded as ``distance * panel_size + slot``.
    """
    panel_size = n_haplotypes // 2

    def compute_distances(part: pa.Table) -> pa.Table:
        calls = to_call_matrix(part["calls"], width)
        panel_calls = haplotypes_to_calls(
            to_allele_matrix(part["haps"], n_haplotypes)
        ).astype(np.float32)
        abs_diffs = np.vstack([np.abs(panel_calls - genotype) for genotype in range(3)])
        distances = []
        for strip in spans(max(width, 1), SAMPLES_PER_STRIP):
            one_hot = np.vstack([calls[:, strip] == genotype for genotype in range(3)])
            distances.append(
                (one_hot.astype(np.float32).T @ abs_diffs).astype(np.uint32).tobytes()
            )
        window_columns = {
            name: pa.repeat(part[name][0], len(distances)) for name in WINDOW_KEY
        }
        strip_ids = np.arange(len(distances))
        return to_table(
            **window_columns,
            strip=strip_ids,
            distances=pa.array(distances, pa.binary()),
        )

    def select_nearest(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_distances = (
            binary_to_numeric_matrix(batch["distances"], np.uint32) for batch in batches
        )
        distances = sum(part.sum(axis=0, dtype=np.int64) for part in partial_distances)
        encoded = distances.reshape(-1, panel_size) * panel_size + np.arange(panel_size)
        key_columns = {
            name: pa.repeat(value, 1)
            for name, value in zip([*WINDOW_KEY, "strip"], key)
        }
        yield to_batch(
            **key_columns,
            nearest=pa.array([np.sort(encoded)[:, :n_neighbours].tobytes()]),
        )

    key_fields = "chr int, window_start bigint, strip bigint"
    return (
        group_round_robin(
            typed_sites.select(*_PART_KEY, "calls", "haps"), *_PART_KEY, tasks=n_tasks
        )
        .applyInArrow(compute_distances, f"{key_fields}, distances binary")
        .groupBy(*WINDOW_KEY, "strip")
        .applyInArrow(select_nearest, f"{key_fields}, nearest binary")
    )


def _neighbour_weights(
    nearest: pa.Buffer, panel_size: int, n_neighbours: int
) -> np.ndarray:
    """Return a samples-by-panel-samples weight matrix whose rows sum to 1."""
    encoded = np.frombuffer(nearest, np.int64).reshape(
        -1, min(n_neighbours, panel_size)
    )
    distance, slot = np.divmod(encoded, panel_size)
    similarity = 1 / (1 + distance)
    weights = np.zeros((len(encoded), panel_size))
    np.put_along_axis(
        weights, slot, similarity / similarity.sum(axis=1, keepdims=True), axis=1
    )
    return weights
