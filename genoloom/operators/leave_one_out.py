"""Leave-one-out imputation of the panel, to measure how well the array covers each panel site.

The posterior is exact over a whole window, but no task holds a full window. Sites are split into
chunks of bounded length (the ``run`` column). The first stage streams over the chunks in both
directions and records the chain's initial weights for each; the second uses those to process every
chunk independently. Target haplotypes are independent of each other, so a large window is also
parallelised across subsets of targets, called *lanes*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.batches import ceil_div, group_sorted_batches, to_table, vector
from genoloom.functions.calls import to_allele_matrix
from genoloom.functions.copying import (
    Chain,
    Hidden,
    Markers,
    copying_error,
    jumps_per_cm,
    posterior_dosages,
)
from genoloom.operators.keyed import collect_sorted
from genoloom.operators.layout import Layout
from genoloom.operators.windows import WINDOW_KEY, Genome
from genoloom.runtime import task_count

SITES_PER_CHUNK = 512
WEIGHTS_PER_LANE = 1 << 16

_LANE_KEY = [*WINDOW_KEY, "lane"]


def impute_panel_leave_one_out(layout: Layout, genome: Genome) -> DataFrame:
    """Return ``panel_site_key, mean_dosage, mse`` for untyped sites in windows with typed sites."""
    n_haplotypes = layout.haplotypes
    if n_haplotypes < 4:
        raise InputError("leaving one sample out takes a panel of two samples at least")

    def add_initial_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, lane_batches in group_sorted_batches(batches, [*_LANE_KEY, "backward"]):
            rows = (
                batch[i : i + 1] for batch in lane_batches for i in range(len(batch))
            )
            yield from _with_initial_weights(rows, n_haplotypes)

    def evaluate_chunk(chunk_rows: pa.Table) -> pa.Table:
        return _compute_chunk_errors(chunk_rows.sort_by("backward"), n_haplotypes)

    tasks = task_count(layout.sites.sparkSession)
    lanes = _build_lanes(layout, genome, tasks)
    initialised = (
        lanes.repartition(tasks, *_LANE_KEY, "backward")
        .sortWithinPartitions(*_LANE_KEY, "backward", F.expr("if(backward, -run, run)"))
        .mapInArrow(
            add_initial_weights, lanes.schema.toNullable().add("entry", "binary")
        )
    )
    partial_sums = (
        initialised.repartition(tasks, *_LANE_KEY, "run")
        .groupBy(*_LANE_KEY, "run")
        .applyInArrow(
            evaluate_chunk, "panel_site_key bigint, dosage double, squared_error double"
        )
    )
    return partial_sums.groupBy("panel_site_key").agg(
        F.expr(f"round(sum(dosage) / {n_haplotypes}, 9) as mean_dosage"),
        F.expr(f"round(sum(squared_error) / {n_haplotypes}, 9) as mse"),
    )


def _build_lanes(layout: Layout, genome: Genome, tasks: int) -> DataFrame:
    """Return one row per chunk, lane and direction, with the chunk's ``sites`` in order."""
    sites = genome.place(layout.sites)
    min_lanes = ceil_div(layout.haplotypes**2, WEIGHTS_PER_LANE)
    lanes_by_size = f"ceil(count(*) / {max(layout.n_sites // tasks, SITES_PER_CHUNK)})"
    windows = sites.groupBy(WINDOW_KEY).agg(
        F.expr("min(site_no) as first_site"),
        F.expr(
            f"int(least(greatest({lanes_by_size}, {min_lanes}), {layout.haplotypes})) as lanes"
        ),
        F.expr("any(typed) and not every(typed) as has_work"),
    )
    return (
        sites.join(F.broadcast(windows.where("has_work")), WINDOW_KEY)
        .groupBy(
            *WINDOW_KEY,
            "lanes",
            F.expr(f"(site_no - first_site) div {SITES_PER_CHUNK} as run"),
        )
        .agg(
            collect_sorted("site_no", "panel_site_key", "cm", "typed", "haps").alias(
                "sites"
            )
        )
        .selectExpr("*", "explode(sequence(0, lanes - 1)) as lane")
        .selectExpr("*", "explode(array(false, true)) as backward")
    )


class _SiteChunk(NamedTuple):
    """Copying model inputs for the sites in one row of :func:`_build_lanes`."""

    keys: np.ndarray
    cm: np.ndarray
    markers: Markers
    hidden: Hidden
    targets: np.ndarray

    @classmethod
    def of(
        cls, row: pa.RecordBatch | pa.Table, n_haplotypes: int, backward: bool = False
    ) -> _SiteChunk:
        sites = row["sites"][0].values[:: -1 if backward else 1]
        cm = vector(sites.field("cm"))
        typed = vector(sites.field("typed"))
        alleles = to_allele_matrix(sites.field("haps"), n_haplotypes)
        cum_jumps = jumps_per_cm(n_haplotypes - 2) * np.cumsum(
            np.abs(np.diff(cm, prepend=cm[0]))
        )
        boundaries = np.concatenate([[0], cum_jumps[typed], cum_jumps[-1:]])
        interval_index = np.cumsum(typed)[~typed]
        return cls(
            keys=vector(sites.field("panel_site_key"))[~typed],
            cm=cm,
            markers=Markers(alleles[typed], np.diff(boundaries)),
            hidden=Hidden(
                alleles[~typed],
                interval_index,
                cum_jumps[~typed] - boundaries[interval_index],
                boundaries[interval_index + 1] - cum_jumps[~typed],
            ),
            targets=np.arange(
                row["lane"][0].as_py(), n_haplotypes, row["lanes"][0].as_py()
            ),
        )

    def chain(self, initial_weights: bytes | None = None) -> Chain:
        n_haplotypes = self.markers.donors.shape[1]
        donor_mask = np.arange(n_haplotypes)[:, None] // 2 != self.targets // 2
        chain = Chain(donor_mask / (n_haplotypes - 2), copying_error(n_haplotypes - 2))
        if initial_weights is not None:
            chain.weights[:] = np.frombuffer(initial_weights).reshape(donor_mask.shape)
        return chain

    @property
    def seen(self) -> np.ndarray:
        return self.markers.donors[:, self.targets]


def _with_initial_weights(
    rows: Iterator[pa.RecordBatch], n_haplotypes: int
) -> Iterator[pa.RecordBatch]:
    """Add ``entry``, the weights at the first site, to each chunk of one lane and direction.

    It is null for the first chunk, which starts from uniform weights.
    """
    chain = previous = initial_weights = None
    for row in rows:
        chunk = _SiteChunk.of(row, n_haplotypes, row["backward"][0].as_py())
        if previous is not None:
            chain = chain or previous.chain()
            chain.pass_over(previous.markers, previous.seen)
            gap_jumps = jumps_per_cm(n_haplotypes - 2) * abs(
                chunk.cm[0] - previous.cm[-1]
            )
            chain.move(previous.markers.jumps[-1] + gap_jumps)
            chain.rescale()
            initial_weights = chain.weights.tobytes()
        yield row.append_column("entry", pa.array([initial_weights], pa.binary()))
        previous = chunk


def _compute_chunk_errors(chunk_rows: pa.Table, n_haplotypes: int) -> pa.Table:
    chunk = _SiteChunk.of(chunk_rows, n_haplotypes)
    forward, backward = map(chunk.chain, chunk_rows["entry"].to_pylist())
    dosages = posterior_dosages(
        forward, backward, chunk.markers, chunk.seen, chunk.hidden
    )
    errors = dosages - chunk.hidden.donors[:, chunk.targets]
    return to_table(
        panel_site_key=chunk.keys,
        dosage=dosages.sum(axis=1),
        squared_error=(errors**2).sum(axis=1),
    )
