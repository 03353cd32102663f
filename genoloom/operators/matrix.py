"""Column sums of a row-partitioned distributed matrix.

Each task pre-aggregates its own rows, so the shuffle size depends on the matrix width and the
number of tasks, but not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    CELLS_PER_SLICE,
    schema_ddl,
    binary_to_numeric_matrix,
    slice_batches,
    spans,
    to_batch,
)
from genoloom.model import SampleIndex
from genoloom.runtime import task_count

# Partial matrices are collected directly to the driver if their total size is within this limit.
MAX_FETCHED_BYTES = 128 << 20
_CELLS_PER_STRIPE = 1 << 16

Kernel = Callable[[pa.RecordBatch], Sequence[np.ndarray] | np.ndarray]


def sum_partition_terms(
    terms: Iterator[Sequence[np.ndarray] | np.ndarray],
) -> np.ndarray | None:
    total = None
    for term in terms:
        if total is None:
            total = np.array(term, np.float64)
        else:
            total += term
    return total


def _totals(sums: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"cast(sum({name}) as {sql_type}) as {name}")
        for name, sql_type in sums.items()
    ]


def column_sums(rows: DataFrame, width: int, kernel: Kernel, **sums: str) -> DataFrame:
    """Return one row per ``slot`` with the sums in ``sums``, which maps names to SQL types.

    ``kernel`` returns a vector of length ``width`` for each sum. Empty input gives an empty result.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_partition_terms(map(kernel, slice_batches(batches, width)))
        if total is not None:
            yield to_batch(
                slot=np.arange(width, dtype=np.int32), **dict(zip(sums, total))
            )

    partial_sums = rows.mapInArrow(
        sum_partition, ", ".join(["slot int", *(f"{name} double" for name in sums)])
    )
    return partial_sums.groupBy("slot").agg(*_totals(sums))


def sample_sums(
    rows: DataFrame, samples: SampleIndex, kernel: Kernel, **sums: str
) -> DataFrame:
    """Return every sample in the index with its :func:`column_sums`, or 0 for empty input."""
    totals = column_sums(rows, len(samples), kernel, **sums)
    return (
        samples.frame().join(F.broadcast(totals), "slot", "left").fillna(0, list(sums))
    )


def matrix_sum(
    rows: DataFrame, width: int, kernel: Kernel, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the output of ``kernel`` over all batches. The caller must keep ``shape`` bounded.

    With many tasks, the partial results are split into stripes and reduced on the executors.
    """
    tasks = task_count(rows.sparkSession)
    schema = "stripe int, cells binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_partition_terms(
            map(kernel, slice_batches(batches, width, 4 * CELLS_PER_SLICE))
        )
        if total is not None:
            for stripe, span in enumerate(spans(total.size, _CELLS_PER_STRIPE)):
                yield _to_stripe_batch(stripe, total.ravel()[span])

    stripes = rows.coalesce(tasks).mapInArrow(sum_partition, schema)
    total = np.zeros(int(np.prod(shape)))
    if tasks * total.nbytes > MAX_FETCHED_BYTES:
        stripes = sum_packed_by_key(stripes, "stripe")
    collected = stripes.toArrow()
    for stripe, cells in zip(collected["stripe"].to_pylist(), collected["cells"]):
        values = np.frombuffer(cells.as_buffer())
        total[stripe * _CELLS_PER_STRIPE :][: len(values)] += values
    return total.reshape(shape)


def _to_stripe_batch(stripe: int, cells: np.ndarray) -> pa.RecordBatch:
    return to_batch(
        stripe=pa.array([stripe], pa.int32()), cells=pa.array([cells.tobytes()])
    )


def sum_packed_by_key(partial_sums: DataFrame, *keys: str) -> DataFrame:
    """Sum the packed doubles in ``cells`` by key, without loading a whole group into memory."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum_partition_terms(
            binary_to_numeric_matrix(batch["cells"]).sum(axis=0) for batch in batches
        )
        key_columns = {name: pa.repeat(value, 1) for name, value in zip(keys, key)}
        yield to_batch(**key_columns, cells=pa.array([total.tobytes()]))

    rows = partial_sums.select(*keys, "cells")
    return rows.groupBy(*keys).applyInArrow(sum_group, schema_ddl(rows))
