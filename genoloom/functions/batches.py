"""Moving matrices between Arrow batches and numpy, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task expands at most this many matrix cells at a time, however wide the rows are.
CELLS_PER_SLICE = 1 << 20


def ceil_div(total: int, size: int) -> int:
    return -(-total // size)


def max_rows_for_cells(cells: int, width: int) -> int:
    """How many rows of a given width fit a budget of cells; one at least."""
    return max(1, cells // max(width, 1))


def spans(length: int, step: int) -> Iterator[slice]:
    """Consecutive slices of at most ``step`` that cover ``range(length)``."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def slice_batches(
    batches: Iterable[pa.RecordBatch], width: int, cells: int = CELLS_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Cut batches whose rows expand to ``width`` cells into pieces that fit the budget."""
    for batch in batches:
        for span in spans(len(batch), max_rows_for_cells(cells, width)):
            yield batch[span]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream over sorted batches group by group, without holding any group whole."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = np.any([np.diff(vector(batch[key])) != 0 for key in keys], axis=0)
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            yield from (batch[start:stop] for start, stop in pairwise(edges))

    return groupby(pieces(), lambda piece: tuple(piece[key][0].as_py() for key in keys))


def batch_udf(
    kernel: Callable[..., Any], returns: str, width: int = 1
) -> Callable[..., Column]:
    """An Arrow UDF from a function of Arrow arrays; see :func:`to_arrow` for what it may return."""
    step = max_rows_for_cells(CELLS_PER_SLICE, width)

    def run(*columns: pa.Array) -> pa.Array:
        pieces = spans(max(len(columns[0]), 1), step)
        return pa.concat_arrays(
            [to_arrow(kernel(*(c[span] for c in columns))) for span in pieces]
        )

    run.__name__ = kernel.__name__.strip("<>")
    return F.arrow_udf(run, returns)


def schema_ddl(frame: DataFrame) -> str:
    """A table's columns as DDL, for the schema of a Python step that passes them on."""
    return frame.schema.toNullable().toDDL()


def evaluate_once(value: Column) -> Column:
    """The same value, behind a generator so that a later filter doesn't compute it again."""
    return F.explode(F.array(value))


def to_arrow(values: Any) -> pa.Array:
    """An Arrow array from an Arrow array, a vector (NaN becomes null) or a mapping of those."""
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_arrow(v) for v in values.values()], list(values)
        )
    if isinstance(values, np.ndarray):
        return pa.array(values, from_pandas=True)
    return combine_chunks(values)


def to_batch(**columns: Any) -> pa.RecordBatch:
    return pa.record_batch({name: to_arrow(values) for name, values in columns.items()})


def to_table(**columns: Any) -> pa.Table:
    return pa.Table.from_batches([to_batch(**columns)])


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """The quotient, NaN where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def is_list(column: pa.Array | pa.ChunkedArray) -> bool:
    return pa.types.is_list(column.type) or pa.types.is_large_list(column.type)


def lists_to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, fill: float
) -> np.ndarray:
    """Lists as rows of exactly ``width``: null and absent elements are ``fill``, surplus is cut."""
    column = combine_chunks(column)
    values = column.flatten()
    values = (values.fill_null(fill) if values.null_count else values).to_numpy()
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(column), width)
    matrix = np.full((len(column), width), fill, values.dtype)
    used = np.minimum(lengths, width)
    shares = np.column_stack([used, lengths - used]).ravel()
    within_width = np.tile([True, False], len(used)).repeat(shares)
    matrix[np.arange(width) < used[:, None]] = values[within_width]
    return matrix


def to_list_array(values: pa.Array, rows: int) -> pa.Array:
    """Consecutive values as ``rows`` lists of equal length."""
    width = len(values) // max(rows, 1)
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values)


def binary_to_byte_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Binary values of ``width`` bytes each, as the rows of a matrix."""
    return np.frombuffer(concat_bytes(column), np.uint8).reshape(len(column), width)


def binary_to_numeric_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Binary values that each hold equally many numbers, as the rows of a matrix."""
    return np.frombuffer(concat_bytes(column), dtype).reshape(len(column), -1)


def concat_bytes(column: pa.Array | pa.ChunkedArray) -> pa.Buffer:
    """The bytes of all values of a binary or text column without nulls, end to end."""
    if len(column) == 0:
        return pa.py_buffer(b"")
    column = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)
    return data[offsets[column.offset] : offsets[column.offset + len(column)]]


def to_binary_array(matrix: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """The bytes of each row of an array as one binary value, or one of type ``kind``."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.nbytes // max(len(matrix), 1)
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(matrix.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(kind or pa.binary(), len(matrix), buffers)
