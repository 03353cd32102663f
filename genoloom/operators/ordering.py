"""Global row numbers and running aggregates without a single-partition window.

Rows are sorted into range partitions of roughly equal size and checkpointed to keep the
partitioning stable. Each partition is then processed independently and adjusted using the totals
of the preceding or following partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.text import lookup_constant
from genoloom.runtime import collect_bounded, task_count

# There is one range partition per task, and a summary row for each is collected to the driver.
MAX_RANGE_PARTITIONS = 1_000_000

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def sort_globally(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort across and within partitions.

    End ``order_by`` with a unique key so that tied rows can be split across partitions.
    """
    partitioned_df = df.repartitionByRange(task_count(df.sparkSession), *order_by)
    return partitioned_df.sortWithinPartitions(*order_by)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    indexed_df = sort_globally(df, order_by).selectExpr(
        "*",
        "spark_partition_id() as _stretch",
        f"monotonically_increasing_id() & {(1 << _ROW_OFFSET_BITS) - 1} as _place",
    )
    return indexed_df.checkpoint()


class NumberedRows(NamedTuple):
    """Globally sorted rows and the row count of each group."""

    rows: DataFrame
    sizes: Counter[int]

    @property
    def total(self) -> int:
        return self.sizes.total()

    @property
    def starts(self) -> list[int]:
        """The offset of each group's first row."""
        return _start_offsets(self.sizes)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: str | None = None
) -> NumberedRows:
    """Add 1-based row numbers, restarting for each value of the ``within`` column.

    ``within`` must hold small non-negative integers, such as chromosome numbers. Sampling the range
    boundaries scans ``df`` an extra time, so checkpoint it first if it is expensive to compute.
    """
    partitioned_df = _range_partition(df, [within, *order_by] if within else order_by)
    group = F.col(within) if within else F.lit(0)
    counts_df = partitioned_df.groupBy("_stretch", group.alias("group")).count()
    counts = collect_bounded(counts_df, MAX_RANGE_PARTITIONS, "stretches")
    partition_sizes = Counter()
    group_sizes = Counter()
    for row in counts.to_pylist():
        partition_sizes[row["_stretch"]] += row["count"]
        group_sizes[row["group"]] += row["count"]
    offset = lookup_constant(
        _start_offsets(partition_sizes), "_stretch"
    ) - lookup_constant(_start_offsets(group_sizes), group)
    numbered_df = partitioned_df.withColumn(output_col, offset + F.expr("_place + 1"))
    return NumberedRows(numbered_df.drop("_stretch", "_place"), group_sizes)


def _start_offsets(sizes: Counter[int]) -> list[int]:
    return list(accumulate((sizes[i] for i in range(max(sizes, default=0))), initial=0))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over all preceding or all following rows.

    The current row is excluded. ``max`` of a struct that begins with the sort columns gives the
    nearest preceding non-null value, and ``min`` with ``after`` gives the nearest following one.
    """

    function: Literal["sum", "min", "max"]
    value: str
    after: bool = False

    def carried(self, partition_totals: pa.ChunkedArray) -> pa.Array:
        """Return each partition's carry-in: the total of all preceding or following partitions."""
        direction = slice(None, None, -1 if self.after else 1)
        prefix_totals = list(
            accumulate([None, *partition_totals.to_pylist()[direction]], self._combined)
        )[:-1]
        return pa.array(prefix_totals[direction], partition_totals.type)

    def _combined(self, left: Any, right: Any) -> Any:
        if left is None or right is None:
            return right if left is None else left
        if self.function == "sum":
            return left + right
        min_or_max = min if self.function == "min" else max
        return min_or_max(
            left, right, key=lambda v: list(v.values()) if isinstance(v, dict) else v
        )

    def sql(self, carry_col: str) -> str:
        """Return SQL that combines the partition-local window aggregate with ``carry_col``."""
        window_spec = (
            f"partition by _stretch order by _place {'desc' if self.after else 'asc'}"
        )
        window_frame = "rows between unbounded preceding and 1 preceding"
        local_agg = f"{self.function}({self.value}) over ({window_spec} {window_frame})"
        if self.function == "sum":
            return f"coalesce({local_agg}, 0) + coalesce({carry_col}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({local_agg}, {carry_col})"


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, with rows ordered by ``order_by``."""
    spark = df.sparkSession
    named_aggs = aggregates.items()
    partitioned_df = _range_partition(df, order_by)
    n_tasks = task_count(spark)
    total_exprs = (
        F.expr(f"{agg.function}({agg.value}) as {name}") for name, agg in named_aggs
    )
    totals = collect_bounded(
        partitioned_df.groupBy("_stretch").agg(*total_exprs),
        MAX_RANGE_PARTITIONS,
        "stretches",
    )
    totals = totals.sort_by("_stretch")
    carry_columns = {
        f"_carried_{name}": agg.carried(totals[name]) for name, agg in named_aggs
    }
    carry_df = spark.createDataFrame(
        pa.table({"_stretch": totals["_stretch"], **carry_columns})
    )
    joined_df = partitioned_df.repartitionById(n_tasks, "_stretch").join(
        F.broadcast(carry_df), "_stretch"
    )
    running_exprs = (
        f"{agg.sql(f'_carried_{name}')} as {name}" for name, agg in named_aggs
    )
    return joined_df.selectExpr(*df.columns, *running_exprs)


def is_median_row(
    ranked: NumberedRows, rank_col: str, within: str | None = None
) -> Column:
    """Return whether a row is the middle row, or one of the two middle rows, of its group."""
    group_sizes = (
        ranked.sizes[group] for group in range(max(ranked.sizes, default=0) + 1)
    )
    group_size = lookup_constant(group_sizes, within or F.lit(0))
    return F.abs(F.expr(f"2 * {rank_col} - 1") - group_size) <= 1
