"""Keyed operations that stay balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from genoloom.runtime import task_count

# Row limit for broadcasting a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``.

    Spark also applies the one-row limit on the map side, so a hot key contributes only one row per
    task to the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(version_col))
    ranked = df.withColumn("_age", F.row_number().over(window))
    return ranked.where("_age = 1").drop("_age")


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with ``aggregates``, for joining to a table with hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Grouping by the keys as one struct stops the join from reusing this aggregation's partitioning,
    which would send all rows of a hot key to one task.
    """
    key = F.struct(*keys).alias("_key")
    grouped = (
        df.groupBy(key).agg(*aggregates) if aggregates else df.select(key).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[1:])


def collect_sorted(*columns: str) -> Column:
    """Aggregate rows into a sorted array of structs. Use only for groups of bounded size."""
    return F.expr(f"sort_array(collect_list(struct({', '.join(columns)})))")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``n_rows`` is small, else a sort-merge join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def group_round_robin(
    df: DataFrame, index_col: str, *keys: str, tasks: int | None = None
) -> GroupedData:
    """Group by the integer ``index_col`` and ``keys``, partitioning round-robin by the index.

    Intended for compute-heavy groups: hash partitioning would give some tasks several times their
    share, and adaptive query execution would coalesce partitions as the groups are small in bytes.
    """
    partitioned = df.repartitionById(tasks or task_count(df.sparkSession), index_col)
    return partitioned.groupBy(index_col, *keys)


def cogroup_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    index_col: str,
    *keys: str,
    n_groups: int | None = None,
    **options: int,
) -> PandasCogroupedOps:
    """Cogroup each :func:`group_round_robin` group with a copy of the lookup rows matching ``on``.

    If ``n_groups`` gives a small upper bound on the group count, ``lookup`` is shuffled only once.
    """
    groups = df.select(index_col, *keys).distinct()
    # Alias the columns to create new attributes; Spark cannot cogroup a column with itself.
    aliased = groups.selectExpr(*(f"{name} as {name}" for name in groups.columns))
    if n_groups is not None:
        aliased = broadcast_if_small(aliased, n_groups)
    replicated = lookup.join(aliased, list(on))
    return group_round_robin(df, index_col, *keys, **options).cogroup(
        group_round_robin(replicated, index_col, *keys, **options)
    )


def explode_overlapping_blocks(
    index_col: str, block_size: int, before: int, after: int, total: int = 1 << 62
) -> Column:
    """Explode a row into one row per overlapping block that includes it.

    Each block covers ``block_size`` consecutive indices, plus ``before`` preceding and ``after``
    following rows. No block starts at or beyond ``total``.
    """
    first_block = f"greatest({index_col} - {after}, 0) div {block_size}"
    last_block = f"least({index_col} + {before}, {total - 1}) div {block_size}"
    return F.expr(f"explode(sequence(int({first_block}), int({last_block})))")
