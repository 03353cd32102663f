"""Resample sources to target mixture weights using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.text import finite_or_null
from genoloom.llm.corpus import WORD_PATTERN, unique_column_name, text_or_empty
from genoloom.runtime import task_count

# A rates table larger than this uses a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 16


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling through ``pattern`` in source code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct()
    partitioned = sources.repartitionByRange(task_count(docs.sparkSession), order)
    with_partition_id = partitioned.withColumn(
        "stretch", F.spark_partition_id()
    ).checkpoint()
    offset = F.sum("count").over(Window.orderBy("stretch")) - F.col("count")
    partition_offsets = (
        with_partition_id.groupBy("stretch")
        .count()
        .select("stretch", offset.alias("start"))
    )
    local_index = F.row_number().over(Window.partitionBy("stretch").orderBy(order)) - 1
    pattern_index = (F.col("start") + F.col("place")) % len(pattern)
    weight = F.get(
        F.lit([float(value) for value in pattern]), pattern_index.cast("int")
    )
    numbered = with_partition_id.withColumn("place", local_index).join(
        partition_offsets, "stretch"
    )
    return numbered.select("source", weight.alias("weight"))


def compute_sampling_rates(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Return ``source, source_size, target, rate``, where ``rate`` is the source's sampling rate.

    ``budget`` times the total word count is allocated to the sources in proportion to ``weights``
    (``source, weight``). Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed among the others while any is below its cap. A null source is treated
    like any other. A source with no words or no positive weight gets rate 0. If a source has several
    weights, the largest is used.
    """
    if budget < 0 or max_repeats < 0:
        raise InputError("the budget and max_repeats can't be negative")
    doc_sizes = docs.select("source", word_count().alias("size"))
    source_weights = weights.select("source", finite_or_null("weight").alias("weight"))
    by_source = doc_sizes.unionByName(source_weights, allowMissingColumns=True).groupBy(
        "source"
    )
    weight = F.greatest(F.max("weight"), F.lit(0.0))
    totals = by_source.agg(F.sum("size").alias("source_size"), weight.alias("weight"))
    sources = totals.where("source_size is not null").checkpoint()

    cap = F.col("source_size") * float(max_repeats)
    target = F.least(F.col("weight") * _water_filling_level(sources, cap, budget), cap)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _water_filling_level(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight at which the capped targets sum to the budget."""
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * level <= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_uncapped, 0.0).otherwise(cap)
        )
        words_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(is_uncapped, F.col("weight")))
        )
        next_level, num_uncapped = sources.agg(
            words_per_weight, F.count_if(is_uncapped)
        ).first()
        if next_level is None or num_uncapped == prev_num_uncapped:
            return level
        level = max(level, next_level)
        prev_num_uncapped = num_uncapped


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the number of ``copies``.

    The source's rate is rounded stochastically: a document gets the integer part, plus one copy
    with probability equal to the fractional part. The random draw is a hash of the seed, id and
    text, so it is the same across reruns and for duplicate rows. A null text has size 0; a source
    missing from ``rates`` gets no copies.
    """
    struct_name = unique_column_name(docs)
    rate_struct = F.col(struct_name)
    packed_rates = rates.select(F.struct(*rates.columns).alias(struct_name))
    same_source = F.col("source").eqNullSafe(rate_struct["source"])
    row_bytes = (
        F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)) + 64
    )
    if (rates.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        joined = docs.join(F.broadcast(packed_rates), same_source, "left")
    else:
        salted_rates = rates.withColumn(
            "salt", F.explode(F.lit(list(range(NUM_SALTS))))
        )
        same_salt = (
            F.pmod(F.xxhash64("doc_id"), F.lit(NUM_SALTS)) == rate_struct["salt"]
        )
        joined = docs.join(
            salted_rates.select(F.struct("*").alias(struct_name)),
            same_source & same_salt,
            "left",
        )

    rate = F.coalesce(rate_struct["rate"], F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
    sampling_columns = {
        "source_size": rate_struct["source_size"],
        "target": rate_struct["target"],
        "copies": copies,
    }
    return joined.withColumns({"size": word_count()} | sampling_columns).drop(
        struct_name
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Explode each row of :func:`with_copy_counts` into one row per ``copy``, numbered from 1."""
    sampled = with_copy_counts(docs, rates, seed).where("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
