"""Shared operator helpers for document keys, sampling labelled examples and joining results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Document ids may not be unique, so the key combines the id with a hash of the text.
DOCUMENT_KEY = ["doc_id", "version"]

OutputColumnsFn = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id, version, text`` and ``extra_columns``, to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_derived_columns(
    docs: DataFrame, value: Column, output_fn: OutputColumnsFn
) -> DataFrame:
    """Add the columns that ``output_fn`` derives from an expensive ``value``, evaluated once."""
    temp_name = unique_column_name(docs)
    return (
        docs.withColumn(temp_name, evaluate_once(value))
        .withColumns(output_fn(F.col(temp_name)))
        .drop(temp_name)
    )


def join_results(
    docs: DataFrame, results: DataFrame, output_fn: OutputColumnsFn
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``output_fn`` derives from them.

    ``results`` must have at most one row per :data:`DOCUMENT_KEY`. That row is passed to
    ``output_fn`` as a struct, which is null for unmatched documents.
    """
    # Hashing before the join lets Spark prune the text column when nothing downstream needs it.
    version_name = unique_column_name(docs)
    keyed_docs = docs.withColumn(version_name, F.xxhash64(text_or_empty()))
    result_name = unique_column_name(keyed_docs)
    result = F.col(result_name)
    result_structs = results.select(F.struct(*results.columns).alias(result_name))
    same_id = F.col("doc_id").cast("long").eqNullSafe(result["doc_id"])
    joined = keyed_docs.join(
        result_structs, same_id & (F.col(version_name) == result["version"]), "left"
    )
    return joined.withColumns(output_fn(result)).drop(result_name, version_name)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def select_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select ``doc_id`` and ``label_column`` as ``label``, excluding held-out documents."""
    return labels.where(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest hashes.

    Rows are prefiltered by hash; otherwise every task would send ``limit`` rows to one partition.
    """
    checkpointed = df.checkpoint()
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(*checkpointed.columns), 11) / 2.0**53
    )
    candidates = checkpointed.where(
        hash_fraction * checkpointed.count() < 2 * limit + 100
    )
    return candidates.orderBy(hash_fraction).limit(limit)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled texts by hash and return ``version, text, label``.

    Texts are deduplicated per label so that a large group of duplicates can't dominate the sample.
    Labels other than 0 and 1, and labels with null or unknown ids, are ignored.
    """
    int_labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    texts = select_keyed_texts(docs)
    labelled = texts.select(*DOCUMENT_KEY).join(
        int_labels.where("label in (0, 1)"), "doc_id"
    )
    deduplicated = labelled.groupBy("version", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sampled = sample_by_hash(deduplicated, limit)
    return (
        texts.join(F.broadcast(sampled), DOCUMENT_KEY)
        .select("version", "text", "label")
        .distinct()
    )
