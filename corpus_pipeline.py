"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Every stage is a function of ``(spark, docs, data_dir)``. All but the last preserve the input
columns and return an empty DataFrame for empty input. ``data_dir`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``.

No stage truncates long texts, and extra columns pass through regardless of their names. Ties
between documents are broken by the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.llm.corpus import WORD_PATTERN
from genoloom.llm.decontamination import flag_contamination
from genoloom.llm.line_dedup import remove_aligned_lines
from genoloom.llm.mixing import mix_sources
from genoloom.llm.near_dedup import drop_near_duplicates
from genoloom.llm.quality_classifier import fit_quality_model, score_quality
from genoloom.llm.queries import load, load_labels, default_sampling_rates
from genoloom.runtime import prepare_session, new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is scored on its text only. Null text is treated as empty.
    """
    model = fit_quality_model(docs, load_labels(spark, data_dir, "quality"))
    return (
        score_quality(_wrap_input_row(docs), model).where("accepted").select("given.*")
    )


def cut_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove line blocks found in earlier documents, and drop documents left with no words.

    Rows with null or empty text or a null id are unchanged, and duplicate rows are not
    deduplicated against each other. ``n_chars`` is recomputed when the text changes.
    """
    prepare_session(spark)
    deduped_df = remove_aligned_lines(_wrap_input_row(docs))
    is_unchanged = F.col("n_removed_lines") == 0
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("given.n_chars")).otherwise(
            F.length("text")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(updated_row.alias("given")).select("given.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Duplicate rows are kept once, and all texts with no words form a single cluster. Rows with a
    null id are always kept.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _wrap_input_row(docs), load(spark, data_dir, "benchmark")
    )
    return flagged_df.where("not contaminated").select("given.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and add a ``copy`` column.

    A null source forms its own group, null text counts as zero words, and duplicate rows are
    sampled identically. An existing ``copy`` column is overwritten.
    """
    prepare_session(spark)
    mixed_df = mix_sources(
        _wrap_input_row(docs, "source"), default_sampling_rates(docs)
    )
    row_with_copy = F.col("given").withField("copy", F.col("copy"))
    return mixed_df.select(row_with_copy.alias("given")).select("given.*")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_copied_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_input_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, plus the original row as the struct ``given``.

    Nesting the row prevents name collisions with the operator's output columns.
    """
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("given"))
