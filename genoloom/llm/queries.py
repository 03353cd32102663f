"""Queries that run each operator on a directory of Parquet tables, given ``(spark, data_dir)``.

The tables are ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id,
quality, toxic``), ``benchmark`` (``item_id, text``) and ``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.llm import warc
from genoloom.llm.corpus import held_out, select_training_labels
from genoloom.llm.decontamination import flag_contamination
from genoloom.llm.html_extraction import extract_main_text, fit_block_labeller
from genoloom.llm.line_dedup import remove_aligned_lines
from genoloom.llm.merkle import build_manifest, build_inclusion_proofs, proof_digest
from genoloom.llm.mixing import (
    assign_round_robin_weights,
    compute_sampling_rates,
    with_copy_counts,
)
from genoloom.llm.near_dedup import cluster_duplicates
from genoloom.llm.quality_classifier import fit_quality_model, score_quality
from genoloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from genoloom.llm.secret_scan import (
    build_common_word_dictionary,
    fit_secret_model,
    scan_secrets,
)
from genoloom.llm.substring_dedup import remove_repeated_substrings
from genoloom.llm.token_alignment import (
    count_links,
    summarise_alignments,
    with_link_support,
)
from genoloom.llm.toxicity import fit_toxicity_model, score_toxicity
from genoloom.llm.vocabularies import TokenizerPair
from genoloom.runtime import prepare_session, new_scratch_dir

# Default data mix: source weights (assigned round-robin), size budget and maximum repeats.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def load_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load the training split of the labels in ``column``."""
    return select_training_labels(load(spark, data_dir, "labels"), column)


def default_sampling_rates(docs: DataFrame) -> DataFrame:
    return compute_sampling_rates(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_REPEATS
    )


def secret_findings(
    spark: SparkSession, data_dir: str, labelled_findings: DataFrame | None = None
) -> DataFrame:
    """Return every candidate credential in the documents, classified by a forest model.

    The model is trained on ``labelled_findings`` (``path, value, before, after, label``), which
    defaults to the ``findings`` table in ``data_dir``.
    """
    docs = load(spark, data_dir, "documents")
    labelled_findings = (
        load(spark, data_dir, "findings")
        if labelled_findings is None
        else labelled_findings
    )
    return scan_secrets(
        docs, fit_secret_model(labelled_findings, build_common_word_dictionary(docs))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 50+ byte repeats of earlier documents and hash the remaining bytes."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read each page back."""
    pages = load(spark, data_dir, "pages")
    scratch_dir = new_scratch_dir(spark, "archives")
    stream_archives = warc.write_archives(pages, f"{scratch_dir}/streams")
    seekable_archives = warc.normalise_archives(
        stream_archives, f"{scratch_dir}/seekable"
    )
    return warc.resolve_page_records(
        warc.read_records(warc.read_index(seekable_archives))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_duplicates(load(spark, data_dir, "documents"))


def aligned_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    cleaned = remove_aligned_lines(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matched items and longest overlap."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return flag_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(array_distinct(overlaps.item_id)) as n_items",
        "aggregate(overlaps, 0L, (most, o) -> greatest(most, o.stop - o.start)) as longest_overlap",
        "overlaps",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, load_labels(spark, data_dir, "quality"))
    )
    return _select_predictions(scored, "quality_score", "accepted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, load_labels(spark, data_dir, "toxic"))
    )
    return _select_predictions(scored, "toxicity", "toxic")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default data mix samples from each document."""
    docs = load(spark, data_dir, "documents")
    return with_copy_counts(docs, default_sampling_rates(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learned rule that rejects it."""
    docs = load(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, load_labels(spark, data_dir, "quality"))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "rejected_by"),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, language subroot, global root and inclusion proof digest."""
    proofs = build_inclusion_proofs(build_manifest(load(spark, data_dir, "documents")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output per document and report how frequent its linked pairs are."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = TokenizerPair.load(folder=tokenizer_dir)
    summaries = summarise_alignments(docs, tokenizers).drop("text").checkpoint()
    return with_link_support(
        summaries, count_links(summaries, tokenizers), tokenizers
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def _select_predictions(
    scored: DataFrame, score_col: str, prediction_col: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        F.col(prediction_col).cast("int").alias("predicted"),
    )
