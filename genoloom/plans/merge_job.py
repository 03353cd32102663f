"""Merge VCF files into one genotype dataset, setting conflicting calls to missing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, ceil_div, vector
from genoloom.functions.calls import MISSING, pack_calls
from genoloom.functions.genome import IS_PLACED, parse_chromosome, upper_case_allele
from genoloom.model import SampleIndex, Study
from genoloom.operators.keyed import build_lookup_table
from genoloom.operators.ordering import number_rows
from genoloom.operators.vcf import check_files, find_headers, read_records
from genoloom.operators.vcf_summaries import alt_copies, reject_counts, sample_slots
from genoloom.runtime import run_concurrently
from genoloom.sources.bed import write_bed
from genoloom.sources.results import write_table

_SITE_KEY = ["chr", "pos", "a2", "a1"]

# Each sample has one bit per genotype (0, 1 and 2), so calls can be merged with a bitwise OR.
_SAMPLES_PER_WORD = 21
_CALL_BY_OBSERVED_MASK = np.array(
    [MISSING, 0, 1, MISSING, 2, MISSING, MISSING, MISSING], np.uint8
)


def run_merge(lines: DataFrame, out_dir: str) -> Study:
    """Merge a table of VCF lines into ``merged.bed``, ``.bim`` and ``.fam``, with ALT as ``a1``.

    Sites are keyed by chromosome, position, REF and ALT, and samples are deduplicated by name. Each
    variant has ``n_files`` and ``conflicts``, the slots of the samples with conflicting calls. The
    ``conflicts``, ``files`` and ``rejects`` tables report what was set to missing or excluded.
    """
    headers = find_headers(lines).checkpoint()
    samples = _collect_samples(headers)
    records = read_records(lines, headers).select(
        "file_id",
        parse_chromosome("chrom").alias("chr"),
        "pos",
        upper_case_allele("ref").alias("a2"),
        upper_case_allele("alt").alias("a1"),
        F.expr("nullif(id, '.') as rsid"),
        alt_copies().alias("readings"),
        F.expr(f"if(reason != 'ok' or {IS_PLACED}, reason, 'unplaced') as reason"),
    )
    records = records.checkpoint()
    slots = sample_slots(headers, samples)
    merged = Study(
        _merge_sites(records.where("reason = 'ok'"), slots, len(samples)), samples
    )

    conflict_slots = merged.variants.selectExpr(
        *_SITE_KEY, "explode(conflicts) as slot"
    )
    with_ids = conflict_slots.join(
        F.broadcast(samples.frame().select("slot", "iid")), "slot"
    )
    conflicts = with_ids.selectExpr(
        "chr", "pos", "a2 as ref", "a1 as alt", "iid as sample"
    )
    run_concurrently(
        lambda: write_bed(merged, f"{out_dir}/merged"),
        lambda: write_table(conflicts, f"{out_dir}/conflicts"),
        lambda: write_table(check_files(lines, headers), f"{out_dir}/files"),
        lambda: write_table(reject_counts(records), f"{out_dir}/rejects"),
    )
    return merged


def _collect_samples(headers: DataFrame) -> SampleIndex:
    names = (
        headers.where("status = 'ok'").selectExpr("explode(samples) as iid").distinct()
    )
    defaults = "'0' as father", "'0' as mother", "0 as sex", "double(null) as pheno"
    samples = SampleIndex.of(names.selectExpr("iid as fid", "iid", *defaults), "iid")
    return samples.having(sample_key=np.arange(1, len(samples) + 1))


def _merge_sites(records: DataFrame, slots: DataFrame, n_samples: int) -> DataFrame:
    aggs = F.count_distinct("file_id").alias("n_files"), F.min("rsid").alias("rsid")
    sites = number_rows(
        build_lookup_table(records, _SITE_KEY, *aggs), _SITE_KEY, "variant_key"
    ).rows
    keyed = records.join(sites.select(*_SITE_KEY, "variant_key"), _SITE_KEY).join(
        slots, "file_id"
    )
    calls = keyed.selectExpr(
        "variant_key", "inline(arrays_zip(slots, readings)) as (slot, call)"
    )
    word_index = F.expr(f"slot div {_SAMPLES_PER_WORD} as word")
    bits = F.expr(
        f"bit_or(shiftleft(1L, 3 * (slot % {_SAMPLES_PER_WORD}) + call)) as bits"
    )
    words = calls.dropna().groupBy("variant_key", word_index).agg(bits)
    rows = words.groupBy("variant_key").agg(
        F.expr("collect_list(struct(word, bits)) as words")
    )

    def resolve_calls(column: pa.Array) -> dict[str, pa.Array]:
        packed = np.zeros(
            (len(column), ceil_div(n_samples, _SAMPLES_PER_WORD), 1), np.int64
        )
        word_indices, values = map(vector, column.flatten().flatten())
        packed[vector(pc.list_parent_indices(column)), word_indices, 0] = values
        masks = (packed >> 3 * np.arange(_SAMPLES_PER_WORD) & 7).reshape(
            len(column), -1
        )[:, :n_samples]
        row_indices, conflict_slots = np.nonzero(np.bitwise_count(masks) > 1)
        offsets = row_indices.searchsorted(np.arange(len(column) + 1)).astype(np.int32)
        conflicts = pa.ListArray.from_arrays(offsets, conflict_slots.astype(np.int32))
        return {
            "calls": pack_calls(_CALL_BY_OBSERVED_MASK[masks]),
            "conflicts": conflicts,
        }

    resolved = batch_udf(
        resolve_calls, "calls binary, conflicts array<int>", n_samples
    )("words")
    merged = sites.join(rows, "variant_key", "left").withColumn("settled", resolved)
    return merged.selectExpr(*sites.columns, "0d as cm", "settled.*").checkpoint()
