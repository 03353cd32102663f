"""Streaming job for VCF lines with the columns ``file_id, line_no, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.operators.vcf import find_headers, read_records
from genoloom.operators.vcf_summaries import GENOTYPE_COUNTS, genotypes_per_sample
from genoloom.runtime import run_concurrently
from genoloom.streaming.base import StreamJob, append_once


class SequencingIngest(StreamJob):
    """Counts each sequenced sample's genotypes.

    A file may span micro-batches as long as its lines arrive in order, so headers are persisted
    for later batches. Records that can't be converted are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.headers, self.counts = self.table("headers"), self.table("counts")
        self.files, self.quarantine = self.table("files"), self.table("quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_headers_df = find_headers(batch_df)
        if self.headers.last:
            new_headers_df = new_headers_df.join(
                self.headers.read(), "file_id", "left_anti"
            )
        append_once(self.headers, new_headers_df, batch_id)

        headers_df = self.headers.read()
        records_df = read_records(batch_df, headers_df)
        rejected_df = records_df.where("reason != 'ok'").select(
            "file_id", "line_no", "reason", "line"
        )
        run_concurrently(
            lambda: append_once(
                self.counts, genotypes_per_sample(records_df, headers_df), batch_id
            ),
            lambda: append_once(self.quarantine, rejected_df, batch_id),
            lambda: append_once(
                self.files, batch_df.select("file_id").distinct(), batch_id
            ),
        )

    def quarantined_files(self) -> DataFrame:
        """Return ``file_id, status`` for files whose header is invalid or hasn't arrived yet."""
        files_df = (
            self.files.read().distinct().join(self.headers.read(), "file_id", "left")
        )
        return (
            files_df.select("file_id", "status")
            .fillna("no_header")
            .where("status != 'ok'")
        )

    def result(self) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in GENOTYPE_COUNTS)
        by_sample = self.counts.read().groupBy("sample_name")
        return by_sample.agg(F.expr("count(distinct file_id) as n_files"), *sum_exprs)
