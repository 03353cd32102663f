"""Streaming jobs for genotyping array variants in the ``Study`` schema."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import vector
from genoloom.functions.calls import MISSING, to_call_matrix
from genoloom.functions.genome import IS_AUTOSOME
from genoloom.model import VARIANT_COLUMNS, SampleIndex, Study
from genoloom.operators.filters import variant_verdict
from genoloom.operators.matrix import column_sums
from genoloom.operators.variant_stats import with_statistics
from genoloom.runtime import run_concurrently
from genoloom.settings import Cutoffs
from genoloom.streaming.base import StreamJob, append_once


class SampleTotals(StreamJob):
    """Tracks per-sample missingness and autosomal heterozygosity, with one state row per sample."""

    output_mode = "complete"

    def __init__(
        self, samples: SampleIndex, folder: str, cutoffs: Cutoffs = Cutoffs()
    ) -> None:
        super().__init__(samples.spark, folder)
        self.samples, self.cutoffs = samples, cutoffs
        self.totals = self.table("totals")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        n_samples = len(self.samples)

        def count_calls(batch: pa.RecordBatch) -> list[np.ndarray]:
            calls = to_call_matrix(batch["calls"], n_samples)
            autosomal = calls[vector(batch["autosomal"])]
            masks = (calls == MISSING, autosomal != MISSING, autosomal == 1)
            return [
                np.full(n_samples, len(calls)),
                *(mask.sum(axis=0) for mask in masks),
            ]

        output_types = dict.fromkeys(
            ("n_geno", "n_miss", "n_called", "n_het"), "bigint"
        )
        return column_sums(
            stream_df.selectExpr("calls", f"{IS_AUTOSOME} as autosomal"),
            n_samples,
            count_calls,
            **output_types,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        totals_df = (
            self.samples.frame()
            .select("slot", "sample_key")
            .join(self.totals.read_last(), "slot", "left")
        )
        rates_df = totals_df.fillna(0).selectExpr(
            "sample_key",
            "n_geno",
            "n_miss",
            "try_divide(n_miss, n_geno) as f_miss",
            "n_called",
            "n_het",
            "try_divide(n_het, n_called) as het_rate",
        )
        return rates_df.withColumn(
            "fails_mind", (F.col("f_miss") > self.cutoffs.mind).eqNullSafe(True)
        )


class VariantQcRouter(StreamJob):
    """Routes variants to ``passed`` or ``quarantine`` by QC on the samples in ``sample_mask``."""

    def __init__(
        self,
        samples: SampleIndex,
        sample_mask: np.ndarray,
        folder: str,
        cutoffs: Cutoffs = Cutoffs(),
    ) -> None:
        super().__init__(samples.spark, folder)
        self.samples = samples
        self.among = sample_mask
        self.cutoffs = cutoffs
        self.passed, self.quarantine = self.table("passed", ["chr"]), self.table(
            "quarantine"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stats_df = with_statistics(Study(stream_df, self.samples), self.among)
        variants_df = stats_df.select(*VARIANT_COLUMNS, "f_miss", "maf", "p_value")
        return variants_df.withColumn("verdict", variant_verdict(self.cutoffs))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        qc_df = batch_df.checkpoint()
        run_concurrently(
            lambda: append_once(self.passed, qc_df.where("verdict = 'kept'"), batch_id),
            lambda: append_once(
                self.quarantine, qc_df.where("verdict != 'kept'"), batch_id
            ),
        )

    def passed_study(self) -> Study:
        return Study(
            self.passed.read().select(*VARIANT_COLUMNS), self.samples.keep(self.among)
        )

    def result(self) -> DataFrame:
        qc_df = self.passed.read().unionByName(self.quarantine.read())
        return qc_df.select("variant_key", "f_miss", "maf", "p_value", "verdict")
