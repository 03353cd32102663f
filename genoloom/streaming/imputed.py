"""Streaming jobs for imputed records in the ``Imputed`` schema, plus a ``chunk`` column."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.model import SampleIndex
from genoloom.operators.association import score_test
from genoloom.operators.null_model import NullModel
from genoloom.operators.probabilities import is_malformed
from genoloom.sources.parts import KeyedStore
from genoloom.streaming.base import StreamJob, has_batch

SESSION_GAP = timedelta(hours=1)


class RollingScan(StreamJob):
    """Runs a score test on each record and upserts by site, keeping the latest ``written_at``."""

    def __init__(self, samples: SampleIndex, model: NullModel, folder: str) -> None:
        super().__init__(samples.spark, folder)
        self._test = score_test(len(samples), model)
        self._results = KeyedStore(
            self.spark, f"{self.folder}/results", ["site_key"], "written_at"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        tested_df = stream_df.withColumn("test", self._test)
        return tested_df.select(
            "site_key",
            "chr",
            "pos",
            "written_at",
            "test.beta",
            "test.se",
            "test.p_value",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._results.merge(batch_df)

    def result(self) -> DataFrame:
        return self._results.current()


class ChunkProgress(StreamJob):
    """Sessionizes each chunk's records into runs, split at gaps longer than ``session_gap``."""

    def __init__(
        self, samples: SampleIndex, folder: str, session_gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(samples.spark, folder)
        self._width = len(samples)
        self._pause = session_gap // timedelta(microseconds=1)
        self.runs = self.table("runs")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = stream_df.select(
            "site_key", "written_at", "chunk", is_malformed(self._width).alias("broken")
        )
        return records_df.dropDuplicates(["site_key", "written_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Records in a tumbling window as long as the session gap always belong to the same run.
        # Pre-aggregating reduces a skewed chunk to one row per window before the per-chunk sort.
        by_window = batch_df.groupBy(
            "chunk", F.expr(f"floor(unix_micros(written_at) / {self._pause}) as period")
        )
        intervals_df = by_window.agg(
            F.expr("min(written_at) as first_at"),
            F.expr("max(written_at) as last_at"),
            F.expr("count(*) as n_records"),
            F.expr("count_if(broken) as n_broken"),
        )
        # Consume the batch even if it was already written, so the stream can commit its state.
        intervals_df = intervals_df.drop("period").checkpoint()
        if not has_batch(self.runs, batch_id):
            combined_df = (
                intervals_df.unionByName(self.runs.read_last())
                if self.runs.last
                else intervals_df
            )
            self.runs.write(self._joined(combined_df), batch_id)

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = "partition by chunk order by first_at, last_at"
        previous_end = f"max(last_at) over ({window_spec} rows between unbounded preceding and 1 preceding)"
        starts_new_run = (
            f"unix_micros(first_at) - unix_micros({previous_end}) > {self._pause}"
        )
        return (
            intervals_df.selectExpr("*", f"{starts_new_run} as opens")
            .selectExpr("*", f"count_if(opens) over ({window_spec}) as run")
            .groupBy("chunk", "run")
            .agg(
                F.expr("min(first_at) as first_at"),
                F.expr("max(last_at) as last_at"),
                F.expr("sum(n_records) as n_records"),
                F.expr("sum(n_broken) as n_broken"),
            )
            .drop("run")
        )

    def result(self) -> DataFrame:
        return self.runs.read_last()
