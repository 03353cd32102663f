"""Streaming job for scans in the ``Cohort`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.calls import missing_count
from genoloom.model import SCREENING_MARKERS
from genoloom.settings import Cutoffs
from genoloom.streaming.base import StreamJob

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(scanned_at) / 86400)))"


class CentreQuality(StreamJob):
    """Aggregates scan quality by centre and UTC week to detect failing laboratories.

    State holds an entry for every scan seen, so duplicates are dropped however late they arrive.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        markers: int = SCREENING_MARKERS,
        cutoffs: Cutoffs = Cutoffs(),
    ) -> None:
        super().__init__(spark, folder)
        self.markers, self.cutoffs = markers, cutoffs
        self.weeks = self.table("weeks")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scans_df = stream_df.withColumn(
            "n_miss", missing_count(self.markers)
        ).selectExpr(
            "coalesce(centre, 'unknown') as centre",
            f"trunc({_UTC_DAY}, 'week') as week_start",
            "person_id",
            "scanned_at",
            "n_miss",
        )
        # Streaming doesn't support distinct counts. Emit an extra row with a null timestamp for
        # each scan; deduplication leaves one such row per centre, week and person.
        deduplicated_df = scans_df.selectExpr(
            "centre",
            "week_start",
            "person_id",
            "stack(2, scanned_at, n_miss, null, null) as (scanned_at, n_miss)",
        ).dropDuplicates(["centre", "week_start", "person_id", "scanned_at"])
        return deduplicated_df.groupBy("centre", "week_start").agg(
            F.expr("count(scanned_at) as n_scans"),
            F.expr("count_if(scanned_at is null) as n_people"),
            F.count_if(F.col("n_miss") / self.markers > self.cutoffs.mind).alias(
                "n_failed"
            ),
            F.expr(f"avg(n_miss) / {self.markers} as mean_f_miss"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read_last()
