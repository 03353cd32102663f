"""Stores for incremental loads of imputed chunks and cohort scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.functions.calls import missing_count, packed
from genoloom.functions.triples import summary
from genoloom.model import SCREENING_MARKERS, Cohort, Imputed, SampleIndex
from genoloom.operators.probabilities import is_malformed
from genoloom.sources.parts import KeyedStore


class ProbabilityStore:
    """Imputed sites partitioned by chromosome. Records from a rerun chunk are upserted."""

    def __init__(self, samples: SampleIndex, folder: str) -> None:
        self.samples = samples
        self._store = KeyedStore(
            samples.spark, folder, ["site_key"], "written_at", ["chr"]
        )

    def merge(self, records: DataFrame) -> None:
        self._store.merge(records.withColumn("broken", is_malformed(len(self.samples))))

    def condensed_into(self, folder: str) -> ProbabilityStore:
        """Compact into an equivalent new store, dropping superseded records' probabilities."""
        self._store.condense_into(folder, lasting=["chunk", "broken"])
        return ProbabilityStore(self.samples, folder)

    def imputed(self) -> Imputed:
        return Imputed(self._store.table.read(), self.samples)

    def broken_records(self) -> DataFrame:
        """Return the malformed records, whose ``probs`` don't match the sample index."""
        return (
            self._store.table.read()
            .where("broken")
            .select("site_key", "written_at", "chunk")
        )

    def inventory(self) -> DataFrame:
        """Return a summary of each site's latest record, with its version count."""
        sites = self.imputed().per_site(
            "chr", "pos", "chunk", summary(len(self.samples)).alias("summary")
        )
        return sites.join(self._store.history(), "site_key").selectExpr(
            "site_key",
            "chr",
            "pos",
            "chunk",
            "written_at",
            "n_versions",
            "summary.n_filled",
            "summary.sum_p1 + 2 * summary.sum_p2 as dosage_sum",
        )


class ScanStore:
    """One scan per person, with packed calls. A newer scan fully replaces the previous one."""

    def __init__(
        self, spark: SparkSession, folder: str, markers: int = SCREENING_MARKERS
    ) -> None:
        self.markers = markers
        self._store = KeyedStore(spark, folder, ["person_id"], "scanned_at")

    def merge(self, scans: DataFrame) -> None:
        columns = {"n_miss": missing_count(self.markers), "calls": packed(self.markers)}
        self._store.merge(scans.withColumns(columns))

    def condensed_into(self, folder: str) -> ScanStore:
        """Compact into an equivalent new store, dropping superseded scans' calls."""
        self._store.condense_into(folder)
        return ScanStore(self._store.table.spark, folder, self.markers)

    def cohort(self) -> Cohort:
        return Cohort(self._store.current().drop("n_miss"), self.markers)

    def inventory(self) -> DataFrame:
        """Summarise each person's latest scan, with their scan count and first scan time."""
        history = self._store.history().toDF("person_id", "n_scans", "first_at")
        scans = self._store.current().select(
            "person_id", "scanned_at", "centre", "ancestry", "n_miss"
        )
        return scans.join(history, "person_id")
