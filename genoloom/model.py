"""The library's core dataset types.

Each is a matrix stored as a DataFrame, with one row per item of the unbounded dimension (variants,
sites or people) and an array column for the other. Sample metadata for these arrays is needed by
every task and is no larger than a few rows, so it is held in memory as a :class:`SampleIndex`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from genoloom.functions import calls
from genoloom.functions.batches import to_arrow, vector
from genoloom.operators.keyed import broadcast_if_small, latest_per_key
from genoloom.runtime import collect_bounded

# Rows with more samples than this are rejected, which bounds the data sent to every task.
MAX_SAMPLES = 2_000_000
SCREENING_MARKERS = 4000
MALE, FEMALE = 1, 2

VARIANT_ORDER = ("chr", "pos", "variant_key")
PANEL_ORDER = ("chr", "pos", "panel_site_key")
SITE_ORDER = ("chr", "pos", "site_key")

VARIANT_COLUMNS = ("variant_key", "chr", "rsid", "cm", "pos", "a1", "a2", "calls")
SITE_COLUMNS = ("chr", "snp_id", "rsid", "pos", "allele_a", "allele_b")


@dataclass(frozen=True, eq=False)
class SampleIndex:
    """Sample metadata in array order. A sample's ``slot`` is its zero-based array index."""

    spark: SparkSession
    table: pa.Table

    @classmethod
    def of(cls, samples_df: DataFrame, order_by: str = "slot") -> SampleIndex:
        """Build an index from a DataFrame with one row per sample, such as sample QC results."""
        table = collect_bounded(samples_df, MAX_SAMPLES, "samples in one data set")
        return cls(samples_df.sparkSession, table.sort_by(order_by)).without("slot")

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, column: str) -> np.ndarray:
        return vector(self.table[column])

    def rows(self, *columns: str) -> dict[str, list]:
        return self.table.select(columns).to_pydict()

    @property
    def everyone(self) -> np.ndarray:
        return np.ones(len(self), bool)

    @property
    def founders(self) -> np.ndarray:
        return (self["father"] == "0") & (self["mother"] == "0")

    def frame(self) -> DataFrame:
        slots = pa.array(np.arange(len(self), dtype=np.int32))
        return self.spark.createDataFrame(self.table.append_column("slot", slots))

    def marks(self, rows: DataFrame) -> np.ndarray:
        """Return a mask of samples whose ``sample_key`` is in ``rows`` (at most one row each)."""
        keys = collect_bounded(
            rows.select("sample_key"), MAX_SAMPLES, "samples in one data set"
        )
        return np.isin(self["sample_key"], vector(keys["sample_key"]))

    def among(self, other: SampleIndex) -> np.ndarray:
        """Return a mask of samples that are also in another index of the same study."""
        return np.isin(self["sample_key"], other["sample_key"])

    def groups(self, column: str) -> tuple[pa.Array, np.ndarray]:
        """Return a column's distinct non-null values and its one-hot encoding per sample."""
        values = self.table[column].unique().drop_null().sort()
        return values, self[column][:, None] == vector(values)

    def keep(self, mask: np.ndarray) -> SampleIndex:
        return replace(self, table=self.table.filter(pa.array(mask, pa.bool_())))

    def having(self, **columns: np.ndarray | pa.Array) -> SampleIndex:
        """Return a copy with the given columns added or replaced."""
        merged = dict(zip(self.table.column_names, self.table.columns))
        merged |= {name: to_arrow(values) for name, values in columns.items()}
        return replace(self, table=pa.table(merged))

    def without(self, *columns: str) -> SampleIndex:
        existing_cols = [name for name in columns if name in self.table.column_names]
        return replace(self, table=self.table.drop_columns(existing_cols))


def is_packed(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, BinaryType)


@dataclass(frozen=True, eq=False)
class Study:
    """Array genotypes.

    Attributes:
        variants: ``VARIANT_COLUMNS``; ``calls`` counts the copies of ``a1``, one call per sample.
        samples: ``sample_key, fid, iid, father, mother, sex, pheno``.
    """

    variants: DataFrame
    samples: SampleIndex

    @property
    def width(self) -> int:
        return len(self.samples)

    def with_variants(self, variants: DataFrame) -> Study:
        return replace(self, variants=variants)

    def where(self, condition: Column | str) -> Study:
        return self.with_variants(self.variants.where(condition))

    def packed(self) -> Study:
        if is_packed(self.variants, "calls"):
            return self
        return self.with_variants(
            self.variants.withColumn("calls", calls.packed(self.width))
        )

    def pinned(self) -> Study:
        """Pack and checkpoint a study that is expensive to compute and read more than once."""
        return self.with_variants(self.packed().variants.checkpoint())

    def unpacked(self) -> Study:
        if not is_packed(self.variants, "calls"):
            return self
        return self.with_variants(
            self.variants.withColumn("calls", calls.calls_as_array(self.width))
        )

    def keep_samples(self, mask: np.ndarray) -> Study:
        if mask.all():
            return self
        subset_df = self.variants.withColumn("calls", calls.packed(self.width, mask))
        return Study(subset_df, self.samples.keep(mask))


@dataclass(frozen=True, eq=False)
class PhasedStudy:
    """A study whose calls are phased into haplotypes.

    Attributes:
        variants: ``variant_key, chr, rsid, pos, a1, a2, phased``, with two packed alleles per
            sample; 1 encodes ``a1``.
        samples: at least ``sample_key, fid, iid``.
    """

    variants: DataFrame
    samples: SampleIndex

    @property
    def width(self) -> int:
        return len(self.samples)

    def where(self, condition: Column | str) -> PhasedStudy:
        return replace(self, variants=self.variants.where(condition))


@dataclass(frozen=True, eq=False)
class Panel:
    """A reference panel of phased haplotypes with population labels.

    Attributes:
        sites: ``panel_site_key, chr, rsid, pos, a0, a1, haps``, with two alleles per sample;
            1 encodes ``a1``. An unphased panel, which is used only for merging, has packed
            ``calls`` instead of ``haps``.
        samples: ``panel_key, fid, iid, sex, pop``; ``pop`` is trimmed, and null if unknown.
    """

    sites: DataFrame
    samples: SampleIndex

    @property
    def width(self) -> int:
        """The number of haplotypes."""
        return 2 * len(self.samples)

    @property
    def is_phased(self) -> bool:
        return "haps" in self.sites.columns

    def where(self, condition: Column | str) -> Panel:
        return replace(self, sites=self.sites.where(condition))

    def packed(self) -> Panel:
        if not self.is_phased or is_packed(self.sites, "haps"):
            return self
        return replace(
            self, sites=self.sites.withColumn("haps", calls.pack_haplotypes(self.width))
        )


@dataclass(frozen=True, eq=False)
class Imputed:
    """Genotype probabilities.

    Attributes:
        records: ``site_key, chr, snp_id, rsid, pos, allele_a, allele_b, probs``, with a triple per
            sample for 0, 1 and 2 copies of ``allele_b``. If there is a ``written_at`` column, a
            site may have several records, and the latest is the *current* one.
        samples: at least ``sample_key, fid, iid``.
    """

    records: DataFrame
    samples: SampleIndex

    @property
    def width(self) -> int:
        return len(self.samples)

    @property
    def identity(self) -> list[str]:
        """The key columns that identify a record."""
        return [
            name for name in ("site_key", "written_at") if name in self.records.columns
        ]

    def per_site(
        self, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Select ``identity`` and ``columns`` from each current record that matches ``where``.

        The columns are computed before deduplicating to the latest record, so only the results are
        shuffled, not the probabilities.
        """
        filtered_df = self.records if where is None else self.records.where(where)
        projected_df = filtered_df.select(*self.identity, *columns)
        if "written_at" not in self.identity:
            return projected_df
        if where is None:
            return latest_per_key(projected_df, ["site_key"], "written_at")
        # A record that doesn't match the filter still supersedes older ones that do.
        excluded_df = self.records.where(~where.eqNullSafe(True)).select(*self.identity)
        flagged_df = projected_df.withColumn("chosen", F.lit(True))
        versions_df = flagged_df.unionByName(excluded_df, allowMissingColumns=True)
        return (
            latest_per_key(versions_df, ["site_key"], "written_at")
            .where("chosen")
            .drop("chosen")
        )

    def records_of(self, keys_df: DataFrame) -> DataFrame:
        """Join a narrow DataFrame of distinct ``identity`` keys back to the full records."""
        keys_df = keys_df.checkpoint()
        matched_df = self.records.join(
            broadcast_if_small(keys_df, keys_df.count()), self.identity
        )
        return latest_per_key(matched_df, ["site_key"], self.identity[-1])


@dataclass(frozen=True, eq=False)
class Cohort:
    """A large cohort genotyped on a small screening array.

    Attributes:
        scans: ``person_id, centre, scanned_at, ancestry, calls``, with a call per marker. A person
            may have several scans; the latest is the *current* one.
        markers: the number of markers on the array.
    """

    scans: DataFrame
    markers: int = SCREENING_MARKERS

    def per_person(self, *columns: Column | str) -> DataFrame:
        """Select ``person_id`` and ``columns`` from each current scan; only these are shuffled."""
        projected_df = self.scans.select("person_id", "scanned_at", *columns)
        return latest_per_key(projected_df, ["person_id"], "scanned_at").drop(
            "scanned_at"
        )


def on_chromosomes(chromosomes: Sequence[int]) -> Column:
    return F.expr(
        f"chr in ({', '.join(f'{chrom:d}' for chrom in chromosomes)})"
        if chromosomes
        else "false"
    )
