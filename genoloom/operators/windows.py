"""Genomic windows that partition the autosomes for imputation and association testing."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.batches import ceil_div
from genoloom.functions.genome import AUTOSOMES, IS_AUTOSOME
from genoloom.functions.text import lookup_constant
from genoloom.model import on_chromosomes
from genoloom.runtime import collect_bounded, create_local_df
from genoloom.settings import WINDOW_SIZE

WINDOW_KEY = ["chr", "window_start"]

# Size limit for any table with one row per window. The human autosomes have about 600 windows.
MAX_WINDOWS = 200_000


class Window(NamedTuple):
    chr: int
    window_start: int


@dataclass(frozen=True)
class Genome:
    """Autosome lengths and the windows derived from them. Window bounds are inclusive.

    A position's window is computed arithmetically, so assigning rows to windows needs no join.
    """

    sizes: Mapping[int, int]
    window_size: int = WINDOW_SIZE

    def __post_init__(self) -> None:
        if (
            sum(ceil_div(size, self.window_size) for size in self.sizes.values())
            > MAX_WINDOWS
        ):
            raise InputError(
                f"the chromosome sizes give more than {MAX_WINDOWS:,} windows"
            )

    @classmethod
    def of(cls, sizes: DataFrame) -> Genome:
        """Build a genome from ``chr, size_bp`` rows, using the maximum length per chromosome."""
        max_sizes = (
            sizes.where(f"{IS_AUTOSOME} and size_bp > 0").groupBy("chr").max("size_bp")
        )
        table = collect_bounded(max_sizes, len(AUTOSOMES), "autosomes").sort_by("chr")
        return cls(dict(zip(*table.to_pydict().values())))

    def only(self, chromosomes: Collection[int]) -> Genome:
        return replace(
            self, sizes={c: size for c, size in self.sizes.items() if c in chromosomes}
        )

    def windows(self) -> list[Window]:
        step = self.window_size
        return [
            Window(c, start)
            for c, size in self.sizes.items()
            for start in range(1, size + 1, step)
        ]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one ``chr, window_start, window_end, label`` row per window."""
        sizes = create_local_df(spark, self.sizes.items(), "chr int, size_bp bigint")
        starts = f"explode(sequence(1L, size_bp, {self.window_size}L)) as window_start"
        return sizes.selectExpr("*", starts).selectExpr(
            *WINDOW_KEY,
            f"window_start + least({self.window_size - 1}, size_bp - window_start) as window_end",
            "concat_ws('-', concat('chr', chr), window_start, window_end) as label",
        )

    def window_start(self) -> Column:
        """Return the window start for a row's ``chr`` and ``pos``, or null if out of range."""
        size = lookup_constant(
            (self.sizes.get(c, 0) for c in range(AUTOSOMES[-1] + 1)), "chr"
        )
        start = F.expr(f"pos - (pos - 1) % {self.window_size}")
        return F.when(F.col("pos").between(1, size), start)

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``window_start`` and drop rows that are not in any window."""
        return df.withColumn("window_start", self.window_start()).dropna(
            subset="window_start"
        )

    def within(self, windows: Collection[Window]) -> Column:
        """Return a predicate that matches rows in any of the given windows."""
        window_ids = ", ".join(
            ["0L", *(f"{w.window_start * 100 + w.chr}L" for w in windows)]
        )
        matches_id = F.expr(
            f"(pos - (pos - 1) % {self.window_size}) * 100 + chr in ({window_ids})"
        )
        in_window = F.when(self.window_start().isNotNull(), matches_id).otherwise(False)
        # The separate filter on chr lets Spark prune the partitions of other chromosomes.
        return on_chromosomes(sorted({window.chr for window in windows})) & in_window


def window_coverage(genome: Genome, variants: DataFrame, sites: DataFrame) -> DataFrame:
    """Count study variants and panel sites per window. ``sites`` must have a ``typed`` flag.

    Windows with no typed sites cannot be imputed and are marked ``skipped``.
    """
    positions = variants.select("chr", "pos").unionByName(
        sites.select("chr", "pos", "typed"), True
    )
    counts = (
        genome.place(positions)
        .groupBy(WINDOW_KEY)
        .agg(
            F.expr("count_if(typed is null) as n_variants"),
            F.expr("count(typed) as n_panel_sites"),
            F.expr("count_if(typed) as n_typed"),
        )
    )
    coverage = (
        genome.frame(variants.sparkSession).join(counts, WINDOW_KEY, "left").fillna(0)
    )
    return coverage.selectExpr(
        "*", "n_panel_sites - n_typed as n_untyped", "n_typed = 0 as skipped"
    )


def find_out_of_range_variants(genome: Genome, variants: DataFrame) -> DataFrame:
    """Return autosomal variants outside chromosome bounds, a sign of the wrong genome build."""
    out_of_range_df = variants.where(IS_AUTOSOME).where(genome.window_start().isNull())
    return out_of_range_df.select("variant_key", "chr", "pos", "rsid")
