"""Job parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

GENOME_WIDE_SIGNIFICANCE = 5e-8
WINDOW_SIZE = 5_000_000


@dataclass(frozen=True)
class Cutoffs:
    """Quality control thresholds (Anderson et al. 2010). A value equal to a cutoff passes.

    Attributes:
        mind: maximum missing call rate per sample.
        geno: maximum missing call rate per variant.
        maf: minimum minor allele frequency; None disables the filter.
        hwe: minimum p-value of the Hardy-Weinberg test.
        pi_hat: maximum identity-by-descent (IBD) proportion between two samples.
        male_f: X inbreeding coefficient above which a sample is inferred to be male.
        female_f: X inbreeding coefficient below which a sample is inferred to be female.
        het_deviations: maximum distance of heterozygosity from the mean, in standard deviations.
    """

    mind: float = 0.03
    geno: float = 0.05
    maf: float | None = 0.0001
    hwe: float = 0.00001
    pi_hat: float = 0.1875
    male_f: float = 0.8
    female_f: float = 0.2
    het_deviations: float = 3.0


@dataclass(frozen=True)
class LdWindows:
    """Sliding windows for linkage disequilibrium: ``size`` variants wide, advancing by ``step``."""

    size: int = 100
    step: int = 20
    max_r2: float = 0.2


RELATEDNESS_LD_WINDOWS = LdWindows(size=60, step=5)


@dataclass(frozen=True)
class Formula:
    """The trait to test and the covariates to adjust for, as columns of the phenotype table.

    ``standardise`` scales a quantitative trait to mean 0 and variance 1 across the analysed samples,
    so that effect sizes are in standard deviations. The p-values are unaffected.
    """

    trait: str = "tiv"
    covariates: tuple[str, ...] = ("age", "height", "sex")
    binary: bool = False
    standardise: bool = False

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([self.trait, *self.covariates]))


@dataclass(frozen=True)
class StackingConfig:
    """Parameters for predicting a trait from array genotypes by whole-genome regression.

    Attributes:
        block_variants: number of consecutive variants on a chromosome that are fitted together.
        folds: number of cross-validation folds.
        heritabilities: grid of candidate values for the trait variance explained by the variants.
    """

    block_variants: int = 1000
    folds: int = 5
    heritabilities: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)


@dataclass(frozen=True)
class CopyingModelConfig:
    """Donor selection and linkage range parameters for the haplotype copying model.

    Attributes:
        flank_sites: number of flanking typed sites used on each side when imputing a segment.
        max_jumps: cap on the expected donor switches in one gap. Genetic maps are smooth whereas
            real haplotypes break abruptly, so no gap is treated as fully unlinked.
        donors: number of donor haplotypes the positional index selects per target haplotype.
        whole_panel_up_to: largest panel, in haplotypes, for which all are used as donors, which is
            exact. The cost grows with panel size; up to the default it is cheaper than the index.
        phasing_rounds: number of rounds of phasing the samples against the panel and one another,
            with ``phasing_donors`` each. With 0, a single pass uses the whole panel and no other
            samples, unless the panel is so large that iterating is cheaper.
    """

    flank_sites: int = 24
    max_jumps: float = 2.3
    donors: int = 32
    whole_panel_up_to: int = 200
    phasing_rounds: int = 0
    phasing_donors: int = 40


JOINT_PHASING = CopyingModelConfig(phasing_rounds=10)
