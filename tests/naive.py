"""Brute-force reference implementations of the library's methods, using in-memory matrices.

They share no code with the library and follow the definitions as literally as possible.
"""

from __future__ import annotations

import math
import operator
import re
from decimal import Decimal
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

WINDOW_SIZE = 5_000_000


def chromosome(name: str) -> int:
    normalised = name.strip(" \t\r\n").upper().removeprefix("CHR")
    if re.fullmatch("[0-9]{1,2}", normalised) and int(normalised) <= 26:
        return int(normalised)
    return {"X": 23, "Y": 24, "XY": 25, "MT": 26}.get(normalised, 0)


def matrix(rows, width: int) -> np.ndarray:
    padded = np.full((len(rows), width), np.nan)
    for padded_row, values in zip(padded, rows):
        if values is not None:
            padded_row[: len(values)] = values[:width]
    return padded


def call_matrix(rows, width: int) -> np.ndarray:
    raw_calls = matrix(rows, width)
    return np.where(np.isin(raw_calls, (0, 1, 2)), raw_calls, np.nan)


def parse_digit_matrix(digit_strings) -> np.ndarray:
    """Parse digit strings into matrix rows, with NaN for '.'."""
    codes = np.array(
        [np.frombuffer(text.encode(), np.uint8) for text in digit_strings], float
    )
    return np.where(codes == ord("."), np.nan, codes - ord("0"))


def round_to_six_digits(values) -> list[float]:
    return [float(f"{value:.5e}") for value in values]


def allele_frequency(calls: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.nansum(calls, axis=1) / (2 * np.isfinite(calls).sum(axis=1))


def maf(calls: np.ndarray) -> np.ndarray:
    return np.minimum(allele_frequency(calls), allele_frequency(2 - calls))


def standardise_calls(calls: np.ndarray) -> np.ndarray:
    """Return the polymorphic variants, centred and scaled, with missing calls set to 0."""
    calls = calls[maf(calls) > 0]
    p = allele_frequency(calls)[:, None]
    return np.nan_to_num((calls - 2 * p) / np.sqrt(2 * p * (1 - p)))


@cache
def equilibrium_p(n0: int, n1: int, n2: int) -> float:
    """Compute the Hardy-Weinberg exact test p-value from factorials at 28-digit precision."""
    n, r = n0 + n1 + n2, n1 + 2 * min(n0, n2)
    factorial = list(accumulate(range(1, n + 1), operator.mul, initial=Decimal(1)))
    weights = {
        k: Decimal(2) ** k
        / (factorial[k] * factorial[(r - k) // 2] * factorial[n - (r + k) // 2])
        for k in range(r % 2, r + 1, 2)
    }
    tail_weights = (
        w for w in weights.values() if w <= weights[n1] * Decimal("1.000000001")
    )
    return max(float(sum(tail_weights) / sum(weights.values())), 1e-300)


def hwe_p_values(calls: np.ndarray, chromosomes, samples: pd.DataFrame) -> np.ndarray:
    founders = samples.founder.to_numpy()
    females = (samples.sex == 2).to_numpy()
    eligible = (
        row[founders & (females | (c != 23)) & (c not in (24, 26))]
        for row, c in zip(calls, chromosomes)
    )
    return np.array(
        [equilibrium_p(*(int((row == g).sum()) for g in range(3))) for row in eligible]
    )


def greedy_prune(ranking, get_neighbours) -> dict:
    """Map each node to the first retained neighbour ranked above it, or None if it is retained."""
    rank = {node: i for i, node in enumerate(ranking)}
    pruned_by = {}
    for node in rank:
        retained = [
            other
            for other in get_neighbours(node)
            if pruned_by.get(other, node) is None
        ]
        pruned_by[node] = min(retained, key=rank.get, default=None)
    return pruned_by


def prune(
    variants: pd.DataFrame, founder_calls: np.ndarray, window_size: int, step: int
) -> dict:
    """LD-prune polymorphic variants on known chromosomes by row, using :func:`greedy_prune`."""
    pruned_by, frequencies = {}, maf(founder_calls)
    for _, chrom_variants in variants[variants.chr > 0].groupby("chr"):
        rows = chrom_variants.sort_values(["pos", "variant_key"]).index.to_numpy()
        offsets = {row: i for i, row in enumerate(rows)}

        def find_ld_neighbours(row, rows=rows, offsets=offsets):
            i = offsets[row]
            starts = [
                start for start in range(0, i + 1, step) if i < start + window_size
            ]
            others = rows[starts[0] : starts[-1] + window_size] if starts else rows[:0]
            called = np.isfinite(founder_calls[row] + founder_calls[others])
            x, y = (
                np.where(called, founder_calls[r], 0).astype(np.int64)
                for r in (row, others)
            )
            xy, xx, yy = (
                called.sum(1) * (a * b).sum(1) - a.sum(1) * b.sum(1)
                for a, b in ((x, y), (x, x), (y, y))
            )
            return others[5 * xy**2 > xx * yy]

        ranking = sorted(rows[frequencies[rows] > 0], key=lambda row: -frequencies[row])
        pruned_by |= greedy_prune(ranking, find_ld_neighbours)
    return pruned_by


def sharing(calls: np.ndarray, p: np.ndarray) -> pd.DataFrame:
    """Compute identity by state and by descent for each pair of sample columns ``a < b``."""
    calls_by_sample = np.ascontiguousarray(calls.T)
    parts = []
    for a, sample_calls in enumerate(calls_by_sample):
        diffs = np.abs(calls_by_sample[a + 1 :] - sample_calls)
        counts = {f"ibs{2 - diff}": (diffs == diff).sum(axis=1) for diff in (2, 1, 0)}
        parts.append(
            pd.DataFrame(
                {"a": a, "b": np.arange(a + 1, len(calls_by_sample)), **counts}
            )
        )
    pairs = pd.concat(parts, ignore_index=True)
    q = 1 - p
    n = (pairs.ibs0 + pairs.ibs1 + pairs.ibs2).replace(0, np.nan)
    terms = (
        2 * p**2 * q**2,
        4 * p * q * (p**2 + q**2),
        p**4 + q**4 + 4 * p**2 * q**2,
        2 * p * q,
        1 - 2 * p * q,
    )
    e00, e10, e20, e11, e21 = (n * pd.Series(term).mean() for term in terms)
    z0 = (pairs.ibs0 / e00).clip(0, 1)
    z1 = ((pairs.ibs1 - z0 * e10) / e11).clip(0, 1)
    z2 = ((pairs.ibs2 - z0 * e20 - z1 * e21) / n).clip(0, 1)
    return pairs.assign(
        dst=(pairs.ibs2 + pairs.ibs1 / 2) / n, z0=z0, z1=z1, z2=z2, pi_hat=z1 / 2 + z2
    )


def homozygosity(calls: np.ndarray, founders: np.ndarray) -> pd.DataFrame:
    calls = calls[maf(calls[:, founders]) > 0]
    p = allele_frequency(calls[:, founders])[:, None]
    n_called = pd.Series(np.isfinite(calls).sum(axis=0)).replace(0, np.nan)
    observed = np.isin(calls, (0, 2)).sum(axis=0)
    expected = (np.isfinite(calls) * (1 - 2 * p * (1 - p))).sum(axis=0)
    return pd.DataFrame(
        {
            "f": (observed - expected) / (n_called - expected),
            "rate": 1 - observed / n_called,
        }
    )


def dosages(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return expected dosage and its variance per site and sample, imputing all-zero triples."""
    present = probs.sum(axis=2) > 0
    e = probs @ [0, 1, 2]
    t = e.sum(axis=1, keepdims=True) / np.maximum(
        2 * present.sum(axis=1, keepdims=True), 1
    )
    return np.where(present, e, 2 * t), np.where(
        present, probs @ [0, 1, 4] - e**2, 2 * t * (1 - t)
    )


def least_squares_residuals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return y - x @ np.linalg.lstsq(x, y)[0]


def score_test(
    probs: np.ndarray, x: np.ndarray, y: np.ndarray, binary: bool = False
) -> pd.DataFrame:
    if binary:
        coefficients = np.zeros(x.shape[1])
        for _ in range(25):
            m = 1 / (1 + np.exp(-x @ coefficients))
            r, w, s = y - m, m * (1 - m), 1.0
            coefficients += np.linalg.lstsq(x * np.sqrt(w)[:, None], r / np.sqrt(w))[0]
    else:
        r = least_squares_residuals(x, y)
        w = np.ones(len(y))
        s = r @ r / len(y)
    e, v = dosages(probs)
    c = v @ w + (
        least_squares_residuals(x * np.sqrt(w)[:, None], (e * np.sqrt(w)).T) ** 2
    ).sum(axis=0)
    j = c - v @ r**2 / s
    j = np.where((j > 1e-6) & (len(y) >= 100) & (w.min() > 1e-9), j, np.nan)
    beta, se = e @ r / j, np.sqrt(s / j)
    p_value = np.maximum([math.erfc(abs(z) / math.sqrt(2)) for z in beta / se], 1e-300)
    return pd.DataFrame(
        {
            "beta": beta,
            "se": se,
            "chi2": (beta / se) ** 2,
            "add_info": j / c,
            "p_value": p_value,
        }
    )


def summary(probs: np.ndarray) -> pd.DataFrame:
    n_present = pd.Series((probs.sum(axis=2) > 0).sum(axis=1)).replace(0, np.nan)
    sums = pd.DataFrame(probs.sum(axis=1), columns=["sum_p0", "sum_p1", "sum_p2"])
    e, mass = probs @ [0, 1, 2], sums.sum(axis=1)
    t = e.sum(axis=1) / (2 * n_present)
    f = e.sum(axis=1) / (2 * mass)
    info = 1 - (probs @ [0, 1, 4] - e**2).sum(axis=1) / n_present / (2 * t * (1 - t))
    return sums.assign(
        null_mass=(probs.shape[1] - mass).round(6).clip(lower=0),
        maf=np.minimum(f, 1 - f),
        avg_max=probs.max(axis=2).sum(axis=1) / n_present,
        info=info.mask(t * (1 - t) < 1e-9, 1.0),
    )


def calls_to_probabilities(calls: np.ndarray) -> np.ndarray:
    """One-hot encode hard calls as genotype probability triples."""
    return (calls[:, :, None] == np.arange(3)).astype(float)


class NaiveReference:
    """Loads a folder's tables as pandas DataFrames, with row-aligned NumPy matrices."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @classmethod
    @cache
    def of(cls, folder: str) -> NaiveReference:
        return cls(folder)

    def _read(self, name: str, *sort_columns: str) -> pd.DataFrame:
        df = pq.read_table(f"{self.folder}/{name}.parquet").to_pandas()
        if "chrom" in df:
            df["chr"] = df.chrom.map(chromosome)
        return df.sort_values(list(sort_columns), ignore_index=True)

    @cached_property
    def samples(self) -> pd.DataFrame:
        df = self._read("study_samples", "sample_key")
        return df.assign(founder=(df.father == "0") & (df.mother == "0"))

    @cached_property
    def variants(self) -> pd.DataFrame:
        return self._read("genotypes", "variant_key")

    @cached_property
    def calls(self) -> np.ndarray:
        return call_matrix(self.variants.calls, len(self.samples))

    @cached_property
    def panel_samples(self) -> pd.DataFrame:
        df = self._read("panel_samples", "panel_key")
        return df.assign(
            known=[(pop or "").strip(" \t\r\n") or None for pop in df["pop"]]
        )

    @cached_property
    def sites(self) -> pd.DataFrame:
        return self._in_windows(
            self._read("panel_sites", "chr", "pos", "panel_site_key")
        )

    @cached_property
    def haplotypes(self) -> np.ndarray:
        return (matrix(self.sites.haps, 2 * len(self.panel_samples)) == 1).astype(float)

    @cached_property
    def panel_calls(self) -> np.ndarray:
        return self.haplotypes[:, 0::2] + self.haplotypes[:, 1::2]

    @cached_property
    def records(self) -> pd.DataFrame:
        df = self._read("gen_records", "site_key", "written_at")
        return self._in_windows(
            df.drop_duplicates("site_key", keep="last", ignore_index=True)
        )

    @cached_property
    def triples(self) -> np.ndarray:
        probs = matrix(self.records.probs, 3 * len(self.samples)).reshape(
            len(self.records), -1, 3
        )
        return np.where(
            ((probs >= 0) & (probs <= 1)).all(axis=2, keepdims=True), probs, 0
        )

    @cached_property
    def people(self) -> pd.DataFrame:
        df = self._read("cohort_scans", "person_id", "scanned_at")
        df = df.drop_duplicates("person_id", keep="last", ignore_index=True)
        return df.assign(
            known=[(label or "").strip(" \t\r\n") or None for label in df.ancestry]
        )

    @cached_property
    def scans(self) -> np.ndarray:
        """Cohort call matrix with one row per marker and one column per person."""
        return call_matrix(self.people.calls, 4000).T

    @cached_property
    def sizes(self) -> pd.Series:
        return (
            self._read("chrom_sizes", "chr")
            .query("1 <= chr <= 22")
            .groupby("chr")
            .size_bp.max()
        )

    def _in_windows(self, df: pd.DataFrame) -> pd.DataFrame:
        """Add a ``window_start`` column, set to 0 for positions outside all windows."""
        in_bounds = (df.pos >= 1) & (df.pos <= df.chr.map(self.sizes))
        return df.assign(
            window_start=np.where(
                in_bounds, (df.pos - 1) // WINDOW_SIZE * WINDOW_SIZE + 1, 0
            )
        )

    def centimorgans(self, chrom: int, positions: np.ndarray) -> np.ndarray:
        points = self._map[self._map.chr == chrom].groupby("pos").cm.min()
        return (
            np.interp(positions, points.index, points)
            if len(points)
            else positions / 1e6
        )

    @cached_property
    def _map(self) -> pd.DataFrame:
        points = self._read("genetic_map", "pos")
        return points[np.isfinite(points.cm)]

    def _same_alleles(
        self, variants: pd.DataFrame, sites: pd.DataFrame, join_keys: list[str]
    ) -> pd.DataFrame:
        """Join ``variant`` and ``site`` rows with matching alleles, flagging ``swapped`` pairs."""
        left = variants.reset_index(names="variant")
        right = sites.reset_index(names="site")
        pairs = left.merge(right, on=join_keys, suffixes=("", "_site"))
        a1, a2, b1, b0 = (
            pairs[name].map(lambda a: a.encode().upper())
            for name in ("a1", "a2", "a1_site", "a0")
        )
        is_match = (a1 == b1) & (a2 == b0)
        is_swap = (a1 == b0) & (a2 == b1)
        return pairs.assign(swapped=~is_match)[is_match | is_swap]

    def typed(
        self, variants: pd.DataFrame | None = None
    ) -> tuple[pd.Series, np.ndarray]:
        """Return typed sites' ``variant_key`` and calls aligned to the panel's a1, by site row."""
        variants = self.variants if variants is None else variants
        pairs = self._same_alleles(
            variants.query("1 <= chr <= 22"), self.sites, ["chr", "pos"]
        )
        pairs = pairs.sort_values(["variant_key", "swapped", "panel_site_key"])
        pairs = (
            pairs.drop_duplicates("variant").drop_duplicates("site").sort_values("site")
        )
        aligned = np.full((len(self.sites), len(self.samples)), np.nan)
        calls = self.calls[pairs.variant]
        aligned[pairs.site] = np.where(
            pairs.swapped.to_numpy()[:, None], 2 - calls, calls
        )
        return pairs.set_index("site").variant_key, aligned

    def typed_windows(self, typed_keys: pd.Series) -> list[pd.DataFrame]:
        sites = self.sites.assign(typed=self.sites.index.isin(typed_keys.index)).query(
            "window_start > 0"
        )
        return [
            group
            for _, group in sites.groupby(["chr", "window_start"])
            if group.typed.any()
        ]

    def independent(
        self,
        variants: pd.DataFrame,
        sample_mask: np.ndarray,
        window_size: int,
        step: int,
    ) -> list[int]:
        founder_calls = self.calls[:, sample_mask & self.samples.founder]
        pruned_by = prune(
            variants.query("1 <= chr <= 22"), founder_calls, window_size, step
        )
        return sorted(row for row, neighbour in pruned_by.items() if neighbour is None)

    def sharing(self, variants: pd.DataFrame, mask: np.ndarray) -> pd.DataFrame:
        calls = self.calls[self.independent(variants, mask, 60, 5)]
        pairs = sharing(
            calls[:, mask], allele_frequency(calls[:, mask & self.samples.founder])
        )
        return pairs.assign(
            a=np.flatnonzero(mask)[pairs.a], b=np.flatnonzero(mask)[pairs.b]
        )

    @cached_property
    def joint_relationships(self) -> np.ndarray:
        """Genetic relationship matrix for the joint PCA of study and panel samples."""
        independent_variants = self.variants.loc[
            self.independent(self.variants, np.ones(len(self.samples), bool), 100, 20)
        ]
        unique_sites = (
            self.sites.query("rsid != '.'")
            .sort_values("panel_site_key")
            .drop_duplicates("rsid")
        )
        pairs = self._same_alleles(independent_variants, unique_sites, ["rsid"])
        panel_calls = self.panel_calls[pairs.site]
        panel_calls = np.where(
            pairs.swapped.to_numpy()[:, None], 2 - panel_calls, panel_calls
        )
        z = standardise_calls(np.hstack([self.calls[pairs.variant], panel_calls]))
        return z.T @ z / len(z)

    @cache
    def quality_control(
        self, min_maf: float | None = 0.0001
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return variants and samples with a failure flag per QC check and a ``verdict``."""
        variants = self.variants.copy()
        samples = self.samples.copy()
        missing = np.isnan(self.calls)
        founders = samples.founder.to_numpy()
        ranked_variants = variants.assign(n_miss=missing.sum(axis=1)).sort_values(
            ["n_miss", "variant_key"]
        )
        variants["listed"] = ranked_variants.duplicated(["chr", "pos"])
        variants["duplicate"] = variants.rsid.isin(variants.rsid[variants.listed])
        f_miss = missing[~variants.duplicate].mean(axis=0)
        passes_mind = f_miss <= 0.03
        variants["geno"] = missing[:, passes_mind].mean(axis=1) > 0.05
        variants["maf"] = min_maf is not None and ~(
            maf(self.calls[:, passes_mind & founders]) >= min_maf
        )
        variants["hwe"] = (
            hwe_p_values(self.calls[:, passes_mind], variants.chr, samples[passes_mind])
            < 0.00001
        )
        variants["verdict"] = _first_true_column(
            variants[["duplicate", "geno", "maf", "hwe"]]
        )

        filtered = variants.query("verdict == 'kept'")
        f = homozygosity(self.calls[variants.chr == 23], founders).f
        het_rate = homozygosity(
            self.calls[filtered.query("1 <= chr <= 22").index], passes_mind & founders
        ).rate.where(passes_mind)
        related = self.sharing(filtered, passes_mind).query("pi_hat > 0.1875")
        samples["mind"] = ~passes_mind
        samples["sex"] = ~(
            (samples.sex == 1) & (f > 0.8) | (samples.sex == 2) & (f < 0.2)
        )
        samples["related"] = samples.index.isin(
            np.where(f_miss[related.a] >= f_miss[related.b], related.a, related.b)
        )
        samples["het"] = (het_rate - het_rate.mean()).abs() > 3 * het_rate.std()
        samples["verdict"] = _first_true_column(
            samples[["mind", "sex", "related", "het"]]
        )
        return variants, samples

    def analysed(self, trait: str = "tiv") -> pd.DataFrame:
        """Return the last phenotype record of each analysis sample, indexed by sample row."""
        latest = self._read("phenotypes", "line_no").drop_duplicates(
            ["id_1", "id_2"], keep="last"
        )
        ids = self.samples[["sample_key", "fid", "iid"]].reset_index()
        df = ids.merge(
            latest, left_on=["fid", "iid"], right_on=["id_1", "id_2"]
        ).set_index("index")
        df = df[np.isfinite(df[[trait, "age", "height"]]).all(axis=1) & df.sex.notna()]
        return df[df.affected.isin((0, 1))] if trait == "affected" else df

    def scan(
        self, trait: str = "tiv", people: pd.DataFrame | None = None
    ) -> pd.DataFrame:
        people = self.analysed(trait) if people is None else people
        results = score_test(
            self.triples[:, people.index],
            design(people),
            people[trait].to_numpy(),
            trait == "affected",
        )
        return self.records.join(results).assign(n_samples=len(people))


def design(people: pd.DataFrame) -> np.ndarray:
    dummies = pd.get_dummies(people.sex).iloc[:, :-1]
    return np.column_stack(
        [np.ones(len(people)), people.age, people.height, dummies.astype(float)]
    )


def _first_true_column(flags: pd.DataFrame) -> pd.Series:
    return flags.assign(kept=True).idxmax(axis=1)
