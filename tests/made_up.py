"""A small synthetic study for the tests, covering the edge cases that each table may contain.

All individuals, names and malformed lines are fictional.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
BYTES = pa.list_(pa.int8())
TIME = pa.timestamp("us", "UTC")

COLUMNS = {
    "study_samples": dict(
        sample_key=LONG,
        fid=TEXT,
        iid=TEXT,
        father=TEXT,
        mother=TEXT,
        sex=INT,
        pheno=DOUBLE,
    ),
    "genotypes": dict(
        variant_key=LONG,
        chrom=TEXT,
        rsid=TEXT,
        cm=DOUBLE,
        pos=LONG,
        a1=TEXT,
        a2=TEXT,
        calls=BYTES,
    ),
    "panel_samples": dict(panel_key=LONG, fid=TEXT, iid=TEXT, sex=INT, pop=TEXT),
    "panel_sites": dict(
        panel_site_key=LONG,
        chrom=TEXT,
        rsid=TEXT,
        pos=LONG,
        a0=TEXT,
        a1=TEXT,
        haps=BYTES,
    ),
    "genetic_map": dict(chrom=TEXT, pos=LONG, rate=DOUBLE, cm=DOUBLE),
    "chrom_sizes": dict(chrom=TEXT, size_bp=LONG),
    "gen_records": dict(
        site_key=LONG,
        chunk=TEXT,
        chrom=TEXT,
        snp_id=TEXT,
        rsid=TEXT,
        pos=LONG,
        allele_a=TEXT,
        allele_b=TEXT,
        probs=pa.list_(DOUBLE),
        written_at=TIME,
    ),
    "phenotypes": dict(
        line_no=LONG,
        id_1=TEXT,
        id_2=TEXT,
        missing=DOUBLE,
        tiv=DOUBLE,
        grey_vol=DOUBLE,
        thickness=DOUBLE,
        affected=INT,
        age=DOUBLE,
        height=DOUBLE,
        sex=TEXT,
    ),
    "vcf_lines": dict(file_id=LONG, line_no=LONG, line=TEXT),
    "variant_lists": dict(list_name=TEXT, line=TEXT),
    "sample_lists": dict(list_name=TEXT, line=TEXT),
    "cohort_scans": dict(
        person_id=LONG, centre=TEXT, scanned_at=TIME, ancestry=TEXT, calls=BYTES
    ),
}

SAMPLES, PANEL_SAMPLES, MARKERS = 171, 31, 4000
SITES_PER_CHROMOSOME = {
    "1": 1100,
    "2": 300,
    "7": 900,
    "22": 200,
    "X": 150,
    "Y": 4,
    "XY": 4,
    "MT": 4,
}
START = datetime(2024, 1, 28, 22, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
BASE_COMPLEMENT = str.maketrans("ACGT", "TGCA")


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to Parquet in ``folder``; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_study_rows(calls: np.ndarray) -> dict[str, list[tuple]]:
    """Build a founders-only study on chromosome 1 from a variants-by-samples call matrix."""
    return {
        "study_samples": [
            (i, f"F{i}", f"S{i}", "0", "0", 2, -9.0) for i in range(calls.shape[1])
        ],
        "genotypes": [
            (i, "1", f"v{i}", 0.0, i + 1, "A", "G", row)
            for i, row in enumerate(calls.tolist())
        ],
    }


class SyntheticStudy:
    """Generates test tables from haplotypes simulated as mosaics of a few ancestral ones."""

    def __init__(self, seed: int = 7) -> None:
        self.random = np.random.default_rng(seed)
        self.sites = self._draw_sites()
        haplotypes = self._draw_haplotypes(2 * (SAMPLES + PANEL_SAMPLES))
        self.panel_haplotypes = haplotypes[:, 2 * SAMPLES :]
        hap1 = haplotypes[:, :SAMPLES]
        hap2 = haplotypes[:, SAMPLES : 2 * SAMPLES].copy()
        hap2[:, 3], hap2[:, 9] = hap1[:, 1], hap1[:, 9]
        is_chr_x = np.array([site[0] == "X" for site in self.sites])
        hap2[is_chr_x, 0::2] = hap1[is_chr_x, 0::2]
        self.calls = hap1 + hap2
        self.calls[:, 12] = self.calls[:, 10]
        self.samples = self._study_samples()

    def tables(self) -> dict[str, list[tuple]]:
        tables = {name: getattr(self, f"_{name}")() for name in COLUMNS}
        return {
            name: [rows[i] for i in self.random.permutation(len(rows))]
            for name, rows in tables.items()
        }

    def _sometimes(self, default, *alternatives, chance=0.01):
        index = int(self.random.random() / chance)
        return alternatives[index] if index < len(alternatives) else default

    def _spelled(self, chrom: str) -> str:
        aliases = (
            f"chr{chrom}",
            f" CHR{chrom.lower()}\r",
            chrom.zfill(2),
            f"00{chrom}",
        )
        return self._sometimes(chrom, *aliases)

    def _cut(self, values: list) -> list:
        return self._sometimes(values, values[:7], [], [*values, 1, 1], chance=0.002)

    def _draw_sites(self) -> list[tuple]:
        sites = []
        for chrom, count in SITES_PER_CHROMOSOME.items():
            steps = self.random.choice(
                [0, 300, 1500, 200_000], count, p=[0.01, 0.5, 0.43, 0.06]
            )
            for pos in (1000 + np.cumsum(steps)).tolist():
                a0, a1 = self.random.choice(list("ACGT"), 2, replace=False).tolist()
                sites.append(
                    (
                        chrom,
                        pos,
                        f"v{len(sites)}",
                        a0,
                        self._sometimes(a1, "AGG", a0, "ß"),
                    )
                )
        return sites

    def _draw_haplotypes(self, count: int) -> np.ndarray:
        source = np.zeros(count, int)
        rows = []
        prev_pos = 10**9
        for _, pos, *_ in self.sites:
            switches = self.random.random(count) < 0.12 + abs(pos - prev_pos) / 200_000
            source = np.where(switches, self.random.integers(6, size=count), source)
            prev_pos = pos
            alleles = (self.random.random(6) < 0.45)[source]
            rows.append(
                self._sometimes(alleles, rows[-1], ~rows[-1], chance=0.05)
                if not switches.all()
                else alleles
            )
        return np.array(rows, int)

    def _study_samples(self) -> list[tuple]:
        id_overrides = {
            0: ("0417", "0417"),
            1: ("417", "417"),
            2: ("F 2", ""),
            4: ("F4", "S5"),
            6: ("é", "NA"),
        }
        sex_overrides = {7: 1, 8: 0, 11: -1}
        return [
            (
                3 * i - 20,
                *id_overrides.get(i, (f"F{i}", f"S{i}")),
                "417" if i in (3, 20) else "0",
                "S5" if i == 21 else "0",
                sex_overrides.get(i, 1 + i % 2),
                [-9.0, 21.5, NAN][i % 3],
            )
            for i in range(SAMPLES)
        ]

    def _genotypes(self) -> list[tuple]:
        rows = []
        missing_rates = np.where(np.arange(SAMPLES) % 60 == 15, 0.08, 0.003)
        for (chrom, pos, name, a0, a1), true_calls in zip(self.sites, self.calls):
            for _ in range(self._sometimes(1, *[0] * 20, 2, 3)):
                swapped = self.random.random() < 0.5
                alleles, calls = (
                    ((a0, a1), 2 - true_calls) if swapped else ((a1, a0), true_calls)
                )
                flipped = [a.translate(BASE_COMPLEMENT) for a in alleles]
                lowercase = [a.lower() for a in alleles]
                alleles = self._sometimes(
                    alleles, flipped, lowercase, ("I", "D"), ("", "A C"), ("SS", a0)
                )
                calls = self._sometimes(calls, calls * 0, calls // 2 * 2, calls * 0 + 1)
                missing = self.random.random(SAMPLES) < self._sometimes(
                    missing_rates, 0.1, 0.04, 1, chance=0.003
                )
                raw_calls = [
                    [None, -1, 3][i % 3] if missing[i] else int(gt)
                    for i, gt in enumerate(calls)
                ]
                locus = self._sometimes(
                    (self._spelled(chrom), pos),
                    ("0", 0),
                    (chrom, -pos),
                    ("27", pos),
                    chance=0.004,
                )
                rsid = self._sometimes(
                    name,
                    ".",
                    "v5",
                    f"{name} b",
                    f"{name}_{len(rows)}",
                    "",
                    chance=0.003,
                )
                rows.append(
                    (
                        5 * len(rows) - 100,
                        locus[0],
                        rsid,
                        0.0,
                        locus[1],
                        *alleles,
                        self._cut(raw_calls),
                    )
                )
        return rows

    def _panel_samples(self) -> list[tuple]:
        label_overrides = {0: None, 1: " ", 2: "NA", 3: "far away.", 4: "Sample"}
        labels = ["AVL", "AVL\r", "BRE"]
        return [
            (7 * i, "P", f"S{i}", i % 3, label_overrides.get(i, labels[i % 3]))
            for i in range(PANEL_SAMPLES)
        ]

    def _panel_sites(self) -> list[tuple]:
        rows = []
        for (chrom, pos, name, a0, a1), haps in zip(
            self.sites, self.panel_haplotypes.tolist()
        ):
            for copy_index in range(self._sometimes(1, 0, 2, 2) if chrom != "Y" else 0):
                alleles = (
                    (a1, a0)
                    if copy_index and len(rows) % 2
                    else self._sometimes((a0, a1), (a0.lower(), a1))
                )
                raw_haps = self._sometimes(
                    haps, [h or None for h in haps], [h or 2 for h in haps]
                )
                rsid = self._sometimes(name, None, ".", "a\tb", "")
                rows.append(
                    (
                        10**15 - 3 * len(rows),
                        self._spelled(chrom),
                        rsid,
                        pos,
                        *alleles,
                        self._cut(raw_haps),
                    )
                )
        return rows

    def _genetic_map(self) -> list[tuple]:
        """Build a genetic map that omits chromosome 22 and is non-monotonic on chromosome 2."""
        rows = [("chr1", self.sites[40][1], 1.0, -0.5), ("7", 777, 1.0, NAN)]
        for chrom, pos in sorted(
            {site[:2] for site in self.sites[40::40] if site[0] != "22"}
        ):
            noise = self.random.normal(0, 0.4) if chrom == "2" else 0
            rows.append((chrom, pos, 1.0, pos / 900_000 + noise))
        return rows

    def _chrom_sizes(self) -> list[tuple]:
        return [
            ("1", 8_000_000),
            ("chr1", 12_345_678),
            ("2", 15_000_000),
            ("07", 10_000_000),
            ("22", 4_000_000),
            ("3", 0),
            ("X", 9_000_000),
        ]

    def _triples(self, calls: np.ndarray) -> list | None:
        noise = self.random.dirichlet([1, 1, 1], SAMPLES)
        noise_weight = self.random.choice([0, 0.05, 0.3])
        triples = np.round(
            (1 - noise_weight) * np.eye(3)[calls] + noise_weight * noise, 3
        ).tolist()
        edge_cases = (
            [0, 0, 0],
            [0.33] * 3,
            [None, 1, 0],
            [1.5, 0, 0],
            [NAN, 0, 1],
            [0.9, 0.9, -0.0],
            [0.1, 1e-7, 0],
        )
        probs = [
            p for gp in triples for p in self._sometimes(gp, *edge_cases, chance=0.003)
        ]
        return self._sometimes(
            probs, None, probs[:100], [*probs, 1.0], [0.0] * len(probs)
        )

    def _gen_records(self) -> list[tuple]:
        rows = []
        for site_index in [*range(90, 130), *range(130, len(self.sites), 9)]:
            chrom, pos, name, a0, a1 = self.sites[site_index]
            for version in range(self._sometimes(1, 2, 3, chance=0.1)):
                locus = self._sometimes(
                    (self._spelled(chrom), pos), ("22", 9), ("?", pos), chance=0.04
                )
                minutes = 30 * int(self.random.integers(40)) + 1500 * version
                site_fields = (
                    f"chr{chrom}",
                    locus[0],
                    self._sometimes("---", chrom, "", chance=0.15),
                    self._sometimes(name, None, "NA", "a b"),
                    locus[1],
                    *self._sometimes((a0, a1), (a0.lower(), a1), ("", '"')),
                )
                row = (
                    site_index - 100,
                    *site_fields,
                    self._triples(self.calls[site_index]),
                    START + timedelta(minutes=minutes),
                )
                rows += [row] * self._sometimes(1, 2, chance=0.05)
        return rows

    def _phenotypes(self) -> list[tuple]:
        rows = [(1, "F999", "S999", 0.0, 1.0, 1.0, 1.0, 1, 30.0, 170.0, "1")]
        for i in [*range(1, SAMPLES), 30, 31, 32]:
            age, height, noise = self.random.normal([50, 170, 0], [10, 8, 1]).tolist()
            liability = float(
                2.5 * self.calls[100:112:4, i].sum() + 2 * self.calls[1507, i] + noise
            )
            traits = (
                1000 + 10 * liability + height,
                600 + noise,
                noise / 7,
                int(liability + 4 * noise > 9),
            )
            rows.append(
                (
                    2 * len(rows) + 1,
                    *self.samples[i][1:3],
                    self._sometimes(0.0, None),
                    *(
                        self._sometimes(value, None, NAN, INFINITY, chance=0.005)
                        for value in traits[:3]
                    ),
                    self._sometimes(traits[3], None, 2),
                    self._sometimes(round(age), None),
                    height,
                    self._sometimes(str(1 + i % 2), None, "", "not told", chance=0.02),
                )
            )
        return rows

    def _vcf_record(
        self, site_index: int, columns: list[str], sample_indices: list[int]
    ) -> str:
        chrom, pos, name, ref, alt = self.sites[site_index]
        fmt = self._sometimes("GT", "GT:DP:GL", "GT:GL:GL", chance=0.3)
        fields = {
            "#CHROM": self._spelled(chrom),
            "POS": self._sometimes(
                str(pos), f"00{pos}", "1e3", "1000000001", "9" * 19, f"{pos}\r", "٣"
            ),
            "ID": self._sometimes(name, "", "a b"),
            "REF": self._sometimes(ref, ref.lower(), "ACC", "<DEL>", "-", chance=0.03),
            "ALT": self._sometimes(alt, ".", "A,C", "<DEL>", "", "TT", chance=0.03),
            "FILTER": self._sometimes("PASS", ".", "pass", "q10", chance=0.03),
            "FORMAT": fmt,
        }
        sample_fields = []
        for call in self.calls[site_index, sample_indices]:
            gt = self._sometimes(
                ["0/0", "1|0", "1/1"][call],
                ".",
                "./.",
                ".|.",
                "1/2",
                "0/1",
                "2/1",
                chance=0.006,
            )
            gl = ",".join(f"{-x:.2f}" for x in self.random.exponential(2, 3))
            gl = self._sometimes(
                gl,
                "-400,-400,-400",
                "300,0,1",
                "301,0,0",
                "0,0",
                "1e1,0,0",
                chance=0.003,
            )
            sample_fields.append(
                ":".join({"GT": gt, "DP": "9", "GL": gl}[key] for key in fmt.split(":"))
            )
        line = "\t".join(
            [*(fields.get(column, "7") for column in columns), *sample_fields]
        )
        return self._sometimes(line, "", f"{line}\t", line[:12], "#CHROM\tPOS")

    def _vcf_lines(self) -> list[tuple]:
        standard_header = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT"
        file_specs = [
            (standard_header, [4, 5, 6, 7, 7, 0, 1, 30, 31, 32, 33], 200),
            ("#CHROM ID POS ALT REF ID FILTER FORMAT", [40, 41, 30], 90),
            (standard_header, [], 8),
            (standard_header, [50], 0),
            (standard_header.replace("FILTER", "filter"), [50], 4),
            ("#CHROM POS ID REF ALT FILTER", [], 4),
            (standard_header.replace("#CHROM", "#CHROMOSOME"), [50], 0),
        ]
        rows = []
        for file_id, (header, indices, n_records) in enumerate(file_specs, -1):
            columns = header.split()
            site_indices = self.random.integers(len(self.sites), size=n_records)
            lines = [
                "##made up",
                "1\t5",
                "\t".join([*columns, *(self.samples[i][2] for i in indices)]),
            ]
            lines += [
                self._vcf_record(site_index, columns, indices)
                for site_index in site_indices
            ]
            rows += [
                (file_id, 2 * line_no - 3, line)
                for line_no, line in enumerate(lines + lines[3:5])
            ]
        return rows

    def _variant_lists(self) -> list[tuple]:
        names = [site[2] for site in self.sites]
        extract = [
            self._sometimes(n, f" {n}\r", f"{n}\tchecked", n.upper(), None, "")
            for n in names[::2]
        ]
        ranges = [
            f"{self._spelled(c)}:{pos}-{pos + 3000 * (i % 90)}"
            for i, (c, pos, *_) in enumerate(self.sites[::50])
        ]
        ranges += [
            "1:0-999999999999999999",
            "chr1:0-0999",
            "1:0-999 again",
            "2:9-5",
            "2:9",
            "0:0-5",
            "5:1-9",
            None,
        ]
        lists = {
            "extract": [*extract, "."],
            "exclude": [*names[::6], None],
            "ranges": ranges,
            "other": names[:9],
        }
        return [
            (name, line) for name, lines in lists.items() for line in lines + lines[:2]
        ]

    def _sample_lists(self) -> list[tuple]:
        lists = {
            "remove": [
                "FID IID",
                "417 417 moved",
                "\tF30  S30\r",
                "F31",
                "f32 s32",
                None,
                "",
            ],
            "include": ["S5", " S7", "S30 twice", "S30", "S31", "417", "s33", None],
            "exclude": ["S31\r", "", None],
        }
        return [(name, line) for name, lines in lists.items() for line in lines]

    def _cohort_calls(self) -> np.ndarray:
        """Simulate five populations with a pedigree, exact and near duplicates and failed scans."""
        base_freqs = self.random.uniform(0.1, 0.9, MARKERS)
        pop_freqs = self.random.beta(
            25 * base_freqs, 25 * (1 - base_freqs), (5, MARKERS)
        )
        pop_freqs[:, :5] = 0
        alleles = (
            self.random.random((120, 2, MARKERS)) < pop_freqs[np.arange(120) % 5, None]
        )
        for child in (5, 10, 15, 20):
            alleles[child, 0] = np.where(
                self.random.random(MARKERS) < 0.5, *alleles[child - 5]
            )
        calls = alleles.sum(axis=1)
        calls[[36, 42]] = calls[[31, 37]]
        calls[42, 100:130] = 1
        calls[
            self.random.random(calls.shape)
            < self.random.choice([0, 0.004, 0.02], (120, 1))
        ] = -1
        calls[[41, 46]], calls[[50, 51]], calls[52, ::9] = calls[31], 5, -1
        return calls

    def _cohort_scans(self) -> list[tuple]:
        rows = []
        for i, calls in enumerate(self._cohort_calls().tolist()):
            scanned_at = START + timedelta(hours=13 * i)
            centre = self._sometimes(f"centre {i % 3}", None, "unknown", chance=0.1)
            ancestry = self._sometimes(
                "ABCDE"[i % 5], None, " ", "ABCDE"[i % 5] + "\r", "a", chance=0.02
            )
            raw_calls = {60: calls[:3950], 61: [*calls, 1], 62: []}.get(i, calls)
            rows += [(7 * i - 90, centre, scanned_at, ancestry, raw_calls)] * (
                1 + (i % 17 == 0)
            )
            if i % 11 == 0:
                rows.append(
                    (
                        7 * i - 90,
                        centre,
                        scanned_at - timedelta(hours=3 * i + 1),
                        "B",
                        calls[::-1],
                    )
                )
        return rows
