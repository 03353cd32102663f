"""Chromosome name and allele helpers. Each function takes a column name or an SQL expression."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

UNPLACED = 0
AUTOSOMES = tuple(range(1, 23))
CHR_X, CHR_Y, CHR_XY, CHR_MT = 23, 24, 25, 26
BASES = ("A", "C", "G", "T")

IS_AUTOSOME = f"chr between {AUTOSOMES[0]} and {AUTOSOMES[-1]}"
IS_PLACED = f"chr > {UNPLACED}"

_CHROMOSOME_PATTERN = r"(?i)\A[ \t\r\n]*(?:chr)?([0-9]{1,2}|XY|X|Y|MT)[ \t\r\n]*\z"
_CHROMOSOME_NUMBERS = {
    alias: n for n in range(1, CHR_MT + 1) for alias in (f"{n}", f"{n:02}")
}
_CHROMOSOME_NUMBERS |= {"X": CHR_X, "Y": CHR_Y, "XY": CHR_XY, "MT": CHR_MT}


def parse_chromosome(name: str) -> Column:
    """Parse a chromosome name to its number.

    '7', '07' and 'chr7' map to 7; X, Y, XY and MT to 23 to 26; anything else to ``UNPLACED``.
    """
    normalised_sql = (
        f"translate(regexp_extract({name}, r'{_CHROMOSOME_PATTERN}'), 'xymt', 'XYMT')"
    )
    map_entries = ", ".join(
        f"'{alias}', {number}" for alias, number in _CHROMOSOME_NUMBERS.items()
    )
    lookup_sql = (
        f"coalesce(try_element_at(map({map_entries}), {normalised_sql}), {UNPLACED})"
    )
    # Fast path: most names are plain numbers and can skip the regex.
    numeric_aliases = tuple(alias for alias in _CHROMOSOME_NUMBERS if alias.isdigit())
    return F.expr(f"if({name} in {numeric_aliases}, int({name}), {lookup_sql})")


def upper_case_allele(allele: str) -> Column:
    """Convert an allele to ASCII upper case, with a fast path as most are upper-case bases."""
    upper_sql = (
        f"translate({allele}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return F.expr(f"if({allele} in {BASES}, {allele}, {upper_sql})")


def is_base(allele: str) -> Column:
    """Check whether an allele is A, C, G or T, ignoring case."""
    return F.expr(f"{allele} in {(*BASES, *map(str.lower, BASES))}")


def complement(allele: str) -> Column:
    """Return the upper-case complementary base, or null if the allele isn't a single base."""
    return F.when(is_base(allele), F.translate(allele, "ACGTacgt", "TGCATGCA"))
