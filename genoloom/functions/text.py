"""String and numeric cleaning. Case handling is ASCII-only; whitespace is space, tab, CR and LF."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
WHITESPACE_PATTERN = f"[{WHITESPACE}]+"


def words(line: Column | str) -> Column:
    """Split a line on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(line, WHITESPACE_PATTERN), "")


def word(line: Column | str, index: int = 0) -> Column:
    """Return the token at ``index``, or null if the index is out of range."""
    return F.get(words(line), index)


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def label(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def _sanitise_field_sql(expr: str, absent: str) -> str:
    sql = f"string({expr})"
    for character in WHITESPACE:
        sql = f"replace({sql}, chr({ord(character)}), '_')"
    return f"coalesce(nullif({sql}, ''), '{absent}')"


def sanitise_field(expr: str, absent: str = ".") -> Column:
    """Format an SQL expression of any type as a single field of a whitespace-delimited line."""
    return F.expr(_sanitise_field_sql(expr, absent))


def join_fields(*exprs: str, separator: str = " ", absent: str = "NA") -> Column:
    """Sanitise and join SQL expressions so that the line splits back into one field for each."""
    fields_sql = ", ".join(_sanitise_field_sql(expr, absent) for expr in exprs)
    return F.expr(f"concat_ws(chr({ord(separator)}), {fields_sql})")


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    double_sql = f"double({quoted(name)})"
    return F.expr(f"if(abs({double_sql}) < double('inf'), {double_sql}, null)")


def lookup_constant(values: Iterable[int], index: Column | str) -> Column:
    """Return the element at ``index`` of a short list of constants, or null if out of range."""
    literals = ", ".join(f"{value}L" for value in values)
    return F.get(F.expr(f"cast(array({literals}) as array<bigint>)"), index)
