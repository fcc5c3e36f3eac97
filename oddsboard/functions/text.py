"""Column expressions for cleaning text and reading numbers; all run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsboard.presets import PLAIN_DECIMAL

# The token after n others; (?U) makes \S and \s Unicode-aware, so U+00A0 separates.
_TOKEN = r"(?U)^\s*+(?:\S++\s++){%d}+(\S++)"


def nth_token(c: Column, n: int = 1) -> Column:
    """The n-th (0-based) white-space-separated token of ``c``; NULL when there are too few."""
    return F.nullif(F.regexp_extract(c, _TOKEN % n, 1), F.lit(""))


def read_decimal(c: Column) -> Column:
    """``c`` as a double when it is a plain decimal number (sign, digits, fraction), else NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.cast("double"))


def is_plain_decimal(c: Column) -> Column:
    """True when ``c`` reads as a plain decimal number; False for NULL."""
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def strip_periods(c: Column) -> Column:
    """Remove every '.' from a name; case, spaces, suffixes and apostrophes stay."""
    return F.translate(c, ".", "")


def upper_team(c: Column) -> Column:
    """Upper-case a site team code so it compares with roster team codes."""
    return F.upper(c)


def stat_name(tab_label: Column) -> Column:
    """The stat column name of a sportsbook tab label (Pass_Yards gives pass_yards)."""
    return F.lower(tab_label)


def null_safe_equal(left, right, cols) -> Column:
    """AND of null-safe equality over ``cols`` between two DataFrames; plans as an equi-join."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
