"""Shares and the text forms used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_percent(part: Column | str, total: Column | str) -> Column:
    """part / total * 100 as a DOUBLE; 0.0 when total is 0 or null."""
    share = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.coalesce(share * F.lit(100.0), F.lit(0.0))


def format_count(c: Column | str) -> Column:
    """Integer with comma thousands separators: 45656 -> '45,656'."""
    return F.format_number(_col(c).cast("double"), 0)


def format_share(c: Column | str) -> Column:
    """Share with one decimal, rounded half-even from the exact binary value."""
    return F.format_number(_col(c), 1)


def fold_address(c: Column | str) -> Column:
    """Comparison form of an address: no-break spaces become spaces, runs of
    white space collapse to one space, ends are trimmed, letters upper-cased."""
    c = F.replace(_col(c), F.lit("\u00a0"), F.lit(" "))
    c = F.regexp_replace(c, r"\s+", " ")
    return F.upper(F.trim(c))


def strip_remark(c: Column | str) -> Column:
    """Drop a remark appended to an address after ' - '."""
    return F.regexp_replace(_col(c), r"(?s)\s+-\s.*$", "")


def strip_unit(c: Column | str) -> Column:
    """Drop a trailing unit suffix such as ' UNIT 12' (case-insensitive)."""
    return F.regexp_replace(_col(c), r"(?i)\s+UNIT\s+\S+$", "")
