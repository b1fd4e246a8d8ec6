"""Normal forms for free-text place and hazard names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def strip_ws(x) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_as_col(x), r"^\s+|\s+$", "")


def _collapse(c: Column) -> Column:
    return strip_ws(F.regexp_replace(c, r"\s+", " "))


def location_normal_form(x) -> Column:
    """Trim, lower-case, underscores to spaces, drop every 'county', collapse spaces.

    Blank results become NULL so they never match anything.
    """
    s = F.lower(strip_ws(_as_col(x)))
    s = F.regexp_replace(s, "_", " ")
    s = F.regexp_replace(s, "county", "")
    return F.nullif(_collapse(s), F.lit(""))


def hazard_normal_form(x) -> Column:
    """Trim, lower-case and collapse runs of white space; blank becomes NULL."""
    return F.nullif(_collapse(F.lower(_as_col(x))), F.lit(""))
