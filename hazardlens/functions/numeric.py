"""Numeric Column helpers: rounding, clamps and the linear ramps of risk rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def nan_to_null(x) -> Column:
    """NaN means missing in the raw feeds; turn it into NULL."""
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Values computed along different summation orders can land a hair below an exact half; the nudge
# makes such halves round up the same way whatever the order of additions was.
HALF_UP_NUDGE = 1e-9


def round_half_up(x, digits: int) -> Column:
    """Round to ``digits`` decimals with halves going up: floor(x * 10^d + 0.5 + 1e-9) / 10^d."""
    scale = float(10 ** digits)
    return F.floor(_col(x) * scale + 0.5 + HALF_UP_NUDGE) / scale


def clamp01(x) -> Column:
    """Limit to [0, 1]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = _col(x)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), c)))


def band(x, lo: float, hi: float, tolerance: float) -> Column:
    """1 inside [lo, hi], falling linearly to 0 over ``tolerance`` outside.

    The ramps expect a non-NULL input (callers guard NULL once per formula).
    """
    c = _col(x)
    gap = F.greatest(F.lit(float(lo)) - c, c - F.lit(float(hi)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.lit(1.0) - gap / F.lit(float(tolerance)))


def up(x, lo: float, tolerance: float) -> Column:
    """1 at or above ``lo``, falling linearly to 0 over ``tolerance`` below it."""
    c = _col(x)
    gap = F.greatest(F.lit(float(lo)) - c, F.lit(0.0))
    return F.greatest(F.lit(0.0), F.lit(1.0) - gap / F.lit(float(tolerance)))


def down(x, hi: float, tolerance: float) -> Column:
    """1 at or below ``hi``, falling linearly to 0 over ``tolerance`` above it."""
    c = _col(x)
    gap = F.greatest(c - F.lit(float(hi)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.lit(1.0) - gap / F.lit(float(tolerance)))
