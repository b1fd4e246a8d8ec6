"""Gridded climate corrected for its bias against stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Measures whose bias is a difference; that of the others is a factor, so that they stay at or above zero.
SHIFTED = ["temperature", "humidity"]
SCALED = ["precipitation", "wind_speed"]


def _fit(station: str, grid: str) -> Column:
    """How station and gridded values of the same days relate; NULL without such days."""
    s, g = [F.when(F.col(station).isNotNull() & F.col(grid).isNotNull(), F.col(c)) for c in (station, grid)]
    return F.when(F.count(s) > 0, F.struct(
        F.avg(s).alias("s"), F.avg(g).alias("g"), F.var_pop(s).alias("ss"), F.var_pop(g).alias("gg"),
        F.covar_pop(s, g).alias("sg"), F.stddev_pop(s - g).alias("apart")))


def correct_bias(grid: DataFrame, stations: DataFrame) -> DataFrame:
    """``grid`` values (location_key, date, measures) moved to the level of ``stations``, each with its expected error.

    The correction is learned per county and calendar month; a county without
    station values for a measure takes the one of all counties.  ``*_error`` is
    the root mean square of what is left between stations and corrected values.
    """
    measures = SHIFTED + SCALED
    month = F.month("date").alias("month")
    both = (stations.select("location_key", "date", *[F.col(m).alias(f"station_{m}") for m in measures])
            .join(grid, ["location_key", "date"]).withColumn("month", month))
    fits = both.groupBy("location_key", "month").agg(*[_fit(f"station_{m}", m).alias(f"own_{m}") for m in measures])
    shared = both.groupBy("month").agg(*[_fit(f"station_{m}", m).alias(f"all_{m}") for m in measures])
    rows = (grid.withColumn("month", month).join(fits, ["location_key", "month"], "left").join(shared, "month", "left")
            .withColumns({f"fit_{m}": F.coalesce(f"own_{m}", f"all_{m}") for m in measures}))
    values, errors = [], []
    for m in SHIFTED:
        fit = F.col(f"fit_{m}")
        values.append((F.col(m) + F.coalesce(fit["s"] - fit["g"], F.lit(0.0))).alias(m))
        errors.append(fit["apart"].alias(f"{m}_error"))
    for m in SCALED:
        fit = F.col(f"fit_{m}")
        factor = F.when(fit["g"] != 0, fit["s"] / fit["g"]).otherwise(1.0)
        left = fit["ss"] - 2 * factor * fit["sg"] + factor * factor * fit["gg"] + F.pow(fit["s"] - factor * fit["g"], F.lit(2))
        values.append((F.col(m) * factor).alias(m))
        # Rounding can take a perfect fit just below zero.
        errors.append(F.when(fit.isNotNull(), F.sqrt(F.greatest(left, F.lit(0.0)))).alias(f"{m}_error"))
    return rows.select("location_key", "date", *values, *errors)
