"""Hazard risk scoring: recent metrics, climate suitability, blended scores and rankings.

A score blends four components per county and hazard - the regional
baseline (profile bias), climate suitability from fixed ramp rules, the
historical burden and the current hazard pressure - with hazard-specific
weights.  Everything is a projection over a handful of per-county aggregates,
so the heavy work is the filtered scans of the curated feeds; the scored
matrix itself has one row per county and hazard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import band, clamp01, down, round_half_up, up

# The five hazards in profile (payload) order; hazard_order numbers them 1..5.
HAZARDS = ["malaria", "cholera", "dengue", "floods", "drought"]

# Tie order of the dashboard rankings (top threat, alerts, top predictions).
DASHBOARD_HAZARD_RANK = {"malaria": 1, "cholera": 2, "floods": 3, "drought": 4, "dengue": 5}

# Blend weights per hazard: (bias, climate, history, hazard signal).
WEIGHTS = {
    "malaria": (0.35, 0.35, 0.20, 0.10),
    "cholera": (0.25, 0.25, 0.25, 0.25),
    "dengue": (0.30, 0.35, 0.25, 0.10),
    "floods": (0.20, 0.35, 0.10, 0.35),
    "drought": (0.25, 0.35, 0.10, 0.30),
}

# Component names in driver tie order.
COMPONENT_NAMES = ["regional baseline", "climate suitability", "historical burden", "hazard pressure"]

# Risk level cut-offs on the unrounded score, highest first.
LEVEL_CUTOFFS = [("critical", 0.80), ("high", 0.65), ("medium", 0.45)]

DEFAULT_HORIZON_DAYS = 30
RECENT_DAYS = 30
DISASTER_WINDOW_DAYS = 180
DECAY_DAYS = 75.0
DISASTER_TYPES = ["flood", "drought", "heatwave"]


def suitability(hazard: str, t, h, p, w) -> Column:
    """Climate suitability of one hazard from temperature, humidity, precipitation, wind.

    NULL when a measure the hazard's rule uses is NULL.
    """
    used = {"malaria": (t, h, p), "cholera": (t, h, p), "dengue": (t, h, p),
            "floods": (t, h, p, w), "drought": (t, h, p)}[hazard]
    missing = None
    for c in used:
        missing = c.isNull() if missing is None else (missing | c.isNull())
    return F.when(missing, F.lit(None).cast("double")).otherwise(_suitability_formula(hazard, t, h, p, w))


def _suitability_formula(hazard: str, t, h, p, w) -> Column:
    if hazard == "malaria":
        return 0.40 * band(t, 22, 30, 8) + 0.30 * band(h, 60, 85, 25) + 0.30 * band(p, 4, 18, 16)
    if hazard == "cholera":
        return 0.20 * band(t, 24, 32, 10) + 0.30 * up(h, 65, 25) + 0.50 * up(p, 7, 14)
    if hazard == "dengue":
        return 0.35 * band(t, 24, 32, 10) + 0.35 * up(h, 65, 25) + 0.30 * band(p, 4, 16, 16)
    if hazard == "floods":
        return (0.55 * up(p, 8, 16) + 0.20 * up(h, 65, 25) + 0.15 * up(w, 4.5, 3)
                + 0.10 * band(t, 20, 28, 10))
    if hazard == "drought":
        return 0.50 * down(p, 5, 10) + 0.25 * up(t, 26, 10) + 0.25 * down(h, 60, 25)
    raise ValueError(f"unknown hazard {hazard!r}")


def suitability_by_name(hazard: Column, t, h, p, w) -> Column:
    """Suitability for a hazard held in a column (NULL for an unknown hazard)."""
    expr = None
    for name in HAZARDS:
        cond = hazard == F.lit(name)
        val = suitability(name, t, h, p, w)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def climate_suitability(climate: DataFrame) -> DataFrame:
    """One row per county and hazard with its unrounded suitability ``climate``."""
    t, h, p, w = (F.col(c) for c in ["temperature", "humidity", "precipitation", "wind_speed"])
    rows = F.array(*[F.struct(F.lit(name).alias("hazard"), suitability(name, t, h, p, w).alias("climate"))
                     for name in HAZARDS])
    return climate.select("location_key", F.inline(rows))


def _weight(hazard: Column, i: int) -> Column:
    expr = None
    for name in HAZARDS:
        cond = hazard == F.lit(name)
        val = F.lit(WEIGHTS[name][i])
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def risk_level(s) -> Column:
    """critical >= .80, high >= .65, medium >= .45, else low, on the unrounded score."""
    c = s if isinstance(s, Column) else F.col(s)
    expr = None
    for name, cut in LEVEL_CUTOFFS:
        cond = c >= F.lit(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("low"))


def score_components(df: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Blend ``bias``, ``climate``, ``history`` and ``hazard_signal`` of each ``hazard`` row.

    Adds ``score`` (3 decimals), ``risk_level``, ``confidence`` (1 decimal)
    and ``drivers`` (the three largest rounded components, ties in component
    order).  ``horizon`` (days) affects the confidence only.
    """
    horizon = horizon if horizon is not None else F.lit(DEFAULT_HORIZON_DAYS)
    hz = F.col("hazard")
    b, c, h, z = (F.col(x) for x in ["bias", "climate", "history", "hazard_signal"])
    if "_w0" not in df.columns:
        df = df.withColumns({f"_w{j}": _weight(hz, j) for j in range(4)})
    raw = F.col("_w0") * b + F.col("_w1") * c + F.col("_w2") * h + F.col("_w3") * z
    mean = (b + c + h + z) / 4.0
    std = F.sqrt(((b - mean) ** 2 + (c - mean) ** 2 + (h - mean) ** 2 + (z - mean) ** 2) / 4.0)
    ranked = F.array(*[F.struct((-round_half_up(col, 3)).alias("k"), F.lit(i).alias("i"),
                                F.lit(name).alias("name"))
                       for i, (col, name) in enumerate(zip([b, c, h, z], COMPONENT_NAMES))])
    return (df.withColumn("_s", clamp01(raw))
            .withColumn("_std", std)
            .withColumns({
                "score": round_half_up("_s", 3),
                "risk_level": risk_level("_s"),
                "confidence": round_half_up(
                    F.greatest(F.lit(55.0), F.least(F.lit(97.0),
                               F.lit(58.0) + F.col("_s") * 30.0 + (F.lit(1.0) - F.col("_std")) * 8.0
                               - F.least(F.lit(8.0), horizon.cast("double") / 20.0))), 1),
                "drivers": F.transform(F.slice(F.array_sort(ranked), 1, 3), lambda e: e["name"]),
            })
            .drop("_s", "_std", "_w0", "_w1", "_w2", "_w3"))


def decayed_signal(events: DataFrame, as_of: Column, window_days: int = DISASTER_WINDOW_DAYS,
                   decay_days: float = DECAY_DAYS, types: list[str] | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Recency-weighted severity per county and disaster type.

    ``events`` are normalised events (see ``sources.curate.disaster_events``).
    Events with a valid severity dated on or after ``as_of - window_days``
    count (later events get full weight), each weighted by
    ``exp(-max(days_ago, 0) / decay_days)``; the signal is
    ``min(1, sum(w * severity / 5) / max(1, 0.75 * sum(w)))`` to 3 decimals.
    ``by`` names further columns to keep apart, such as a run date.
    """
    types = types or DISASTER_TYPES
    recent = (events
              .filter(F.col("valid_severity") & F.col("disaster_type").isin(types)
                      & (F.col("event_date") >= F.date_sub(as_of, window_days)))
              .withColumn("_w", F.exp(-F.greatest(F.datediff(as_of, F.col("event_date")), F.lit(0))
                                      / F.lit(decay_days))))
    return (recent.groupBy(*by, "location_key", "disaster_type")
            .agg(F.sum(F.col("_w") * F.col("severity_score") / 5.0).alias("_num"),
                 F.sum("_w").alias("_den"))
            .select(*by, "location_key", "disaster_type",
                    round_half_up(F.least(F.lit(1.0), F.col("_num") / F.greatest(F.lit(1.0), F.col("_den") * 0.75)),
                                  3).alias("signal")))


def _share_of_max(df: DataFrame, col: str, zero_max_divisor: bool, by: tuple[str, ...] = ()) -> Column:
    """``col`` over its maximum across rows (with equal ``by``), via a scalar subquery where there is no ``by``."""
    top = F.max(col).over(Window.partitionBy(*by)) if by else df.agg(F.max(col)).scalar()
    if zero_max_divisor:
        return F.col(col) / F.when(top > 0, top).otherwise(F.lit(1.0))
    return F.when(top > 0, F.col(col) / top).otherwise(F.lit(0.0))


def location_metrics(recent_climate: DataFrame, recent_health: DataFrame, signals: DataFrame,
                     profiles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per profile: recent climate means and seven normalised hazard signals.

    ``recent_climate`` and ``recent_health`` are daily rows already limited to
    the recent window; ``signals`` comes from ``decayed_signal``.  Climate
    means round to 2 decimals and fall back to the profile defaults; signals
    round to 3 decimals and are 0 when absent.  With ``by``, all four tables
    hold these columns, and each of their values gets metrics of its own.
    """
    keys = [*by, "location_key"]
    measures = ["temperature", "humidity", "precipitation", "wind_speed"]
    climate_means = recent_climate.groupBy(*keys).agg(*[F.avg(m).alias(f"_{m}") for m in measures])
    climate_means = climate_means.withColumn(
        "rainfall_signal", _share_of_max(climate_means, "_precipitation", zero_max_divisor=False, by=by))
    health_means = recent_health.groupBy(*keys).agg(
        *[F.avg(f"{d}_cases").alias(f"_{d}") for d in ["malaria", "cholera", "dengue"]])
    health_means = health_means.select(
        *keys,
        *[_share_of_max(health_means, f"_{d}", zero_max_divisor=True, by=by).alias(f"{d}_signal")
          for d in ["malaria", "cholera", "dengue"]])
    disaster_wide = signals.groupBy(*keys).agg(
        *[F.max(F.when(F.col("disaster_type") == t, F.col("signal"))).alias(f"{t}_signal")
          for t in DISASTER_TYPES])
    out = (profiles.select(*keys, *[f"default_{m}" for m in measures])
           .join(climate_means, keys, "left")
           .join(health_means, keys, "left")
           .join(disaster_wide, keys, "left"))
    signal_cols = ["malaria_signal", "cholera_signal", "dengue_signal", "rainfall_signal",
                   "flood_signal", "drought_signal", "heatwave_signal"]
    return out.select(
        *keys,
        *[F.coalesce(round_half_up(f"_{m}", 2), F.col(f"default_{m}")).alias(m) for m in measures],
        *[F.coalesce(round_half_up(s, 3), F.lit(0.0)).alias(s) for s in signal_cols])


def hazard_context(metrics: DataFrame) -> DataFrame:
    """Explode per-county metrics into five hazard rows.

    Each row carries its history and hazard signal, its climate suitability
    and the hazard's blend weights as plain columns, so the scoring
    projection has no per-hazard branching.
    """
    m = {k: F.col(f"{k}_signal") for k in ["malaria", "cholera", "dengue", "rainfall", "flood",
                                            "drought", "heatwave"]}
    t, h, p, w = (F.col(c) for c in ["temperature", "humidity", "precipitation", "wind_speed"])
    context = {
        "malaria": (m["malaria"], F.greatest(0.35 * m["rainfall"], 0.25 * m["flood"])),
        "cholera": (m["cholera"], F.greatest(m["flood"], 0.7 * m["rainfall"])),
        "dengue": (m["dengue"], F.greatest(0.5 * m["rainfall"], 0.35 * m["flood"])),
        "floods": (F.greatest(m["flood"], 0.6 * m["rainfall"]), F.greatest(m["flood"], m["rainfall"])),
        "drought": (F.greatest(m["drought"], 0.6 * m["heatwave"]), F.greatest(m["drought"], 0.8 * m["heatwave"])),
    }
    rows = F.array(*[F.struct(F.lit(name).alias("hazard"), F.lit(i + 1).alias("hazard_order"),
                              F.col(f"bias_{name}").alias("bias"),
                              suitability(name, t, h, p, w).alias("climate"),
                              context[name][0].alias("history"), context[name][1].alias("hazard_signal"),
                              *[F.lit(WEIGHTS[name][j]).alias(f"_w{j}") for j in range(4)])
                     for i, name in enumerate(HAZARDS)])
    return metrics.select("*", F.inline(rows))


def risk_matrix(metrics: DataFrame, profiles: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Score every county of ``metrics`` for every hazard from observed signals, keeping the columns ``by``."""
    with_profile = metrics.join(profiles.select(
        "location_key", "climate_region", "county_label", "lat", "lng",
        *[f"bias_{x}" for x in HAZARDS]), "location_key", "inner")
    rows = (hazard_context(with_profile)
            .withColumns({
                "bias": clamp01("bias"),
                "history": clamp01("history"),
                "hazard_signal": clamp01("hazard_signal"),
                "region_label": F.concat(F.col("climate_region"), F.lit(" ("), F.col("county_label"), F.lit(")")),
            }))
    scored = score_components(rows, F.lit(horizon_days))
    return scored.select(*by, "location_key", "hazard", "region_label", "lat", "lng", "bias", "climate",
                         "history", "hazard_signal", "score", "risk_level", "confidence", "drivers",
                         F.lit(horizon_days).cast("int").alias("forecast_horizon_days"))


def _profile_bias(hazard: Column) -> Column:
    expr = None
    for name in HAZARDS:
        cond = hazard == F.lit(name)
        expr = F.when(cond, F.col(f"bias_{name}")) if expr is None else expr.when(cond, F.col(f"bias_{name}"))
    return expr


def score_requests(normalized: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each normalised request that names a known county and hazard.

    Caller-supplied ``context`` values override the profile's default
    climate; history defaults to the bias and the hazard signal to the
    history, both clamped to [0, 1].
    """
    ctx = F.col("context")
    rows = (normalized.filter(F.col("location_key").isNotNull() & F.col("hazard").isNotNull())
            .join(profiles, "location_key", "inner"))
    measures = {m: F.coalesce(ctx[m], F.col(f"default_{m}"))
                for m in ["temperature", "humidity", "precipitation", "wind_speed"]}
    rows = rows.withColumns({f"_{m}": v for m, v in measures.items()})
    rows = rows.withColumn("_raw_bias", _profile_bias(F.col("hazard")))
    rows = rows.withColumns({
        "bias": clamp01("_raw_bias"),
        "climate": suitability_by_name(F.col("hazard"), F.col("_temperature"), F.col("_humidity"),
                                       F.col("_precipitation"), F.col("_wind_speed")),
        "history": clamp01(F.coalesce(ctx["history_signal"], F.col("_raw_bias"))),
    }).withColumn("hazard_signal", clamp01(F.coalesce(ctx["hazard_signal"], F.col("history"))))
    scored = score_components(rows, F.col("horizon_days"))
    return scored.select("request_id", "location_key", "hazard", "horizon_days", "bias", "climate", "history",
                         "hazard_signal", "score", "risk_level", "confidence", "drivers")


def score_all_hazards(profiles: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Score all five hazards for every profile from its defaults alone (no observations)."""
    t, h, p, w = (F.col(f"default_{c}") for c in ["temperature", "humidity", "precipitation", "wind_speed"])
    rows = F.array(*[F.struct(F.lit(name).alias("hazard"), F.lit(i + 1).alias("hazard_order"),
                              clamp01(F.col(f"bias_{name}")).alias("bias"),
                              suitability(name, t, h, p, w).alias("climate"),
                              clamp01(F.col(f"bias_{name}")).alias("history"),
                              clamp01(F.col(f"bias_{name}")).alias("hazard_signal"),
                              *[F.lit(WEIGHTS[name][j]).alias(f"_w{j}") for j in range(4)])
                     for i, name in enumerate(HAZARDS)])
    exploded = profiles.select("location_key", F.inline(rows))
    scored = score_components(exploded, F.lit(horizon_days))
    return scored.select("location_key", "hazard", F.col("hazard_order").cast("int").alias("hazard_order"),
                         "climate", "score", "risk_level", "confidence", "drivers")


def _dashboard_rank(hazard: Column) -> Column:
    expr = None
    for name, rank in DASHBOARD_HAZARD_RANK.items():
        expr = F.when(hazard == name, F.lit(rank)) if expr is None else expr.when(hazard == name, F.lit(rank))
    return expr.otherwise(F.lit(99))


def top_threat(scores: DataFrame) -> DataFrame:
    """Highest-scoring hazard per county (ties in dashboard hazard order)."""
    w = Window.partitionBy("location_key").orderBy(F.col("score").desc(), _dashboard_rank(F.col("hazard")))
    return (scores.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("location_key", "hazard", "score", "risk_level", "confidence", "lat", "lng", "region_label"))


def ranked_scores(scores: DataFrame, profiles: DataFrame, k: int, exclude_low: bool) -> DataFrame:
    """Top ``k`` scores across counties and hazards with ranks 1..k.

    Ordered by rounded score, then profile ordinal, then dashboard hazard
    order.  Spark plans this as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition.
    """
    rows = scores.filter(F.col("risk_level") != "low") if exclude_low else scores
    rows = rows.join(profiles.select("location_key", "ordinal"), "location_key", "left")
    order = [F.col("score").desc(), F.col("ordinal").asc_nulls_last(), _dashboard_rank(F.col("hazard")),
             F.col("location_key")]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location_key", "hazard", "score",
                      "risk_level", "confidence")


def confidence_by_region(scores: DataFrame) -> DataFrame:
    """Per county, confidence of the malaria, cholera and floods rows side by side."""
    return (scores.groupBy("location_key", "region_label")
            .agg(*[F.max(F.when(F.col("hazard") == h, F.col("confidence"))).alias(h)
                   for h in ["malaria", "cholera", "floods"]]))


def risk_kpis(scores: DataFrame) -> DataFrame:
    """Headline counts over the scored matrix and its per-county top threats, in one pass."""
    w = Window.partitionBy("location_key").orderBy(F.col("score").desc(), _dashboard_rank(F.col("hazard")))
    flagged = scores.withColumn("_top", F.row_number().over(w) == 1)
    top = F.col("_top")
    return flagged.agg(
        F.count_if(F.col("risk_level") != "low").alias("alerts"),
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("risk_level") == "critical").alias("critical"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if(top).alias("zones"),
        *[F.count_if(top & (F.col("risk_level") == lvl)).alias(f"zones_{lvl}")
          for lvl in ["critical", "high", "medium", "low"]])
