"""Exact k-nearest-neighbour imputation without comparing every pair of rows.

For a NULL cell of column ``c`` in row ``q``, donors are the other rows with
``c`` present that share at least one present column with ``q``; distance is
``sqrt(d / s * sum of squared differences)`` over the ``s`` shared columns (raw
units), and the cell gets the mean of ``c`` over the ``k`` nearest donors
(ties to the earlier date, then the smaller key).

Rows fall into a handful of missing-value patterns.  For every pair of a
query pattern and a donor pattern the shared columns ``T`` are fixed, so
donors are placed on a grid over ``T`` and each query only joins its own cell
and the ones beside it.  Any donor outside those cells differs by more than a
cell width in some shared column, hence lies farther than
``sqrt(d / |T|) * width``; when the k-th candidate is within that bound the
answer is exact.  Queries that are not yet settled retry on a grid of wider
cells, until the bound holds or the cells beside them span all the data.

Donors of one pattern with equal shared values are equally far from any query,
so only the first ``k`` of them can count and the others are left out.  A cell
with a common value, such as days without rain, thus stays small.  Cell widths
shrink with the row count, so neighbourhoods hold a few dozen rows at any scale.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import checkpoint_root

TARGET_CANDIDATES = 32


def _mask_expr(cols):
    expr = F.lit(0)
    for j, c in enumerate(cols):
        expr = expr + F.when(F.col(c).isNotNull(), F.lit(1 << j)).otherwise(F.lit(0))
    return expr


def _bits(mask: int, d: int) -> list[int]:
    return [j for j in range(d) if mask >> j & 1]


def knn_impute(df: DataFrame, cols: list[str], k: int = 5, keys: tuple[str, ...] = ("location_key", "date"),
               tie_cols: tuple[str, ...] = ("date", "location_key"), growth: int = 3) -> DataFrame:
    """Fill NULL cells of ``cols`` with the mean of the ``k`` nearest donors (see module doc).

    Returns the key columns and the filled ``cols`` (as double), one row per input row.
    ``growth`` is how many times wider the cells of each further grid are.
    """
    spark = df.sparkSession
    d = len(cols)
    keys = list(keys)
    checkpoint_root(spark)
    base = (df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).withColumn("_mask", _mask_expr(cols))
            .checkpoint(eager=True))
    # Planning parameters: a few scalars and the distinct missing-value patterns (at most 2^d).
    stats = base.agg(*[F.stddev_pop(c).alias(f"s{j}") for j, c in enumerate(cols)],
                     *[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)],
                     *[(F.max(c) - F.min(c)).alias(f"r{j}") for j, c in enumerate(cols)]).first()
    pattern_sizes = {r["_mask"]: r["n"] for r in base.groupBy("_mask").agg(F.count(F.lit(1)).alias("n")).collect()}
    masks = sorted(pattern_sizes)
    full = (1 << d) - 1
    means = {j: stats[f"m{j}"] for j in range(d)}
    sigma = [stats[f"s{j}"] or 1.0 for j in range(d)]
    sigma = [s if s > 0 else 1.0 for s in sigma]

    combos = [(q, c, dm, q & dm) for q in masks if q != full for c in range(d) if not q >> c & 1
              for dm in masks if dm >> c & 1 and q & dm]
    if not any(q != full for q in masks):
        return base.drop("_mask")

    def width(dm: int, t: int) -> float:
        # Distances are isotropic in raw units, so all shared columns get one cell width: the
        # width that puts about TARGET_CANDIDATES donors of pattern dm in a 3^|T| neighbourhood.
        dims = _bits(t, d)
        f = 6.0 * (TARGET_CANDIDATES / (3 ** len(dims) * pattern_sizes[dm])) ** (1.0 / len(dims))
        return f * math.exp(sum(math.log(sigma[j]) for j in dims) / len(dims))

    span = 1 << d
    pairs = sorted({(dm, t) for _, _, dm, t in combos})
    tmasks = sorted({t for _, t in pairs})
    cell_width = {(dm, t): width(dm, t) for dm, t in pairs}
    # Cells this many times wider put all donors beside any query.
    widest = max((stats[f"r{j}"] / cell_width[(dm, t)] for dm, t in pairs for j in _bits(t, d)), default=1.0)
    unit_bound = {(dm, t): math.sqrt(d / len(_bits(t, d))) * cell_width[(dm, t)] for dm, t in pairs}
    width_map = F.create_map(*[x for (dm, t), w in cell_width.items() for x in (F.lit(dm * span + t), F.lit(w))])

    combo_df = spark.createDataFrame(combos, "_qmask int, _c int, _dmask int, _t int")
    # Per (query pattern, column) the smallest bound over its donor patterns.
    qbound = {}
    for q, c, dm, t in combos:
        qbound[(q, c)] = min(qbound.get((q, c), float("inf")), unit_bound[(dm, t)])
    bound_df = spark.createDataFrame([(q, c, b) for (q, c), b in qbound.items()], "_qmask int, _c int, _unit double")

    def cells(prefix: str, scale: int):
        w = F.element_at(width_map, F.col("_dmask") * span + F.col("_t")) * scale
        return F.array(*[F.when(F.col("_t").bitwiseAND(1 << j) != 0,
                                F.floor(F.col(f"{prefix}{c}") / w)).otherwise(F.lit(0)).cast("long")
                         for j, c in enumerate(cols)])

    donor_pairs = combo_df.select("_dmask", "_t").distinct()
    donors = (base.join(F.broadcast(donor_pairs), F.col("_mask") == F.col("_dmask"))
              .select(*[F.col(x).alias(f"_d_{x}") for x in keys], *[F.col(c).alias(f"_d_{c}") for c in cols],
                      "_dmask", "_t"))
    shared_values = F.array(*[F.when(F.col("_t").bitwiseAND(1 << j) != 0, F.col(f"_d_{c}")) for j, c in enumerate(cols)])
    first = Window.partitionBy("_dmask", "_t", "_at").orderBy(*[f"_d_{x}" for x in tie_cols])
    donors = (donors.withColumn("_at", shared_values).withColumn("_nth", F.row_number().over(first))
              .filter(F.col("_nth") <= k).drop("_at", "_nth").checkpoint(eager=True))

    queries = (base.filter(F.col("_mask") != full)
               .select(*keys, *cols, "_mask", F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(j))
                                                                  for j, c in enumerate(cols)])).alias("_c"))
               .filter(F.col("_c").isNotNull())
               .join(F.broadcast(bound_df.withColumnRenamed("_qmask", "_mask")), ["_mask", "_c"]))
    queries = queries.select(*keys, *cols, "_mask", F.col("_c"), "_unit")
    qkeys = [*keys, "_c"]

    def pair_rows(q: DataFrame, d_: DataFrame) -> DataFrame:
        sq = F.lit(0.0)
        for j, c in enumerate(cols):
            diff = F.col(c) - F.col(f"_d_{c}")
            sq = sq + F.when(F.col("_t").bitwiseAND(1 << j) != 0, diff * diff).otherwise(F.lit(0.0))
        shared = F.lit(0)
        for j in range(d):
            shared = shared + F.when(F.col("_t").bitwiseAND(1 << j) != 0, F.lit(1)).otherwise(F.lit(0))
        val = F.element_at(F.array(*[F.col(f"_d_{c}") for c in cols]), F.col("_c") + 1)
        return q.join(d_, [c for c in d_.columns if c in q.columns]).select(
            *qkeys, "_unit", F.sqrt(F.lit(float(d)) / shared * sq).alias("_dist"), val.alias("_v"),
            *[F.col(f"_d_{x}").alias(f"_tie_{x}") for x in tie_cols])

    def top_k(pairs: DataFrame) -> DataFrame:
        order = [F.col("_dist"), *[F.col(f"_tie_{x}") for x in tie_cols]]
        w = Window.partitionBy(*qkeys).orderBy(*order)
        return pairs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)

    q_with_t = queries.join(F.broadcast(combo_df.withColumnRenamed("_qmask", "_mask")), ["_mask", "_c"])
    off_rows = [(t, list(o)) for t in tmasks for o in itertools.product((-1, 0, 1), repeat=d)
                if all(o[j] == 0 for j in range(d) if not t >> j & 1)]
    off_df = spark.createDataFrame(off_rows, "_t int, _off array<long>")
    settled = None
    pending = q_with_t
    scale = 1
    while True:
        probe = (pending.withColumn("_qcell", cells("", scale))
                 .join(F.broadcast(off_df), "_t")
                 .withColumn("_cell", F.zip_with("_qcell", "_off", lambda a, b: a + b))
                 .drop("_qcell", "_off"))
        best = top_k(pair_rows(probe, donors.withColumn("_cell", cells("_d_", scale)))).checkpoint(eager=True)
        if scale >= widest:
            done = best.select(*qkeys, "_v")
            settled = done if settled is None else settled.unionByName(done)
            break
        near = (best.groupBy(*qkeys)
                .agg(F.count(F.lit(1)).alias("_n"), F.max("_dist").alias("_kth"), F.first("_unit").alias("_u"))
                .filter((F.col("_n") == k) & (F.col("_kth") <= F.col("_u") * scale)).select(*qkeys))
        done = best.join(near, qkeys, "left_semi").select(*qkeys, "_v")
        settled = done if settled is None else settled.unionByName(done)
        pending = pending.join(near, qkeys, "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        scale *= growth
    filled = (settled.groupBy(*qkeys).agg(F.avg("_v").alias("_fill"))
              .groupBy(*keys).agg(*[F.max(F.when(F.col("_c") == j, F.col("_fill"))).alias(f"_f{j}")
                                    for j in range(d)]))
    out = base.drop("_mask").join(filled, keys, "left")
    projected = []
    for c in [c for c in df.columns if c in keys or c in cols]:
        if c in cols:
            j = cols.index(c)
            projected.append(F.coalesce(F.col(c).cast("double"), F.col(f"_f{j}"), F.lit(means[j])).alias(c))
        else:
            projected.append(F.col(c))
    # The search ran as several jobs over checkpointed inputs; the result is checkpointed too so that
    # later steps (scaling statistics, resampling) read it instead of repeating the search.
    return out.select(*projected).checkpoint(eager=True)
