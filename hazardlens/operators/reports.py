"""Community emergency reports: validation, status folding, triage, counts and search.

Reports and updates are keyed by report_id; folding updates is one
aggregation per report (partial aggregation before the shuffle) and one join,
so a report with many updates never gathers them in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import strip_ws
from hazardlens.operators.ordering import with_global_rank

VALID_STATUSES = ["new", "acknowledged", "in_progress", "resolved"]
STATUS_RANK = {"new": 0, "acknowledged": 1, "in_progress": 2, "resolved": 3}
SEVERITY_RANK = {"critical": 3, "high": 2, "medium": 1}
DEFAULT_SEVERITY = "medium"
ANONYMOUS = "Anonymous Community Member"
TEXT_FIELDS = ["reporter_name", "reporter_phone", "county", "location_detail", "emergency_type", "severity",
               "description", "people_affected"]
SEARCH_FIELDS = ["reporter_name", "reporter_phone", "county", "location_detail", "description"]


def validate_reports(raw: DataFrame, strict_lists: dict[str, list[str]] | None = None) -> DataFrame:
    """Trim, check and default each raw submission; every error is listed.

    Errors, in order: 'county' (blank or NULL), 'emergency_type' (blank),
    'description' (blank or NULL), 'people_affected' (not blank, NULL or an
    integer within bigint range).  ``strict_lists`` optionally maps
    'emergency_type' / 'severity' to allowed values and adds those errors.
    """
    t = raw.withColumns({c: strip_ws(c) for c in TEXT_FIELDS})
    blank = {c: F.coalesce(F.col(c) == "", F.lit(True)) for c in TEXT_FIELDS}
    pa = F.col("people_affected")
    is_int = pa.rlike("^-?[0-9]+$") & F.expr("try_cast(people_affected AS BIGINT)").isNotNull()
    checks = [
        ("county", blank["county"]),
        ("emergency_type", blank["emergency_type"]),
        ("description", blank["description"]),
        ("people_affected", ~blank["people_affected"] & ~F.coalesce(is_int, F.lit(False))),
    ]
    for field, allowed in (strict_lists or {}).items():
        checks.append((field, ~blank[field] & ~F.col(field).isin(*allowed)))
    errors = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda e: e.isNotNull())
    people = (F.when(blank["people_affected"], F.lit(0).cast("bigint"))
              .when(is_int, F.greatest(F.expr("try_cast(people_affected AS BIGINT)"), F.lit(0).cast("bigint"))))
    return t.select(
        "report_id",
        (F.size(errors) == 0).alias("accepted"),
        errors.alias("errors"),
        F.when(blank["reporter_name"], F.lit(ANONYMOUS)).otherwise(F.col("reporter_name")).alias("reporter_name"),
        "county", "emergency_type",
        F.when(F.col("severity") == "", F.lit(DEFAULT_SEVERITY)).otherwise(F.col("severity")).alias("severity"),
        "description", people.alias("people_affected"), F.lit("new").alias("status"),
        F.col("submitted_at").alias("created_at"))


def fold_status_updates(reports: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current state of each accepted report, and the updates naming unknown reports.

    Updates with a status outside the valid set are ignored; the last valid
    update (by updated_at, then update_id) sets status, reviewed_at and
    updated_at; notes come from the last valid update that has notes.
    """
    valid = updates.filter(F.col("status").isin(*VALID_STATUSES))
    order = F.struct("updated_at", "update_id")
    latest = valid.groupBy("report_id").agg(
        F.max(F.struct(order.alias("o"), F.col("status"), F.col("updated_at"))).alias("_last"),
        F.max(F.when(F.col("admin_notes").isNotNull(),
                     F.struct(order.alias("o"), F.col("admin_notes")))).alias("_notes"))
    state = (reports.select("report_id", "severity", "county", "created_at")
             .join(latest, "report_id", "left")
             .select("report_id",
                     F.coalesce(F.col("_last.status"), F.lit("new")).alias("status"),
                     F.coalesce(F.col("_notes.admin_notes"), F.lit("")).alias("admin_notes"),
                     "severity", "county", "created_at",
                     F.col("_last.updated_at").alias("reviewed_at"),
                     F.coalesce(F.col("_last.updated_at"), F.col("created_at")).alias("updated_at")))
    rejected = updates.join(reports.select("report_id"), "report_id", "left_anti")
    return state, rejected


def _rank_expr(col: str, ranks: dict[str, int], default: int):
    expr = None
    for k, v in ranks.items():
        expr = F.when(F.col(col) == k, F.lit(v)) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return expr.otherwise(F.lit(default))


def triage_queue(state: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` reports: open before closed, severe before mild, newest first."""
    order = [_rank_expr("status", STATUS_RANK, 4).asc(), _rank_expr("severity", SEVERITY_RANK, 0).desc(),
             F.col("created_at").desc(), F.col("report_id").desc()]
    top = state.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "report_id", "status", "severity", "created_at")


def report_kpis(state: DataFrame) -> DataFrame:
    s = F.col("status")
    return state.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s != "resolved").alias("unresolved"),
        F.count_if(s == "new").alias("new"),
        F.count_if(s.isin("in_progress", "acknowledged")).alias("in_progress"),
        F.count_if(s == "resolved").alias("resolved"),
        F.count_if((F.col("severity") == "critical") & (s != "resolved")).alias("unresolved_critical"))


def search_reports(state: DataFrame, raw: DataFrame, text: str = "", **facets: str) -> DataFrame:
    """Reports whose five text fields together contain every term of ``text`` (any case).

    ``facets`` filter columns of the current state exactly (status,
    severity, emergency_type, county).  Ranked newest first.
    """
    terms = [t.lower() for t in text.split()]
    texts = raw.select("report_id", *[F.lower(F.coalesce(F.col(c), F.lit(""))).alias(f"_{c}")
                                      for c in SEARCH_FIELDS])
    rows = state.join(texts, "report_id", "inner")
    for col, value in facets.items():
        rows = rows.filter(F.col(col) == value)
    for term in terms:
        hit = None
        for c in SEARCH_FIELDS:
            h = F.col(f"_{c}").contains(term)
            hit = h if hit is None else (hit | h)
        rows = rows.filter(hit)
    ranked = with_global_rank(rows.select("report_id", "created_at"),
                              [F.col("created_at").desc(), F.col("report_id").desc()])
    return ranked.select("rank", "report_id", "created_at")
