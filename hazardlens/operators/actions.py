"""Action plans: what a county should do now, this week and always, from hazard levels.

The action catalog and the plan's fixed lines are small reference data
(hazard x language x level), joined to the scored rows.  Per county at
most five hazard rows are gathered, so the per-county lists are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_RANK = {"critical": 1, "high": 2, "medium": 3}
CATEGORY = {"malaria": "disease", "cholera": "disease", "dengue": "disease",
            "floods": "disaster", "drought": "disaster"}

# Readable hazard names per language.
DISPLAY_NAMES = {
    "en": {"malaria": "Malaria", "cholera": "Cholera", "dengue": "Dengue", "floods": "Floods",
           "drought": "Drought"},
    "sw": {"malaria": "Malaria", "cholera": "Kipindupindu", "dengue": "Dengue", "floods": "Mafuriko",
           "drought": "Ukame"},
}

# Plan lines added per hazard and level, in this library's own wording; {name} is the hazard.
ESCALATION_LINES = {
    "en": {"critical": "Report {name} cases every day and escalate new ones at once",
           "high": "Review {name} cases every week with the county health office",
           "medium": "Compare this week's {name} signs with last week's"},
    "sw": {"critical": "Ripoti visa vya {name} kila siku na upeleke vipya mara moja",
           "high": "Kagua visa vya {name} kila wiki pamoja na ofisi ya afya ya kaunti",
           "medium": "Linganisha dalili za {name} za wiki hii na za wiki iliyopita"},
}

NO_RISK_LINE = {"en": "All hazards are at low level", "sw": "Majanga yote yako katika kiwango cha chini"}

IMMEDIATE_CAP = 6
WEEKLY_CAP = 5


def _map_literal(d: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def display_name(hazard: F.Column, language: F.Column) -> F.Column:
    per_lang = {f"{lang}|{h}": name for lang, names in DISPLAY_NAMES.items() for h, name in names.items()}
    return F.coalesce(F.element_at(_map_literal(per_lang), F.concat(language, F.lit("|"), hazard)),
                      F.initcap(hazard))


def catalog_lists(catalog: DataFrame) -> DataFrame:
    """(hazard, language, level) -> action lines ordered by position."""
    return (catalog.groupBy("hazard", "language", "level")
            .agg(F.array_sort(F.collect_list(F.struct("position", "action"))).alias("_lines"))
            .select("hazard", "language", "level", F.transform("_lines", lambda e: e["action"]).alias("lines")))


def risk_buckets(levels: DataFrame, language: str = "en") -> DataFrame:
    """Per county: hazards at critical, high and medium level in hazard order, and a summary line."""
    name = display_name(F.col("hazard"), F.lit(language))
    gathered = (levels.groupBy("location_key")
                .agg(F.array_sort(F.collect_list(F.struct("hazard_order", "hazard", "risk_level",
                                                          name.alias("name")))).alias("_h")))

    def at(level):
        return F.transform(F.filter("_h", lambda e: e["risk_level"] == level), lambda e: e["hazard"])

    ranked = F.array_sort(F.transform(
        F.filter("_h", lambda e: e["risk_level"].isin(*LEVEL_RANK)),
        lambda e: F.struct(
            F.when(e["risk_level"] == "critical", 1).when(e["risk_level"] == "high", 2).otherwise(3).alias("r"),
            e["hazard_order"].alias("o"),
            F.concat(F.upper(e["risk_level"]), F.lit(": "), e["name"]).alias("line"))))
    summary = F.when(F.size(ranked) == 0, F.lit(NO_RISK_LINE[language])).otherwise(
        F.array_join(F.transform(ranked, lambda e: e["line"]), "; "))
    return gathered.select("location_key", at("critical").alias("critical"), at("high").alias("high"),
                           at("medium").alias("medium"), summary.alias("summary"))


def hazard_sections(levels: DataFrame, catalog: DataFrame, language: str = "en") -> DataFrame:
    """Per county and hazard: category, display name, level, confidence and first four actions.

    A level with no catalog lines uses the hazard's low lines.
    """
    lists = catalog_lists(catalog.filter(F.col("language") == language))
    by_level = lists.select("hazard", F.col("level").alias("risk_level"), F.col("lines").alias("_own"))
    low = lists.filter(F.col("level") == "low").select("hazard", F.col("lines").alias("_low"))
    rows = (levels.join(by_level, ["hazard", "risk_level"], "left").join(low, "hazard", "left"))
    category = F.element_at(_map_literal(CATEGORY), F.col("hazard"))
    return rows.select(
        "location_key", "hazard", "hazard_order", category.alias("category"),
        display_name(F.col("hazard"), F.lit(language)).alias("display_name"), "risk_level", "confidence",
        F.slice(F.coalesce("_own", "_low", F.array().cast("array<string>")), 1, 4).alias("actions"))


def action_plans(levels: DataFrame, catalog: DataFrame, languages: DataFrame) -> DataFrame:
    """Per requested county and language: immediate, weekly and ongoing actions and contacts.

    ``levels`` holds (location_key, hazard, hazard_order, risk_level);
    ``languages`` holds the (location_key, language) pairs to plan for.
    Critical hazards add their first three lines to the immediate list and a
    daily escalation line to the weekly list; high hazards add two lines and
    a weekly review line; medium hazards add two lines and a surveillance line
    to the weekly list.  Lists keep first occurrences and are capped at six
    and five lines; a county with no elevated hazard gets the routine lines.
    """
    lists = catalog_lists(catalog)
    per_level = lists.select("hazard", "language", F.col("level").alias("risk_level"), F.col("lines").alias("_lines"))
    general = (lists.filter(F.col("hazard") == "general").groupBy("language")
               .agg(F.map_from_entries(F.collect_list(F.struct("level", "lines"))).alias("_general")))
    esc_pairs = {f"{lang}|{lvl}": text for lang, d in ESCALATION_LINES.items() for lvl, text in d.items()}
    name = display_name(F.col("hazard"), F.col("language"))
    template = F.element_at(_map_literal(esc_pairs), F.concat(F.col("language"), F.lit("|"), F.col("risk_level")))
    escalation = F.replace(template, F.lit("{name}"), name)
    elevated = (languages.join(levels.filter(F.col("risk_level").isin(*LEVEL_RANK)), "location_key", "inner")
                .join(per_level, ["hazard", "language", "risk_level"], "left")
                .withColumn("_lines", F.coalesce("_lines", F.array().cast("array<string>")))
                .withColumn("_esc", F.coalesce(F.array(escalation), F.array().cast("array<string>")))
                .withColumn("_rank", F.when(F.col("risk_level") == "critical", 1)
                            .when(F.col("risk_level") == "high", 2).otherwise(3))
                .withColumn("_imm", F.when(F.col("_rank") == 1, F.slice("_lines", 1, 3))
                            .when(F.col("_rank") == 2, F.slice("_lines", 1, 2))
                            .otherwise(F.array().cast("array<string>")))
                .withColumn("_wk", F.when(F.col("_rank") == 3, F.concat(F.slice("_lines", 1, 2), "_esc"))
                            .otherwise(F.col("_esc"))))
    gathered = (elevated.groupBy("location_key", "language")
                .agg(F.array_sort(F.collect_list(F.struct("_rank", "hazard_order", "_imm", "_wk"))).alias("_p")))
    plans = languages.join(gathered, ["location_key", "language"], "left").join(general, "language", "left")
    has_risk = F.coalesce(F.size("_p") > 0, F.lit(False))
    immediate = F.slice(F.array_distinct(F.flatten(F.transform("_p", lambda e: e["_imm"]))), 1, IMMEDIATE_CAP)
    weekly = F.slice(F.array_distinct(F.flatten(F.transform("_p", lambda e: e["_wk"]))), 1, WEEKLY_CAP)
    empty = F.array().cast("array<string>")

    def general_lines(level):
        return F.coalesce(F.element_at("_general", F.lit(level)), empty)

    return plans.select(
        "location_key", "language",
        F.when(has_risk, immediate).otherwise(general_lines("routine_immediate")).alias("immediate_actions"),
        F.when(has_risk, weekly).otherwise(general_lines("routine_weekly")).alias("weekly_actions"),
        general_lines("ongoing").alias("ongoing_actions"),
        general_lines("contact").alias("emergency_contacts"))
