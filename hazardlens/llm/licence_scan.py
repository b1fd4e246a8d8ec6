"""Licence notices in documents, found by a passage classifier and confirmed against template texts.

A notice can be wrapped over lines in any way, or stand inside a long line.
Texts are therefore cut into pieces, a line or ``REACH`` words of a longer one,
and each piece is read alone and together with the ``REACH`` words after it.
A logistic regression over words and word pairs weighs every licence family
against ``unknown``.  A family counts if its weight is above one that almost no
unknown passage reaches, and if the passage holds the naming words and most
other words of one of its templates.  One passage can name several families.
The version is read from the words around the name, since the notices of two
versions hardly differ otherwise.  What a sentence denies ("not licensed under
...") is no notice, and a notice of a licence without a template is ``unknown``.

Documents without any naming words are not cut up: nothing in them could be
confirmed.  All work on documents is built-in Spark functions and ML.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.text_features import first_by_hash

UNKNOWN = "unknown"

#: Words that are read beyond a piece of text; no template is longer.
REACH = 24
#: Notices by licence family, as their publishers word them, each with the word or pair of words that names the family.
TEMPLATES = {
    "apache": {"Licensed under the Apache License, Version 2.0": "apache",
               "you may not use this file except in compliance with the License": "in compliance"},
    "mit": {"Released under the MIT License": "mit", "Licensed under the MIT License": "mit",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "hereby granted"},
    "bsd": {"Licensed under the BSD License": "bsd",
            "Redistribution and use in source and binary forms, with or without modification, are permitted": "binary forms"},
    "isc": {"Licensed under the ISC License": "isc",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "without fee"},
    "gpl": {"This work is licensed under the GNU General Public License, version 3": "gnu general", "Licensed under the GPL": "gpl",
            "redistribute it and/or modify it under the terms of the GNU General Public License": "gnu general"},
    "lgpl": {"licensed under the GNU Lesser General Public License, version 3": "gnu lesser", "Licensed under the LGPL": "lgpl",
             "redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "gnu lesser"},
    "agpl": {"licensed under the GNU Affero General Public License, version 3": "gnu affero", "Licensed under the AGPL": "agpl",
             "redistribute it and/or modify it under the terms of the GNU Affero General Public License": "gnu affero"},
    "mpl": {"subject to the terms of the Mozilla Public License, v. 2.0": "mozilla public"},
    "epl": {"made available under the terms of the Eclipse Public License": "eclipse public",
            "Licensed under the Eclipse Public License": "eclipse public"},
    "eupl": {"Licensed under the EUPL": "eupl", "Licensed under the European Union Public Licence": "european union"},
    "cc-by": {"Licensed under CC BY": "cc by", "Creative Commons Attribution License": "commons attribution"},
    "cc-by-sa": {"Licensed under CC BY-SA": "by-sa", "Creative Commons Attribution-ShareAlike License": "attribution-sharealike"},
    "cc-by-nc": {"Licensed under CC BY-NC": "by-nc", "Creative Commons Attribution-NonCommercial License": "attribution-noncommercial"},
    "cc-by-nd": {"Licensed under CC BY-ND": "by-nd", "Creative Commons Attribution-NoDerivatives License": "attribution-noderivatives"},
    "cc-by-nc-sa": {"Licensed under CC BY-NC-SA": "by-nc-sa",
                    "Creative Commons Attribution-NonCommercial-ShareAlike License": "attribution-noncommercial-sharealike"},
    "cc-by-nc-nd": {"Licensed under CC BY-NC-ND": "by-nc-nd",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives License": "attribution-noncommercial-noderivatives"},
    "cc0": {"Dedicated to the public domain under CC0 1.0": "cc0"},
    "proprietary": {"All rights reserved": "rights reserved",
                    "Copyright, all rights reserved, no reproduction without written permission": "rights reserved"},
}
for _family, _texts in TEMPLATES.items():
    if _family != "proprietary":
        _texts[f"SPDX-License-Identifier: {_family}"] = _family
#: Families whose name alone says which licence it is.
WITHOUT_VERSION = {"mit", "bsd", "isc", "proprietary"}
#: Words that put something under a licence, and words before them that deny it.
GRANTING = ["licensed", "licenced", "released", "distributed", "spdx-license-identifier"]
GRANTS = "(?:licen[sc]ed|released|distributed)"
DENIED = (rf"(?:^| )(?:not|never|neither|t|no longer)(?: \S+){{0,2}} {GRANTS} under"
          rf"(?: (?!(?:but|except|unless|only|{GRANTS}) )\S+){{0,8}}")
#: A notice of any licence.
NOTICE = rf"(?:^| )(?:{GRANTS} under (?:\S+ ){{1,6}}?licen[sc]e|spdx-license-identifier \S)"
#: Sentences with words of licences that license nothing.
DECOYS = ["The driver showed a licence at the border", "You need a fishing license for this lake",
          "The general public was invited to the version shown later", "They reserved all seats on the right",
          "Permission to land was granted free of charge", "The software license server was down",
          "Creative work is common in this school", "Terms and conditions of the sale are listed below"]


def words_of(text: Column) -> Column:
    """Lower-case words; hyphens and dots inside a word belong to it, but "GPLv3" and "GPL-3.0" name a version."""
    short = "|".join(sorted(TEMPLATES))
    text = F.regexp_replace(F.lower(text), rf"(?<![\p{{L}}\p{{N}}])({short})[ \-]?v?(?=[0-9])", "$1 version ")
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"), F.lit(0))


def ngrams(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words) + 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def words_in(template: str) -> list[str]:
    return sorted(set(re.findall(r"\w+(?:[.\-]\w+)*", template.lower())))


def may_hold_notices(text: Column, least_share: float) -> Column:
    """Whether the text can hold a template or a notice of any licence.

    It needs the naming words of a template, whatever stands between them, and
    one of so many long words of a template that not all of them can be missing.
    """
    apart = r"[^\p{L}\p{N}]+"
    names = {apart.join(map(re.escape, name.split())) for texts in TEMPLATES.values() for name in texts.values()}
    needed = set()
    for template in [text for texts in TEMPLATES.values() for text in texts]:
        words = words_in(template)
        needed.update(sorted(words, key=len, reverse=True)[:int((1 - least_share) * len(words) + 1e-9) + 1])
    any_notice = rf"{GRANTS}{apart}under{apart}(?:\S+\s+){{1,6}}?licen[sc]e|spdx-license-identifier"
    text = F.lower(text)
    return text.rlike(
        rf"(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(sorted(names))})(?:(?=v?[0-9])|(?![\p{{L}}\p{{N}}]))|{any_notice})") & text.rlike(
        rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, sorted(needed)))}|{GRANTS})")


def by_family(patterns: dict[str, str]) -> Column:
    """The regular expression for the row's ``family``; NULL if there is none."""
    return F.create_map(*[F.lit(x) for pair in patterns.items() for x in pair])[F.col("family")]


def naming_words(family: str) -> str:
    return "|".join(map(re.escape, sorted(set(TEMPLATES[family].values()))))


def is_noted(said: Column) -> Column:
    """Whether ``said``, without what it denies, still names the row's ``family`` or, for ``unknown``, any licence."""
    return F.rlike(said, by_family({UNKNOWN: NOTICE} | {f: rf"(?:^| )(?:{naming_words(f)})(?: |$)" for f in TEMPLATES}))


def version_in(said: Column) -> Column:
    """The version that ``said`` gives for the row's ``family``, such as 2.1; NULL if it gives none."""
    number = r"([0-9]+(?:\.[0-9]+)*)(?![\p{L}\p{N}.])"
    before, after = {}, {}
    for family in set(TEMPLATES) - WITHOUT_VERSION:
        others = "|".join(sorted({re.escape(name.split()[0]) for f, texts in TEMPLATES.items() if f != family for name in texts.values()}))
        before[family] = rf"version {number} of (?:the )?(?:{naming_words(family)})(?: |$)"
        after[family] = (rf"(?:^| )(?:{naming_words(family)})(?: (?!(?:{others})(?: |$))\S+){{0,14}}? "
                         rf"v?(?=[0-9]+\.[0-9]|(?<=version |version v| v | v)[0-9]){number}")
    first, second = (F.call_function("regexp_extract", said, by_family(x), F.lit(1)) for x in (before, after))
    found = F.when(first != "", first).when(second != "", second)
    return F.when(found.contains("."), found).otherwise(F.concat(found, F.lit(".0")))


def held_templates(grams: Column, least_share: float) -> Column:
    """The templates whose naming words and at least ``least_share`` of all words are among ``grams``: family, template, share."""
    known = F.array(*[F.struct(
        F.lit(family).alias("family"), F.lit(text).alias("template"), F.lit(name).alias("name"),
        F.array(*map(F.lit, words_in(text))).alias("words"))
        for family, texts in TEMPLATES.items() for text, name in texts.items()])
    names = F.array(*map(F.lit, sorted({name for texts in TEMPLATES.values() for name in texts.values()})))
    named = F.filter(known, lambda t: F.array_contains(grams, t["name"]))
    shares = F.transform(named, lambda t: F.struct(
        t["family"].alias("family"), t["template"].alias("template"),
        (F.size(F.array_intersect(t["words"], grams)) / F.size(t["words"])).alias("share")))
    return F.when(F.arrays_overlap(grams, names), F.filter(shares, lambda t: t["share"] >= least_share)).otherwise(
        F.array().cast("array<struct<family: string, template: string, share: double>>"))


def passages(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text): doc_id, piece, line, and the words ``alone`` and ``joined`` to the next ones.

    ``before`` holds the last words of the piece before.
    """
    def cut(line: Column, k: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(line), F.lit(REACH)), lambda at: F.struct(
            k.alias("line"), F.slice(line, at + 1, REACH).alias("alone")))

    lines = F.transform(F.split("text", "\n"), words_of)
    pieces = docs.select("doc_id", F.filter(F.flatten(F.transform(lines, cut)), lambda x: F.size(x["alone"]) > 0).alias("all"))
    # No piece is empty, so the next REACH pieces hold all words that are needed.
    joined = F.transform("all", lambda x, k: F.struct(x["line"].alias("line"), x["alone"].alias("alone"), F.slice(
        F.flatten(F.slice("all", k + 1, REACH + 1)["alone"]), 1, F.size(x["alone"]) + REACH).alias("joined"),
        F.slice(F.reverse(F.coalesce(F.get("all", k - 1)["alone"], F.array().cast("array<string>"))), 1, 5).alias("before")))
    return pieces.select("doc_id", F.posexplode(joined).alias("piece", "x")).select("doc_id", "piece", "x.*")


def train(docs: DataFrame, least_share: float, max_passages: int = 4000, false_rate: float = 0.01) -> tuple[PipelineModel, float]:
    """Fit on the templates, alone and joined to ordinary passages, against at most ``max_passages`` of ``docs``.

    Passages that hold a template are no examples of the unknown class.
    Returns the model and the weight that only ``false_rate`` of the unknown
    passages kept out of the fit reach for any family.
    """
    spark = docs.sparkSession
    few = F.broadcast(first_by_hash(docs.select("doc_id").filter("doc_id IS NOT NULL"), max_passages).distinct())
    plain = passages(docs.join(few, "doc_id")).orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece").limit(max_passages)
    plain = plain.select(F.concat_ws(" ", "joined").alias("text"), ngrams(F.col("joined")).alias("grams"),
                         F.pmod(F.xxhash64("doc_id", "piece", F.lit(1)), F.lit(4)).alias("part"))
    plain = plain.filter(F.size(held_templates(F.col("grams"), least_share)) == 0).persist()
    beside = [r["text"][:200] for r in plain.filter("part > 0").limit(8).collect()] + DECOYS
    notices = spark.createDataFrame([(f"{text} {other}", family) for family, texts in TEMPLATES.items() for text in texts
                                     for other in ["", *beside]], "text string, family string")
    decoys = spark.createDataFrame([(x, UNKNOWN) for x in DECOYS * 10], "text string, family string")
    known = notices.unionByName(decoys).select(ngrams(words_of(F.col("text"))).alias("grams"), "family").coalesce(1)
    rows = known.unionByName(plain.filter("part > 0").select("grams", F.lit(UNKNOWN).alias("family"))).coalesce(1).persist()
    vectors = CountVectorizer(inputCol="grams", outputCol="features", minDF=2.0, binary=True).fit(known)
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"), vectors,
        LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial")]).fit(rows)
    reached = weigh(plain.filter("part = 0"), model).select(F.array_max(F.map_values("weights")).alias("most"))
    reached = reached.agg(F.percentile("most", 1 - false_rate)).first()[0]
    plain.unpersist()
    rows.unpersist()
    return model, max(0.5, reached or 0.0)


def weigh(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``weights``: by licence family, its probability for the row's ``grams`` if only ``unknown`` were the alternative."""
    names = model.stages[0].labels
    scored = model.transform(rows.withColumn("family", F.lit(UNKNOWN))).withColumn("chances", vector_to_array("probability"))
    chance = {n: F.col("chances")[k] for k, n in enumerate(names)}
    return scored.select(*rows.columns, F.create_map(*[x for n in names if n != UNKNOWN for x in (
        F.lit(n), chance[n] / (chance[n] + chance[UNKNOWN]))]).alias("weights"))


def find_notices(docs: DataFrame, least_share: float = 0.75) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): doc_id, line (from 0), family, probability and the closest template.

    ``family`` includes the version where the notice gives one (``gpl-2.0``).
    A notice of a licence without a template has the family ``unknown``, no
    template, and the probability that it is none of the known ones.

    The line of a wrapped notice is the last one from which it can still be
    confirmed; if another of the same family follows within ``REACH`` words,
    both count as one.  A document without a notice, with a null or an empty
    text gives no row.
    """
    docs = docs.select("doc_id", "text")
    model, least = train(docs, least_share)
    read = passages(docs.filter(may_hold_notices(F.col("text"), least_share))).select("doc_id", "piece", "line", "before", "joined", F.explode(F.array(
        F.struct(F.lit(True).alias("alone"), ngrams(F.col("alone")).alias("grams")),
        F.struct(F.lit(False).alias("alone"), ngrams(F.col("joined")).alias("grams")))).alias("x")).select("*", "x.*").drop("x")
    # A piece that may put something under any licence is kept as unknown until its words are read.
    may_grant = F.col("alone") & F.arrays_overlap("grams", F.array(*map(F.lit, GRANTING))) & F.arrays_overlap(
        "joined", F.array(*map(F.lit, ["license", "licence", "spdx-license-identifier"])))
    other = F.when(may_grant, F.array(F.struct(
        F.lit(UNKNOWN).alias("family"), F.lit(None).cast("string").alias("template"), F.lit(0.0).alias("share")))).otherwise(
        F.array().cast("array<struct<family: string, template: string, share: double>>"))
    read = read.withColumn("held", F.concat(held_templates(F.col("grams"), least_share), other))
    found = weigh(read.filter(F.size("held") > 0), model).select("*", F.explode("held").alias("one")).select("*", "one.*")
    none_known = 1 - F.array_max(F.map_values("weights"))
    found = found.withColumn("probability", F.coalesce(F.col("weights")[F.col("family")], none_known)).filter(
        (F.col("family") == UNKNOWN) | (F.col("probability") >= least))
    found = found.groupBy("doc_id", "piece", "line", "family").agg(
        F.max("alone").alias("alone"), F.max("probability").alias("probability"),
        F.max_by("template", F.struct("alone", "share", "template")).alias("template"),
        F.max(F.concat(F.reverse("before"), "joined")).alias("words"))
    # Denials and versions are read only now, in the few passages that are left.
    found = found.withColumn("said", F.regexp_replace(F.concat_ws(" ", "words"), DENIED, " "))
    found = found.filter(is_noted(F.col("said"))).withColumn("version", version_in(F.col("said")))
    # What is found only with the next words is told by the last piece that has it.
    in_order = Window.partitionBy("doc_id", "family").orderBy("piece")
    near = Window.partitionBy("doc_id").orderBy("piece").rangeBetween(-2, 2)
    found = found.withColumns({"following": F.lead("piece").over(in_order),
                               "version": F.last("version", ignorenulls=True).over(in_order.rangeBetween(-3, 0)),
                               "known": F.max(F.col("family") != UNKNOWN).over(near)})
    return found.filter((F.col("family") != UNKNOWN) | ~F.col("known")).filter(
        F.col("alone") | F.col("following").isNull() | (F.col("following") > F.col("piece") + 1)).select(
        "doc_id", "line", F.concat_ws("-", "family", "version").alias("family"), "probability", "template")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families noted in each of the ``documents``, and the number of notices."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    notes = find_notices(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("family")).alias("licences"),
                                                     F.count("line").alias("n"))
    return docs.select("doc_id").join(notes, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n", F.lit(0)).alias("n_notices"))
