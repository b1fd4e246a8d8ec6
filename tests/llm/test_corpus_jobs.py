"""Corpus jobs on small tables with nulls, repeats, empty tables and extra columns.  All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlens.llm import (chunk_encoding, licence_scan, near_duplicates, quality_classifier, quality_rules, source_mix,
                            token_store, vector_links, web_archive)
from hazardlens.llm.text_features import LinearModel, SIZE
from hazardlens.llm.files import stored
from hazardlens.session import run_folder

DOCS = "doc_id bigint, text string, source string, score int, own int, band string"


def prose(seed, n):
    words = random.Random(seed)
    return " ".join("".join(words.choice("aeioulnrst") for _ in range(words.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", "\n", 3).upper(), base + " more words here", prose(2, 90), None, "", "  ", "one", "One",
             prose(3, 4000), *(prose(10 + k, 30 + k) for k in range(20))]
    rows = [(k, t, None if k % 7 == 3 else f"s{k % 4}", k, 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups(rows, sets, percent):
    parent = {r: r for r in rows}
    for a in rows:
        for b in rows:
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= percent * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return parent


def test_near_duplicates_match_all_pairs(spark, docs):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) for r in docs.collect()}
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for k, w in texts.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {k: r.component_id for k, r in found.items()} == groups(list(texts), sets, 85)
    assert all(r.n_shingles == len(sets[k]) and r.kept == (r.component_id == k) for k, r in found.items())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_token_files_return_every_document(spark, docs):
    library, before = Tokenizer.from_file(tokenizer()), 0
    for table in (docs.limit(0), docs):
        folder = run_folder(spark, "test-tokens")
        token_store.write_tokens(table, tokenizer(), folder, end_id=2)
        found = sorted(token_store.read_tokens(spark, folder, lambda x: (zlib.crc32(x.astype("<u4").tobytes()),),
                                               "crc bigint").collect())
        assert len(found) == table.count()
    for row, doc in zip(found, docs.orderBy("doc_id").collect()):
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc.doc_id, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    digests = chunk_encoding.round_trip(docs, tokenizer()).collect()
    assert {r.doc_id: r.n_tokens + 1 for r in digests} == {r.doc_id: r.n_tokens for r in found}


def test_archives_give_back_what_was_written(spark):
    pages = [(1, "http://A.example.org/x?q=1#top", "same"), (2, "https://b.example.org/", "same"), (3, None, None),
             (4, "not a url\nat all", ""), (5, "http://a.example.org/é", "ü" * 5000)]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id bigint, url string, html string, text string")
    folder = run_folder(spark, "test-archives")
    found = {r.page_id: r for r in web_archive.read_captures(table, folder, web_archive.write_archives(
        table, folder, block_lines=2)).collect()}
    refers = {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for page, _, html in pages:
        data, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.refers_to) == (len(data), refers[page])
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (bytes(row.payload) if refers[page] is None else None) == (data if refers[page] is None else None)


def test_vector_links_ignore_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.1], 1), (2, [1.0, 0.0], 2), (3, None, 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1),
            (6, [float("nan"), 1.0], 1), (7, [1.0, 0.0], None), (8, [3.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table, block_rows=1).collect()}
    assert found == {**{k: (0, k) for k in (*range(2, 8), None)}, 0: (2, 0), 1: (2, 0), 8: (2, 0)}


def test_mix_meets_its_targets(spark, docs):
    found = source_mix.mix_sources(docs).collect()
    assert len(found) == docs.count() and all(0 <= r.copies <= 3 for r in found)
    sums = {}
    for r in found:
        sums.setdefault(r.target, [0, 0])[0] += r.copies * r.size
        sums[r.target][1] = max(sums[r.target][1], r.size)
    assert all(abs(taken - target) <= largest for target, (taken, largest) in sums.items())
    assert sorted(found) == sorted(source_mix.mix_sources(docs).collect())
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_mix_repeats_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c d", "s"), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(map(tuple, source_mix.take_mix(spark, table, "").collect()), key=key) == sorted(rows, key=key)


def test_balance_meets_two_kinds_of_targets(spark):
    cells = spark.createDataFrame([(0, 0, 10.0), (0, 1, 30.0), (1, 0, 40.0), (1, 1, 20.0)], "a int, b int, words double")
    rows = source_mix.balance(cells, {"a": {0: 60.0, 1: 40.0}, "b": {0: 50.0, 1: 50.0}}).collect()
    assert abs(sum(r.words * r.rate for r in rows if r.a == 0) - 60) < 1e-5
    assert abs(sum(r.words * r.rate for r in rows if r.b == 1) - 50) < 1e-5


def test_balance_solves_many_groups_of_one_kind(spark):
    n = 200_000
    cells = spark.range(n).selectExpr("cast(id AS int) AS a", "cast(id % 9 + 1 AS double) AS words")
    rates = source_mix.balance(cells, {"a": {k: 2.0 * (k % 9 + 1) for k in range(n)}})
    assert rates.filter("abs(rate - 2) < 1e-9").count() == n


def test_quality_learns_from_trusted_texts_alone(spark):
    rows = [(k, prose(k, 60) if k % 3 else " | ".join(prose(k, 60).upper().split()), "x") for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    model = quality_classifier.train(table, table.filter("doc_id % 3 <> 0 AND doc_id < 300"))
    found = quality_classifier.score(table, model, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id >= 300]) > 0.95
    labels = table.selectExpr("doc_id", "cast(doc_id % 3 > 0 AS int) AS quality").filter("doc_id < 300")
    ruled = quality_rules.apply_rules(table, quality_rules.train(table, labels), ["doc_id"]).collect()
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in ruled if r.doc_id >= 300]) > 0.95


def test_odd_documents_get_scores_and_verdicts(spark, docs):
    empty = LinearModel(np.zeros(SIZE), 0.0)
    assert {r.score for r in quality_classifier.score(docs, empty, ["doc_id", "score"]).collect()} == {0.5}
    ruled = {r.doc_id: r for r in quality_rules.apply_rules(docs, empty, ["doc_id"]).collect()}
    assert len(ruled) == docs.count() and ruled[5].base_failed and ruled[5].n_words == 0 and ruled[4].kept


def test_licences_are_told_apart(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "All rights reserved.",
             "The license plate was new.", None, ""]
    rows = [(k, line if line is None else f"{prose(k, 12)}\n{line}\n{prose(k + 50, 12)}") for k, line in enumerate(lines)]
    table = spark.createDataFrame(rows + [(100 + k, prose(k, 30)) for k in range(60)], "doc_id bigint, text string")
    assert {r.doc_id: r.family for r in licence_scan.find_notices(table).collect()} == {
        0: "apache-2.0", 1: "mit", 2: "proprietary"}


HEADERS = {
    "gpl-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "lgpl-3.0": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 3 of the License, or (at your option) any later version.""",
    "mpl-2.0": """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def test_wrapped_and_joint_licences_are_found(spark):
    both = "Licensed under either of Apache License, Version 2.0 or MIT license"
    texts = [*(f"{prose(k, 12)}\n{x}\n{prose(k + 50, 12)}" for k, x in enumerate(HEADERS.values())), both,
             f"{prose(7, 300)} {both} {prose(8, 500)} All rights reserved. {prose(9, 90)}",
             "\n".join("Released under the MIT License".split()), "All rights reserved.\nAll rights reserved."]
    rows = [*enumerate(texts), *((100 + k, prose(k, 30)) for k in range(60))]
    found = licence_scan.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [
        (0, 2, "gpl-3.0"), (1, 2, "lgpl-3.0"), (2, 1, "mpl-2.0"), (3, 0, "apache-2.0"), (3, 0, "mit"), (4, 0, "apache-2.0"),
        (4, 0, "mit"), (4, 0, "proprietary"), (5, 1, "mit"), (6, 0, "proprietary"), (6, 1, "proprietary")]


def test_versions_denials_and_other_licences(spark):
    gpl, lgpl = HEADERS["gpl-3.0"], HEADERS["lgpl-3.0"]
    expected = {
        gpl: ["gpl-3.0"], gpl.replace("version 3", "version 2"): ["gpl-2.0"], lgpl: ["lgpl-3.0"],
        lgpl.replace("version 3", "version 2.1"): ["lgpl-2.1"], gpl.replace("GNU General", "GNU Affero General"): ["agpl-3.0"],
        "Licensed under CC BY 3.0": ["cc-by-3.0"], "Licensed under CC BY 4.0": ["cc-by-4.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["cc-by-3.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"], "SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "Released under the GPLv3, see the web page.": ["gpl-3.0"], "Licensed under the GPLv3.": ["gpl-3.0"],
        "Licensed under the EUPL, Version 1.2": ["eupl-1.2"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
        "This file is not licensed under the MIT License.": [], "This file is not\nlicensed under the MIT License.": [],
        "It is not licensed under the MIT License but licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Zebra Community License.": ["unknown"], "He was never released under the old licence.": [],
    }
    rows = [(k, f"{prose(k, 30)}\n{text}\n{prose(k + 50, 30)}") for k, text in enumerate(expected)]
    rows += [(100 + k, prose(k, 30)) for k in range(60)]
    found = {}
    for r in licence_scan.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    assert {text: sorted(found.get(k, [])) for k, text in enumerate(expected)} == expected


def test_any_number_of_sources_share_the_mix(spark):
    rng = random.Random(4)
    sizes = [rng.choice([0, 3, 50, 400, 90_000]) for _ in range(300)]
    weights = np.resize(np.array([5.0, 2.0, 1.0]), len(sizes)) * (np.array(sizes) > 0)
    table = spark.createDataFrame(list(zip(range(300), sizes, weights.tolist())), "k int, size bigint, weight double")
    found = {r.k: r for r in source_mix.newton_rates(source_mix.share_out_rows(table, float(sum(sizes)), 3).withColumn(
        "words", F.greatest("size", F.lit(1)))).collect()}
    expected = source_mix.share_out(np.array(sizes, float), weights, float(sum(sizes)), 3)
    assert np.allclose([found[k].target for k in range(300)], expected)
    assert all(abs(r.rate * r.size - r.target) < 1e-6 for r in found.values() if r.size)


def test_one_document_of_each_group_stays(spark):
    text, other = prose(50, 60), prose(51, 60)
    rows = [(4, text, "a"), (4, text, "a"), (9, text + " end", "b"), (None, text, "c"), (None, other, "d"), (None, other, "d"),
            (5, None, "e"), (6, "", "f"), (7, "short", "g")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles string")
    kept = near_duplicates.keep_one_of_each(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(r.n_shingles for r in kept.collect()) == ["a", "d", "e", "f", "g"]


def test_texts_move_once_to_leave_out_copies(spark):
    rows = [(4, "one text", "en"), (4, "one text", "en"), (None, "another", "en")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        table = stored(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "test-documents")
        plan = near_duplicates.keep_one_of_each(spark, table, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum("FileScan parquet" in line and "text#" in line for line in plan.splitlines()) == 1


def test_texts_move_as_often_for_few_copies_as_for_many(spark):
    rows = [(4, "one text", "en"), (4, "one text", "en"), (None, "another", "en")]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "test-documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("10m", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            plan = near_duplicates.keep_one_of_each(spark, table, "")._jdf.queryExecution().executedPlan().toString()
            assert sum("FileScan parquet" in line and "text#" in line for line in plan.splitlines()) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pages_without_an_id_and_repeated_vectors(spark):
    pages = spark.createDataFrame([(None, "http://a.org", "x"), (1, "http://a.org", "x")], "page_id bigint, url string, html string")
    folder = run_folder(spark, "test-archives")
    found = web_archive.read_captures(pages, folder, web_archive.write_archives(pages, folder)).collect()
    assert [(r.page_id, r.record_type) for r in found] == [(1, "response")]
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert sorted((r.vec_id, r.n_links) for r in vector_links.link_vectors(vectors).collect()) == [(0, 1), (0, 1), (1, 1)]
