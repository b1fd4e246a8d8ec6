"""Clusters, packed sequences, ranked search and quick token ids against plain Python and the tokenizers library."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazardlens.llm.centroid_clusters import cluster_vectors, clustered_embeddings
from hazardlens.llm.lexical_search import build_index, search
from hazardlens.llm.sequence_packing import OpenSequences, pack_documents
from hazardlens.llm.word_encoding import TextEncoder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
VECTORS = "vec_id bigint, embedding array<float>, label int, cluster string, x int"


def clusters_by_hand(vectors, k, rounds, scale, size):
    """Plain k-means in whole numbers over (id, components)."""
    kept = [(i, [math.floor(scale * c) for c in v]) for i, v in vectors
            if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    centres = [x for _, x in sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), x) for i, x in kept)[:k]]
    near = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, x in kept:
            members[near(x)[1]].append(x)
        centres = [[sum(c) // len(members[n]) for c in zip(*members[n])] if members[n] else old
                   for n, old in enumerate(centres)]
    return sorted((i, near(x)[1], near(x)[0]) for i, x in kept), centres


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(round(m + rng.gauss(0, 0.2), 3)) for m in rng.choice(middles)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(80)] + [rows[7], rows[7]]  # copies and repeated rows
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [math.nan] * 6),
             (905, [math.inf] + [0.0] * 5), (906, [0.0] * 6), (907, [0.0] * 6)]
    df = spark.createDataFrame([(i, v, 1, "a", 2) for i, v in rows], VECTORS).repartition(5)
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    for k in (1, 5, 8):
        found, centres = cluster_vectors(df, start, k=k, rounds=4, size=6)
        assert found.columns == ["vec_id", "cluster", "distance"]
        expected, by_hand = clusters_by_hand(exact, k, 4, 1024, 6)
        assert sorted(map(tuple, found.collect())) == expected
        assert centres.tolist() == by_hand


def test_few_or_no_vectors_give_few_or_no_clusters(spark):
    start = F.col("vec_id")
    empty, centres = cluster_vectors(spark.createDataFrame([], VECTORS), start, size=2)
    assert empty.count() == 0 and len(centres) == 0
    two = spark.createDataFrame([(None, [1.0, 2.0], 1, "", 1), (2, [3.0, 4.0], 1, "", 1)], VECTORS)
    found, centres = cluster_vectors(two, start, size=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(centres) == 2


def test_cluster_digests_add_up(spark, small_dir):
    rows = clustered_embeddings(spark, small_dir).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for c in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == c]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1


def test_open_sequences_take_the_tightest_place_and_close_the_fullest():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)  # fills the tighter of the two
    assert [bins.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]  # closes sequence 2, the fullest
    assert bins.place(2) == (0, 6) and bins.place(1) == (3, 9) and bins.place(10) == (4, 0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_hold_every_document(spark, name):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", " ", "one", "one", "word " * 30_000, "ä" * 9000, *(
        " ".join(rng.choice(["the", "rain,", "falls", "über", "\n", "2024"]) for _ in range(rng.randint(1, 300)))
        for _ in range(300))]
    df = spark.createDataFrame([(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)],
                               "doc_id bigint, text string, ids string, piece int").repartition(3)
    rows = pack_documents(df, f"{TOKENIZERS}/{name}", end_id=2, size=256, open_sequences=16).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        documents[r.doc_id].append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256
    library = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        own = sorted(documents[None if i == 3 else i], key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in own)
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert ids == b"".join(x.to_bytes(4, "little") for x in expected)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 256 for r in own[1:]) and (len(own) == 1) == (len(expected) <= 256)
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 3


def test_an_empty_table_packs_into_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(empty, f"{TOKENIZERS}/byte_bpe_50k.json", end_id=2).count() == 0


def ranked_by_hand(docs, items, k):
    """Scores of all documents for all items, one by one."""
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(terms(text)) if t in bag)
            if s > 0:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3000)] + ["Älter", "X-ray", "日本", "common"] * 60
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))) + " common") for i in range(1500)]
    docs += [(5000 + i, docs[3][1]) for i in range(90)]  # ties beyond the last rank
    docs += [(7, "common w1"), (7, "common w1"), (8000, None), (8001, ""), (8002, "-- !"), (None, "common w1 w2"),
             (8003, "w1 w2 w3 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)]
    items += [(100, docs[3][1]), (101, None), (102, "absent"), (103, ""), (104, "common COMMON")]
    df = spark.createDataFrame([(i, t, "en", 1) for i, t in docs], "doc_id bigint, text string, term string, shard int")
    monkeypatch.setattr("hazardlens.llm.lexical_search.SHARD_BYTES", 20_000)
    index = build_index(df.repartition(3))
    assert index.select("shard").distinct().count() > 3
    found = search(index, spark.createDataFrame(items, "item_id int, text string"), k=20, block=17)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(docs, items, 20)


def test_search_without_documents_or_queries_finds_nothing(spark):
    none = build_index(spark.createDataFrame([], "doc_id bigint, text string"))
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search(none, some).count() == 0
    assert search(none, some.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_quick_ids_equal_the_library(name):
    parts = ["a", "B", "é", "É", "'", "'s", "'LL", ".", ",", " ", "  ", "\n", " ", " ", "$", "1", "23", "…", "×",
             "é", "́", "<|endoftext|>", "<|", "İ", "ß", "\0", "日本", "😀", "\t", "-", "the", "’", "‍", "ÿ"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(8000)] + ["x" * 5000, "no special name"]
    coder = TextEncoder(f"{TOKENIZERS}/{name}")
    for some in (texts, [t for t in texts if "<|endoftext|>" not in t]):
        ids, starts = coder.encode(pa.array(some))
        expected = [e.ids for e in coder.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected
