"""Nested climate documents and indicator pages against direct Python flattening of the odd sample."""

import datetime as dt
import math

import pyarrow.parquet as pq

from hazardlens.plans import sources
from hazardlens.sources.tables import table_path

CODES = {"T2M": "temperature", "RH2M": "humidity", "PRECTOTCORR": "precipitation", "WS2M": "wind_speed"}


def _expected(path):
    best = {}
    for doc in pq.read_table(path).to_pylist():
        param = (doc["properties"] or {}).get("parameter")
        if param is None:
            continue
        param = dict(param)
        maps = {code: dict(param.get(code) or []) for code in CODES}
        days = set().union(*[set(m) for m in maps.values()])
        for day in days:
            key = (doc["location_key"], doc["lat"], doc["lng"], dt.datetime.strptime(day, "%Y%m%d").date())
            rank = (doc["fetched_at"], doc["doc_id"])
            if key not in best or rank > best[key][0]:
                vals = {}
                for code, name in CODES.items():
                    v = maps[code].get(day)
                    vals[name] = None if v is None or v == -999.0 else v
                best[key] = (rank, vals, doc["doc_id"])
    return best


def test_climate_docs_latest_document_wins(spark, odd_dir):
    expected = _expected(table_path(odd_dir, "climate_docs"))
    got = sources.read_climate_docs(spark, odd_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        _, vals, doc_id = expected[(r.location_key, r.lat, r.lng, r.date)]
        assert r.doc_id == doc_id
        for name, v in vals.items():
            g = r[name]
            assert (g is None and v is None) or (g is not None and v is not None and
                                                 (math.isclose(g, v) or (math.isnan(g) and math.isnan(v))))


def test_indicator_pages_keep_every_element(spark, odd_dir):
    pages = pq.read_table(table_path(odd_dir, "indicator_pages")).to_pylist()
    expected = sum(len(p["value"]) for p in pages if p["value"])
    got = sources.read_indicator_pages(spark, odd_dir)
    assert got.count() == expected
    assert got.filter("position < 0").count() == 0
