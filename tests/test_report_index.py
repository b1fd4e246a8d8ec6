"""The stored report index finds what a search through all texts finds."""

import datetime as dt

import pytest

from hazardlens.operators import report_index, reports
from hazardlens.plans import reports as jobs

SCHEMA = ("report_id long, reporter_name string, reporter_phone string, county string, location_detail string, "
          "description string")
SEARCHES = ["river water", "RIVER", "a", "er", "ana", "anana", "ab", "b", "07", "water river water", "aaaa", "é", "", "nothing like it",
            "riverbank", "bank", "market9", "%", "_"]


@pytest.fixture(scope="module")
def texts(spark):
    # Invented reports for the test; names and phones are not real.
    rows = [
        (1, "Ana", "0700", "Tavaru", "market", "river water rising"),
        (2, "Banana", "0701", None, "river", "bank of the wate r"),
        (3, None, None, None, None, None),
        (4, "", "", "", "", "aaaaa b"),
        (5, "Zoé", "9", "riverb", "ank", "RiverBank WATER " * 300),
        (6, "x%y", "_", "ananas", "ab", "a"),
        (6, "x%y", "_", "ananas", "ab", "a"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_index_agrees_with_reading_every_text(spark, texts, scratch_dir):
    report_index.write_report_index(texts, f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    fields = [(r.report_id, [(r[c] or "").lower() for c in reports.SEARCH_FIELDS]) for r in texts.collect()]
    for search in filter(None, SEARCHES):
        terms = sorted(set(search.lower().split()))
        expected = {i for i, values in fields if all(any(term in value for value in values) for term in terms)}
        assert {r.report_id for r in report_index.reports_with(index, terms).collect()} == expected, search


def test_index_search_ranks_like_the_plain_search(spark, texts, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    state = spark.createDataFrame([(i, "high" if i != 2 else "low", t + dt.timedelta(days=i // 2)) for i in range(1, 7)],
                                  "report_id long, severity string, created_at timestamp")
    once = texts.dropDuplicates(["report_id"])
    report_index.write_report_index(once, f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    for search in ["river", ""]:
        found = report_index.search_index(state, index, search, severity="high").orderBy("rank").collect()
        assert found == reports.search_reports(state, once, search, severity="high").orderBy("rank").collect()
        assert found


def test_empty_table_and_pushdown(spark, texts, scratch_dir):
    report_index.write_report_index(texts.limit(0), f"{scratch_dir}/none")
    index = spark.read.parquet(f"{scratch_dir}/none")
    assert report_index.reports_with(index, ["river"]).count() == 0
    plan = report_index.reports_with(index, ["river"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(fragment, [riv,ver])" in plan


def test_index_is_built_without_moving_rows(spark, texts, monkeypatch):
    plan = report_index.fragments(texts)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    whole = {r.fragment: sorted(zip(r.report_ids, r.places)) for r in report_index.fragments(texts.coalesce(1)).collect()}
    assert whole["ana"] == [(1, 1), (2, 2), (2, 4), (6, 7), (6, 7), (6, 9), (6, 9)]
    monkeypatch.setattr(report_index, "SLICE", 20)
    sliced = {}
    for r in report_index.fragments(texts.coalesce(1)).collect():
        sliced.setdefault(r.fragment, []).extend(zip(r.report_ids, r.places))
    assert {f: sorted(found) for f, found in sliced.items()} == whole


def test_a_table_in_one_partition_is_indexed_by_many_tasks(spark, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(report_index, "PART_ROWS", 2)
    report_index.write_report_index(texts.coalesce(1), f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    assert index.select("_metadata.file_path").distinct().count() > 1
    assert sorted(r.report_id for r in report_index.reports_with(index, ["river", "water"]).collect()) == [1, 5]


def test_search_job_on_the_odd_sample(spark, odd_dir):
    for text, severity in [("e", "low"), ("river water", "high")]:
        expected = jobs.search_reports(spark, odd_dir, text, severity).orderBy("rank").collect()
        assert jobs.search_report_index(spark, odd_dir, text, severity).orderBy("rank").collect() == expected
        assert expected or text != "e"
