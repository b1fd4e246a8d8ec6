"""Climate completed from documents, and the training table, against plain Python."""

import datetime as dt
import math
import statistics

import pytest

from hazardlens.plans import inputs, training_table


def test_training_rows_use_every_numeric_column(spark):
    rows = [(place, dt.date(2020 + m // 12, m % 12 + 1, 28), float(m * k), 7, m % 5 if m != 4 else None, "x", 10.0 * m + k)
            for k, place in ((1, "a"), (2, "b")) for m in range(24)]
    panel = spark.createDataFrame(rows, "location string, date date, rain double, fixed int, new_measure long, note string, cases double")
    table, scaling = training_table.training_rows(panel)
    columns = ["rain", "fixed", "new_measure", "cases"]
    assert table.columns == ["location", "date", "split", "label", *columns, *(f"{c}_lag_{n}" for n in (1, 2, 3) for c in columns)]
    found = sorted(table.collect())
    raw = {(r[0], r[1]): r for r in rows}
    # The month without a value and the three that have it as a lag are dropped, like the first three.
    expected = [(p, m) for p in "ab" for m in (3, *range(8, 24))]
    assert [(r.location, r.date) for r in found] == [(p, dt.date(2020 + m // 12, m % 12 + 1, 28)) for p, m in expected]
    assert [r.split for r in found[:17]] == ["train"] * 11 + ["validation"] * 3 + ["test"] * 3
    train = [raw[r.location, r.date] for r in found if r.split == "train"]
    median, low, high = statistics.median(r[-1] for r in train), min(r[2] for r in train), max(r[2] for r in train)
    for r in found:
        own = raw[r.location, r.date]
        assert r.label == int(own[-1] > median) and r.fixed == 0.0
        assert r.rain == pytest.approx((own[2] - low) / (high - low))
    assert {s.column_name for s in scaling.collect()} == set(table.columns[4:])
