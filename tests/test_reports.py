"""Emergency report validation, status folding, triage and search on made-up rows."""

import datetime as dt

from hazardlens.operators import reports

RAW = ("report_id long, submitted_at timestamp, reporter_name string, reporter_phone string, county string, "
       "location_detail string, emergency_type string, severity string, description string, people_affected string")


def _raw(spark):
    t = dt.datetime(2024, 1, 1, 8, 0)
    # Invented submissions for the test; names and phones are not real.
    rows = [
        (1, t, " Ana ", "0700", " Tavaru ", "market", "flood", "high", "river water rising", " 12 "),
        (2, t, None, "0701", "", "school", "fire", "", "smoke", "-3"),
        (3, t, "  ", "0702", None, "road", "  ", "critical", None, "1.5"),
        (4, t, "Bo", "0703", "Kelomba", "farm", "drought", "low", "dry wells", "about 40"),
        (5, t, "Cy", "0704", "Kelomba", "farm", "drought", "low", "dry wells", "99999999999999999999"),
        (6, t, "Di", "0705", "Kelomba", "river bank", "Flood", "HIGH", "Water in the river", None),
    ]
    return spark.createDataFrame(rows, RAW)


def test_validation_errors_and_defaults(spark):
    got = {r.report_id: r for r in reports.validate_reports(_raw(spark)).collect()}
    assert got[1].accepted and got[1].errors == [] and got[1].people_affected == 12
    assert got[1].reporter_name == "Ana" and got[1].county == "Tavaru" and got[1].status == "new"
    assert got[2].errors == ["county"] and got[2].people_affected == 0 and got[2].severity == "medium"
    assert got[2].reporter_name == "Anonymous Community Member"
    assert got[3].errors == ["county", "emergency_type", "description", "people_affected"]
    assert got[3].people_affected is None
    assert got[4].errors == ["people_affected"]
    assert got[5].errors == ["people_affected"]
    assert got[6].accepted and got[6].people_affected == 0 and got[6].severity == "HIGH"


def test_status_fold_orders_by_time_then_id(spark):
    accepted = reports.validate_reports(_raw(spark)).filter("accepted")
    t = dt.datetime(2024, 1, 2)
    updates = spark.createDataFrame([
        (10, 1, "acknowledged", "seen", t),
        (11, 1, "in_progress", None, t + dt.timedelta(hours=1)),
        (12, 1, "closed", "ignored", t + dt.timedelta(hours=2)),          # invalid status: ignored
        (14, 6, "resolved", "", t),
        (13, 6, "acknowledged", "later id wins tie", t),                 # same time, smaller id
        (15, 99, "resolved", "unknown report", t),
    ], "update_id long, report_id long, status string, admin_notes string, updated_at timestamp")
    state, rejected = reports.fold_status_updates(accepted, updates)
    got = {r.report_id: r for r in state.collect()}
    assert got[1].status == "in_progress" and got[1].admin_notes == "seen"
    assert got[1].reviewed_at == t + dt.timedelta(hours=1)
    assert got[6].status == "resolved" and got[6].admin_notes == ""
    assert set(got) == {1, 6}
    assert [r.update_id for r in rejected.collect()] == [15]


def test_triage_and_search(spark):
    accepted = reports.validate_reports(_raw(spark)).filter("accepted")
    state, _ = reports.fold_status_updates(accepted, spark.createDataFrame(
        [], "update_id long, report_id long, status string, admin_notes string, updated_at timestamp"))
    queue = reports.triage_queue(state).orderBy("rank").collect()
    assert queue[0].report_id == 1  # high beats HIGH (exact text) and equal times break by id descending
    found = reports.search_reports(state, _raw(spark), "river water", severity="high").collect()
    assert [r.report_id for r in found] == [1]
    kpis = reports.report_kpis(state).first()
    assert kpis.total == 2 and kpis.new == 2 and kpis.unresolved == 2
