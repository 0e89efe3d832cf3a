"""The cutoff a sequential fetch applies to a run's pages, on hand-built page rows.

Page bodies below are made up for the tests; page length is 2 unless stated.
"""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from feedstar.functions.parse import parse_outage
from feedstar.operators.runs import has_keys
from feedstar.plans.pages import PageSet, key_profile, record_fields
from feedstar.sources.pages import parse_envelopes

SCHEMA = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
          "attempts int, fetched_at timestamp, body string")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def rec(day="2026-03-01", **extra):
    r = {"period": day, "facility": "7", "facilityName": "Plant 7", "outage": "12.5", "outage-units": "megawatts"}
    r.update(extra)
    return r


def body(records, total=None):
    response = {"data": records}
    if total is not None:
        response["total"] = total
    return json.dumps({"response": response})


def page(run, n, records=None, total=None, status=200, attempts=1, raw=None, length=2,
         dataset="facility-nuclear-outages", at=0):
    text = raw if raw is not None else (body(records, total) if records is not None else None)
    return (run, dataset, n, n * length, length, status, attempts, T0 + dt.timedelta(seconds=at + n), text)


def verdict(spark, rows):
    ps = PageSet(spark, spark.createDataFrame(rows, SCHEMA), stage=False)
    r = ps.run_status().collect()
    assert len(r) == 1
    recs = ps.run_records().count()
    return r[0]["status"], r[0]["stop_page"], r[0]["pages_kept"], r[0]["records_kept"], recs


def two():
    return [rec(), rec("2026-02-28")]


@pytest.mark.parametrize("name,rows,expected", [
    ("total reached", [page(1, 0, two(), 5), page(1, 1, two(), 5), page(1, 2, [rec()], 5)], ("ok", 2, 3, 5)),
    ("short page", [page(1, 0, two(), 9), page(1, 1, [rec()], 9), page(1, 2, two(), 9)], ("ok", 1, 2, 3)),
    ("empty page", [page(1, 0, two(), 9), page(1, 1, [], 9), page(1, 2, two(), 9)], ("ok", 1, 1, 2)),
    ("no total", [page(1, 0, two()), page(1, 1, two())], ("ok", 0, 1, 2)),
    ("retried success", [page(1, 0, two(), 5), page(1, 1, two(), 5, attempts=2), page(1, 2, [rec()], 5)],
     ("ok", 2, 3, 5)),
    ("503 twice", [page(1, 0, two(), 9), page(1, 1, status=503, attempts=2, raw='{"error":{}}'),
                   page(1, 2, two(), 9)], ("partial", 1, 1, 2)),
    ("404", [page(1, 0, two(), 9), page(1, 1, status=404, raw="")], ("partial", 1, 1, 2)),
    ("403 aborts", [page(1, 0, two(), 9), page(1, 1, status=403, raw='{"error":{"message":"no"}}')],
     ("aborted", 1, 0, 0)),
    ("403 after the stop", [page(1, 0, two(), 9), page(1, 1, [rec()], 9), page(1, 2, status=403, raw="{}")],
     ("ok", 1, 2, 3)),
    ("truncated body", [page(1, 0, two(), 9), page(1, 1, raw='{"response":{"data":[{"per')],
     ("partial", 1, 1, 2)),
    ("page missing", [page(1, 0, two(), 9), page(1, 2, two(), 9)], ("ok", 0, 1, 2)),
    ("first page missing", [page(1, 1, two(), 9)], ("ok", None, 0, 0)),
])
def test_cutoff(spark, name, rows, expected):
    status, stop, kept, records, extracted = verdict(spark, rows)
    assert (status, stop, kept, records) == expected
    assert extracted == (records if status != "aborted" else 0)


def test_page_without_period_aborts(spark):
    no_period = [{k: v for k, v in rec().items() if k != "period"} for _ in range(2)]
    rows = [page(1, 0, two(), 9), page(1, 1, no_period, 9)]
    assert verdict(spark, rows)[:2] == ("aborted", 1)


def test_null_values_pass_validation(spark):
    rows = [page(1, 0, [rec(outage=None), rec(period=None)], 2)]
    assert verdict(spark, rows)[0] == "ok"


def test_national_records_need_no_facility(spark):
    nat = [{"period": "2026-03-01", "outage": 5}, {"period": "2026-03-02", "outage": 6}]
    rows = [page(1, 0, nat, 2, dataset="us-nuclear-outages")]
    assert verdict(spark, rows) == ("ok", 0, 1, 2, 2)


def test_latest_fetch_of_a_page_wins(spark):
    rows = [page(1, 0, two(), 9), page(1, 1, two(), 9), page(1, 1, status=503, raw="", at=100)]
    assert verdict(spark, rows)[:3] == ("partial", 1, 1)


def test_records_keep_text_and_parse_outage(spark):
    records = [{"period": "2026-03-01", "facility": 7, "facilityName": "Ünit Plant", "generator": "2A",
                "outage": " 12 ", "outage-units": "MW", "capacity": 9, "Period": "x"},
               {"period": None, "outage": 450.5},
               "not an object"]
    raw = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "pos int, record string")
    got = {r["pos"]: r for r in raw.select(
        "pos", *record_fields(F.parse_json("record"))).withColumn("outage", parse_outage("outage")).collect()}
    first = got[0]
    assert (first["period"], first["facility"], first["facility_name"], first["generator"], first["outage"],
            first["outage_units"]) == ("2026-03-01", "7", "Ünit Plant", "2A", 12.0, "MW")
    assert (got[1]["period"], got[1]["facility"], got[1]["outage"]) == (None, None, 450.5)
    assert all(got[2][c] is None for c in ["period", "facility", "outage"])


def test_sample_size_is_a_tenth_at_least_one(spark):
    rows = [page(1, 0, [rec() for _ in range(29)], 29, length=29),
            page(2, 0, [rec() for _ in range(5)], 5, length=5)]
    j = PageSet(spark, spark.createDataFrame(rows, SCHEMA), stage=False).judged
    sizes = {r["run_id"]: r["sampled"] for r in j.collect()}
    assert sizes == {1: 2, 2: 1}


def test_runs_are_independent(spark):
    rows = [page(1, 0, two(), 9), page(1, 1, status=403, raw="{}"),
            page(2, 0, two(), 3), page(2, 1, [rec()], 3)]
    ps = PageSet(spark, spark.createDataFrame(rows, SCHEMA), stage=False)
    got = {r["run_id"]: (r["status"], r["records_kept"]) for r in ps.run_status().collect()}
    assert got == {1: ("aborted", 0), 2: ("ok", 3)}


def test_capped_runs_stop_at_whole_pages(spark):
    rows = [page(1, n, [rec()] * 3000, 10000, length=3000) for n in range(4)]
    ps = PageSet(spark, spark.createDataFrame(rows, SCHEMA), cap=5000, stage=False)
    r = ps.run_status().first()
    assert (r["status"], r["pages_kept"], r["records_kept"]) == ("ok", 2, 6000)


def test_only_one_whole_json_value_is_valid(spark):
    """Bodies damaged on purpose."""
    good = '{"response":{"total":1,"data":[{"period":"2026-03-01"}]}}'
    bodies = {good: (True, 1), f" {good} ": (True, 1), f"{good} trailing": (False, 0), f"{good},{good}": (False, 0),
              good.replace('"', "'"): (False, 0), good[:-1]: (False, 0), "": (False, 0), "[]": (True, 0)}
    rows = spark.createDataFrame([(b, 200) for b in bodies], "body string, status int").withColumn("copy", F.col("body"))
    assert {r.copy: (r.valid, r.records) for r in parse_envelopes(rows).collect()} == bodies


def test_numbers_keep_their_text(spark):
    """A made-up page with figures as a careless sender might write them."""
    body = ('{"response":{"total":3,"data":[{"outage":450.50,"facility" : 7},{"outage":1e3,"period":null},'
            '{"outage":"-0.10","facilityName":"say \\\\"outage\\\\": 5.0"}]}}')
    body = body.replace('\\\\', '\\')
    data = parse_envelopes(spark.createDataFrame([(body, 200)], "body string, status int")).select(F.explode("data").alias("r"))
    got = [(r.outage, r.facility, r.facility_name) for r in data.select(*record_fields(F.col("r"))).collect()]
    assert got == [("450.50", "7", None), ("1e3", None, None), ("-0.10", None, 'say "outage": 5.0')]


def test_strings_that_hold_object_text_lack_every_key(spark):
    """A made-up page whose sender encoded its records twice."""
    rows = [page(1, 0, [json.dumps(rec()), json.dumps(rec())], 2), page(2, 0, [rec(), 5], 2)]
    verdicts = {r.run_id: (r.status, r.stop_page) for r in PageSet(spark, spark.createDataFrame(rows, SCHEMA)).run_status().collect()}
    assert verdicts[1] == ("aborted", 0)
    checked = parse_envelopes(spark.createDataFrame(rows, SCHEMA)).select("run_id", F.posexplode("data").alias("pos", "r"))
    assert sorted((r.run_id, r.pos) for r in checked.where(has_keys(F.col("r"), ["period"])).collect()) == [(2, 0)]


def test_key_profile(spark):
    """Records made up to mix value types, repeat a key and be no objects at all."""
    first = [rec(outage=5, extra={"period": 1}), rec(outage=None), {"Period": True, "extra": [1]}, json.dumps(rec()), None]
    twice = '{"response":{"data":[{"outage":1,"outage":"x"},{"outage":450.50}]}}'
    rows = [page(1, 0, first), page(1, 1, raw=twice), page(2, 0, raw=twice, at=60), page(3, 0, raw=twice, status=503),
            page(4, 0, raw=twice, dataset="us-nuclear-outages")]
    found = {(r.dataset, r.key_name, r.json_type): (r.records, r.runs, r.first_seen, r.last_seen, r.in_schema)
             for r in key_profile(spark.createDataFrame(rows, SCHEMA)).collect()}
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    once = (1, 1, at(0), at(0))
    plants, nation = "facility-nuclear-outages", "us-nuclear-outages"
    assert found == {
        **{(plants, key, "string"): (2, 1, at(0), at(0), True) for key in ("period", "facility", "facilityName", "outage-units")},
        (plants, "outage", "number"): (3, 2, at(0), at(60), True), (plants, "outage", "null"): (*once, True),
        (plants, "outage", "string"): (2, 2, at(1), at(60), True), (plants, "extra", "object"): (*once, False),
        (plants, "extra", "array"): (*once, False), (plants, "Period", "boolean"): (*once, False),
        (plants, None, "string"): (*once, False), (plants, None, "null"): (*once, False),
        (nation, "outage", "number"): (*once, True), (nation, "outage", "string"): (*once, True)}


def test_overdue_pages(spark):
    """Page n of a run is fetched at second n unless stated; each may take 20 seconds."""
    rows = [page(1, 0, two(), 9), page(1, 1, two(), 9, at=20),                  # late, then never followed
            page(2, 0, two(), 9), page(2, 1, [rec()], 9, at=19),                # in time; a short page ends the run
            page(3, 0, two(), 9), page(3, 1, status=403, raw="{}", at=100),     # late and refused
            page(4, 0, two(), 9, at=100), page(4, 2, two(), 9),                 # not yet due
            page(5, 1, two(), 9), page(6, 0, two(), 2),                         # page 0 is never called for; total reached
            page(7, 0, two(), 9), page(7, 1, two(), 9), page(7, 1, two(), 9, at=50), page(7, 2, [rec()], 9, at=51)]
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    found = {(r.run_id, r.page): (r.due_at, r.arrived_at, r.records)
             for r in PageSet(spark, spark.createDataFrame(rows, SCHEMA)).overdue_pages().collect()}
    assert found == {(1, 1): (at(20), at(21), 2), (1, 2): (at(41), None, 4), (3, 1): (at(20), at(101), 2),
                     (7, 1): (at(20), at(51), 2)}
