"""Refresh replay on hand-built runs: gate, checks, atomic publishing and resume.

Page bodies are made up for the tests.
"""

import datetime as dt
import json

import pytest

from feedstar.plans.refresh import Refresh
from feedstar.sinks.publish import list_names

SCHEMA = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
          "attempts int, fetched_at timestamp, body string")
PLANTS = "facility_id string, plant_name string, updated_at timestamp"
FAC = "facility-nuclear-outages"


def run_page(run, day_offset, records, dataset=FAC, page=0, status=200, total=None):
    at = dt.datetime(2026, 3, 1) + dt.timedelta(days=day_offset, seconds=page)
    body = json.dumps({"response": {"total": total or len(records), "data": records}})
    return (run, dataset, page, 0, 1000, status, 1, at, body)


def rec(fac, day, outage, name=None):
    return {"period": day, "facility": fac, "facilityName": name or f"Plant {fac}", "outage": outage,
            "outage-units": "megawatts"}


def make(spark, rows, plants=(("1", "Published One", dt.datetime(2026, 1, 1)),)):
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(plants), PLANTS)


def test_rejected_run_keeps_the_previous_fact(spark):
    good = [rec("1", "2026-03-01", "10"), rec("1", "2026-03-01", "12"), rec("2", "2026-03-01", "5", "Two")]
    bad = [rec("1", "2026-03-02", "7"), rec("3", "junk", "1")]
    pages, plants = make(spark, [run_page(10, 0, good), run_page(11, 1, bad)])
    r = Refresh(spark, pages, plants, datasets=(FAC,))
    r.run()
    fact = sorted(tuple(x) for x in r.fact(FAC).collect())
    assert fact == [(dt.date(2026, 3, 1), "1", 12.0), (dt.date(2026, 3, 1), "2", 5.0)]
    log = {x["run_id"]: (x["outcome"], x["null_keys"]) for x in r.run_log().collect()}
    assert log == {10: ("published", 0), 11: ("rejected", 1)}
    dim = {x["facility_id"]: x["plant_name"] for x in r.dimension().collect()}
    assert dim == {"1": "Plant 1", "2": "Two"}


def test_later_accepted_run_replaces_the_whole_fact(spark):
    first = [rec("1", "2026-03-01", "10"), rec("2", "2026-03-01", "5")]
    second = [rec("1", "2026-03-02", "3", "Renamed")]
    pages, plants = make(spark, [run_page(21, 1, second), run_page(20, 0, first)])
    r = Refresh(spark, pages, plants, datasets=(FAC,))
    r.run()
    assert [tuple(x) for x in r.fact(FAC).collect()] == [(dt.date(2026, 3, 2), "1", 3.0)]
    dim = {x["facility_id"]: x["plant_name"] for x in r.dimension().collect()}
    assert dim == {"1": "Renamed", "2": "Plant 2"}
    # The commit records the rows each published table holds.
    assert r._commit()["rows"] == {"fact_facility_outages": 1, "dim_facilities": 2}


def tables_of(refresh):
    return (sorted(map(tuple, refresh.dimension().collect())), sorted(map(tuple, refresh.fact(FAC).collect())))


def five_runs():
    return [run_page(30 + i, i, [rec(str(i % 3), f"2026-03-0{i + 1}", str(i), f"Name {i}")]) for i in range(5)]


def test_runs_that_land_later_or_late_end_like_one_refresh(spark):
    runs = five_runs()
    pages, plants = make(spark, runs)
    straight = Refresh(spark, pages, plants, datasets=(FAC,))
    straight.run()
    root = None
    for landed in ([2], [2, 4], [0, 2, 4], [0, 1, 2, 3, 4]):
        pages, _ = make(spark, [runs[i] for i in landed])
        step = Refresh(spark, pages, plants, root=root, datasets=(FAC,))
        step.run()
        root = step.root
    assert tables_of(step) == tables_of(straight)
    # Nothing new has landed: no new commit.
    commits = list_names(spark, f"{root}/_commits")
    Refresh(spark, pages, plants, root=root, datasets=(FAC,)).run()
    assert list_names(spark, f"{root}/_commits") == commits


def test_a_stop_before_the_commit_changes_nothing_and_is_made_up_for(spark, monkeypatch):
    runs = five_runs()
    pages, plants = make(spark, runs[:2])
    refresh = Refresh(spark, pages, plants, datasets=(FAC,))
    refresh.run()
    before = tables_of(refresh)
    pages, _ = make(spark, runs)
    again = Refresh(spark, pages, plants, root=refresh.root, datasets=(FAC,))
    with monkeypatch.context() as patch:
        patch.setattr(again.store, "commit", lambda state: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            again.run()
    assert tables_of(again) == before
    again.run()
    straight = Refresh(spark, pages, plants, datasets=(FAC,))
    straight.run()
    assert tables_of(again) == tables_of(straight)


def test_a_run_completed_by_a_later_page_is_judged_again(spark):
    """The first delivery ends with a refused request; the second brings that page."""
    first, second = [rec("1", "2026-03-01", "10")], [rec("2", "2026-03-01", "5")]
    page = lambda n, records, status: (50, FAC, n, n, 1, status, 1, dt.datetime(2026, 3, 1, 0, n, status % 7),
                                       json.dumps({"response": {"total": 2, "data": records}}))
    pages, plants = make(spark, [page(0, first, 200), page(1, [], 503)])
    refresh = Refresh(spark, pages, plants, datasets=(FAC,))
    refresh.run()
    assert refresh.fact(FAC).count() == 0
    later = (*page(1, second, 200)[:7], dt.datetime(2026, 3, 2), page(1, second, 200)[8])
    pages, _ = make(spark, [page(0, first, 200), page(1, [], 503), later])
    refresh = Refresh(spark, pages, plants, root=refresh.root, datasets=(FAC,))
    refresh.run()
    assert refresh.fact(FAC).count() == 2


def test_a_run_that_turns_out_aborted_leaves_no_trace(spark):
    """Its refused page arrives after the run was published, first with an older run left, then with none."""
    total, refused = 2, json.dumps({"error": {"message": "made up: key refused"}})
    full = [rec(str(i), "2026-03-02", str(i), f"Withdrawn {i}") for i in range(1000)]
    older, newer = run_page(80, 0, [rec("1", "2026-03-01", "10", "Kept")]), run_page(81, 1, full, total=1500)
    late = lambda run, day: (run, FAC, 1, 0, 1000, 403, 1, dt.datetime(2026, 3, 9 + day), refused)
    root = None
    for rows, fact, names in [
            ([older, newer], 1000, "Withdrawn 1"), ([older, newer, late(81, 0)], 1, "Kept"),
            ([run_page(80, 0, [rec("1", "2026-03-01", "10", "Kept")], total=5000), newer, late(81, 0), late(80, 1)], 1, "Kept")]:
        pages, plants = make(spark, rows)
        step = Refresh(spark, pages, plants, root=root, datasets=(FAC,))
        step.run()
        root = step.root
        replay = Refresh(spark, pages, plants, datasets=(FAC,))
        replay.run()
        assert tables_of(step) == tables_of(replay)
        assert step.fact(FAC).count() == fact and dict(tables_of(step)[0])["1"] == names
    pages, plants = make(spark, [newer, late(81, 0)])
    only = Refresh(spark, make(spark, [newer])[0], plants, datasets=(FAC,))
    only.run()
    assert only.fact(FAC).count() == 1000
    withdrawn = Refresh(spark, pages, plants, root=only.root, datasets=(FAC,))
    withdrawn.run()
    assert withdrawn.fact(FAC).count() == 0 and tables_of(withdrawn)[0] == [("1", "Published One")]


def test_lasting_facts_keep_what_later_runs_leave_out(spark):
    nation, generator = "us-nuclear-outages", "generator-nuclear-outages"
    unit = lambda label, outage: rec("1", "2026-03-01", outage) | {"generator": label}
    rows = [run_page(90, 0, [rec("1", "2026-03-01", "10", "Old"), rec("2", "2026-03-01", "5", "Two")]),
            run_page(91, 1, [rec("1", "2026-03-01", None, "New"), rec("1", "2026-03-02", "1")]),
            run_page(92, 2, [rec("1", "junk", "99")]),                  # rejected
            run_page(93, 0, [unit("1", "4"), unit("1", "3"), unit("2", "NaN")], dataset=generator),
            run_page(94, 3, [rec("x", "2026-03-01", "7")], dataset=nation)]
    pages, plants = make(spark, rows)
    refresh = Refresh(spark, pages, plants, lasting=True)
    refresh.run()
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    found = {(r.dataset, r.period, r.facility_id, r.generator): (str(r.outage), r.run_id, r.plant_name)
             for r in refresh.lasting_facts().collect()}
    assert found == {
        (FAC, first, "1", None): ("None", 91, "Plant 1"), (FAC, first, "2", None): ("5.0", 90, "Two"),
        (FAC, second, "1", None): ("1.0", 91, "Plant 1"), (generator, first, "1", "1"): ("4.0", 93, "Plant 1"),
        (generator, first, "1", "2"): ("nan", 93, "Plant 1"), (nation, first, None, None): ("7.0", 94, None)}


def test_unknown_dataset_is_rejected_before_work(spark):
    from feedstar.plans.refresh import refresh_dataset
    row = refresh_dataset(spark, "/nonexistent-folder", "invalid-set").first()
    assert (row["known"], row["runs"], row["published"], row["fact_rows"]) == (False, 0, 0, 0)


def test_unknown_dataset_runs_are_logged_not_loaded(spark, tmp_path):
    from feedstar.plans.refresh import refresh_run_log

    good = [rec("1", "2026-03-01", "10")]
    rows = [run_page(40, 0, good), run_page(41, 1, good, dataset="solar-outages")]
    pages, plants = make(spark, rows)
    folder = str(tmp_path)
    pages.write.parquet(f"{folder}/feed_pages.parquet")
    plants.write.parquet(f"{folder}/published_plants.parquet")
    log = {r["run_id"]: (r["dataset"], r["status"], r["outcome"], r["records"])
           for r in refresh_run_log(spark, folder).collect()}
    assert log == {40: (FAC, "ok", "published", 1), 41: ("solar-outages", "ok", "unknown_dataset", 1)}


def test_partial_run_replaces_the_fact_only_on_request(spark):
    pages, plants = make(spark, [run_page(60, 0, [rec("1", "2026-03-01", "10"), rec("2", "2026-03-01", "5")]),
                                 run_page(61, 1, [rec("1", "2026-03-02", "3")] * 1000, total=1500),
                                 run_page(61, 1, [], page=1, status=503)])
    by_default = Refresh(spark, pages, plants, datasets=(FAC,))
    assert by_default.run()["runs"] == {FAC: 60}
    on_request = Refresh(spark, pages, plants, datasets=(FAC,), allow_partial=True)
    assert on_request.run()["runs"] == {FAC: 61}
    assert [tuple(x) for x in on_request.fact(FAC).collect()] == [(dt.date(2026, 3, 2), "1", 3.0)]


def test_changes_of_each_published_run(spark):
    nation = "us-nuclear-outages"
    pages, plants = make(spark, [
        run_page(70, 0, [rec("1", "2026-03-01", "10"), rec("2", "2026-03-01", "5"), rec("3", "2026-03-01", None)]),
        run_page(71, 1, [rec("1", "junk", "1")]),                       # rejected, so it changes nothing
        run_page(72, 2, [rec("1", "2026-03-01", "11"), rec("3", "2026-03-01", None), rec("4", "2026-03-01", "1")]),
        run_page(73, 3, [rec("x", "2026-03-01", "7")], dataset=nation)])
    day = dt.date(2026, 3, 1)
    got = {tuple(x) for x in Refresh(spark, pages, plants).changes().collect()}
    assert got == {
        (FAC, 70, day, "1", None, "insert", None, 10.0), (FAC, 70, day, "2", None, "insert", None, 5.0),
        (FAC, 70, day, "3", None, "insert", None, None), (FAC, 72, day, "1", None, "update", 10.0, 11.0),
        (FAC, 72, day, "2", None, "delete", 5.0, None), (FAC, 72, day, "4", None, "insert", None, 1.0),
        (nation, 73, day, None, None, "insert", None, 7.0)}
