"""The parallel page fetcher against an in-process stand-in for the service.

The service below is made up for the test: it pages 23 invented records and
fails some requests on purpose.
"""

import http.client
import io
import json
import os
import sys

import pytest
from pyspark import cloudpickle

from feedstar.plans.live import fetch_run, refresh_from_service
from feedstar.plans.pages import PageSet
from feedstar.sources.paged_service import PagedFeedSource, http_get

RECORDS = [{"period": f"2026-03-{d:02d}", "facility": "7", "facilityName": "Plant 7", "outage": float(d),
            "outage-units": "megawatts"} for d in range(1, 24)]
CALLS = {}


def serve(url, params, timeout):
    """Answer a page request; offset 10 fails once with 503, offset 15 always does."""
    off, length = int(params["offset"]), int(params["length"])
    if not params["api_key"] or params["api_key"] != os.environ.get("HOME"):
        return 403, json.dumps({"error": {"message": "bad key"}})
    CALLS[off] = CALLS.get(off, 0) + 1
    if off == 10 and CALLS[off] == 1:
        return 503, json.dumps({"error": {"message": "busy"}})
    return 200, json.dumps({"response": {"total": str(len(RECORDS)), "data": RECORDS[off:off + length]}})


def serve_flaky(url, params, timeout):
    off = int(params["offset"])
    if off == 10:
        return 503, json.dumps({"error": {"message": "down"}})
    return serve(url, params, timeout)


class ServedFeed(PagedFeedSource):
    @classmethod
    def name(cls):
        return "served_feed"

    def transport(self):
        return serve


class FlakyFeed(ServedFeed):
    @classmethod
    def name(cls):
        return "flaky_feed"

    def transport(self):
        return serve_flaky


@pytest.fixture(autouse=True)
def _ship_this_module():
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


def _read(spark, source, **extra):
    # Executors read the key from their own environment; HOME, present in every
    # process, stands in for a key here.
    spark.dataSource.register(source)
    reader = (spark.read.format(source.name()).option("url", "http://service.invalid/{dataset}")
              .option("dataset", "facility-nuclear-outages").option("run_id", "9").option("length", "5")
              .option("pages_per_task", "2").option("api_key_env", extra.pop("key_env", "HOME")).option("backoff", "0"))
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.load()


def test_every_planned_page_is_fetched_once_with_retries(spark):
    pages = _read(spark, ServedFeed)
    rows = sorted(pages.collect(), key=lambda r: r["page"])
    assert [r["page"] for r in rows] == [0, 1, 2, 3, 4]
    assert [r["attempts"] for r in rows] == [1, 1, 2, 1, 1]
    assert all(r["status"] == 200 for r in rows)
    assert pages.rdd.getNumPartitions() == 3
    # Round trip: the kept records are exactly the records served.
    ps = PageSet(spark, pages, stage=False)
    assert ps.run_status().first()["status"] == "ok"
    got = sorted((r["period"], r["outage"]) for r in ps.run_records().collect())
    assert got == sorted((r["period"], r["outage"]) for r in RECORDS)


def test_a_page_failing_twice_makes_the_run_partial(spark):
    pages = _read(spark, FlakyFeed)
    rows = {r["page"]: (r["status"], r["attempts"]) for r in pages.collect()}
    assert rows[2] == (503, 2)
    status = PageSet(spark, pages, stage=False).run_status().first()
    assert (status["status"], status["records_kept"]) == ("partial", 10)


def test_record_cap_stops_at_whole_pages(spark):
    pages = _read(spark, ServedFeed, max_records="12")
    assert sorted(r["page"] for r in pages.collect()) == [0, 1, 2]


def test_missing_key_aborts_the_run(spark):
    pages = _read(spark, ServedFeed, key_env="FEEDSTAR_UNSET_KEY_VARIABLE")
    rows = pages.collect()
    assert [(r["page"], r["status"]) for r in rows] == [(0, 403)]
    assert PageSet(spark, pages, stage=False).run_status().first()["status"] == "aborted"


SERVED = {"length": "5", "api_key_env": "HOME", "backoff": "0"}
URL = "http://service.invalid/{dataset}"


def test_a_fetch_ends_in_a_published_fact(spark, tmp_path):
    root, dataset = str(tmp_path), "facility-nuclear-outages"
    plants = spark.createDataFrame([("7", "Old name"), ("8", "Plant 8")], "facility_id string, plant_name string")
    first = refresh_from_service(spark, root, dataset, URL, plants, source=ServedFeed, run_id=1, **SERVED)
    fact = sorted((r.period.isoformat(), r.facility_id, r.outage) for r in first.fact(dataset).collect())
    assert fact == sorted((r["period"], "7", r["outage"]) for r in RECORDS)
    assert {tuple(r) for r in first.dimension().collect()} == {("7", "Plant 7"), ("8", "Plant 8")}
    # A later run that a request error cuts short is saved, but changes nothing.
    later = refresh_from_service(spark, root, dataset, URL, plants, source=FlakyFeed, run_id=2, **SERVED)
    assert {r.run_id: r.outcome for r in later.run_log().collect()} == {1: "published", 2: "partial"}
    assert later.fact(dataset).count() == len(RECORDS)


def test_a_partial_fetch_is_published_on_request(spark, tmp_path):
    plants = spark.createDataFrame([], "facility_id string, plant_name string")
    loaded = refresh_from_service(spark, str(tmp_path), "facility-nuclear-outages", URL, plants, allow_partial=True,
                                  source=FlakyFeed, **SERVED)
    assert loaded.fact("facility-nuclear-outages").count() == 10


@pytest.mark.parametrize("dataset, key_env", [("facility-nuclear-outages", "FEEDSTAR_UNSET_KEY_VARIABLE"),
                                              ("invalid-set", "HOME")])
def test_a_fetch_without_key_or_dataset_stops_before_any_request(spark, tmp_path, dataset, key_env):
    with pytest.raises(ValueError):
        fetch_run(spark, str(tmp_path), dataset, URL, source=ServedFeed, api_key_env=key_env)
    assert not list(tmp_path.iterdir())


def test_a_body_cut_off_while_it_is_read_counts_as_a_connection_error(monkeypatch):
    class CutOff(io.BytesIO):
        status = 200

        def read(self, *args):
            raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr("urllib.request.urlopen", lambda *args, **kwargs: CutOff())
    assert http_get("http://service.invalid", {}, 1.0) == (None, None)
