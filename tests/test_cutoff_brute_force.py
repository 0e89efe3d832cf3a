"""The parallel run cutoff against a plain sequential walk of the same pages.

The runs are generated at random (a fixed seed) and are made up for the test:
refused keys, failed and retried requests, truncated bodies, missing and
repeated pages, records lacking keys, totals as numbers, text or absent.
"""

import datetime as dt
import hashlib
import json
import math
import random

import pytest

from feedstar.plans.pages import PageSet

SCHEMA = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
          "attempts int, fetched_at timestamp, body string")
DATASETS = ["facility-nuclear-outages", "generator-nuclear-outages", "us-nuclear-outages"]
T0 = dt.datetime(2026, 1, 1)


def make_record(rnd):
    rec = {"period": "2026-03-01", "facility": "7", "outage": 1.5, "outage-units": "megawatts"}
    if rnd.random() < 0.04:
        del rec[rnd.choice(["period", "facility", "outage"])]
    if rnd.random() < 0.05:
        rec["outage"] = None
    return rec


def make_runs(seed=11, runs=300):
    rnd = random.Random(seed)
    rows = []
    for run in range(1, runs + 1):
        dataset = rnd.choice(DATASETS)
        length = rnd.choice([2, 3, 5])
        total_kind = rnd.choice(["number", "text", "absent", "small"])
        n_pages = rnd.randint(1, 6)
        total = length * n_pages - rnd.randint(0, length)
        for page in range(n_pages + rnd.randint(0, 2)):
            if rnd.random() < 0.07:
                continue  # never fetched
            fetches = 2 if rnd.random() < 0.08 else 1
            for f in range(fetches):
                status = rnd.choices([200, 403, 404, 503], weights=[90, 3, 3, 4])[0]
                size = rnd.choice([length, length, length, length - 1, 0, length + 1])
                records = [make_record(rnd) for _ in range(max(size, 0))]
                response = {"data": records}
                if total_kind == "number":
                    response["total"] = total
                elif total_kind == "text":
                    response["total"] = str(total)
                elif total_kind == "small":
                    response["total"] = rnd.randint(0, length)
                body = json.dumps({"response": response})
                if status != 200:
                    body = json.dumps({"error": {"message": "failed"}})
                elif rnd.random() < 0.03:
                    body = body[: len(body) // 2]  # truncated
                at = T0 + dt.timedelta(seconds=run * 100 + page * 3 + f)
                rows.append((run, dataset, page, page * length, length, status, 1 + (status == 503), at, body))
    return rows


def outcome(row):
    run, dataset, page, _, length, status, _, _, body = row
    if status == 403:
        return "forbidden", 0, 0
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if status != 200 or doc is None:
        return "request_error", 0, 0
    response = doc.get("response", {}) if isinstance(doc, dict) else {}
    data = response.get("data", []) if isinstance(response, dict) else []
    data = data if isinstance(data, list) else []
    raw_total = response.get("total", 0) if isinstance(response, dict) else 0
    total = int(float(raw_total)) if raw_total not in (None, "") else 0
    n = len(data)
    if n:
        k = max(1, math.floor(n * 0.1))
        ranked = sorted(range(n), key=lambda p: hashlib.md5(f"42:{run}:{page}:{p}".encode()).hexdigest())
        need = ["period", "outage"] + ([] if dataset == "us-nuclear-outages" else ["facility"])
        if any(not (isinstance(data[p], dict) and all(key in data[p] for key in need)) for p in ranked[:k]):
            return "invalid", n, total
    if n == 0:
        return "empty", 0, total
    return "data", n, total


def walk(pages):
    """A sequential fetch over one run's latest pages: status, stop page, pages and records kept."""
    kept, records, page = 0, 0, 0
    while True:
        if page not in pages:
            return "ok", (page - 1 if page > 0 else None), kept, records
        kind, n, total = outcome(pages[page])
        if kind in ("forbidden", "invalid"):
            return "aborted", page, 0, 0
        if kind == "request_error":
            return "partial", page, kept, records
        if kind == "empty":
            return "ok", page, kept, records
        kept, records = kept + 1, records + n
        if records >= total or n < pages[page][4]:
            return "ok", page, kept, records
        page += 1


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_parallel_cutoff_equals_sequential_walk(spark, seed):
    rows = make_runs(seed)
    latest = {}
    for row in rows:
        key = (row[0], row[2])
        if key not in latest or row[7] > latest[key][7]:
            latest[key] = row
    by_run = {}
    for (run, page), row in latest.items():
        by_run.setdefault(run, {})[page] = row
    expected = {run: walk(pages) for run, pages in by_run.items()}

    ps = PageSet(spark, spark.createDataFrame(rows, SCHEMA).repartition(7), stage=False)
    got = {r["run_id"]: (r["status"], r["stop_page"], r["pages_kept"], r["records_kept"])
           for r in ps.run_status().collect()}
    assert got == expected
    statuses = {v[0] for v in expected.values()}
    assert statuses == {"ok", "partial", "aborted"}

    counts = {}
    for r in ps.run_records().groupBy("run_id").count().collect():
        counts[r["run_id"]] = r["count"]
    assert counts == {run: v[3] for run, v in expected.items() if v[0] != "aborted" and v[3] > 0}
