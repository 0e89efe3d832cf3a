"""The refresh replay against a run-by-run replay written in plain Python.

Runs are generated at random (a fixed seed) and are made up for the test; the
pages use the sequential walk of test_cutoff_brute_force to decide what each
run keeps.
"""

import datetime as dt
import json
import random
import re

from feedstar.plans.refresh import Refresh
from test_cutoff_brute_force import SCHEMA, walk

FAC, GEN, NAT = "facility-nuclear-outages", "generator-nuclear-outages", "us-nuclear-outages"
PLANTS = "facility_id string, plant_name string, updated_at timestamp"


def record(rnd, dataset):
    day = rnd.choice(["2026-03-01", "2026-03-02", "2026-03-03", "2026-02-30", "junk"]
                     if rnd.random() < 0.05 else ["2026-03-01", "2026-03-02", "2026-03-03"])
    rec = {"period": day, "outage": rnd.choice([1.5, "2.5", " 7 ", "n/a", None, 40.0]),
           "outage-units": "megawatts"}
    if dataset != NAT:
        rec["facility"] = rnd.choice(["1", "2", "3", " 3", "46"]) if rnd.random() > 0.03 else None
        rec["facilityName"] = rnd.choice(["Alpha", "alpha", "Beta", None, "X" * 300 if rnd.random() < 0.02 else "Gamma"])
    if dataset == GEN:
        rec["generator"] = rnd.choice(["1", "2", "2A"])
    return rec


def make_runs(seed):
    rnd = random.Random(seed)
    rows = []
    for run in range(1, 41):
        dataset = rnd.choice([FAC, GEN, NAT])
        length = 4
        n_pages = rnd.randint(1, 3)
        total = length * n_pages - rnd.randint(0, 2)
        start = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 500))
        for page in range(n_pages):
            size = length if page < n_pages - 1 else total - length * (n_pages - 1)
            recs = [record(rnd, dataset) for _ in range(size)]
            if dataset == NAT and rnd.random() < 0.5:
                days = rnd.sample(range(1, 28), size)
                for r, d in zip(recs, days):
                    r["period"] = f"2026-04-{d:02d}"
            status = 503 if rnd.random() < 0.05 else 200
            body = json.dumps({"response": {"total": total, "data": recs}})
            rows.append((run, dataset, page, page * length, length, status, 1, start + dt.timedelta(seconds=page),
                         body if status == 200 else "{}"))
    return rows


def day(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def megawatts(value):
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", value):
        return float(value)
    return None


def greatest(values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def replay(rows, plants):
    pages = {}
    for row in rows:
        pages.setdefault(row[0], {})[row[2]] = row
    order = sorted(pages, key=lambda run: (min(p[7] for p in pages[run].values()), run))
    facts, dim = {}, dict(plants)
    for run in order:
        status, _, kept, _ = walk(pages[run])
        dataset = pages[run][0][1]
        recs = [r for p in range(kept) for r in json.loads(pages[run][p][8])["response"]["data"]]
        if status != "ok" or not recs:
            continue
        keyed = [(day(r.get("period")), r.get("facility"), r.get("generator"), megawatts(r.get("outage")),
                  r.get("facilityName")) for r in recs]
        if dataset == NAT:
            periods = [k[0] for k in keyed]
            if None in periods or len(set(periods)) < len(periods):
                continue
            facts[dataset] = sorted((k[0], k[3]) for k in keyed)
            continue
        key_len = 3 if dataset == GEN else 2
        null_key = any(k[0] is None or k[1] is None or (dataset == GEN and k[2] is None) for k in keyed)
        too_long = any((k[1] is not None and len(k[1]) > 50) or (k[4] is not None and len(k[4]) > 255)
                       or (dataset == GEN and k[2] is not None and len(k[2]) > 100) for k in keyed)
        if null_key or too_long:
            continue
        names = {}
        for k in keyed:
            names.setdefault(k[1], []).append(k[4])
        for fid, ns in names.items():
            dim[fid] = greatest(ns)
        grouped = {}
        for k in keyed:
            grouped.setdefault(k[:key_len], []).append(k[3])
        facts[dataset] = sorted((*key, greatest(vals)) for key, vals in grouped.items())
    return facts, dim


def test_set_based_replay_equals_run_by_run_replay(spark):
    for seed in (5, 6):
        rows = make_runs(seed)
        plants = [("1", "Published One"), ("9", "Retired Nine")]
        want_facts, want_dim = replay(rows, plants)
        r = Refresh(spark, spark.createDataFrame(rows, SCHEMA),
                    spark.createDataFrame([(f, n, dt.datetime(2025, 1, 1)) for f, n in plants], PLANTS))
        r.run()
        got_dim = {x["facility_id"]: x["plant_name"] for x in r.dimension().collect()}
        assert got_dim == want_dim
        for dataset in (FAC, GEN, NAT):
            got = sorted(tuple(x) for x in r.fact(dataset).collect())
            assert got == want_facts.get(dataset, []), dataset
        assert len(want_facts) == 3
