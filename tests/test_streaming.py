"""Streaming maintenance on small landed files, with late rows and a restart."""

import datetime as dt
import json
import os
import tempfile

import pytest

from feedstar.operators.facts import generator_fact
from feedstar.plans.pages import PageSet
from feedstar.streaming import generator_facts, page_records

FEED = ("period string, facility string, facility_name string, generator string, outage string, "
        "outage_units string, fetched_at timestamp")


def at(days):
    return dt.datetime(2026, 3, 1) + dt.timedelta(days=days)


def test_generator_fact_stream_equals_batch_result(spark):
    work = tempfile.mkdtemp(prefix="stream-gen-")
    landing = f"{work}/landing"
    deliveries = [
        [("2026-03-01", "1", "A", "1", "100", "MW", at(0)), ("2026-03-01", "1", "A", "2", "50", "MW", at(0))],
        [("2026-03-01", "1", "A", "1", "80", "MW", at(1)), ("2020-01-01", "2", "B", "1", "NaN", "MW", at(2))],
        [("2026-03-01", "1", "A", "1", "120", "MW", at(400)), (None, None, None, None, None, None, at(401)),
         ("2026-03-02", "1", "A", "1", "n/a", "MW", at(402))],
    ]
    frames = [spark.createDataFrame(d, FEED) for d in deliveries]
    root, ckpt = f"{work}/gold", f"{work}/ckpt"
    frames[0].write.mode("append").parquet(landing)
    frames[1].write.mode("append").parquet(landing)
    generator_facts.start(generator_facts.read_landing(spark, landing, 1), root, ckpt).awaitTermination()
    frames[2].write.mode("append").parquet(landing)
    generator_facts.start(generator_facts.read_landing(spark, landing, 1), root, ckpt).awaitTermination()
    got = sorted(map(repr, generator_facts.current_fact(spark, root).collect()))
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert got == sorted(map(repr, generator_fact(whole).collect()))


PAGES = ("run_id bigint, dataset string, page int, page_offset bigint, page_length int, status int, "
         "attempts int, fetched_at timestamp, body string")


def _page(run, page, records, status=200):
    # Made-up page bodies for the test.
    body = json.dumps({"response": {"total": 6, "data": records}}) if records is not None else "{}"
    return (run, "us-nuclear-outages", page, page * 2, 2, status, 1, at(page), body)


def test_page_records_stream_drops_runs_shown_aborted_later(spark):
    work = tempfile.mkdtemp(prefix="stream-pages-")
    landing, root, ckpt = f"{work}/landing", f"{work}/state", f"{work}/ckpt"
    two = [{"period": "2026-03-01", "outage": 1}, {"period": "2026-03-02", "outage": 2}]
    first = [_page(1, 0, two), _page(2, 0, two), _page(2, 2, two)]
    later = [_page(1, 1, None, status=403), _page(2, 1, two)]
    spark.createDataFrame(first, PAGES).write.mode("append").parquet(landing)
    page_records.start(page_records.read_landing(spark, landing, 1), root, ckpt).awaitTermination()
    early = {r["run_id"] for r in page_records.current_records(spark, root).collect()}
    assert early == {1, 2}
    spark.createDataFrame(later, PAGES).write.mode("append").parquet(landing)
    page_records.start(page_records.read_landing(spark, landing, 1), root, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in page_records.current_records(spark, root).collect())
    batch = PageSet(spark, spark.createDataFrame(first + later, PAGES), stage=False).run_records()
    want = sorted(tuple(r) for r in batch.select(*page_records.RECORD_COLUMNS).collect())
    assert got == want
    assert {r[0] for r in got} == {2} and len(got) == 6


def test_replaying_a_batch_changes_nothing_and_touches_only_its_years(spark, tmp_path):
    root = str(tmp_path)
    sink = generator_facts.GeneratorFactSink(root)
    files = lambda: {str(f.parent.name): len(list(f.parent.glob("*.parquet"))) for f in tmp_path.rglob("*.parquet")}
    first = spark.createDataFrame([("2020-01-01", "1", "A", "1", "5", "MW", at(0)),
                                   ("2026-03-01", "1", "A", "1", "7", "MW", at(0))], FEED)
    second = spark.createDataFrame([("2026-03-01", "1", "A", "1", "9", "MW", at(1)),
                                    (None, "2", "B", "1", "3", "MW", at(1))], FEED)
    sink(first, 0)
    earlier = files()
    sink(second, 1)
    assert set(earlier) == {"year=2020", "year=2026"} and len(files()) == 3
    assert files()["year=2020"] == earlier["year=2020"] and files()["year=2026"] > earlier["year=2026"]
    before = sorted(map(repr, generator_facts.current_fact(spark, root).collect()))
    sink(second, 1)
    assert sorted(map(repr, generator_facts.current_fact(spark, root).collect())) == before
    assert sorted(map(repr, generator_fact(first.unionByName(second)).collect())) == before
    assert [r.outage for r in generator_facts.current_fact(spark, root, 2026).collect()] == [9.0]
    generator_facts.compact(spark, root, f"{root}/compacted")
    assert sorted(map(repr, generator_facts.current_fact(spark, f"{root}/compacted").collect())) == before


def test_a_new_checkpoint_on_an_existing_root_loses_nothing(spark, tmp_path):
    """Batch numbers start again at 0, as they do for a stream with a new checkpoint.  Pages are made up."""
    import datetime as dt

    from feedstar.streaming import generator_facts, page_records

    at = dt.datetime(2026, 1, 1)
    sink = generator_facts.GeneratorFactSink(str(tmp_path / "fact"))
    for facility in ("1", "2", "2"):
        row = ("2026-03-01", facility, "Name", "1", "5", "megawatts", at)
        sink(spark.createDataFrame([row], generator_facts.FEED_SCHEMA), 0)
    assert {r.facility_id for r in generator_facts.current_fact(spark, str(tmp_path / "fact")).collect()} == {"1", "2"}

    body = '{"response":{"total":1,"data":[{"period":"2026-03-01","facility":"1","outage":"5"}]}}'
    sink = page_records.RunRecordsSink(str(tmp_path / "records"))
    for run in (1, 2, 2):
        row = (run, "facility-nuclear-outages", 0, 0, 1000, 200, 1, at, body)
        sink(spark.createDataFrame([row], page_records.PAGE_SCHEMA), 0)
    assert sorted(r.run_id for r in page_records.current_records(spark, str(tmp_path / "records")).collect()) == [1, 2]


@pytest.mark.parametrize("job, schema, row", [
    (generator_facts, generator_facts.FEED_SCHEMA, ("2026-03-01", "1", "North", "A", "5", "megawatts", dt.datetime(2026, 6, 1))),
    (page_records, page_records.PAGE_SCHEMA, (1, "us-nuclear-outages", 0, 0, 10, 200, 1, dt.datetime(2026, 6, 1), "{}")),
], ids=["generator_facts", "page_records"])
def test_batches_follow_the_bytes_of_files_not_their_number(spark, tmp_path, monkeypatch, job, schema, row):
    """Made-up rows in three small files: one batch, or one each where a file fills a batch."""
    for _ in range(3):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    for limit, batches in ((job.BATCH_BYTES, 1), (1, 3)):
        monkeypatch.setattr(job, "BATCH_BYTES", limit)
        work = f"{tmp_path}/{batches}"
        job.start(job.read_landing(spark, f"{tmp_path}/landing"), f"{work}/root", f"{work}/checkpoint").awaitTermination()
        assert len([n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()]) == batches
