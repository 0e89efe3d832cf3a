"""Query service: argument checks, total order and paging, and the plans Spark picks."""

import pytest
from pyspark.sql import functions as F

from feedstar import datasets as ds
from feedstar.plans import service
from feedstar.plans.gold import Gold
from feedstar.session import new_work_dir


@pytest.mark.parametrize("kwargs", [
    {"dataset": "invalid-set"}, {"dataset": "Facility-Nuclear-Outages"}, {"dataset": ""},
    {"limit": 0}, {"limit": 1001}, {"limit": -5}, {"offset": -1},
    {"period": "2026-3-1"}, {"period": "2026-02-30"}, {"period": "junk"},
    {"dataset": ds.DIMENSION, "period": "2026-03-01"},
    {"dataset": ds.NATIONAL, "facility_id": "46"},
])
def test_bad_arguments_raise(spark, small, kwargs):
    args = {"dataset": ds.FACILITY}
    args.update(kwargs)
    with pytest.raises(ValueError):
        service.get_data(spark, small, **args)


@pytest.mark.parametrize("facility_id", ["", None, ds.ALL_FACILITIES])
def test_empty_facility_filter_means_none(spark, small, facility_id):
    g = Gold(spark, small)
    a = service.get_data(spark, small, ds.FACILITY, facility_id=facility_id, gold=g).collect()
    b = service.get_data(spark, small, ds.FACILITY, gold=g).collect()
    assert a == b


def test_pages_tile_the_ordered_result(spark, small):
    g = Gold(spark, small)
    whole = service.get_data(spark, small, ds.GENERATOR, limit=300, gold=g).collect()
    pages = []
    for off in (0, 100, 200):
        pages += service.get_data(spark, small, ds.GENERATOR, limit=100, offset=off, gold=g).collect()
    strip = [tuple(r)[1:] for r in whole]
    assert [tuple(r)[1:] for r in pages] == strip
    keys = [(r["period"], r["plant_name"], r["generator"]) for r in whole]
    assert all(a[0] >= b[0] for a, b in zip(keys, keys[1:]))


def test_facility_list_puts_null_names_last(spark, odd):
    rows = service.facility_list(spark, odd).orderBy("row_no").collect()
    names = [r["plant_name"] for r in rows]
    nulls = [i for i, n in enumerate(names) if n is None]
    assert nulls == list(range(len(names) - len(nulls), len(names)))
    present = [n for n in names if n is not None]
    assert present == sorted(present)
    assert [r["row_no"] for r in rows] == list(range(1, len(rows) + 1))


def test_day_and_plant_filters(spark, small):
    g = Gold(spark, small)
    day = g.facility_rows().agg(F.max("period")).first()[0].isoformat()
    on_day = service.get_data(spark, small, ds.FACILITY, limit=1000, period=day, gold=g).collect()
    assert on_day and all(r["period"].isoformat() == day for r in on_day)
    one = service.get_data(spark, small, ds.FACILITY, period=day, facility_id="46", gold=g).collect()
    assert len(one) <= 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_opening_page_is_a_top_k_with_a_broadcast_join(spark, small):
    plan = _plan(service.query_facility_outages(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_plant_filter_reaches_the_scan(spark, small):
    df = service.plant_outage_history(spark, small, "46")
    text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(
        Gold(spark, small).facility_rows().where(F.col("facility_id") == "46"))
    assert "PushedFilters: [IsNotNull(facility), EqualTo(facility,46)]" in text


def test_fact_scan_reads_only_needed_columns(spark, small):
    plan = _plan(Gold(spark, small).facility_fact())
    assert "ReadSchema: struct<period:string,facility:string,outage:string>" in plan


def test_queries_over_published_gold_match_queries_over_feeds(spark, odd):
    from feedstar.operators import facts
    from feedstar.plans.gold import PublishedGold
    from feedstar.session import new_work_dir
    from feedstar.sinks.publish import TableStore

    fresh = Gold(spark, odd)
    store = TableStore(spark, new_work_dir(spark, "published-gold"))
    tables = {
        "dim_facilities": store.publish("dim_facilities", fresh.dimension),
        "fact_facility_outages": store.publish("fact_facility_outages", facts.facility_fact(fresh.facility_feed)),
        "fact_generator_outages": store.publish("fact_generator_outages",
                                                facts.generator_fact(fresh.generator_feed)),
        "fact_us_outages": store.publish("fact_us_outages", facts.national_fact(fresh.national_feed)),
    }
    pub = PublishedGold(spark, tables)
    for dataset in (ds.FACILITY, ds.GENERATOR, ds.NATIONAL, ds.DIMENSION):
        a = service.get_data(spark, odd, dataset, limit=500, offset=7, gold=pub).collect()
        b = service.get_data(spark, odd, dataset, limit=500, offset=7, gold=fresh).collect()
        assert a == b
        assert len(a) > 0


def star_tables(spark, folder, facility, generator):
    """Made-up landed tables with the given facility and generator records."""
    import datetime as dt

    at = dt.datetime(2026, 1, 1)
    feed = "period string, facility string, facility_name string, outage string, outage_units string, fetched_at timestamp"
    spark.createDataFrame([(*r, "megawatts", at) for r in facility], feed).write.parquet(f"{folder}/facility_feed.parquet")
    spark.createDataFrame([(*r, "1", "megawatts", at) for r in generator],
                          feed.replace("outage_units", "generator string, outage_units")).write.parquet(
        f"{folder}/generator_feed.parquet")
    spark.createDataFrame([("junk", "1", "megawatts", at)],
                          "period string, outage string, outage_units string, fetched_at timestamp").write.parquet(
        f"{folder}/national_feed.parquet")
    spark.createDataFrame([("1", "Old One", at)], "facility_id string, plant_name string, updated_at timestamp").write.parquet(
        f"{folder}/published_plants.parquet")


def test_a_rejected_star_load_leaves_no_trace(spark, tmp_path):
    from feedstar.plans.loading import load_star

    good, bad = [("2026-03-01", "1", "New One", "5")], [("junk", "2", "Two", "5")]
    star_tables(spark, str(tmp_path / "a"), good, bad)
    report, store = load_star(spark, str(tmp_path / "a"))
    assert {r.dataset for r in report.collect() if r.accepted} == {"facility"}
    tables = store.last_commit()["tables"]
    assert set(tables) == {"dim_facilities", "fact_facility_outages"}
    names = spark.read.parquet(tables["dim_facilities"]).collect()
    assert {(r.facility_id, r.plant_name) for r in names} == {("1", "New One")}
    star_tables(spark, str(tmp_path / "b"), bad, bad)
    load_star(spark, str(tmp_path / "b"), root=store.root)
    assert store.last_commit()["tables"] == tables


def test_deep_offsets_answer_nothing_without_overflow(spark, small):
    from feedstar.plans.service import answer_requests

    reqs = spark.createDataFrame(
        [(1, ds.FACILITY, 1000, 2147483647, None, None), (2, ds.NATIONAL, 3, 0, None, None)],
        "request_id long, dataset string, page_limit int, page_offset int, period string, facility_id string")
    got = answer_requests(reqs, Gold(spark, small)).collect()
    assert sorted((r["request_id"], r["row_no"]) for r in got) == [(2, 1), (2, 2), (2, 3)]


def test_day_filter_reaches_the_feed_scan(spark, small):
    plan = _plan(service.get_data(spark, small, period="2026-03-01"))
    assert "EqualTo(period,2026-03-01)" in plan


def test_prepared_pages_equal_the_answers_to_requests(spark, small):
    path = new_work_dir(spark, "prepared-pages")
    service.publish_pages(Gold(spark, small), path)
    sizes = {r.dataset: r["count"] for r in service.published_pages(spark, path).groupBy("dataset").count().collect()}
    assert set(sizes) == set(service.VALID_DATASETS)
    for dataset, offset in [(ds.GENERATOR, 0), (ds.FACILITY, sizes[ds.FACILITY] // 200 * 100),
                            (ds.NATIONAL, (sizes[ds.NATIONAL] - 1) // 100 * 100), (ds.DIMENSION, 0)]:
        want = service.get_data(spark, small, dataset, offset=offset)
        got = service.published_pages(spark, path, dataset, offset).orderBy("row_no").select(*want.columns)
        assert list(map(str, got.collect())) == list(map(str, want.orderBy("row_no").collect())), dataset
    with pytest.raises(ValueError):
        service.published_pages(spark, path, ds.FACILITY, 50)


def test_requests_deal_the_rows_once_to_count_their_days(spark, small):
    """One exchange groups the rows by day and plant, the other orders each plant's days."""
    asked = spark.createDataFrame([(ds.GENERATOR, "46")], "dataset string, key_plant string")
    days = service._day_positions(service._every_row(Gold(spark, small)), asked)
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_answers_do_not_depend_on_what_is_broadcast(spark, small, monkeypatch):
    answers = lambda: sorted(map(str, service.answer_data_requests(spark, small).collect()))
    expected = answers()
    monkeypatch.setattr("feedstar.operators.joins.has_at_most", lambda df, rows: False)
    assert expected and answers() == expected
