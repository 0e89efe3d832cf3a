"""Series reports on hand-written feeds, with results worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from feedstar.plans import history
from feedstar.plans.gold import Gold
from feedstar.sinks.monthly import read_by_month, write_by_month

FEED = "period string, facility string, facility_name string, generator string, outage string, outage_units string, fetched_at timestamp"


def day(n, month=3):
    return dt.date(2026, month, n)


def at(n):
    return dt.datetime(2026, 6, n)


def row(period, facility=None, outage=None, generator=None, name=None, fetched=1):
    return (str(period), facility, name, generator, outage, "megawatts", at(fetched))


@pytest.fixture
def landed(spark, tmp_path):
    """Writes the given feeds and a plant table as a folder of landed tables."""
    def write(facility=(), generator=(), national=(), plants=()):
        folder = str(tmp_path)
        feeds = {"facility_feed": (facility, ["generator"]), "generator_feed": (generator, []),
                 "national_feed": (national, ["generator", "facility", "facility_name"])}
        for name, (rows, absent) in feeds.items():
            spark.createDataFrame(list(rows), FEED).drop(*absent).write.parquet(f"{folder}/{name}.parquet")
        (spark.createDataFrame([(*p, at(1)) for p in plants], "facility_id string, plant_name string, updated_at timestamp")
         .write.parquet(f"{folder}/published_plants.parquet"))
        return folder
    return write


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_episodes_end_at_zero_nan_null_and_missing_days(spark, landed):
    units = [row(day(d), "1", o, "A", "One") for d, o in
             [(1, "5"), (2, "7"), (3, "0"), (4, "2"), (5, "NaN"), (6, "1"), (8, "1"), (9, None), (10, "-3")]]
    units += [row(day(31), "1", "4", "B", "One"), row(day(1, 4), "1", "4", "B", "One"), row("junk", "1", "9", "B")]
    assert result(history.outage_episodes(spark, landed(generator=units))) == sorted([
        ("1", "A", day(1), day(2), 2, 7.0, 12.0, "One"),
        ("1", "A", day(4), day(4), 1, 2.0, 2.0, "One"),
        ("1", "A", day(6), day(6), 1, 1.0, 1.0, "One"),
        ("1", "A", day(8), day(8), 1, 1.0, 1.0, "One"),
        ("1", "B", day(31), day(1, 4), 2, 4.0, 8.0, "One")], key=str)


def test_missing_days_reach_to_the_last_day_of_the_fact(spark, landed):
    folder = landed(
        facility=[row(day(1), "1", "1"), row(day(1), "1", "2"), row(day(4), "1", None), row(day(6), "2", "1")],
        generator=[row(day(1), "1", "1", "A"), row(day(2), "1", "1", "A")],
        national=[row(day(1)), row(day(3)), row(day(3))])
    assert result(history.find_missing_days(spark, folder)) == sorted([
        ("facility", "1", None, day(2), day(3), 2), ("facility", "1", None, day(5), day(6), 2),
        ("national", None, None, day(2), day(2), 1)], key=str)


def test_summary_by_month_and_year(spark, landed):
    feed = [row(day(1), "1", "5"), row(day(2), "1", "5"), row(day(3), "1", "NaN"), row(day(4), "1", "0"),
            row(day(1, 4), "1", "-1"), row(day(2, 5), "2", None)]
    assert result(history.plant_outage_summary(spark, landed(facility=feed))) == sorted([
        ("1", 2026, 3, None, 4, 3, 2, 10.0, 10 / 3, 5.0, day(1)),
        ("1", 2026, 4, None, 1, 1, 0, -1.0, -1.0, -1.0, day(1, 4)),
        ("1", 2026, None, None, 5, 4, 2, 9.0, 2.25, 5.0, day(1)),
        ("2", 2026, 5, None, 1, 0, 0, None, None, None, None),
        ("2", 2026, None, None, 1, 0, 0, None, None, None, None)], key=str)


def test_name_versions(spark, landed):
    folder = landed(
        facility=[row(day(1), "1", name=" Old "), row(day(1), "1", name="New"), row(day(3), "1", name="OLD"),
                  row(day(4), "1", name=" "), row(day(5), "1", name="x" * 256), row(day(9), "1", name="Old")],
        generator=[row(day(6), "1", generator="A", name="New"), row(None, "1", name="Never")])
    assert result(history.plant_name_history(spark, folder)) == [
        ("1", 1, day(1), day(5), "Old"), ("1", 2, day(6), day(8), "New"), ("1", 3, day(9), None, "Old")]


def test_grains_side_by_side(spark, landed):
    folder = landed(
        facility=[row(day(1), "1", "10"), row(day(1), "2", "NaN"), row(day(2), "1", "3")],
        generator=[row(day(1), "1", "4", "A"), row(day(1), "1", "5.5", "B"), row(day(1), "3", None, "A")],
        national=[row(day(1), outage="9"), row(day(1), outage="11"), row(day(3), outage="1")])
    assert result(history.reconcile_outage_grains(spark, folder)) == sorted([
        ("plant", day(1), "1", 10.0, 9.5, 2, 0.5), ("plant", day(1), "2", None, None, 0, None),
        ("plant", day(1), "3", None, None, 0, None), ("plant", day(2), "1", 3.0, None, 0, None),
        ("national", day(1), None, 11.0, 10.0, 1, 1.0), ("national", day(2), None, None, 3.0, 1, None),
        ("national", day(3), None, 1.0, None, 0, None)], key=str)


def test_revisions_keep_every_version(spark, landed):
    fetches = [("5", 1), ("5", 1), ("4", 1), ("5", 2), ("3", 3), (None, 4), ("n/a", 5), ("NaN", 6), ("NaN", 7)]
    folder = landed(generator=[row(day(1), "1", o, "A", fetched=f) for o, f in fetches] + [row(day(1), "1", "8")],
                    national=[row(day(1), outage="2")])
    got = [tuple(r) for r in history.outage_revision_history(spark, folder).orderBy("dataset", "version").collect()]
    key = ("generator", day(1), "1", "A")
    assert [g[:7] for g in got] == [(*key, 1, at(1), at(3)), (*key, 2, at(3), at(4)), (*key, 3, at(4), at(6)),
                                    (*key, 4, at(6), None), ("national", day(1), None, None, 1, at(1), None)]
    assert [str(g[7]) for g in got] == ["5.0", "3.0", "None", "nan", "2.0"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_day_out_lies_in_one_episode(spark, request, which):
    from feedstar.plans.gold import Gold

    folder = request.getfixturevalue(which)
    fact = Gold(spark, folder).generator_fact().where("outage > 0 and not isnan(outage)")
    episodes = history.outage_episodes(spark, folder)
    assert episodes.agg({"days": "sum"}).first()[0] == fact.count()


def test_outages_carry_the_name_of_their_day(spark, landed):
    folder = landed(
        facility=[row(day(1), "1", "1"), row(day(2), "1", "2", name=" First "), row(day(4), "1", "3", name="FIRST"),
                  row(day(6), "1", "4", name="Second"), row(day(6), "1", "4", name="Second"), row("junk", "1", "9", name="Zz"),
                  row(day(1), "2", "5")],
        generator=[row(day(5), "1", "6", "A"), row(day(6), "1", "7", "A", name="Also"), row(day(9), "1", "NaN", "B")],
        plants=[("3", "Unmentioned")])
    found = {(r.dataset, r.period, r.facility_id, r.generator): (str(r.outage), r.name_then, r.name_now)
             for r in history.outages_with_names_of_their_day(spark, folder).collect()}
    assert found == {
        ("facility", day(1), "1", None): ("1.0", None, "Also"), ("facility", day(2), "1", None): ("2.0", "First", "Also"),
        ("facility", day(4), "1", None): ("3.0", "First", "Also"), ("facility", day(6), "1", None): ("4.0", "Second", "Also"),
        ("facility", day(1), "2", None): ("5.0", None, None), ("generator", day(5), "1", "A"): ("6.0", "First", "Also"),
        ("generator", day(6), "1", "A"): ("7.0", "Second", "Also"), ("generator", day(9), "1", "B"): ("nan", "Second", "Also")}


def test_percentiles_stay_within_their_error(spark, landed):
    """Made-up outages of one plant with a full year, one with few days, and many plants together."""
    draw = random.Random(3)
    first = dt.date(2025, 1, 1)
    outages = {("1", first + dt.timedelta(n)): float(draw.choice([0, draw.randint(-5, 2000)])) for n in range(400)}
    outages |= {("2", first): 7.0, ("2", first + dt.timedelta(40)): 9.0}
    outages |= {(f"p{k}", first + dt.timedelta(n)): float(draw.randint(0, 10**6)) for k in range(30) for n in range(365)}
    rows = [row(d, plant, str(o)) for (plant, d), o in outages.items()] + [row(first, "3", "NaN"), row(first, "4", None)]
    found = history.outage_percentiles(spark, landed(facility=rows + rows[:50])).collect()
    groups = {}
    for (plant, d), o in outages.items():
        for key in (plant, None):
            groups.setdefault((key, d.year), []).append(o)
    assert {(r.facility_id, r.year): r.days for r in found} == {key: len(of) for key, of in groups.items()}
    for r in found:
        group = groups[r.facility_id, r.year]
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert x in group and sum(o <= x for o in group) >= (q - 0.01) * len(group)
            assert sum(o >= x for o in group) >= (1 - q - 0.01) * len(group)


def test_causes_of_the_national_peak(spark, landed):
    folder = landed(
        facility=[row(day(1), "1", "9"), row(day(2), "1", "30"), row(day(2), "2", "10"), row(day(2), "3", "10", name="Three"),
                  row(day(2), "4", "0"), row(day(2), "5", "NaN"), row(day(3), "1", "99")],
        national=[row(day(1), outage="5"), row(day(2), outage="70"), row(day(3), outage="70"), row(day(4), outage="NaN"),
                  row("2025-01-01"), row("2024-01-01", outage="3")])
    assert result(history.national_peak_causes(spark, folder)) == [
        (2026, "1", day(2), 70.0, None, 30.0, 0.6, 1), (2026, "2", day(2), 70.0, None, 10.0, 0.2, 2),
        (2026, "3", day(2), 70.0, "Three", 10.0, 0.2, 3)]


def test_units_out_in_the_worst_month_of_each_year(spark, landed):
    """March and April tie in 2026, so the earlier month counts; 2025 has one known figure."""
    folder = landed(
        generator=[row(day(1), "1", "4", "A", "One"), row(day(2), "1", "8", "A"), row(day(3), "1", "0", "A"),
                   row(day(4), "1", "NaN", "A"), row(day(1), "2", "5", "B"), row(day(1, 4), "1", "99", "A"),
                   row("2025-07-09", "1", "3", "A"), row("2025-08-09", "1", "7", "A"), row("junk", "1", "7", "A")],
        national=[row(day(1), outage="10"), row(day(2), outage="20"), row(day(3), outage="NaN"),
                  row(day(1, 4), outage="15"), row("2025-07-01", outage="1"), row("2025-08-01")])
    assert result(history.worst_month_units(spark, folder)) == [
        (202507, "1", "A", "One", 1.0, 1, 3.0, 3.0),
        (202603, "1", "A", "One", 15.0, 2, 6.0, 8.0), (202603, "2", "B", None, 15.0, 1, 5.0, 5.0)]


def test_worst_month_reads_only_the_months_it_needs(spark, landed, tmp_path):
    folder = landed(generator=[row(f"2026-{m:02}-01", "1", "4", "A") for m in range(1, 13)],
                    national=[row(day(1), outage="10"), row(day(1, 4), outage="9")])
    gold, path = Gold(spark, folder), f"{tmp_path}/by-month"
    fact = gold.generator_fact()
    write_by_month(fact, path)
    units = history.worst_month_outages(read_by_month(spark, path, fact.schema), gold.national_fact())
    assert [r.month for r in units.collect()] == [202603]
    assert "dynamicpruning" in units._jdf.queryExecution().executedPlan().toString()


def test_worst_month_of_empty_feeds(spark, landed):
    assert result(history.worst_month_units(spark, landed())) == []


def test_seasonal_range_of_five_years(spark, landed):
    figures = {"2019-02-28": "1", "2020-02-29": "5", "2021-02-28": "NaN", "2023-02-28": "3", "2024-02-29": "9", "2024-02-28": "2",
               "2025-02-28": "2.5", "2026-02-28": None}
    found = {str(r.period): (r.outage, r.years, r.low, r.high, r["mean"], r.position) for r in history.national_seasonal_range(
        spark, landed(national=[row(d, outage=o) for d, o in figures.items()])).collect()}
    assert found == {
        "2019-02-28": (1.0, 0, None, None, None, None), "2020-02-29": (5.0, 1, 1.0, 1.0, 1.0, "above"),
        "2021-02-28": (None, 1, 1.0, 1.0, 1.0, None), "2023-02-28": (3.0, 1, 1.0, 1.0, 1.0, "above"),
        "2024-02-29": (9.0, 3, 1.0, 5.0, 3.0, "above"), "2024-02-28": (2.0, 2, 1.0, 3.0, 2.0, "within"),
        "2025-02-28": (2.5, 2, 2.0, 3.0, 2.5, "within"), "2026-02-28": (None, 3, 2.0, 3.0, 2.5, None)}


def test_bad_rows_are_set_aside_and_the_others_loaded(spark, landed):
    from feedstar.plans import loading

    folder = landed(
        facility=[row(day(1), "1", "n/a", name="One"), row("2026-3-1", None, "1", name="x" * 256), row(day(1), "", "2")],
        generator=[row(day(1), "1", "3", "A"), row(day(1), "1", "3"), row(day(1), "9" * 51, "1", "A", name="Unloaded")],
        national=[row(day(1), outage="1"), row(day(1), outage="NaN"), row("junk"), row("junk")], plants=[("7", "Seven")])
    store = loading.load_good_rows(spark, folder)
    gold = loading.published_gold(store)
    bad = spark.read.parquet(store.last_commit()["tables"][loading.QUARANTINE])
    assert sorted((r.dataset, r.reasons, r.period) for r in bad.collect()) == [
        ("facility", ["bad_period", "no_facility", "too_long"], "2026-3-1"), ("generator", ["no_generator"], "2026-03-01"),
        ("generator", ["too_long"], "2026-03-01"), ("national", ["bad_period"], "junk"), ("national", ["bad_period"], "junk")]
    assert result(gold.dimension) == [("", None), ("1", None), ("7", "Seven")]
    assert result(gold.facility_fact()) == [(day(1), "", 2.0), (day(1), "1", None)]
    assert result(gold.generator_fact()) == [(day(1), "1", "A", 3.0)] and str(result(gold.national_fact())[0][1]) == "nan"
