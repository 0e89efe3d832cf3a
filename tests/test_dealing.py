"""Large feeds are dealt by key, so that the rows a task holds don't grow with the feed."""

import datetime as dt
import random

import pytest
from helpers import diff, same_rows

from feedstar.operators import dealing
from feedstar.plans import history, star

JOBS = [
    star.find_repeated_fact_keys,
    history.outages_with_names_of_their_day,
    history.outage_episodes,
    history.find_missing_days,
    history.reconcile_outage_grains,
    star.find_repeated_feed_keys,
    star.data_quality_report,
    history.outage_revision_history,
]

FEED = "period string, facility string, facility_name string, generator string, outage string, outage_units string, fetched_at timestamp"


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """A folder of made-up feeds of 400 rows each, with repeats, revisions, NULLs and bad days."""
    folder, draw = str(tmp_path_factory.mktemp("feeds")), random.Random(5)
    days = [*(f"2026-03-{d:02d}" for d in range(1, 25)), "2026-02-30", None]
    for name, absent in (("facility_feed", ["generator"]), ("generator_feed", []),
                         ("national_feed", ["generator", "facility", "facility_name"])):
        rows = [(draw.choice(days), draw.choice(["1", "2", "3", "46", None]), draw.choice(["North", "South"]),
                 draw.choice(["A", "B", None]), draw.choice(["0", "5", "7.5", "NaN", "x", None]), "megawatts",
                 dt.datetime(2026, 6, draw.randint(1, 9))) for _ in range(400)]
        spark.createDataFrame(rows, FEED).drop(*absent).write.parquet(f"{folder}/{name}.parquet")
    (spark.createDataFrame([("1", "North", dt.datetime(2026, 6, 1))], "facility_id string, plant_name string, updated_at timestamp")
     .write.parquet(f"{folder}/published_plants.parquet"))
    return folder


def test_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    rows = lambda n: dealing.deal(spark.range(n), ["id"])
    assert rows(10).rdd.getNumPartitions() == spark.range(10).rdd.getNumPartitions()
    assert rows(11).rdd.getNumPartitions() == cores
    assert rows(1000 * cores).rdd.getNumPartitions() == 100 * cores


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_rows_are_dealt_and_stay_the_same(spark, feeds, job, monkeypatch):
    expected = job(spark, feeds).collect()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    dealt = job(spark, feeds)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    found = dealt.collect()
    assert same_rows(found, expected), diff(found, expected)
