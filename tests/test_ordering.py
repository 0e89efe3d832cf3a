"""Distributed row numbering and running sums against brute force."""

import random

from pyspark.sql import functions as F

from feedstar.operators.ordering import number_rows, running_sums


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "Ä", ""]), i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, id int, v double").repartition(13)
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("id").desc()]).collect()
    got = sorted((r["row_no"], r["id"]) for r in out)
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1]))
    assert got == [(i + 1, r[1]) for i, r in enumerate(expected)]


def test_running_sums_match_prefix_sums(spark):
    rnd = random.Random(3)
    rows = []
    for run in range(5):
        pages = rnd.sample(range(40), 25)
        rows += [(run, p, rnd.randint(0, 9)) for p in pages]
    df = spark.createDataFrame(rows, "run long, page int, n int").repartition(7)
    out = running_sums(df, ["run"], "page", ["n"], block=4).collect()
    for r in out:
        expected = sum(n for run, p, n in rows if run == r["run"] and p <= r["page"])
        assert r["n_through"] == expected
