"""Size-checked joins: the shuffled, hot-key-salted path equals a plain join."""

import pytest

from feedstar.operators.joins import join_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # One hot key holds most rows; NULL keys and keys missing on the right are mixed in.
    left = [("hot", i) for i in range(400)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4), ("a", 5)]
    right = [("hot", "H"), ("a", "A"), ("b", None), ("c", "C")]
    lf = spark.createDataFrame(left, "k string, v int").repartition(5)
    rf = spark.createDataFrame(right, "k string, name string")
    plain = lf.join(rf, "k", how)
    salted = join_small(lf, rf, "k", how, max_rows=1, hot_rows=100, salt_buckets=7)
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
    assert salted.columns == plain.columns


def test_small_right_side_is_broadcast(spark):
    lf = spark.createDataFrame([("a", 1)], "k string, v int")
    rf = spark.createDataFrame([("a", "A")], "k string, name string")
    plan = join_small(lf, rf, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
