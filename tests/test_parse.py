"""Strict parsing and display formatting of single values."""

import json
import math

import pytest
from pyspark.sql import functions as F

from feedstar.functions.parse import display_label, grouped_megawatts, parse_outage, parse_period, row_json


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_period_accepts_only_real_iso_days(spark):
    values = ["2026-03-01", "2024-02-29", "2026-3-1", "2026-02-30", " 2026-03-01", "2026-03", "03/01/2026",
              "2026-03-01T05", "junk", "", None]
    got = _one_col(spark, values, parse_period)
    assert [None if d is None else d.isoformat() for d in got] == [
        "2026-03-01", "2024-02-29", None, None, None, None, None, None, None, None, None]


def test_outage_accepts_numbers_and_nan_only(spark):
    values = ["450.5", " 12 ", "1e3", "-5", "NaN", "0", "", "n/a", "NA", "1,200", "1d", "inf", None]
    got = _one_col(spark, values, parse_outage)
    assert got[:4] == [450.5, 12.0, 1000.0, -5.0]
    assert math.isnan(got[4])
    assert got[5] == 0.0
    assert got[6:] == [None] * 7


def test_display_label(spark):
    assert _one_col(spark, ["Plant", "", None], display_label) == ["Plant", "N/A", "N/A"]


@pytest.mark.parametrize("value,text", [
    (1234.5, "1,234.5"), (0.0, "0"), (-5.0, "-5"), (1234567.891, "1,234,567.891"),
    (2.0005, "2.001"), (1000.0, "1,000"), (0.1, "0.1"), (-0.0001, "0"),
])
def test_grouped_megawatts(spark, value, text):
    assert _one_col(spark, [value], grouped_megawatts, "double") == [text]


def test_grouped_megawatts_nan_and_null(spark):
    assert _one_col(spark, [float("nan"), None], grouped_megawatts, "double") == ["NaN", None]


def test_row_json_writes_nulls_and_iso_dates(spark):
    df = spark.createDataFrame([("2026-03-01", None, 100.0)], "p string, plant_name string, outage double")
    df = df.select(F.to_date("p").alias("period"), "plant_name", "outage")
    text = df.select(row_json("period", "plant_name", "outage")).first()[0]
    assert json.loads(text) == {"period": "2026-03-01", "plant_name": None, "outage": 100.0}


def test_rows_as_json_write_nan_as_null(spark):
    from feedstar.functions.parse import row_json

    rows = spark.createDataFrame([("NaN", float("nan")), (None, 1.5)], "name string, outage double")
    assert [r[0] for r in rows.select(row_json("name", "outage")).collect()] == [
        '{"name":"NaN","outage":null}', '{"name":null,"outage":1.5}']
