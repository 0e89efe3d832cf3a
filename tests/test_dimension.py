"""Type-1 upserts of the plant dimension on hand-built rows."""

from feedstar.operators.dimension import plant_names, upsert_plants

FEED = "facility string, facility_name string"


def test_greatest_name_per_plant_in_binary_order(spark):
    feed = spark.createDataFrame([("1", "abc"), ("1", "ABC"), ("1", None), ("2", None), (None, "x"),
                                  (" 1", "y"), ("3", "")], FEED)
    got = {r["facility_id"]: r["plant_name"] for r in plant_names(feed).collect()}
    assert got == {"1": "abc", "2": None, " 1": "y", "3": ""}


def test_upsert_inserts_overwrites_and_keeps(spark):
    current = spark.createDataFrame([("1", "Old One"), ("2", "Old Two"), ("9", "Retired")],
                                    "facility_id string, plant_name string")
    first = spark.createDataFrame([("1", "New One"), ("5", "Five")], "facility_id string, plant_name string")
    second = spark.createDataFrame([("1", "Newest One"), ("2", None)], "facility_id string, plant_name string")
    got = {r["facility_id"]: r["plant_name"] for r in upsert_plants(current, [first, second]).collect()}
    assert got == {"1": "Newest One", "2": None, "5": "Five", "9": "Retired"}
    changes = {r["facility_id"]: (r["change"], r["old_name"], r["new_name"])
               for r in upsert_plants(current, [first, second], with_change=True).collect()}
    assert changes == {"1": ("updated", "Old One", "Newest One"), "2": ("updated", "Old Two", None),
                       "5": ("inserted", None, "Five"), "9": ("kept", "Retired", "Retired")}
