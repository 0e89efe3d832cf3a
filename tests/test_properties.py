"""Properties of upserts on generated plant tables, against a plain-Python model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedstar.operators.dimension import upsert_plants

IDS = st.sampled_from(["1", "2", "12", "106", " 1", "a", ""])
NAMES = st.one_of(st.none(), st.sampled_from(["Alpha", "alpha", "ÅBeta", "", "Zed"]))
TABLE = st.dictionaries(IDS, NAMES, max_size=6)
SCHEMA = "facility_id string, plant_name string"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(current=TABLE, first=TABLE, second=TABLE)
def test_upsert_matches_the_model_and_never_loses_a_plant(spark, current, first, second):
    frames = [spark.createDataFrame(sorted(t.items()), SCHEMA) for t in (current, first, second)]
    got = {r["facility_id"]: r["plant_name"] for r in upsert_plants(frames[0], frames[1:]).collect()}
    model = dict(current)
    model.update(first)
    model.update(second)
    assert got == model
    assert set(current) <= set(got)
