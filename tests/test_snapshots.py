"""Typed snapshots replace their folder on every write."""

from feedstar.plans.loading import write_feed_snapshot
from feedstar.session import new_work_dir
from feedstar.sinks.publish import list_names


def test_second_snapshot_replaces_the_first(spark, small):
    root = new_work_dir(spark, "snapshot-test")
    first = write_feed_snapshot(spark, small, root=root).count()
    again = write_feed_snapshot(spark, small, root=root)
    assert again.count() == first
    assert list_names(spark, root) == ["facility", "generator", "national"]
    schema = {f.name: f.dataType.simpleString() for f in again.schema.fields}
    assert schema["outage"] == "double" and schema["fetched_at"] == "timestamp"
