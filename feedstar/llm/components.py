"""Connected components of a large graph of links, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.tables import salted_join
from feedstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked to directly or through others.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Each round
    takes the smallest label among the neighbours, then the label of that
    label, so long chains take few rounds.  Nodes without links are absent.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        lowered = materialize(labels.join(near, F.col("node") == F.col("a"))
                              .select("node", F.least("label", "near").alias("label"),
                                      F.col("label").alias("old")), "labels")
        further = (lowered.select("label").distinct()
                   .join(lowered.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
                   .where("next < label"))
        labels = materialize(salted_join(lowered, further, "label", "node")
                             .select("node", F.coalesce("next", "label").alias("label"), "old"), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
