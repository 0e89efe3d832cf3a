"""The plant dimension: one current name per plant id (a type-1 dimension).

Ids and names are exact text: no trimming or case folding.  When a feed
carries several names for a plant, the greatest in binary (code point) order
wins, which makes every load repeatable.  An upsert inserts unknown ids,
overwrites the name of known ids (even with NULL) and never deletes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plant_names(feed: DataFrame, id_col: str = "facility", name_col: str = "facility_name") -> DataFrame:
    """(facility_id, plant_name): the greatest name per non-NULL plant id of a feed.

    NULL only when every name of the plant is NULL.  The aggregate is combined
    map-side, so a hot plant costs one row per task in the shuffle.
    """
    return (feed.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("facility_id"))
            .agg(F.max(name_col).alias("plant_name")))


def _ordered_updates(updates: list[DataFrame]) -> DataFrame:
    """Merge name updates applied in list order: a later update wins per id."""
    tagged = [u.select("facility_id", F.struct(F.lit(i).alias("o"), F.col("plant_name").alias("n")).alias("u"))
              for i, u in enumerate(updates)]
    merged = tagged[0]
    for t in tagged[1:]:
        merged = merged.unionByName(t)
    if len(tagged) > 1:
        merged = merged.groupBy("facility_id").agg(F.max("u").alias("u"))
    return merged.select("facility_id", F.col("u.n").alias("plant_name"))


def upsert_plants(current: DataFrame, updates: list[DataFrame], with_change: bool = False) -> DataFrame:
    """Apply name updates, in order, to a (facility_id, plant_name) dimension.

    Each update is a (facility_id, plant_name) table with one row per id.
    With ``with_change`` the result also carries ``change`` ('inserted',
    'updated' or 'kept') and ``old_name``.
    """
    current = current.select("facility_id", "plant_name")
    upd = _ordered_updates(updates)
    if not with_change:
        kept = current.join(upd, "facility_id", "left_anti")
        return kept.unionByName(upd)
    joined = (current.withColumn("_old", F.lit(True))
              .join(upd.withColumn("_new", F.lit(True)).withColumnRenamed("plant_name", "new_name"),
                    "facility_id", "full_outer"))
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNotNull(), F.lit("updated"))
              .otherwise(F.lit("kept")))
    return joined.select(
        "facility_id",
        change.alias("change"),
        F.col("plant_name").alias("old_name"),
        F.when(F.col("_new").isNotNull(), F.col("new_name")).otherwise(F.col("plant_name")).alias("new_name"),
    )
