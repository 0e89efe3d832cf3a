"""Shape landed feed rows into the candidate outage facts.

A fact keeps one row per key, the greatest outage among the rows of that key
(NaN ranks above every number; NULL only when every figure is NULL).  Values
are never summed: repeats and later revisions of the same day collapse into
their key.  Rows are grouped by day and plant, never by plant alone, so a plant
holding a large share of the rows is spread over all tasks.  A large feed is dealt
by key first, which bounds the rows that a task groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.functions.parse import parse_outage, parse_period
from feedstar.operators.dealing import deal


def typed_records(feed: DataFrame, with_generator: bool = False, with_facility: bool = True) -> DataFrame:
    """Feed rows with period as DATE, facility as facility_id and outage as DOUBLE."""
    cols = [parse_period("period").alias("period")]
    if with_facility:
        cols.append(F.col("facility").alias("facility_id"))
    if with_generator:
        cols.append(F.col("generator"))
    cols.append(parse_outage("outage").alias("outage"))
    return feed.select(*cols)


def keep_greatest(df: DataFrame, keys: list[str], value: str = "outage") -> DataFrame:
    """One row per key (a NULL key part is a value of its own) with max(value)."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def facility_fact(feed: DataFrame) -> DataFrame:
    """(period, facility_id, outage), one row per day and plant."""
    keys = ["period", "facility_id"]
    return keep_greatest(deal(typed_records(feed), keys), keys)


def generator_fact(feed: DataFrame) -> DataFrame:
    """(period, facility_id, generator, outage), one row per day, plant and unit."""
    keys = ["period", "facility_id", "generator"]
    return keep_greatest(deal(typed_records(feed, with_generator=True), keys), keys)


def generator_fact_one_unit(feed: DataFrame) -> DataFrame:
    """One whole generator row per (period, facility_id), as a two-column key load keeps.

    The kept row has the greatest outage (NaN above numbers, NULL lowest),
    ties going to the greatest generator label (NULL lowest).
    """
    best = (deal(typed_records(feed, with_generator=True), ["period", "facility_id"])
            .groupBy("period", "facility_id")
            .agg(F.max(F.struct("outage", "generator")).alias("best")))
    return best.select("period", "facility_id", "best.generator", "best.outage")


def national_fact(feed: DataFrame) -> DataFrame:
    """(period, outage) for every national row; this load does not deduplicate."""
    return typed_records(feed, with_facility=False)


def without_null_keys(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL key part (the gold tables' primary keys forbid them)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return fact.where(cond)


def gold_facility_fact(feed: DataFrame) -> DataFrame:
    return without_null_keys(facility_fact(feed), ["period", "facility_id"])


def gold_generator_fact(feed: DataFrame) -> DataFrame:
    return without_null_keys(generator_fact(feed), ["period", "facility_id", "generator"])


def gold_national_fact(feed: DataFrame) -> DataFrame:
    """One row per known day, the greatest outage of its rows."""
    return keep_greatest(national_fact(feed).where(F.col("period").isNotNull()), ["period"])
