"""Constraint and quality checks that a star-schema load must pass.

Parquet tables cannot enforce primary keys, NOT NULL, foreign keys or column
widths, so each rule is a query that returns the offending rows or counts.
All of them are filters plus aggregates (combined map-side) or anti joins to
a size-checked per-plant table, so they scale with the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.datasets import FACILITY_ID_MAX, GENERATOR_MAX, PLANT_NAME_MAX
from feedstar.functions.parse import parse_outage, parse_period
from feedstar.operators.joins import join_small


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "copies") -> DataFrame:
    """Keys (a NULL part being a value of its own) that occur more than once."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def null_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """(key_column, rows): rows with that key column NULL, plus 'any'. Zeros kept."""
    aggs = [F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in keys]
    anyc = None
    for k in keys:
        anyc = F.col(k).isNull() if anyc is None else (anyc | F.col(k).isNull())
    aggs.append(F.count(F.when(anyc, 1)).alias("any"))
    counted = df.agg(*aggs)
    names = keys + ["any"]
    stack = "stack({}, {}) as (key_column, rows)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return counted.selectExpr(stack).select("key_column", F.col("rows").cast("long"))


def orphan_rows(fact: DataFrame, dimension_ids: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL facility_id matches no dimension id (exact text)."""
    ids = dimension_ids.select("facility_id").distinct()
    return join_small(fact.where(F.col("facility_id").isNotNull()), ids, "facility_id", "left_anti")


#: (column, width) pairs checked per landed table.
WIDTHS = {
    "facility_feed": [("facility", FACILITY_ID_MAX), ("facility_name", PLANT_NAME_MAX)],
    "generator_feed": [("facility", FACILITY_ID_MAX), ("facility_name", PLANT_NAME_MAX),
                       ("generator", GENERATOR_MAX)],
    "published_plants": [("facility_id", FACILITY_ID_MAX), ("plant_name", PLANT_NAME_MAX)],
}


def overlong_values(df: DataFrame, source: str, widths: list[tuple[str, int]]) -> DataFrame:
    """(source, column_name, value, chars, rows) for text longer than its width.

    Length counts Unicode code points; NULL is never over-long.
    """
    parts = []
    for col, width in widths:
        parts.append(df.select(F.lit(col).alias("column_name"), F.col(col).alias("value"))
                     .where(F.char_length("value") > width))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return (allv.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "column_name", "value",
                    F.char_length("value").cast("int").alias("chars"), "rows"))


def overlong_row_flag(widths: list[tuple[str, int]]):
    """A boolean column: the row holds some value longer than its width."""
    cond = None
    for col, width in widths:
        c = F.coalesce(F.char_length(col) > width, F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def unparsable_values(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column_name, value, rows): non-NULL period/outage text that parses to NULL."""
    bad_period = (df.where(F.col("period").isNotNull() & parse_period("period").isNull())
                  .select(F.lit("period").alias("column_name"), F.col("period").alias("value")))
    bad_outage = (df.where(F.col("outage").isNotNull() & parse_outage("outage").isNull())
                  .select(F.lit("outage").alias("column_name"), F.col("outage").alias("value")))
    return (bad_period.unionByName(bad_outage)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), "column_name", "value", "rows"))
