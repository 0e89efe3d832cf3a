"""Shared steps of the corpus operators: reading, numbering and skew-safe joins.

Joins here never meet a heavy key in one task.  ``attach`` broadcasts the few
keys that hold a large share of all rows (there can be at most ``HEAVY_SHARE``
of them) and joins the others by key.  ``salted_join`` copies a small table
once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar.session import materialize

#: A key with over 1/HEAVY_SHARE of all rows is heavy, so there are fewer than this many.
HEAVY_SHARE = 1024
#: Copies of the small side of a salted join.
SALTS = 16
#: Rows of one written file part that are numbered together (a power of two).
CHUNK_BITS = 16

#: ASCII white space, which separates words.
SPACE = r"\x20\x09-\x0D"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def written_rows(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once, with a unique ``uid`` per row that stays the same from then on."""
    return materialize(df.withColumn("uid", F.monotonically_increasing_id()), purpose)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row per non-null ``key``.

    ``size`` names the column of ``groups`` that counts the rows of each key.
    Both inputs are read more than once, so pass written tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.broadcast(groups.where(F.col(size) > max(total / HEAVY_SHARE, 64)))
    named = rows.where(F.col(key).isNotNull())
    hot = named.join(heavy, key)
    cold = named.join(heavy.select(key), key, "left_anti").join(groups, key, "left")
    unnamed = rows.where(F.col(key).isNull())
    return hot.unionByName(cold).unionByName(unnamed, allowMissingColumns=True)


def salted_join(rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``table`` (one row per key), each key's rows dealt over ``SALTS`` tasks by ``spread``."""
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the order of ``uid``.

    Rows are counted and numbered in chunks of at most 65,536, so a group may
    hold any share of the table.  ``rows`` comes from ``written_rows``.
    """
    chunked = rows.withColumn("_chunk", F.shiftright("uid", CHUNK_BITS))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunked.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
               .select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy("uid"))
    return (chunked.withColumn("_inside", inside).join(offsets, [group, "_chunk"])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1)
            .drop("_chunk", "_inside", "_before"))
