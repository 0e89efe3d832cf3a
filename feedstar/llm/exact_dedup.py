"""Exact deduplication by progressive refinement.

Documents are grouped by the length of their text without white space, then by
a hash of its beginning, and only documents that still share both are hashed in
full.  The surviving (length, beginning) pairs are marked in a bitmap of fixed
size, which every task can hold: a false mark costs one needless hash and
changes no result.  Texts never move between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.tables import SPACE, attach, read_table, text_or_empty, written_rows

#: Characters of the text that the second step hashes.
PREFIX_CHARS = 64
#: Bits of the bitmap of surviving groups: 2^22 bits are 65,536 rows of one long.
BITMAP_BITS = 22


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, f"[{SPACE}]+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions.

    Texts are equal when they are identical without ASCII white space.  Of
    equal texts the longest original stays, then the smallest id (null last),
    then one of the repeated rows.  NULL counts as the empty text; all empty
    texts are equal.  Other columns of ``docs`` are not read.
    """
    text = text_or_empty(text_col)
    bare = without_space(text)
    slot = F.pmod(F.xxhash64("_length", "_start"), F.lit(1 << BITMAP_BITS))
    sketch = docs.select(F.length(bare).alias("_length"),
                         F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("_start"))

    starts = sketch.groupBy("_length", "_start").agg(F.count("*").alias("n"))
    lengths = starts.groupBy("_length").agg(F.sum("n").alias("same")).where("same > 1").select("_length")
    alive = starts.where("n > 1").join(lengths, "_length", "left_semi")
    bitmap = (alive.select(slot.alias("slot"))
              .groupBy(F.shiftright("slot", 6).alias("_word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("_bits")))

    extra = carry or {}
    marked = (docs.select(F.col(id_col).alias("_id"), F.length(text).alias("_chars"), bare.alias("_bare"),
                          F.length(bare).alias("_length"),
                          F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("_start"),
                          *[c.alias(f"_c_{name}") for name, c in extra.items()])
              .withColumn("slot", slot).withColumn("_word", F.shiftright("slot", 6))
              .join(F.broadcast(bitmap), "_word", "left"))
    survives = F.expr("coalesce(shiftright(_bits, cast(slot & 63 as int)) & 1, 0) = 1")
    rows = written_rows(
        marked.select("_id", "_chars", F.when(survives, F.unhex(F.sha2("_bare", 256))).alias("_hash"),
                      *[f"_c_{name}" for name in extra]), "exact-dedup")

    best = F.min(F.struct((-F.col("_chars")).alias("short"), F.col("_id").isNull().alias("unnamed"),
                          F.col("_id").alias("id"), F.col("uid").alias("row")))
    groups = (rows.where(F.col("_hash").isNotNull()).groupBy("_hash")
              .agg(F.count("*").alias("_size"), best.alias("_best")).where("_size > 1"))
    joined = attach(rows, groups, "_hash", "_size")
    alone = F.col("_size").isNull()
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(alone, F.col("_id")).otherwise(F.col("_best.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_best.row") == F.col("uid"))).alias("kept"),
        *[F.col(f"_c_{name}").alias(name) for name in extra])


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the SHA-256 of each text without white space."""
    digest = F.sha2(without_space(text_or_empty("text")), 256)
    return exact_duplicates(read_table(spark, folder, "documents"), carry={"text_sha256": digest})
