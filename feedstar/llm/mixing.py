"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end, and this line of
words is cut into equal blocks.  The schedule is a list of slots: the golden
ratio sequence visits the interval of cumulative weights evenly, so every
stretch of the schedule holds each source in its target share.  The n-th slot
of a source takes its n-th block, starting over after the last one.  Slots are
then added or left out, and the last one shortened, so that every source gives
exactly its target, however long the blocks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar.llm.tables import SPACE, read_table, text_or_empty, written_rows
from feedstar.session import materialize

#: Blocks that all words of the corpus are cut into (more if sources are smaller than a block).
BLOCKS = 65_536
#: Least words of a block.
LEAST_BLOCK = 32
#: Parts of a source whose words are summed separately.
BUCKETS = 4_096
GOLDEN = 0.6180339887498949
#: The weights of the sources, in order, repeating.
WEIGHTS = (1, 2, 3)
#: Times a source may be repeated.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order (NULL last) get ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``repeats`` times its source; the
    excess is shared among the others by weight.  This is the level at which
    ``min(cap, level * weight)`` adds up, found from running sums in the order
    in which sources reach their caps.  One row per source is sorted in one task.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
              .withColumn("_weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * float(repeats))
              .withColumn("_full", F.col("_cap") / F.col("_weight")))
    everything = Window.partitionBy()
    filled = Window.orderBy("_full", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce("_level", F.lit(0.0)) * F.col("_weight")))
            .drop("_weight", "_cap", "_full", "_level"))


def block_schedule(targets: DataFrame, repeats: int = MOST_REPEATS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``block``, ``round`` (how often the source started over) and ``until``.

    ``until`` is the word of the source at which its last slot ends; it is NULL
    for whole blocks.  The size depends on the number of blocks, not of documents.
    """
    spark = targets.sparkSession
    want = F.when(F.col("blocks") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The target's last word, counted over all rounds, tells how many slots there are and where the last one ends.
    needed = targets.where("source_size > 0 and round(target) > 0").selectExpr(
        "source_no", "blocks", "source_size", f"least(cast(round(target) as long), source_size * {repeats}) - 1 as _last"
    ).selectExpr("source_no", "blocks", "_last % source_size + 1 as _until",
                 "_last div source_size * blocks + ((_last % source_size + 1) * blocks - 1) div source_size + 1 as _slots")
    ranges = (targets.withColumn("_want", want).withColumn("_end", F.sum("_want").over(upto))
              .select("source_no", (F.col("_end") - F.col("_want")).alias("at"), "_end", "_want"))
    total = ranges.agg(F.max("_end")).first()[0] or 0.0
    points = spark.range(int(round(total))).select(
        F.col("id").alias("slot"), (F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)) * total).alias("at"))
    # Each point belongs to the last range that starts at or before it.
    both = (ranges.where("_want > 0").select("at", F.col("source_no").alias("_source"), F.lit(None).cast("long").alias("slot"))
            .unionByName(points.select("at", F.lit(None).cast("int").alias("_source"), "slot")))
    owner = F.last("_source", ignorenulls=True).over(
        Window.orderBy("at", F.col("slot").asc_nulls_first(), "_source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    dealt = materialize(both.withColumn("source_no", owner).where(F.col("slot").isNotNull())
                        .select("slot", "source_no").withColumn("_rank", rank.cast("long")), "mix-slots")
    # Slots that a source still lacks follow after all others, the sources taking turns.
    had = F.coalesce("_had", F.lit(0))
    lacking = (needed.join(dealt.groupBy("source_no").agg(F.count("*").alias("_had")), "source_no", "left")
               .where(had < F.col("_slots"))
               .select("source_no", had.alias("_had"), F.explode(F.sequence(had, F.col("_slots") - 1)).alias("_rank"))
               .select((int(round(total)) + (F.col("_rank") - F.col("_had")) * targets.count() + F.col("source_no")).alias("slot"),
                       "source_no", "_rank"))
    return (dealt.unionByName(lacking).join(needed, "source_no").where("_rank < _slots")
            .select("slot", "source_no", (F.col("_rank") % F.col("blocks")).alias("block"),
                    F.floor(F.col("_rank") / F.col("blocks")).alias("round"),
                    F.when(F.col("_rank") == F.col("_slots") - 1, F.col("_until")).alias("until")))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with what the mix needs: ``_source``, ``_size`` (words; 0 for NULL) and ``_order`` (a shuffle by id and text)."""
    words = F.regexp_count(text_or_empty(text_col), F.lit(f"[^{SPACE}]+")).cast("long")
    return (docs.withColumn("_source", F.col(source_col).cast("string")).withColumn("_size", words)
            .withColumn("_order", F.xxhash64(id_col, text_col)))


def mix_sources(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Two tables: every document with its source's target, and the mix.

    ``rows`` are measured documents from ``written_rows``.  The first table has
    ``uid``, ``size``, ``source_size`` and ``target``.  The mix has one row per
    slot and document part: ``slot``, ``round``, ``uid``, ``from_word`` and
    ``words``.  Documents without words are never taken.  The shuffle depends on
    ids and texts only, so reruns give the same mix; repeated rows are separate
    documents.
    """
    rows = rows.select("uid", F.col("_source").alias("source"), F.col("_size").alias("size"), "_order")
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))
    parts = materialize(rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words")), "mix-parts")
    sizes = parts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    total = parts.agg(F.sum("_words")).first()[0] or 0
    block = max(LEAST_BLOCK, -(-total // BLOCKS))
    targets = materialize(source_targets(sizes, weights, repeats)
                          .withColumn("blocks", F.ceil(F.col("source_size") / block)), "mix-targets")
    schedule = materialize(block_schedule(targets, repeats), "mix-schedule")

    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
              .join(targets, parts["source"].eqNullSafe(targets["source"]))
              .select(parts["source"].alias("_source"), F.col("_bucket").alias("_part"), "_before",
                      "source_no", "source_size", "target", "blocks"))
    placed = rows.join(starts, rows["source"].eqNullSafe(starts["_source"]) & (rows["_bucket"] == starts["_part"]))
    inside = (Window.partitionBy("source_no", "_bucket").orderBy("_order", "uid")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = materialize(placed.withColumn("_end", F.col("_before") + F.sum("size").over(inside))
                         .select("uid", "size", "source_no", "source_size", "target", "blocks",
                                 (F.col("_end") - F.col("size")).alias("_start"), "_end"), "mix-placed")

    # Block b of a source holds its words from floor(b*size/blocks) on.
    holding = lambda word: F.expr(f"(({word} + 1) * blocks - 1) div source_size")
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(holding("_start"), holding("(_end - 1)"))))
              .withColumn("_from", F.greatest("_start", F.expr("block * source_size div blocks")))
              .withColumn("_to", F.least("_end", F.expr("(block + 1) * source_size div blocks"))))
    mix = (pieces.join(schedule, ["source_no", "block"])
           .withColumn("_to", F.least("_to", "until")).where("_from < _to")
           .select("slot", "round", "uid", (F.col("_from") - F.col("_start")).alias("from_word"),
                   (F.col("_to") - F.col("_from")).alias("words")))
    return placed.select("uid", "size", "source_size", "target"), mix


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = measured(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    rows = written_rows(docs.drop("text", "source"), "mix-documents")
    sizes, mix = mix_sources(rows)
    taken = mix.groupBy("uid").agg(F.sum("words").alias("taken"))
    return rows.select("uid", "doc_id").join(sizes, "uid").join(taken, "uid", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
