"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar.llm.tables import text_or_empty
from feedstar.session import materialize


#: Most bytes of text in a sample.
MOST_BYTES = 64 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int,
                    most_bytes: int = MOST_BYTES) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0.0 or 1.0) of at most ``rows`` labelled documents that aren't held out.

    The sample is the documents with the smallest hashes of their ids, so
    reruns agree.  If their texts hold more than ``most_bytes``, the longest are
    left out.  Rows without an id or label don't count.  An id counts once: with
    the greatest of its labels, and the first of its texts by code point.  The
    chosen ids are broadcast, so the texts are filtered where they lie.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(~F.coalesce(held_out, F.lit(False)))
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    found = materialize(texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
                        .agg(F.min("text").alias("text"), F.first("label").alias("label")), "labelled")
    # One task adds up the lengths: at most ``rows`` numbers.
    so_far = F.sum("size").over(Window.orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    fitting = (found.select("doc_id", F.octet_length("text").cast("long").alias("size"))
               .withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes).select("doc_id"))
    return found.join(F.broadcast(fitting), "doc_id", "left_semi")
