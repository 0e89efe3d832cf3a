"""A corpus pipeline: drop toxic texts, near copies and benchmark leaks, mix the sources, write token ids.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run``
writes as Parquet and reads again as the next stage's documents.  All stages but
the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.decontamination import with_leaks
from feedstar.llm.labelled import labelled_sample
from feedstar.llm.mixing import measured, mix_sources
from feedstar.llm.simhash import near_duplicates
from feedstar.llm.tables import read_table, written_rows
from feedstar.llm.token_ids import default_tokenizer, read_token_index, write_token_ids
from feedstar.llm.toxicity import TRAINING_ROWS, held_out, toxicity_scores
from feedstar.session import materialize, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model accepts."""
    training = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", held_out(), TRAINING_ROWS)
    scored = toxicity_scores(docs.select(F.struct("*").alias("_doc"), "text"), training)
    return scored.where("predicted = 0").select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, documents without an id coming last."""
    rows = written_rows(docs.select(F.struct("*").alias("_doc")), "near-copies")
    # Ids may be missing or shared, so each row also carries a number of its own.
    place = F.struct(F.col("_doc.doc_id").isNull().alias("unnamed"), F.col("_doc.doc_id").alias("id"), "uid")
    found = near_duplicates(rows.select(place.alias("place"), F.col("_doc.text").alias("text")), "place")
    kept = found.where("place.uid = component_id.uid").select("place.uid")
    return rows.join(kept, "uid", "left_semi").select("_doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    searched = with_leaks(docs.select(F.struct("*").alias("_doc"), "text"), read_table(spark, folder, "benchmark"))
    return searched.where(F.size("leaks") == 0).select("_doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, once for each time it takes them.

    Documents stay whole.  The one in which a source's share ends is taken or left
    out, whichever brings the source nearer to its target.
    """
    rows = written_rows(measured(docs.select(F.struct("*").alias("_doc"), "doc_id", "text", "source"))
                        .drop("doc_id", "text", "source"), "mix-documents")
    _, taken = mix_sources(rows)
    copies = taken.groupBy("uid", "round").agg(F.sum("words").alias("_words"))
    return rows.join(copies, "uid").where("2 * _words >= _size").select("_doc.*")


def write_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The index of the token-id files written for the documents."""
    path = new_work_dir(spark, "token-ids") + "/ids"
    write_token_ids(docs, path, default_tokenizer())
    return read_token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token_ids", write_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
