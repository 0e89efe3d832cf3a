"""Held-out accuracy on the labelled sample tables, and odd inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedstar.llm.labelled import labelled_sample
from feedstar.llm.quality import quality_scores, score_quality
from feedstar.llm.toxicity import features, score_toxicity, toxicity_scores


@pytest.mark.parametrize("score, label, least", [(score_toxicity, "toxic", 0.9), (score_quality, "quality", 0.9)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score(spark, folder).join(labels, "doc_id").where("held_out").select(label, "predicted", "score").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert sum(r[label] == r.predicted for r in rows) / len(rows) >= least


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_odd_texts_and_columns(spark, docs, corpus_rows, no_docs, scores):
    """Made-up labels: texts with an insult are bad.

    A column named score is replaced; others, even one named label, stay as they are.
    """
    training = spark.range(300).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("some words here "), F.when(F.col("id") % 3 == 0, "you IDIOT !!!").otherwise("and there")).alias("text"),
        (F.col("id") % 3 == 0).cast("double").alias("label"))
    rows = scores(docs, training).collect()
    assert len(rows) == len(corpus_rows) and all(0 <= r.score <= 1 for r in rows)
    assert {r.label for r in rows} == {"z", None}
    assert scores(no_docs, training).count() == 0
    assert {r.score for r in scores(docs, training.where("label = 1")).collect()} == {1.0}
    assert scores(docs, training.where("label > 1")).count() == len(corpus_rows)


def test_sample_is_bounded_and_skips_unlabelled_rows(spark, docs):
    labels = spark.createDataFrame([(n, n % 2 if n % 5 else None) for n in range(100)] + [(None, 1), (1, 0)],
                                   "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", F.col("doc_id") % 4 == 0, 20)
    rows = sample.select("doc_id").distinct().collect()
    assert len(rows) == 20 and all(r.doc_id % 4 and r.doc_id % 5 for r in rows)


def test_sample_counts_each_id_once_and_bounds_its_bytes(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None), (3, "x" * 50), (4, "y" * 20)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(1, 5)] + [(1, 0)], "doc_id long, toxic int")
    held_out = F.lit(False)
    rows = {r.doc_id: (r.text[:1], r.label) for r in labelled_sample(docs, labels, "toxic", held_out, 10).collect()}
    assert rows == {1: ("a", 1.0), 2: ("", 0.0), 3: ("x", 1.0), 4: ("y", 0.0)}
    short = labelled_sample(docs, labels, "toxic", held_out, 10, most_bytes=30)
    assert {r.doc_id for r in short.collect()} == {1, 2, 4}
    assert labelled_sample(docs, labels, "toxic", held_out, 2).count() == 2


def test_features_of_a_disguised_insult():
    plain, disguised = features("you id1ot", frozenset(), frozenset()), features("", frozenset(), frozenset())
    assert plain[9] == 1 and not any(disguised)
