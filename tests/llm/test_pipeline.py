from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


@pytest.mark.parametrize("name", ["odd"])
def test_stages_keep_the_columns_and_take_effect(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for stage, step in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.materialize(step(spark, docs, folder), stage)
        assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0]
    index = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert index.count() == sizes[-1]


SCHEMA = "doc_id long, text string, source string, n_chars int"


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Made-up texts: different ones share an id, and copies have none."""
    first, second, third = ("".join(f"{w}{n} " for n in range(40)) for w in ("alpha", "beta", "gamma"))
    rows = [(1, first, "a", 1), (1, second, "b", 2), (2, first, "c", 3), (None, third, "d", 4), (None, third, "d", 4),
            (None, second, "e", 5), (7, third, "f", 6), (None, None, "g", 7), (None, "", "h", 8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = [tuple(r) for r in stage("near_duplicates")(spark, docs, "").collect()]
    named = {(1, first, "a", 1), (1, second, "b", 2), (7, third, "f", 6)}
    assert len(kept) == 4 and named < set(kept)                  # the fourth has no words
    assert {r[1] for r in set(kept) - named} <= {None, ""}


def test_mixed_documents_stay_whole(spark):
    """A source whose share ends inside a very long text, beside one of short texts."""
    long = "long\t\ttext " * 5_000
    rows = [(n, f"short  text {n}", "a", n) for n in range(3_000)] + [(5_000, long, "b", 0), (5_001, "few words", "b", 0)]
    mixed = stage("mixing")(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    whole = {d: t for d, t, *_ in rows}
    assert mixed and all(r.text == whole[r.doc_id] for r in mixed)


def test_stages_of_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name in ("near_duplicates", "decontamination", "mixing", "token_ids"):
        assert stage(name)(spark, docs, folder).count() == 0
