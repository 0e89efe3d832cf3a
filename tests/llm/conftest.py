"""Small made-up corpora for the operators' tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, uid string, label string"


def corpus(rows: int = 120, seed: int = 3) -> list[tuple]:
    """Made-up documents with repeats, near copies, empty, blank and long texts, NULLs and a repeated row."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]
    texts = []
    for n in range(rows):
        if n % 10 == 4:
            texts.append(texts[0])
        elif n % 10 == 7:
            texts.append(texts[1].replace(" ", "\t ", n % 3))
        elif n % 10 == 8:
            words = texts[2].split()
            words[n % len(words)] = "changed"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(draw.choices(vocabulary, k=draw.randint(1, 150))))
    texts += ["", "   \n", None, "Ünïcödé tëxt", " ".join(draw.choices(vocabulary, k=30_000))]
    out = [(n, t, "en", None if n % 17 == 0 else f"s{n % 5 if n % 3 else 0}", 0, "x", "y", "z") for n, t in enumerate(texts)]
    return [*out, out[5], (None, "no id at all", None, "s1", None, None, None, None)]


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, corpus_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(corpus_rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def folder(docs, tmp_path_factory, spark):
    """A folder of tables that holds the made-up documents."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path
