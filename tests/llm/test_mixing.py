from __future__ import annotations

import re
from collections import defaultdict

import pytest

from feedstar.llm import mixing
from feedstar.llm.mixing import measured, mix_documents, mix_sources, source_targets
from feedstar.llm.tables import written_rows


def targets_by_hand(sizes: dict) -> dict:
    """Share by weight, capping one round of sources after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    left, free, out = float(sum(sizes.values())), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        free -= over
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 1, None: 50}, {"a": 10}, {"a": 0, "b": 0}, {"Z": 7, "a": 1000, "é": 3, "b": 0, "c": 9, None: 1}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(targets_by_hand(sizes))


def test_mix_meets_the_targets(spark, folder, corpus_rows):
    rows = mix_documents(spark, folder).collect()
    assert len(rows) == len(corpus_rows)
    source = {d: s for d, _, _, s, *_ in corpus_rows}
    size = {d: len(re.findall("[^ \t-\r]+", t or "")) for d, t, *_ in corpus_rows}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(0.03 * t, 3 * 32), s
    again = mix_documents(spark, folder).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


@pytest.mark.parametrize("blocks", [7, 40])
def test_tiny_sources_beside_a_large_one_meet_their_targets(spark, monkeypatch, blocks):
    """Blocks longer than whole sources: each source still gives exactly its target."""
    monkeypatch.setattr(mixing, "BLOCKS", blocks)
    sizes = {"a": 30, "b": 20_000, "c": 11, "d": 1_900, "e": 45, "f": 3}
    rows = [(n, "word " * min(100, size - at), s) for s, size in sizes.items()
            for n, at in enumerate(range(0, size, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    written = written_rows(measured(docs), "test")
    placed, mix = mix_sources(written)
    taken = {r.source: r.words for r in mix.join(written, "uid").groupBy("source").agg({"words": "sum"})
             .toDF("source", "words").collect()}
    target = {r.source: r.target for r in placed.join(written, "uid").select("source", "target").distinct().collect()}
    assert taken == {s: round(t) for s, t in target.items()}


def test_parts_of_a_round_join_without_gaps(docs):
    _, mix = mix_sources(written_rows(measured(docs), "test"))
    parts = defaultdict(list)
    for r in mix.collect():
        parts[r.uid, r["round"]].append((r.from_word, r.from_word + r.words))
    for p in parts.values():
        p.sort()
        assert all(a[1] == b[0] for a, b in zip(p, p[1:]))


def test_empty_table(no_docs):
    sizes, mix = mix_sources(written_rows(measured(no_docs), "test"))
    assert sizes.count() == mix.count() == 0
