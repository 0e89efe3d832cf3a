from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from feedstar.llm.components import connected_components
from feedstar.llm.simhash import _linked_within, anchored, links_per_anchor, near_duplicates, simhash_documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints: list[int], bits: int) -> dict[int, int]:
    """The smallest fingerprint reachable from each."""
    out = {}
    for p in sorted(prints):
        if p not in out:
            todo = [p]
            while todo:
                x = todo.pop()
                out[x] = p
                todo += [y for y in prints if y not in out and (x ^ y).bit_count() <= bits and not out.update({y: p})]
    return out


def test_groups_match_all_pairs(spark, folder, corpus_rows):
    prints = {(d, t): plain_fingerprint(t) for d, t, *_ in corpus_rows}
    label = components_by_hand(list(set(prints.values())), 2)
    smallest = {}
    for (d, _), p in prints.items():
        if d is not None:
            smallest[label[p]] = min(d, smallest.get(label[p], d))
    rows = simhash_documents(spark, folder).collect()
    expected = sorted((str(d), f"{prints[d, t]:016x}", smallest.get(label[prints[d, t]])) for d, t, *_ in corpus_rows)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in rows) == sorted(expected, key=str) or \
        {(str(r.doc_id), r.fingerprint, r.component_id) for r in rows} == set(expected)
    assert len(rows) == len(corpus_rows)


def test_anchors_find_every_close_pair(spark):
    """Random fingerprints with chains of neighbours up to two bits away, the 64th bit among them."""
    draw = random.Random(1)
    prints = set()
    for _ in range(60):
        p = draw.getrandbits(64)
        for _ in range(draw.randint(1, 8)):
            prints.add(p)
            for bit in draw.sample(range(64), draw.randint(1, 3)) + [63] * (draw.random() < 0.3):
                p ^= 1 << bit
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = {r.node: r.label for r in connected_components(links_per_anchor(anchored(table, 2), 2)).collect()}
    by_hand = components_by_hand(list(prints), 2)
    groups = lambda labels: {frozenset(k for k in labels if labels[k] == v) for v in set(labels.values())}
    assert groups({signed(p): found.get(signed(p), signed(p)) for p in prints}) == groups(
        {signed(p): c for p, c in by_hand.items()})


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id * 7 % 301 as a", "(id + 1) * 7 % 301 as b")
    assert {r.label for r in connected_components(chain).collect()} == {0}


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0
    import numpy as np
    assert _linked_within(np.zeros(0, np.uint64), 2) == []
