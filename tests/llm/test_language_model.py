from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from feedstar.llm import context_tree, language_model
from feedstar.llm.language_model import score_documents


def test_word_model_matches_plain_counts(spark, folder, corpus_rows):
    tokens = {(d, t): [*(t or "").encode().lower().split(), None] for d, t, *_ in corpus_rows}
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    counts = Counter(w for d, t, *_ in corpus_rows if not held(d) for w in tokens[d, t])
    total = sum(counts.values())
    expected = []
    for d, t, *_ in corpus_rows:
        words = tokens[d, t]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        expected.append((str(d), held(d), len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(base)))
    found = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
                   for r in score_documents(spark, folder).collect())
    assert found == sorted(expected, key=lambda e: e[:5])


def tree_of(train: Counter, texts: list[bytes]) -> dict[bytes, float]:
    """log10 of the probability of each of ``texts``, evaluated as one subtree per pair of nearest bytes."""
    counts = Counter({t: train[t] for t in texts} | train)
    listed = list(counts)
    seen = Counter()
    for keys, owner in context_tree.windows(listed):
        for key, text in zip(keys.tolist(), owner.tolist()):
            seen[key] += counts[listed[text]]
    parts, above = [], Counter()
    for root in {key >> 48 for key in seen}:
        keys = np.array([k for k in seen if k >> 48 == root], np.uint64)
        chances, rows = context_tree.subtrees(keys, np.array([seen[k] for k in keys.tolist()]))
        parts.append((keys, chances))
        for number, *values in zip(*rows):
            for column, value in enumerate(values):
                above[int(number), column] += value
    at = sorted({number for number, _ in above})
    top = context_tree.Top(np.array(at), *[np.array([above[a, c] for a in at]) for c in range(3)])
    logs = {k: v for keys, chances in parts for k, v in zip(keys.tolist(), top.log10(keys, chances))}
    return {t: sum(logs[k] for keys, _ in context_tree.windows([t]) for k in keys.tolist()) for t in texts}


def test_probabilities_of_a_context_add_up_to_one():
    """All bytes that may follow "ab" at the start of a text: their windows share a context, whatever follows."""
    train = Counter({b"abc": 3, b"abd": 1, b"xab": 2, context_tree.END: 2})
    (start, _), = context_tree.windows([b"ab?"])
    context = start[2] >> np.uint64(8) << np.uint64(8)
    (taught, owner), = context_tree.windows(list(train))
    seen = Counter()
    for key, word in zip(taught.tolist(), owner.tolist()):
        seen[key] += list(train.values())[word]
    for byte in range(256):
        seen[int(context) | byte] += 0
    keys = np.array([k for k in seen if k >> 48 == int(context) >> 48], np.uint64)
    chances, roots = context_tree.subtrees(keys, np.array([seen[k] for k in keys.tolist()]))
    top = context_tree.Top(*roots)
    logs = top.log10(keys, chances)
    assert (10.0 ** logs[keys >> np.uint64(8) == context >> np.uint64(8)]).sum() == pytest.approx(1)


def test_scores_match_a_tree_built_node_by_node():
    """The same mixture, written as a recursion over contexts."""
    train = Counter({b"a banana \xff": 3, b"a bandana band \xff": 1, b"a \xff": 2, b"band \xff": 1, b"\xff": 2})
    texts = [b"a banan band \xff", b"band a \xff", b"banana a \xff", b"zebra \xff", b"\xff"]

    def steps(text):
        data = context_tree.START * 7 + text
        for i in range(7, len(data)):
            for bit in range(8):
                yield data[i - 7:i][::-1], (bit, data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    seen, longer = Counter(), {}
    for text, n in train.items():
        for context, node, bit in steps(text):
            for depth in range(8):
                seen[context[:depth], node, bit] += n
                longer.setdefault((context[:depth], node), set()).add(context[:depth + 1])

    def weighted(context, node):
        a, b = (seen[context, node, bit] for bit in (0, 1))
        own = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == 7:
            return own, 1.0
        both = math.log(.5) + np.logaddexp(own, sum(weighted(c, node)[0] for c in longer.get((context, node), ())))
        return both, math.exp(math.log(.5) + own - both)

    def chance(context, node, bit, depth=0):
        here = context[:depth]
        own = (seen[here, node, bit] + .5) / (seen[here, node, 0] + seen[here, node, 1] + 1)
        if depth == 7 or not (seen[here, node, 0] or seen[here, node, 1]):
            return own
        share = weighted(here, node)[1]
        return share * own + (1 - share) * chance(context, node, bit, depth + 1)

    found = tree_of(train, texts)
    for text in texts:
        assert found[text] == pytest.approx(sum(math.log10(chance(*step)) for step in steps(text))), text


def test_scores_are_those_of_the_words(spark, folder, corpus_rows, monkeypatch):
    """Each text's score is the tree's, whether its windows are looked up or joined."""
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    texts = [(d, b" ".join([*(t or "").encode().lower().split(), context_tree.END])) for d, t, *_ in corpus_rows]
    logs = tree_of(Counter(t for d, t in texts if not held(d)), list({t for _, t in texts}))
    expected = sorted((str(d), logs[t]) for d, t in texts)
    for frequent, windows, at_once in ((100, 1000, 5000), (65_536, 1 << 23, 1 << 23)):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
        monkeypatch.setattr(language_model, "FREQUENT_WINDOWS", windows)
        monkeypatch.setattr(language_model, "WINDOWS_AT_ONCE", at_once)
        monkeypatch.setattr(language_model, "GROUP_BYTES", 10 * at_once)
        rows = score_documents(spark, folder).collect()
        found = sorted((str(r.doc_id), r.score) for r in rows)
        assert [d for d, _ in found] == [d for d, _ in expected]
        assert [s for _, s in found] == pytest.approx([s for _, s in expected])
        assert all(r.bits_per_byte > 0 for r in rows)


def test_order_of_words_counts(spark):
    """The same words score higher in the order that the training texts have."""
    rows = [(n, "one two three four", False) for n in range(20)]
    rows += [(20, "one two three four", True), (21, "four two one three", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r for r in language_model.score_texts(docs, docs.held_out).collect()}
    assert scores[20].base_score == pytest.approx(scores[21].base_score)
    assert scores[20].score > scores[21].score + 1


def test_lookup_finds_all_keys_and_no_others():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    lookup = language_model.Lookup(keys[::2], np.arange(len(keys[::2]), dtype=np.float32))
    found = lookup.find(keys)
    assert found[::2].tolist() == list(range(len(keys[::2])))
    assert np.isnan(found[1::2]).all()


def test_windows_are_the_same_in_runs(monkeypatch):
    words = [b"short", b"along" * 100, b"x", context_tree.END]
    (keys, owner), = context_tree.windows(words)
    monkeypatch.setattr(context_tree, "BYTES_AT_ONCE", 20)
    runs = list(context_tree.windows(words))
    assert len(runs) > 1
    assert np.concatenate([k for k, _ in runs]).tolist() == keys.tolist()
    assert np.concatenate([o for _, o in runs]).tolist() == owner.tolist()


def test_empty_table(no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert score_documents(no_docs.sparkSession, str(tmp_path)).count() == 0
