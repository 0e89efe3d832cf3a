from __future__ import annotations

import random

from feedstar.llm.decontamination import WORDS, Block, common_subsequence, passage_sums, with_leaks, word_bits


def words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(n)]


def test_planted_items_are_found_and_nothing_else(spark):
    """Made-up items, planted whole, in capitals and with every fifth word changed."""
    draw = random.Random(4)
    common = words(draw, 30)
    text = lambda n: [draw.choice(common) if draw.random() < .5 else w for w in words(draw, n)]
    items = {n: text(draw.choice([12, 30, 60, 200])) for n in range(20)}
    rows, planted = [], set()
    for doc in range(200):
        body = text(draw.randint(0, 400))
        if doc % 4 == 0:
            item = draw.randrange(20)
            leak = [w if doc % 3 or k % 5 else "other" for k, w in enumerate(items[item])]
            at = draw.randint(0, len(body))
            body[at:at] = [w.upper() for w in leak] if doc % 8 else leak
            planted.add((doc, item))
        rows.append((doc, " ".join(body), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (None, " ".join(items[3]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(3)
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(50, None), (51, "?!")],
                                  "item_id long, text string")
    found = with_leaks(docs, bench).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == planted | {(None, 3)}


def made_up_block(items):
    vocabulary = {w: n for n, w in enumerate(sorted({w for item in items for w in item}), 1)}
    return Block(list(range(len(items))), items, [set(item[-3:]) for item in items], vocabulary)


def test_candidates_do_not_depend_on_the_number_of_documents():
    """Made-up items, 60% of whose words stand in ordinary text."""
    draw = random.Random(6)
    common = words(draw, 400)
    items = [[draw.choice(common) if draw.random() < .5 else w for w in words(draw, 40)] for _ in range(50)]
    texts = []
    for item in items:
        body = [draw.choice(common) if draw.random() < .4 else w for w in words(draw, 150)]
        kept = set(draw.sample(range(40), 24))
        texts.append(body[:70] + [w if n in kept else "other" for n, w in enumerate(item)] + body[70:])
    sums = passage_sums(made_up_block(items), [[" ".join(t) for t in texts]])
    found = []
    for times in (1, 1_000, 1_000_000):
        block = made_up_block(items)
        block.fit(sums[0, 0] * times, sums[:, 0] * times, sums[:, 1:])
        found.append({(text, item) for text, _, item, _ in block.candidates(texts)})
    assert found[0] == found[1] == found[2] >= {(n, n) for n in range(50)}


def test_many_short_items_are_all_found(spark):
    """Made-up: 580 items of 12 words in one block, each copied into a document; compared with a search of all pairs."""
    draw = random.Random(7)
    common = words(draw, 2_000)
    items = [draw.choices(common, k=12) for _ in range(580)]
    docs = []
    for item in items:
        body = draw.choices(common, k=100)
        at = draw.randint(0, 100)
        docs.append(" ".join(body[:at] + item + body[at:]))
    bits = [word_bits(item) for item in items]
    expected = {(d, i) for d, text in enumerate(docs) for i in range(580)
                if common_subsequence(bits[i], 12, WORDS.findall(text)) >= .8 * 12}
    found = with_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                       spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} >= expected >= {(n, n) for n in range(580)}


def test_no_benchmark_and_no_documents(spark, docs, no_docs, corpus_rows):
    none = spark.createDataFrame([], "item_id long, text string")
    assert with_leaks(docs, none).where("size(leaks) = 0").count() == len(corpus_rows)
    assert with_leaks(no_docs, spark.createDataFrame([(1, "some words")], "item_id long, text string")).count() == 0


def test_common_subsequence_matches_the_table_method():
    draw = random.Random(2)
    for _ in range(200):
        a, b = draw.choices("abcd", k=draw.randint(1, 12)), draw.choices("abcde", k=draw.randint(0, 15))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(word_bits(a), len(a), b) == best[-1][-1]
