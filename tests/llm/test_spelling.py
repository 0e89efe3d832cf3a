from __future__ import annotations

import random
from collections import Counter

import pytest

from feedstar.llm import spelling
from feedstar.llm.spelling import letter_runs, near_members, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """All strings that differ from ``word`` by one letter inserted, deleted or replaced."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts: Counter, least_length: int, least_count: int, times: int) -> dict:
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= least_length and n >= least_count}
    letters = "".join(sorted({c for w in words for c in w}))
    near = {w: [v for v in edits(w, letters) if v in words] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= times * n else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def made_up_words(seed: int, lengths: list[int], letters: str, families: int) -> Counter:
    """Made-up words with misspelt variants of theirs, and variants of those."""
    draw = random.Random(seed)
    counts = Counter()
    for _ in range(families):
        word, n = "".join(draw.choices(letters, k=draw.choice(lengths))), draw.choice([3, 50, 900])
        counts[word] += n
        for _ in range(draw.randint(0, 4)):
            variant = draw.choice(sorted(edits(word, letters)))
            counts[variant] += draw.choice([1, 2, n // 10 + 1])
            word = draw.choice([word, variant])
    return counts


@pytest.mark.parametrize("letters, lengths", [("ab", [4, 5, 6]), ("aé𝒳", [3, 7, 8]), ("abcdefgh", [7, 9, 12, 70])])
def test_variants_match_a_search_of_all_edits(spark, monkeypatch, letters, lengths):
    counts = made_up_words(len(letters), lengths, letters, 60)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling_variants(spark.createDataFrame(rows, "word string"), 4, 2, 10).collect()
    assert len({r.word for r in found}) == len(found)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts, 4, 2, 10)


def test_pairs_of_a_large_block_are_found_once(monkeypatch):
    """Several slices of queries and sets of several 64-bit words; a doubled letter can be left out in two places."""
    monkeypatch.setattr(spelling, "SET_WORDS_AT_ONCE", 64)
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("xyz", k=k)) for k in (6, 7) for _ in range(500)})
    pairs = Counter()
    for piece in [(0, 2), (2, 4), (4, 8)]:
        pairs.update(zip(*(column.tolist() for column in near_members(words, 6, piece))))
    place = {w: n for n, w in enumerate(words)}
    want = {(place[w], place[v]) for w in words for v in edits(w, "xyz") if v in place and not len(v) == len(w) == 7}
    assert set(pairs) == want and set(pairs.values()) == {1}


def test_runs_of_letters(spark, docs):
    rows = spark.createDataFrame([(1, "Ärger ÀB-cd'E ΩxY 1a"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(rows).collect()] == ["Ärger", "Àb", "cd", "e", "xy", "a"]
    assert [r.word for r in letter_runs(rows, 3).collect()] == ["Ärger"]


def test_empty_table(no_docs):
    assert spelling_variants(letter_runs(no_docs)).count() == 0


def test_forms_need_a_higher_frequency(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), times=1)
