from __future__ import annotations

import re

from feedstar.llm.licenses import NOTICES, PHRASES, license_spans, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = next(text for text, label in NOTICES.items() if label == "mit")
#: Made-up license lines around the phrases, some broken on purpose.
TEXTS = [
    "Released under the MIT License.", "x under the mit  LICENSE, under the MIT license", "under the old MIT license",
    "cc by nc cc by nc by nc", "Licensed under CC BY-NC 4.0.", "Apache License, Version 2.0", "apache license version 3",
    "ünder the mit license", "under the mit liKense", "", None, "cc by", MIT, MIT.replace("free of charge", "for free"),
    MIT[:60], "All rights reserved. " * 3, "word " * 20_000 + "cc by nc",
]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_phrases_match_a_plain_search(spark, tmp_path):
    rows = [(n, t, "x") for n, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[1], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, label string").write.parquet(f"{tmp_path}/documents.parquet")
    found = scan_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = WORD.findall(lower(TEXTS[1 if r.doc_id is None else r.doc_id]))
        places = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(p)] == p]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places)), r
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert labels[12] == labels[13] == "mit" and labels[14] == "" and labels[15] == "all-rights-reserved"


def test_empty_table(no_docs):
    docs, spans = license_spans(no_docs)
    assert docs.count() == spans.count() == 0
