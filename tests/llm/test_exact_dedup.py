from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from feedstar.llm.exact_dedup import deduplicate_documents, exact_duplicates


def bare(text):
    return re.sub("[ \t-\r]", "", text or "")


def test_groups_match_a_plain_grouping(spark, folder, corpus_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus_rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id))
    expected = Counter((d, min(groups[bare(t)])[2], len(groups[bare(t)]), hashlib.sha256(bare(t).encode()).hexdigest())
                       for d, t, *_ in corpus_rows)
    found = deduplicate_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).count() == 0
