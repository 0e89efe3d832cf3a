from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from feedstar.llm.sharding import Shard, even_tree, grown, shard_documents, with_shard


def test_slots_are_gapless_and_sizes_right(spark, folder, corpus_rows):
    rows = shard_documents(spark, folder).collect()
    assert len(rows) == len(corpus_rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {d: (t or "").encode() for d, t, *_ in corpus_rows}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id])) for r in rows)


def test_a_new_shard_only_takes_its_share(spark):
    tree = even_tree(2, 3, 4)
    rows = with_shard(with_shard(spark.range(50_000), F.col("id"), tree), F.col("id"), grown(tree), "later")
    counts = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert set(counts) == set(range(24)) and all(abs(n - 50_000 / 24) < 250 for n in counts.values())
    moved = rows.where("shard <> later")
    assert moved.where("later <> 24").isEmpty()
    assert abs(moved.count() - 50_000 / 25) < 250


def test_weights_change_only_their_subtrees(spark):
    """A heavier shard takes rows into its region; regions and racks elsewhere exchange none."""
    tree = even_tree(3, 2, 2)
    heavier = [Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = with_shard(with_shard(spark.range(20_000), F.col("id"), tree), F.col("id"), heavier, "later")
    moved = rows.where("shard <> later")
    assert moved.count() > 0 and moved.where("later >= 4").isEmpty()
    share = rows.where("later = 0").count() / 20_000
    assert abs(share - 3 / 14) < 0.02
