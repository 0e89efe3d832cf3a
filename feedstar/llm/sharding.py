"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard.  At each level every child
draws a number from the document's key and its own name, scaled by its weight,
and the smallest draw wins.  A child's draws do not depend on its siblings, so
a change of weights moves documents only into or out of the subtrees whose
weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.tables import number_within, read_table, written_rows


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards numbered from 0, all of weight 1, in equal regions of equal racks."""
    return [Shard(f"region{r}", f"region{r}/rack{k}", (r * racks + k) * shards + s)
            for r in range(regions) for k in range(racks) for s in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that nothing moves between the others."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"region-of-{number}/rack0", number, weight)]


def _winner(key: Column, children: dict[str, float]) -> Column:
    """The child with the smallest exponential draw for its weight."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for name, weight in sorted(children.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.least(*draws)["name"]


def _by_parent(parent: Column, key: Column, tree: dict[str, dict[str, float]]) -> Column:
    out = F.lit(None).cast("string")
    for name, children in tree.items():
        out = F.when(parent == name, _winner(key, children)).otherwise(out)
    return out


def with_shard(docs: DataFrame, key: Column, tree: list[Shard], name: str = "shard") -> DataFrame:
    """``docs`` with the int column ``name``: the shard that ``key`` and the tree's weights decide.

    A NULL key is a key like any other.  Shards need a weight above 0.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight <= 0:
            raise ValueError(f"shard {s.number} has no weight")
        regions[s.region] = regions.get(s.region, 0) + s.weight
        rack = racks.setdefault(s.region, {})
        rack[s.rack] = rack.get(s.rack, 0) + s.weight
        shards.setdefault(s.rack, {})[str(s.number)] = s.weight
    region, rack = f"_{name}_region", f"_{name}_rack"
    return (docs.withColumn(region, _winner(key, regions))
            .withColumn(rack, _by_parent(F.col(region), key, racks))
            .withColumn(name, _by_parent(F.col(rack), key, shards).cast("int"))
            .drop(region, rack))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place: one of 24 shards and a gapless slot in it, and its shard were there one more.

    A NULL text has no bytes: size 8 and checksum 0.
    """
    tree = even_tree(regions=2, racks=3, shards=4)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = with_shard(docs, F.col("doc_id"), tree)
    placed = with_shard(placed, F.col("doc_id"), grown(tree), "grown_shard")
    return number_within(written_rows(placed, "sharding"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
