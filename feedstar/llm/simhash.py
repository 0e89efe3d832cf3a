"""SimHash near-deduplication with the words of a covering code as anchors.

Anchors are the words of the 63-bit Hamming code, each with either value of the
64th bit: every fingerprint lies within one bit of an anchor.  Two fingerprints
at most ``max_bits`` apart have a midpoint within half of that of both, and the
midpoint's anchor is one bit further at most.  So each fingerprint is copied to
every anchor within the covering radius plus its half of the threshold, and
fingerprints are compared per anchor.  With two bits that is about 33 copies,
and an anchor can hold no more than 2,081 different fingerprints.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedstar.llm.components import connected_components
from feedstar.llm.tables import attach, read_table, salted_join, text_or_empty, written_rows
from feedstar.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
COVERING_RADIUS = 1
#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _error_patterns(radius: int) -> dict[int, np.ndarray]:
    """Bit patterns of at most ``radius`` ones, by syndrome: XOR with one of them gives an anchor."""
    found: dict[int, list[int]] = {}
    for ones in range(radius + 1):
        for bits in combinations(range(64), ones):
            syndrome = mask = 0
            for bit in bits:
                syndrome ^= bit + 1 if bit < 63 else 0
                mask |= 1 << bit
            found.setdefault(syndrome, []).append(mask)
    return {s: np.array(masks, np.uint64) for s, masks in found.items()}


def _syndromes(prints: np.ndarray) -> np.ndarray:
    out = np.zeros(len(prints), np.int64)
    for bit in range(63):
        out ^= ((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * (bit + 1)
    return out


def anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``print`` beside every ``anchor`` it is copied to."""
    radius = COVERING_RADIUS + (max_bits + 1) // 2

    def copies(batches):
        patterns = _error_patterns(radius)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            syndromes = _syndromes(values)
            for s in np.unique(syndromes):
                own = values[syndromes == s]
                anchors = own[:, None] ^ patterns[int(s)][None, :]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.ravel().view(np.int64)),
                     pa.array(np.repeat(own, anchors.shape[1]).view(np.int64))], ["anchor", "print"])

    return prints.select("print").mapInArrow(copies, "anchor long, print long")


def _linked_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by steps of at most ``max_bits`` among ``prints``."""
    links, left = [], prints
    while len(left):
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            near = np.bitwise_count(left ^ edge[0]) <= max_bits
            links += [(int(edge[0]), int(x)) for x in left[near]]
            edge, left = np.concatenate([edge[1:], left[near]]), left[~near]
    return links


def links_per_anchor(copies: DataFrame, max_bits: int) -> DataFrame:
    groups = (copies.groupBy("anchor").agg(F.collect_list("print").alias("prints"))
              .where(F.size("prints") > 1).select("prints"))

    def compare(batches):
        for batch in batches:
            column = batch.column(0)
            values, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(
                column.value_lengths().to_numpy(zero_copy_only=False))
            found = {link for a, b in zip([0, *ends[:-1]], ends) for link in _linked_within(values[a:b], max_bits)}
            pairs = np.array(list(found), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links (NULL only if no document there has an id).  A NULL or blank text has
    fingerprint zero, which links like any other.
    """
    texts = docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).cast("binary").alias("_text"))
    ids = texts.schema["_id"].dataType.simpleString()

    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["_id", "print"])

    rows = written_rows(texts.mapInArrow(hashed, f"_id {ids}, print long"), "simhash")
    prints = materialize(rows.groupBy("print").agg(F.count("*").alias("n"), F.min("_id").alias("first")), "prints")
    labels = connected_components(links_per_anchor(anchored(prints, max_bits), max_bits))
    named = materialize(prints.join(labels, F.col("print") == F.col("node"), "left")
                        .select("print", "n", "first", F.coalesce("label", "print").alias("label")), "named")
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = materialize(salted_join(named, smallest, "label", "print").select("print", "n", "component_id"), "groups")
    return attach(rows, groups, "print", "n").select(
        F.col("_id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint as 16 hex digits and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
