"""Aligns the token ids that two tokenizers give the same texts.

Where a token of each tokenizer ends at the same byte, the text can be cut: the
tokens between two cuts form a group, and its last tokens are linked.  How often
two ids are linked in the whole corpus tells which id of one vocabulary stands
for an id of the other.

Most groups hold one token of each with the same bytes.  Which ids these are is
known from the vocabularies, so such links are counted in one vector per task.
Only the links of other groups are shuffled, added up per document first.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedstar.llm.tables import attach, read_table, text_or_empty
from feedstar.llm.vocabularies import Vocabulary, byte_level, same_bytes, word_pieces
from feedstar.session import materialize

#: Bytes that are aligned at a time, to bound a task's memory.
BYTES_AT_ONCE = 1 << 20


class Aligner:
    """Aligns some texts at a time for one pair of vocabularies."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.lengths = [np.array([len(token) for token in v.bytes_of], np.int64) for v in (a, b)]
        # The decimal ids with what follows them: within a group, at its end, and at the end of the text.
        spelled = [f"{n}{after}".encode() for v, marks in ((a, ",|"), (b, ",;")) for after in marks
                   for n in range(len(v.bytes_of))] + [str(n).encode() for n in range(len(b.bytes_of))]
        self.spelled = np.array(spelled, object)

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both; none if either doesn't spell the text, with a space before it."""
        if not text:
            return [], []
        ids, whole = (self.a.encode(" " + text), self.b.encode(text)), b" " + text.encode()
        spelled = all(b"".join(v.bytes_of[found].tolist()) == whole for v, found in zip((self.a, self.b), ids))
        return ids if spelled else ([], [])

    def align(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per text the numbers of tokens and groups and the groups' hash; then every link as text, id and id."""
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(ids[k]) for ids in found], np.int64) for k in (0, 1))
        a, b = (np.fromiter((i for ids in found for i in ids[k]), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
        # Both spell the same bytes, so ends can be compared across all texts.
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a = np.flatnonzero(np.isin(end_a, end_b, assume_unique=True))
        last_b = np.flatnonzero(np.isin(end_b, end_a, assume_unique=True))
        upto_a = np.cumsum(n_a)
        groups = np.diff(np.searchsorted(last_a, upto_a), prepend=0)

        # Each token's place in the written groups: a group's tokens of a, then those of b.
        code_a, code_b = a.copy(), b + 2 * len(self.a.bytes_of)
        code_a[last_a] += len(self.a.bytes_of)
        code_b[last_b] += len(self.b.bytes_of)
        code_b[np.cumsum(n_b)[n_b > 0] - 1] += len(self.b.bytes_of)
        written = np.empty(len(a) + len(b), np.int64)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = code_a
        written[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = code_b
        ends = np.cumsum(n_a + n_b)
        hashes = [hashlib.sha256(b"".join(self.spelled[written[end - n:end]].tolist())).hexdigest() if n else ""
                  for end, n in zip(ends.tolist(), (n_a + n_b).tolist())]
        return n_a, n_b, groups, hashes, np.repeat(np.arange(len(texts)), groups), a[last_a], b[last_b]


def _lists(owners: np.ndarray, texts: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per text of the values it owns; ``owners`` ascends."""
    starts = np.searchsorted(owners, np.arange(texts + 1))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))


def _list_sums(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Per list the sum of its ``values``, which are those of all lists in a row."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return sums[ends] - sums[np.concatenate([[0], ends[:-1]]).astype(np.int64)]


def _runs(texts: list[str]):
    """Ranges of texts to align together."""
    first = size = 0
    for n, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or n == len(texts) - 1:
            yield first, n + 1
            first, size = n + 1, 0


def aligned_documents(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id",
                      text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE vocabulary (``file_a``) with a word-piece model (``file_b``) over all texts.

    Returns two tables.  Documents: the id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose ids are linked as often as
    any with this id of b), ``count_sum`` (over the links, how often their ids are
    linked in all) and ``groups_sha256`` (of the groups, written as
    ``a1,a2|b1;a3|b2``).  Pairs: ``a``, ``b`` and ``links``, for ids that are linked.

    A text that is NULL, empty or not spelled by both vocabularies has no tokens,
    zeros, and an empty hash.  Repeated rows are separate documents.  The files
    are read by the tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("uid"), F.col(id_col).alias("_id"),
                       text_or_empty(text_col).alias("_text"))
    kind = rows.schema["_id"].dataType
    a, b = byte_level(file_a), word_pieces(file_b)
    same, size_a, size_b = same_bytes(a, b), len(a.bytes_of), len(b.bytes_of)
    figures = f"uid long, _id {kind.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string"
    names = ["uid", "_id", "n_a", "n_b", "n_groups", "groups_sha256", "same", "same_links", "pairs", "pair_links"]

    def align(batches):
        aligner = Aligner(byte_level(file_a), word_pieces(file_b))
        totals = np.zeros(size_a, np.int64)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for first, end in _runs(texts):
                n_a, n_b, groups, hashes, owner, id_a, id_b = aligner.align(texts[first:end])
                links, times = np.unique((owner * size_a + id_a) * size_b + id_b, return_counts=True)
                owner, pair = np.divmod(links, size_a * size_b)
                is_same = same[pair // size_b] == pair % size_b
                known, other = np.flatnonzero(is_same), np.flatnonzero(~is_same)
                np.add.at(totals, pair[known] // size_b, times[known])
                part = batch.slice(first, end - first)
                lists = [_lists(owner[chosen], end - first, values[chosen], kind) for chosen, values, kind in
                         [(known, pair // size_b, pa.int32()), (known, times, pa.int64()),
                          (other, pair, pa.int64()), (other, times, pa.int64())]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n_a), pa.array(n_b), pa.array(groups),
                     pa.array(hashes, pa.string()), *lists], names)
        # The last row of a task has no document and the task's vector of known links.
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, to_arrow_type(kind)), *[pa.nulls(1, pa.int64())] * 3,
             pa.nulls(1, pa.string()), pa.array([seen], pa.list_(pa.int32())),
             pa.array([totals[seen]], pa.list_(pa.int64())), *[pa.nulls(1, pa.list_(pa.int64()))] * 2], names)

    links = "same array<int>, same_links array<long>, pairs array<long>, pair_links array<long>"
    parts = materialize(rows.mapInArrow(align, f"{figures}, {links}"), "aligned-documents")

    # At most one row per id of a.
    known = (parts.where("uid is null").select(F.explode(F.arrays_zip("same", "same_links")).alias("s"))
             .groupBy(F.col("s.same").alias("a")).agg(F.sum("s.same_links").alias("n")).toArrow())
    counts = np.zeros(size_a, np.int64)
    counts[known["a"].to_numpy()] = known["n"].to_numpy()
    unusual = (parts.where("uid is not null").select("uid", F.explode(F.arrays_zip("pairs", "pair_links")).alias("p"))
               .select("uid", F.col("p.pairs").alias("pair"), F.col("p.pair_links").alias("times")))
    pairs = materialize(unusual.groupBy("pair").agg(F.sum("times").alias("links"), F.count("*").alias("documents")),
                        "token-pairs")
    # At most one row per id of b.
    top = pairs.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("links").alias("n")).toArrow()
    most = np.zeros(size_b, np.int64)
    most[top["b"].to_numpy()] = top["n"].to_numpy()
    np.maximum.at(most, same[same >= 0], counts[same >= 0])
    is_best = (same >= 0) & (counts == most[same])

    best = spark.createDataFrame(pa.table({"_b": np.arange(size_b), "_most": most}))
    rated = materialize(pairs.join(F.broadcast(best), F.col("pair") % size_b == F.col("_b"))
                        .select("pair", "links", "documents", (F.col("links") == F.col("_most")).alias("best")), "token-pairs")
    others = (attach(unusual, rated, "pair", "documents").groupBy("uid")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                   F.sum(F.col("times") * F.col("links")).alias("_sum")))

    def known_sums(batches):
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_links"))
            lists = batch.column("same")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(_list_sums(lists, times * is_best[ids])),
                 pa.array(_list_sums(lists, times * counts[ids]))], [*names[:6], "n_best", "count_sum"])

    documents = (parts.where("uid is not null").select(*names[:8])
                 .mapInArrow(known_sums, f"{figures}, n_best long, count_sum long")
                 .join(others, "uid", "left"))
    added = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
    linked = np.flatnonzero(counts)
    usual = spark.createDataFrame(pa.table({"a": linked, "b": same[linked], "links": counts[linked]}))
    linked_ids = F.floor(F.col("pair") / size_b).alias("a"), (F.col("pair") % size_b).alias("b")
    return (documents.select(F.col("_id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                             added("n_best", "_best"), added("count_sum", "_sum"), "groups_sha256"),
            usual.unionByName(pairs.select(*linked_ids, "links")))


def default_vocabularies() -> tuple[str, str]:
    """A byte-level and a word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the two vocabularies align in each document."""
    return aligned_documents(read_table(spark, folder, "documents"), *default_vocabularies())[0]
