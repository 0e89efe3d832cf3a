"""Language-model scores of a corpus: context-tree weighting, beside a smoothed word model.

The first passes over the texts count their words, and all their bytes with
the seven before each (*windows*).  The word model is built from the one table
and the context tree from the other.  The last pass looks up the most frequent
words and windows where the texts lie and sends only the others through joins.
Those are all rarer than any that is looked up, so the joins have no hot key.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedstar.llm import context_tree
from feedstar.llm.context_tree import END
from feedstar.llm.tables import read_table, text_or_empty
from feedstar.session import materialize

#: Words and windows whose scores are sent to all tasks.  Their number changes the cost, never a result.
FREQUENT_WORDS = 65_536
FREQUENT_WINDOWS = 1 << 23
#: Distinct words, and windows, that a task counts before it passes them on.
WORDS_AT_ONCE = 400_000
WINDOWS_AT_ONCE = 1 << 22
#: Bytes of text whose windows are merged in one group.
GROUP_BYTES = 1 << 24


def count_words(texts: DataFrame) -> DataFrame:
    """One row per distinct token of ``_text``: its ``bytes``, their hash ``word``, ``train`` and ``n`` (all) counts."""
    def count(batches):
        taught, others = Counter(), Counter()

        def counted():
            words = list(taught.keys() | others.keys())
            train = np.fromiter((taught[w] for w in words), np.int64, len(words))
            every = train + np.fromiter((others[w] for w in words), np.int64, len(words))
            taught.clear()
            others.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(train), pa.array(every)],
                                              ["bytes", "train", "n"])

        for batch in batches:
            for text, held_out in zip(batch.column("_text"), batch.column("held_out").to_pylist()):
                counts = others if held_out else taught
                counts.update(text.as_py().lower().split())
                counts[END] += 1
                if len(taught) + len(others) > WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    return (texts.select("_text", "held_out").mapInArrow(count, "bytes binary, train long, n long")
            .groupBy("bytes").agg(F.sum("train").alias("train"), F.sum("n").alias("n"))
            .withColumn("word", F.xxhash64("bytes")))


def coded(text: bytes) -> bytes:
    """A text as the context tree codes it: lower-case words, a space after each, and the end."""
    return b" ".join([*text.lower().split(), END])


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct number of the sorted ``keys`` begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _merged(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys`` in order, with the sums of their ``counts``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    return [keys[first], *[np.add.reduceat(c[order], first, dtype=np.int64) if len(keys) else c for c in counts]]


def _packed(values: np.ndarray) -> bytes:
    """Sorted or small numbers, compressed byte by byte: the high bytes hardly change."""
    return pa.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, length: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, length * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).view(kind).ravel()


PACKED = "size long, windows binary, train binary, n binary"


def packed_rows(groups: np.ndarray, keys: np.ndarray, train: np.ndarray, n: np.ndarray, name: str) -> pa.Table:
    """One row per run of equal ``groups``, with its windows and their counts in compressed arrays."""
    first = _firsts(groups)
    runs = [slice(a, b) for a, b in zip(first, np.append(first[1:], len(groups)))]
    return pa.table({name: pa.array(groups[first].astype(np.int64)),
                     "size": pa.array([run.stop - run.start for run in runs], pa.int64()),
                     **{column: pa.array([_packed(values[run]) for run in runs], pa.binary())
                        for column, values in (("windows", keys), ("train", train), ("n", n))}})


def unpacked_rows(rows: pa.Table) -> list[np.ndarray]:
    """The windows of ``rows`` with their ``train`` and ``n`` counts."""
    sizes = rows["size"].to_pylist()
    return [np.concatenate([_unpacked(packed, size, kind) for packed, size in zip(rows[name].to_pylist(), sizes)])
            for name, kind in (("windows", np.uint64), ("train", np.int64), ("n", np.int64))]


def count_windows(texts: DataFrame, groups: int) -> DataFrame:
    """The distinct windows of ``_text`` with their ``train`` and ``n`` (all) counts, packed by their two nearest bytes.

    Tasks count their own texts first.  ``groups`` tasks merge those counts, each
    for a share of all windows, so that a frequent pair of bytes is no hot key.
    """
    def count(batches):
        waiting, found = {True: [], False: []}, []

        def settle():
            for held_out, parts in waiting.items():
                if parts:
                    keys = np.concatenate(parts)
                    parts.clear()
                    keys.sort()
                    first = _firsts(keys)
                    n = np.diff(first, append=len(keys)).astype(np.int32)
                    found.append((keys[first], n * (not held_out), n))

        def counted():
            columns = [np.concatenate(c) for c in zip(*found)]
            found.clear()
            columns = _merged(*columns)
            group = (columns[0] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            return packed_rows(group[order], *[c[order] for c in columns], "part").to_batches()

        for batch in batches:
            held = batch.column("held_out").to_pylist()
            for held_out in waiting:
                whole = (coded(text.as_py()) for text, h in zip(batch.column("_text"), held) if h == held_out)
                for keys, _ in context_tree.windows(whole):
                    waiting[held_out].append(keys)
                    if sum(map(len, waiting[True])) + sum(map(len, waiting[False])) > WINDOWS_AT_ONCE:
                        settle()
                        if sum(len(k) for k, *_ in found) > WINDOWS_AT_ONCE:
                            yield from counted()
        settle()
        if found:
            yield from counted()

    def merge(group: pa.Table) -> pa.Table:
        keys, train, n = _merged(*unpacked_rows(group))
        return packed_rows(keys >> np.uint64(64 - 8 * context_tree.ROOT), keys, train, n, "root")

    return (texts.select("_text", "held_out").mapInArrow(count, f"part long, {PACKED}")
            .groupBy("part").applyInArrow(merge, f"root long, {PACKED}"))


def window_log10(windows: DataFrame, groups: int) -> DataFrame:
    """The context tree's log10 probability of each window's byte, and the window's count ``n``, from ``count_windows``.

    Subtrees are evaluated in some ``groups`` tasks, each of them whole.
    """
    def gather(group: pa.Table) -> pa.Table:
        """All windows of some subtrees in one row, and what the tree above needs of them."""
        keys, train, n = _merged(*unpacked_rows(group))
        _, roots = context_tree.subtrees(keys, train, mix=False)
        whole = packed_rows(np.zeros(len(keys)), keys, train, n, "group").drop(["group"])
        return pa.concat_tables([whole, pa.table(dict(zip(("decision", "zeros", "ones", "weighted"), roots)))],
                                promote_options="default")

    tree = materialize(windows.groupBy(F.pmod(F.xxhash64("root"), F.lit(groups))).applyInArrow(
        gather, f"{PACKED}, decision long, zeros double, ones double, weighted double"), "context-tree")
    # At most 256 * 255 rows, whatever the corpus.
    above = (tree.where("size is null").groupBy("decision")
             .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toArrow())
    top = context_tree.Top(*[above[c].to_numpy() for c in ("decision", "zeros", "ones", "weighted")])

    def evaluate(batches):
        for batch in batches:
            for row in range(len(batch)):
                keys, train, n = unpacked_rows(pa.table(batch.slice(row, 1)))
                chances, _ = context_tree.subtrees(keys, train)
                yield from pa.table({"window": keys.view(np.int64), "n": n, "log": top.log10(keys, chances).astype(np.float32)}
                                    ).to_batches(max_chunksize=100_000)

    return materialize(tree.where("size is not null").select("size", "windows", "train", "n")
                       .mapInArrow(evaluate, "window long, n long, log float"), "window-scores")


def least_frequent(table: DataFrame, size: int) -> int:
    """The smallest count ``n`` such that at most ``size`` rows of ``table`` have it or a larger one."""
    counts = table.groupBy("n").agg(F.count("*").alias("rows")).toArrow().sort_by([("n", "descending")])
    kept = int(np.searchsorted(np.cumsum(counts["rows"].to_numpy()), size, side="right"))
    return counts["n"][kept - 1].as_py() if kept else np.iinfo(np.int64).max


def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    mixed = (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class Lookup:
    """Finds the values of many numbers at once.

    Each of the distinct ``keys`` has a slot.  Where several share one, the
    last stays and the others go to a further table.  The tables are built on
    first use, so that only compressed numbers are sent to the tasks.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.size, self.kind, self.tables = len(keys), values.dtype, None
        self.packed = _packed(keys[order]), _packed(values[order])

    def _build(self) -> None:
        keys, values = (_unpacked(p, self.size, kind) for p, kind in zip(self.packed, (np.uint64, self.kind)))
        self.tables = []
        while len(keys):
            bits = max(len(keys).bit_length(), 4)
            slot = _slots(keys, len(self.tables), bits)
            # An empty slot holds a key that belongs elsewhere, so nothing is found there.
            taken, held = np.full(1 << bits, keys[0]), np.zeros(1 << bits, values.dtype)
            taken[slot] = keys
            stays = taken[slot] == keys
            held[slot[stays]] = values[stays]
            self.tables.append((bits, taken, held))
            keys, values = keys[~stays], values[~stays]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each of ``keys``, or NaN."""
        if self.tables is None:
            self._build()
        out, left = np.full(len(keys), np.nan), np.arange(len(keys))
        for level, (bits, taken, held) in enumerate(self.tables):
            slot = _slots(keys, level, bits)
            hit = taken[slot] == keys
            out[left[hit]] = held[slot[hit]]
            left, keys = left[~hit], keys[~hit]
        return out


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Documents for which ``held_out`` is true are scored but teach nothing.
    Texts are scored whole, in lower case (A-Z), as words and one end token;
    which white space parts the words doesn't count.  ``score`` is the context
    tree's log10 probability of the text, and ``bits_per_byte`` its code length
    over the bytes of all words, a space after each and the end.
    ``base_score`` is that of a unigram word model with one added to each count.
    A NULL text is empty.  Repeated rows are separate documents.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("uid"), F.col(id_col).alias("_id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        text_or_empty(text_col).cast("binary").alias("_text"))
    words = materialize(count_words(texts), "words")
    sums = words.agg(F.sum("train"), F.count_if(F.col("train") > 0),
                     F.sum(F.col("n") * (F.length("bytes") + 1))).first()
    train_tokens, distinct, n_bytes = sums[0] or 0, sums[1], sums[2] or 0
    groups = 1 + n_bytes // GROUP_BYTES
    windows = window_log10(count_windows(texts, groups), 16 + 4 * groups)
    least = least_frequent(windows, FREQUENT_WINDOWS)
    often = windows.where(F.col("n") >= least).select("window", "log").toArrow()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "train").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast((
        top["word"].to_numpy().view(np.uint64), top["train"].to_numpy(),
        Lookup(often["window"].to_numpy().view(np.uint64), often["log"].to_numpy())))
    del often
    kind = texts.schema["_id"].dataType.simpleString()

    def scored(batches):
        """Per text its tokens and what the frequent words and windows add to its scores; per other one a row of its own."""
        ids, train, logs = frequent.value
        place = dict(zip(ids.tolist(), range(len(ids))))
        base = np.log10(train + 1.0)

        def others(batch, owner, n, name, values):
            columns = {"uid": batch.column("uid").take(pa.array(owner)), "n": pa.array(n, pa.int64()),
                       name: pa.array(values.view(np.int64))}
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(owner), f.type)) for f in fields(batch)],
                                              names)

        def fields(batch):
            return [pa.field("uid", pa.int64()), pa.field("_id", batch.column("_id").type),
                    pa.field("held_out", pa.bool_()), *[pa.field(c, pa.int64()) for c in ("n", "n_bytes", "known")],
                    *[pa.field(c, pa.float64()) for c in ("base", "log")],
                    *[pa.field(c, pa.int64()) for c in ("word", "window")]]

        for batch in batches:
            rows, found, times, whole = [], [], [], []
            for text in batch.column("_text"):
                whole.append(coded(text.as_py()))
                counts = Counter(whole[-1].split())
                rows.append(len(counts))
                found.extend(xxh64_intdigest(w, 42) for w in counts)
                times.extend(counts.values())
            owner, n = np.repeat(np.arange(len(rows)), rows), np.array(times, np.int64)
            at = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
            near = at >= 0
            of, k, m = owner[near], at[near], n[near]

            def per_text(values, owners=of):
                return np.bincount(owners, values, len(rows))

            log, rare_windows = np.zeros(len(rows)), []
            for keys, text in context_tree.windows(whole):
                each = logs.find(keys)
                rare = np.isnan(each)
                log += per_text(np.where(rare, 0, each), text)
                rare_windows.append((text[rare], keys[rare]))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["uid", "_id", "held_out"]).columns, pa.array(per_text(n, owner).astype(np.int64)),
                 pa.array([len(text) for text in whole], pa.int64()),
                 pa.array(per_text(m * (train[k] > 0)).astype(np.int64)), pa.array(per_text(m * base[k])),
                 pa.array(log), *[pa.nulls(len(rows), pa.int64())] * 2], names)
            yield others(batch, owner[~near], n[~near], "word", np.array(found, np.uint64)[~near])
            if rare_windows:
                text, keys = map(np.concatenate, zip(*rare_windows))
                yield others(batch, text, np.ones(len(text), np.int64), "window", keys)

    schema = (f"uid long, _id {kind}, held_out boolean, n long, n_bytes long, known long, base double, log double, "
              "word long, window long")
    names = ["uid", "_id", "held_out", "n", "n_bytes", "known", "base", "log", "word", "window"]
    parts = materialize(texts.mapInArrow(scored, schema), "scored-texts")
    zero = F.lit(0.0)
    rare_words = (parts.where("word is not null").select("uid", "word", "n").join(words.select("word", "train"), "word")
                  .select("uid", (F.col("n") * F.log10(F.col("train") + 1)).alias("base"), zero.alias("log"),
                          F.when(F.col("train") > 0, F.col("n")).otherwise(0).alias("known")))
    rare_windows = (parts.where("window is not null").select("uid", "window")
                    .join(windows.where(F.col("n") < least).select("window", "log"), "window")
                    .select("uid", zero.alias("base"), "log", F.lit(0).cast("long").alias("known")))
    others = (rare_words.unionByName(rare_windows).groupBy("uid")
              .agg(*[F.sum(c).alias(f"more_{c}") for c in ("base", "log", "known")]))
    score = F.col("log") + F.coalesce("more_log", zero)
    return parts.where("word is null and window is null").drop("word", "window").join(others, "uid", "left").select(
        F.col("_id").alias(id_col), "held_out", F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)
         - F.col("n") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven, chosen by its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out)
