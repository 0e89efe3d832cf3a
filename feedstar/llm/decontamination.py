"""Benchmark decontamination by latent semantic retrieval.

Benchmark items and document passages are TF-IDF vectors over the items' words.
A randomised decomposition over the passages of all documents gives the main
directions of the latent space; those of the items are added until the space
keeps nearly all of every item.  Every passage of every document is compared
with every item there, and what looks similar is checked word by word: the
longest common subsequence with the item, and for looser matches also whether
the item's answer is present.

Words weigh by the share of documents that hold them, and a passage's length is
that of its words in the items' vocabulary.  So cosines do not depend on how
many documents there are.

Items are taken in blocks of bounded size, each a pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

from feedstar.llm.tables import read_table, text_or_empty
from feedstar.session import materialize

#: Words of a passage; the next one begins half a passage later.
PASSAGE = 64
#: Directions of the latent space that come from the documents' passages.
RANK = 128
#: Least share of every item's squared length that the latent space keeps.
KEPT = 0.95
#: Words held by a smaller share of the documents weigh little more than those held by this share.
RAREST = 0.001
#: Words of the items that are searched together.
BLOCK_WORDS = 16_384
#: Least cosine of a candidate that fills its passage; shorter items need less, as the root of their share of it.
CANDIDATE = 0.3
#: Share of an item's words that a leak holds in order; the lower one needs the answer too.
VERBATIM, PARAPHRASE = 0.8, 0.5
ANSWER = 0.6
#: Half passages and texts handled at a time, to bound a task's memory.
HALVES_AT_ONCE = 512
TEXTS_AT_ONCE = 512
#: Words of the vocabulary whose sums travel in one row.
WORDS_A_ROW = 256

WORDS = re.compile(r"[^\W_]+")
ANSWER_MARK = re.compile(r"(?i)\banswer\s*:|[.!?](?=\s)")


def answer_words(text: str) -> set[str]:
    """The words after the last answer mark, question or sentence end; the last quarter of all words if there is none."""
    ends = [m.end() for m in ANSWER_MARK.finditer(text.rstrip())]
    words = WORDS.findall(text[ends[-1] if ends else 0:].lower())
    return set(words if ends else words[len(words) * 3 // 4:])


def common_subsequence(places: dict[str, int], length: int, words: list[str]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word in the item."""
    full = (1 << length) - 1
    row = full
    for word in words:
        matches = row & places.get(word, 0)
        if matches:
            row = ((row + matches) | (row - matches)) & full
    return length - row.bit_count()


class Halves(NamedTuple):
    """Half passages of some texts.  Each makes a passage with the next one, if ``joined``."""

    text: np.ndarray        # the number of the text
    start: np.ndarray       # the first word in the text
    token: np.ndarray       # the words of all halves
    begin: np.ndarray       # where each half begins in them
    joined: np.ndarray
    whole: int              # passages that begin here; one half more may only complete the last of them

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each passage the sum of its words' rows in ``table``.  Words outside the vocabulary are skipped."""
        known = np.flatnonzero(self.token)
        begin = np.searchsorted(known, self.begin)
        sums = np.zeros((len(begin), table.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(np.append(begin, len(known))))
        if len(filled):
            sums[filled] = np.add.reduceat(table[self.token[known]], begin[filled])
        sums[:-1][self.joined] += sums[1:][self.joined]
        return sums[:self.whole]

    def present(self, size: int) -> np.ndarray:
        """For each passage which of the ``size`` words of the vocabulary it holds."""
        half = np.repeat(np.arange(len(self.begin)), np.diff(np.append(self.begin, len(self.token))))
        held = np.zeros((len(self.begin), size), bool)
        held[half, self.token] = True
        held[:-1][self.joined] |= held[1:][self.joined]
        held[:, 0] = False
        return held[:self.whole]

    def add_up(self, values: np.ndarray, out: np.ndarray) -> None:
        """Add the words of each passage, times its value and a random sign, to one column of ``out``.

        Column and sign follow from the words, so reruns choose the same.
        """
        key = np.add.reduceat(self.token.astype(np.uint64) ** np.uint64(3), self.begin)
        key[:-1][self.joined] += key[1:][self.joined]
        key = (key[:self.whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        column = (key >> np.uint64(1)) % np.uint64(out.shape[1])
        signed = np.where(key & np.uint64(1), values, -values)
        half = np.repeat(np.arange(len(self.begin)), np.diff(np.append(self.begin, len(self.token))))
        known = np.flatnonzero(self.token)
        token, half = self.token[known], half[known]
        own = half < self.whole
        np.add.at(out, (token[own], column[half[own]]), signed[half[own]])
        second = np.append(False, self.joined)[half]      # words that also complete the passage before
        np.add.at(out, (token[second], column[half[second] - 1]), signed[half[second] - 1])


def half_passages(tokens: list[np.ndarray]) -> Iterator[Halves]:
    half = PASSAGE // 2
    lengths = np.array([len(t) for t in tokens], np.int64)
    owner = np.repeat(np.arange(len(tokens)), -(-lengths // half))
    if not len(owner):
        return
    start = (np.arange(len(owner)) - np.searchsorted(owner, owner)) * half
    ids = np.concatenate(tokens)
    at = (np.cumsum(lengths) - lengths)[owner] + start
    for a in range(0, len(owner), HALVES_AT_ONCE):
        b = min(a + HALVES_AT_ONCE + 1, len(owner))       # one more, to complete the last passage
        yield Halves(owner[a:b], start[a:b], ids[at[a]:at[b] if b < len(owner) else len(ids)], at[a:b] - at[a],
                     owner[a + 1:b] == owner[a:b - 1], min(HALVES_AT_ONCE, b - a))


@dataclass
class Block:
    """Benchmark items and the latent space in which documents are searched for them."""

    ids: list
    words: list[list[str]]
    answers: list[set[str]]
    vocabulary: dict[str, int]          # 0 stands for every other word
    idf: np.ndarray | None = None       # per word; 0 for other words
    latent: np.ndarray | None = None    # (words, item passages): what a word adds to the product with each of them
    owners: np.ndarray | None = None    # the item of each item passage
    least: np.ndarray | None = None     # the cosine from which each of them is a candidate
    places: np.ndarray | None = None    # the words of each of them, filled up with 0
    shared: np.ndarray | None = None    # how many of these words a candidate has at least

    def tokens(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """For each text its leaks: (item, first word of the passage, cosine, share of the item in order)."""
        split = [WORDS.findall(t.lower()) for t in texts]
        places = [word_bits(w) for w in self.words]
        found: list[dict] = [{} for _ in texts]
        for text, start, item, cosine in self.candidates(split):
            length = len(self.words[item])
            near = split[text][max(0, start - length):start + PASSAGE + length]
            share = common_subsequence(places[item], length, near) / length
            if share < VERBATIM and not (share >= PARAPHRASE and self.paraphrased(item, places[item], near)):
                continue
            if (share, cosine) > found[text].get(item, (0, 0, 0))[:2]:
                found[text][item] = (share, cosine, start)
        return [[(self.ids[i], start, cosine, share) for i, (share, cosine, start) in sorted(leaks.items())]
                for leaks in found]

    def paraphrased(self, item: int, places: dict[str, int], near: list[str]) -> bool:
        """Whether a stretch of twice the item's length holds its answer and enough of its words in order.

        Over a longer stretch, common words alone can fall into the item's order.
        """
        length, answer = len(self.words[item]), self.answers[item]
        for at in range(0, max(1, len(near) - length), max(1, length // 2)):
            stretch = near[at:at + 2 * length]
            if (len(answer.intersection(stretch)) >= ANSWER * len(answer)
                    and common_subsequence(places, length, stretch) >= PARAPHRASE * length):
                return True
        return False

    def candidates(self, split: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        squares = self.idf[:, None] ** 2
        for halves in half_passages([self.tokens(w) for w in split]):
            cosines = halves.sums(self.latent) / np.sqrt(np.maximum(halves.sums(squares), 1e-9))
            rows, columns = np.nonzero(cosines >= self.least)
            shared = halves.present(len(self.idf))[rows[:, None], self.places[columns]].sum(axis=1)
            enough = shared >= self.shared[columns]
            for row, column in zip(rows[enough], columns[enough]):
                yield int(halves.text[row]), int(halves.start[row]), int(self.owners[column]), float(cosines[row, column])

    def start_weights(self) -> np.ndarray:
        """Weights from the items alone, for the pass that counts the documents' words."""
        held = np.bincount([self.vocabulary[w] for words in self.words for w in set(words)],
                           minlength=len(self.vocabulary) + 1)
        return rarity(held / len(self.words))

    def fit(self, documents: float, counts: np.ndarray, directions: np.ndarray) -> None:
        """Set the latent space from each word's document count and the directions of the documents' passages."""
        self.idf = rarity(counts / max(documents, 1))
        tokens = [self.tokens(w) for w in self.words]
        own = [passages(t, self.idf) for t in tokens]
        self.owners = np.repeat(np.arange(len(own)), [len(p) for p in own])
        filled = np.array([min(len(w), PASSAGE) / PASSAGE for w in self.words])
        self.least = CANDIDATE * np.sqrt(filled)[self.owners]
        parts = [t[at:at + PASSAGE] for t, o in zip(tokens, own) for at in range(0, len(o) * PASSAGE // 2, PASSAGE // 2)]
        self.places = np.array([np.pad(p, (0, PASSAGE - len(p))) for p in parts])
        # Some passage of a text holds a leak but for what is longer than three quarters of a passage.
        lengths = np.array([len(p) for p in parts])
        self.shared = PARAPHRASE * lengths - np.maximum(0, lengths - PASSAGE * 3 // 4)
        items = np.concatenate(own)
        basis = np.linalg.qr(self.idf[:, None] * directions)[0].astype(np.float32)
        inside = items @ basis
        rest = items - inside @ basis.T
        left, size, more = np.linalg.svd(rest, full_matrices=False)
        kept = (inside ** 2).sum(axis=1)[:, None] + np.cumsum((left * size) ** 2, axis=1)
        enough = np.flatnonzero(kept.min(axis=0) >= KEPT)
        more = more[:enough[0] + 1 if len(enough) else None]
        space = inside @ basis.T + (rest @ more.T) @ more
        space /= np.maximum(np.linalg.norm(space, axis=1, keepdims=True), 1e-9)
        self.latent = np.ascontiguousarray((space * self.idf).T)


def rarity(share: np.ndarray) -> np.ndarray:
    """Weights of the words from the share of texts that hold them; place 0, for other words, gets 0."""
    weights = (0.1 - np.log((share + RAREST) / (1 + RAREST))).astype(np.float32)
    weights[0] = 0
    return weights


def word_bits(words: list[str]) -> dict[str, int]:
    places: dict[str, int] = {}
    for n, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << n
    return places


def passages(tokens: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """An item's passages as dense TF-IDF rows of length 1."""
    starts = range(0, max(1, len(tokens) - PASSAGE // 2), PASSAGE // 2)
    rows = np.zeros((len(starts), len(idf)), np.float32)
    for row, at in zip(rows, starts):
        np.add.at(row, tokens[at:at + PASSAGE], 1)
    rows *= idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def passage_sums(block: Block, texts: Iterator[list[str]]) -> np.ndarray:
    """Per word its document count (place 0 counts all documents) and RANK random sums over the texts' passages.

    The passages have length 1 by ``start_weights``.  Their sums span nearly the
    same main directions as the passages themselves.
    """
    size = len(block.vocabulary) + 1
    squares = block.start_weights()[:, None] ** 2
    sums = np.zeros((size, 1 + RANK))
    for part in texts:
        tokens = [block.tokens(WORDS.findall(t.lower())) for t in part]
        text = np.repeat(np.arange(len(part)), [len(t) for t in tokens])
        held = np.unique(text * size + np.concatenate(tokens)) % size
        sums[:, 0] += np.bincount(held[held > 0], minlength=size)
        sums[0, 0] += len(part)
        for halves in half_passages(tokens):
            halves.add_up(1 / np.sqrt(np.maximum(halves.sums(squares)[:, 0], 1e-9)), sums[:, 1:])
    return sums


def fit_latent_space(block: Block, texts: DataFrame) -> None:
    """Fit the block's latent space in one pass over all texts; the tasks' sums are added up by ranges of words."""
    def rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                           pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "sums"])

    def measure(batches):
        parts = (batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist()
                 for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
        sums = passage_sums(block, parts)
        yield rows({n: sums[n * WORDS_A_ROW:(n + 1) * WORDS_A_ROW] for n in range(-(-len(sums) // WORDS_A_ROW))})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float64)
        yield rows(total)

    schema = "part long, sums binary"
    found = texts.mapInArrow(measure, schema).repartition("part").mapInArrow(add, schema).collect()
    sums = np.zeros((len(block.vocabulary) + 1, 1 + RANK))
    for row in found:
        part = np.frombuffer(row.sums, np.float64).reshape(-1, 1 + RANK)
        sums[row.part * WORDS_A_ROW:][:len(part)] = part
    block.fit(sums[0, 0], sums[:, 0], sums[:, 1:])


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Block]:
    """The items with words, in blocks of about BLOCK_WORDS words that the driver holds one at a time."""
    size = F.length(text_or_empty(text_col)) / 6 + 16
    running = Window.orderBy(item_col, text_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = materialize(benchmark.select(F.col(item_col).alias("id"), text_or_empty(text_col).alias("text"),
                                        F.floor(F.sum(size).over(running) / BLOCK_WORDS).alias("block")), "benchmark")
    for (number,) in rows.select("block").distinct().orderBy("block").toLocalIterator():
        found = [(r.id, WORDS.findall(r.text.lower()), answer_words(r.text))
                 for r in rows.where(F.col("block") == number).orderBy("id", "text").collect()]
        found = [f for f in found if f[1]]
        if found:
            words = sorted({w for _, split, _ in found for w in split})
            yield Block(*map(list, zip(*found)), {w: n for n, w in enumerate(words, 1)})


def leak_search(block: Block, entry: ArrayType):
    """The column function that searches texts for the items of one block."""
    names, arrow = entry.elementType.names, to_arrow_type(entry)

    @F.arrow_udf(entry)
    def search(texts: pa.Array) -> pa.Array:
        found = [leaks for at in range(0, len(texts), TEXTS_AT_ONCE)
                 for leaks in block.search(texts[at:at + TEXTS_AT_ONCE].to_pylist())]
        return pa.array([[dict(zip(names, leak)) for leak in leaks] for leaks in found], arrow)

    return search


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", name: str = "leaks") -> DataFrame:
    """``docs`` with the array column ``name``: the benchmark items each text holds.

    Its entries have ``item_id``, ``first_word`` (where the matching passage
    begins), ``cosine`` and ``in_order`` (share of the item's words found in
    order).  Texts or items without words match nothing.  A column that
    already has that name is replaced; others are untouched.  Repeated rows each get their leaks.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    entry = ArrayType(StructType([StructField("item_id", benchmark.schema[item_col].dataType),
                                  StructField("first_word", LongType()), StructField("cosine", DoubleType()),
                                  StructField("in_order", DoubleType())]))
    found = F.array().cast(entry)
    for block in benchmark_blocks(benchmark, item_col, item_text_col):
        fit_latent_space(block, texts)
        found = F.concat(found, leak_search(block, entry)(text_or_empty(text_col)))
    return docs.withColumn(name, found)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it holds, word for word or paraphrased."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))
