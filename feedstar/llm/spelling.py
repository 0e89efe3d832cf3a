"""Groups the spelling variants of a corpus's words.

Two words are near if one code point was inserted, deleted or replaced.  Near
words are found with a bit-sliced position index: for every position and letter
a set of the words that have this letter there, one bit per word.  Reading a
word letter by letter, whole sets of candidates advance at once: those without
an error so far, and those with one, whose letters are looked up one position
further on or back where a letter was inserted or deleted.

A vocabulary grows with its corpus, so the index is cut into blocks.  Words are
cut into pieces of about three letters.  An error lies in one piece, and all
other letters agree, so a block needs to hold only words that could agree in
them.  Every pair is counted in the piece where the words first differ.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.tables import text_or_empty
from feedstar.session import materialize

LETTER_RUN = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A near word is the right form of a word if it is this many times as frequent.
TIMES = 10

PIECE_LETTERS, MOST_PIECES = 3, 16
#: Words of a block, on average.
BLOCK_WORDS = 2_048
#: Lengths from here on are counted together when blocks are planned.
LONG_WORD = 64
#: 64-bit words of a set that are worked on at a time.
SET_WORDS_AT_ONCE = 1 << 15
PAD = "\U0010FFFF"


def letter_runs(docs: DataFrame, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``word``) per run of at least ``least`` letters, A-Z in lower case.  A NULL text has none."""
    runs = F.regexp_extract_all(text_or_empty(text_col), F.lit(f"{LETTER_RUN}{{{least},}}"), F.lit(0))
    word = F.col("_run")
    # translate is slow, and few runs have capitals.
    lowered = F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))
    return docs.select(F.col(id_col), F.explode(runs).alias("_run")).select(id_col, lowered.alias("word"))


class PositionIndex:
    """For every position and letter the set of the words that have this letter there."""

    def __init__(self, words: list[str], positions: int):
        joined = "".join(word.ljust(positions, PAD) for word in words).encode("utf-32-le")
        letters, numbers = np.unique(np.frombuffer(joined, np.uint32), return_inverse=True)
        self.letters = numbers.reshape(len(words), positions)
        every = np.arange(len(letters))[:, None]
        self.holding = [as_sets(self.letters[:, i] == every) for i in range(positions)]


def as_sets(members: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first boolean in the lowest bit."""
    packed = np.packbits(members, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def set_members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and number of every member, in this order."""
    octets = sets.view(np.uint8)
    row, octet = np.nonzero(octets)
    found, bit = np.nonzero(np.unpackbits(octets[row, octet][:, None], axis=1, bitorder="little"))
    return row[found], octet[found] * 8 + bit


def near_members(words: list[str], length: int, piece: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every (word, near word) whose first difference lies in ``piece``, as numbers of words.

    The words have ``length`` or ``length`` + 1 letters.  Pairs of two longer words are left out.
    """
    index = PositionIndex(words, length + 1)
    is_long = np.array([len(word) > length for word in words])
    long, short = as_sets(is_long[None, :]), as_sets(~is_long[None, :])
    start, end = piece
    at_once = max(1, SET_WORDS_AT_ONCE // long.shape[1])
    found = []
    for kind in (False, True):
        members = np.flatnonzero(is_long == kind)
        for first in range(0, len(members), at_once):
            asked = members[first:first + at_once]
            exact = np.repeat(long | short, len(asked), axis=0)
            changed, shifted = np.zeros_like(exact), np.zeros_like(exact)
            for i in range(length + kind):
                if i == start:
                    candidates = exact
                if i == end:                                   # the last piece has no end here
                    candidates = candidates & ~exact
                letter = index.letters[asked, i]
                same = index.holding[i][letter]
                if kind:                                       # the other word lacks a letter
                    shifted = (shifted & index.holding[i - 1][letter] if i else shifted) | exact
                else:                                          # it has another letter, or one more
                    changed = (changed & same) | (exact & ~same)
                    shifted = (shifted | exact) & index.holding[i + 1][letter]
                exact = exact & same
            near = shifted & short if kind else (changed & short) | ((shifted | exact) & long)
            row, other = set_members(near & candidates)
            found.append((asked[row], other))
    return tuple(np.concatenate(column) for column in zip(*found))


def _near_in_block(block: pa.Table) -> pa.Table:
    """Per word of a block its number of near words there, and the most frequent of them."""
    order = block.sort_by([("n", "descending"), ("word", "ascending")])
    words, n = order["word"].to_pylist(), order["n"].to_numpy()
    length, start, end, last = (block[c][0].as_py() for c in ("length", "start", "end", "last"))
    word, near = near_members(words, length, (start, length + 2 if last else end))
    word, near = (column[np.argsort(word, kind="stable")] for column in (word, near))
    asked, first, times = np.unique(word, return_index=True, return_counts=True)
    best = near[first]                                         # words stand in order of preference
    return pa.table({"word": order["word"].take(pa.array(asked)), "n_near": pa.array(times, pa.int64()),
                     "form_n": pa.array(n[best], pa.int64()), "form": order["word"].take(pa.array(best))})


def near_words(words: DataFrame, least_length: int = 1) -> DataFrame:
    """Per word (``word``, ``n``) that has near words: their number, and the most frequent one with its ``n``.

    Ties go to the first word in code-point order.  Words must be distinct and
    have at least ``least_length`` letters; the table is read twice.
    """
    size = F.char_length("word")
    classes = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
               .where(F.col("length") >= least_length).withColumn("_planned", F.least("length", F.lit(LONG_WORD))))
    # At most LONG_WORD rows.
    blocks = classes.groupBy("_planned").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("_blocks"))
    pieces = F.least(F.ceil(F.col("length") / PIECE_LETTERS), F.lit(MOST_PIECES))
    edge = lambda piece: F.floor(piece * F.col("length") / F.col("_pieces")).cast("int")
    longer = (size > F.col("length")).cast("int")
    agreeing = [F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.col("end") + longer + 1, size)]
    cut = (classes.join(F.broadcast(blocks), "_planned").withColumn("_pieces", pieces)
           .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1)))
           .select("word", "n", "length", edge(F.col("_piece")).alias("start"), edge(F.col("_piece") + 1).alias("end"),
                   (F.col("_piece") == F.col("_pieces") - 1).alias("last"), "_blocks")
           .withColumn("_block", F.pmod(F.xxhash64(*agreeing), "_blocks")).drop("_blocks"))
    found = cut.groupBy("length", "start", "_block").applyInArrow(
        _near_in_block, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(``word``, ``root``): follow each word's ``form`` to the last, at most ``steps`` forms away."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):       # each pass doubles the distance
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = materialize(roots.join(further, "root", "left")
                            .select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES) -> DataFrame:
    """Group the words of ``words`` (one row per occurrence, column ``word``) by their right spelling.

    One row per word of at least ``least_length`` code points that occurs at
    least ``least_count`` times (``n``): ``n_near`` near words, ``form`` (the most
    frequent of them, ties going to the first in code-point order) with its
    ``form_n`` if it is at least ``times`` as frequent as the word, else NULL, and
    ``root``, the last of the forms that follow from the word, or the word itself.
    NULL words are left out; case and accents count.
    """
    if times < 2:
        raise ValueError(f"a form must be at least twice as frequent, got {times!r}")
    counted = materialize(words.where(F.char_length("word") >= least_length).groupBy("word")
                          .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counted, least_length)
    right = F.col("form_n") >= F.col("n") * times
    variants = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(right, F.col("form")).alias("form"), F.when(right, F.col("form_n")).alias("form_n")), "spelling-variants")
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = last_forms(variants.where("form is not null"), math.ceil(math.log(most, times)))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
