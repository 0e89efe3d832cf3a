"""Quality scores from a byte-level convolutional network, in numpy.

Filters over WIDTH bytes run along the whole text.  The text is covered by
overlapping chunks; each filter's strongest response in a chunk is kept, the
chunks' responses are averaged, and a logistic unit turns them into one
probability.  A filter is a table of one weight per byte and place, and places
are taken in pairs, so its response costs WIDTH/2 look-ups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.labelled import labelled_sample
from feedstar.llm.tables import read_table, text_or_empty

#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 6_000
THRESHOLD = 0.7
FILTERS = 8
WIDTH = 4
#: Bytes of a chunk; neighbours share WIDTH - 1 more, so that no place is lost between them.
CHUNK = 256
#: Chunks handled at a time, to bound a task's memory.
CHUNKS_AT_ONCE = 4_096
EPOCHS = 30
BATCH = 2_048
#: Chunks that one text lends to a step of the fitting, drawn anew each time.  Scores always read whole texts.
CHUNKS_PER_STEP = 16


class ByteNetwork:
    """The network's weights; ``fit`` trains it on texts, ``probability`` scores them."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.taps = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = draw.normal(0, 0.3, FILTERS + 1).astype(np.float32)

    def pairs(self) -> np.ndarray:
        """The filters' responses to every two neighbouring bytes, for each pair of places."""
        return np.stack([(self.taps[k][:, None, :] + self.taps[k + 1][None, :, :]).reshape(65_536, FILTERS)
                         for k in range(0, WIDTH, 2)])

    def pooled(self, chunks: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and its place."""
        both = (chunks[:, :-1].astype(np.int32) << 8) | chunks[:, 1:]
        found = pairs[0][both[:, :CHUNK]]
        for k in range(1, WIDTH // 2):
            found += pairs[k][both[:, 2 * k:2 * k + CHUNK]]
        place = found.argmax(axis=1)
        return np.take_along_axis(found, place[:, None, :], axis=1)[:, 0] + self.bias, place

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 11) -> "ByteNetwork":
        """Adam on the log loss, both labels weighing the same.  Only the strongest places carry gradients."""
        draw = np.random.default_rng(seed)
        chunks, owner = chunked(texts)
        share = max(labels.mean(), 1e-6), max(1 - labels.mean(), 1e-6)
        weight = np.where(labels > 0, 0.5 / share[0], 0.5 / share[1]).astype(np.float32)
        weights = [self.taps, self.bias, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        starts = np.searchsorted(owner, np.arange(len(texts)))
        ends = np.append(starts[1:], len(chunks))
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(texts))
            per_batch = max(8, int(len(texts) * BATCH / max(len(chunks), BATCH)))
            for at in range(0, len(order), per_batch):
                rows = order[at:at + per_batch]
                own = [draw.permutation(np.arange(starts[r], ends[r]))[:CHUNKS_PER_STEP] for r in rows]
                n = np.array([len(o) for o in own])
                text_of = np.repeat(np.arange(len(rows)), n)
                part = chunks[np.concatenate(own)]
                strongest, place = self.pooled(part, self.pairs())
                shape = np.tanh(strongest)
                mean = np.add.reduceat(shape, np.cumsum(n) - n) / n[:, None]
                error = (sigmoid(mean @ self.out[:-1] + self.out[-1]) - labels[rows]) * weight[rows] / len(rows)
                back = (error / n)[text_of][:, None] * self.out[None, :-1] * (1 - shape ** 2)
                taps = np.zeros_like(self.taps)
                for k in range(WIDTH):
                    seen = part[np.arange(len(part))[:, None], place + k]
                    np.add.at(taps[k], (seen, np.arange(FILTERS)[None, :]), back)
                step += 1
                slopes = [taps, back.sum(axis=0), np.append(mean.T @ error, error.sum())]
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def probability(self, texts: list[bytes], pairs: np.ndarray) -> np.ndarray:
        sums, n = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        for start, some in batches_of(texts):
            chunks, owner = chunked(some)
            for at in range(0, len(chunks), CHUNKS_AT_ONCE):
                shape = np.tanh(self.pooled(chunks[at:at + CHUNKS_AT_ONCE], pairs)[0])
                np.add.at(sums, start + owner[at:at + CHUNKS_AT_ONCE], shape)
            n[start:start + len(some)] = np.bincount(owner, minlength=len(some))
        return sigmoid((sums / n[:, None]) @ self.out[:-1] + self.out[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def batches_of(texts: list[bytes], most: int = CHUNK * CHUNKS_AT_ONCE):
    """Runs of texts of about ``most`` bytes, each with the number of its first text."""
    start = length = 0
    for n, text in enumerate(texts):
        length += len(text)
        if length >= most or n == len(texts) - 1:
            yield start, texts[start:n + 1]
            start, length = n + 1, 0


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of the texts, padded with zeros, and the text each belongs to.  An empty text has one chunk."""
    n = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
    data = np.frombuffer(b"".join(t.ljust(k * CHUNK, b"\0") for t, k in zip(texts, n)) + bytes(WIDTH), np.uint8)
    chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK + WIDTH - 1)[::CHUNK][:n.sum()].copy()
    last = np.cumsum(n) - 1
    chunks[last, CHUNK:] = 0
    return chunks, np.repeat(np.arange(len(texts)), n)


def quality_scores(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on), other columns untouched.

    Columns that already have these two names are replaced.  Repeated rows each get their score.
    ``training`` has ``text`` and ``label`` and is bounded.  With labels of one
    kind only, every text gets that label's share.  NULL counts as the empty text.
    """
    sample = training.orderBy("doc_id").select("text", "label").toPandas()
    if sample["label"].nunique() < 2:
        share = float(sample["label"].mean()) if len(sample) else 0.0
        return docs.withColumn("score", F.lit(share)).withColumn("predicted", F.lit(int(share >= THRESHOLD)))
    network = ByteNetwork().fit([t.encode() for t in sample["text"]], sample["label"].to_numpy(np.float32))

    @F.pandas_udf("double")
    def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = network.pairs()
        for texts in parts:
            yield pd.Series(network.probability(texts.tolist(), pairs))

    return (docs.withColumn("score", probability(text_or_empty(text_col).cast("binary")))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; one labelled document in four, chosen by its id, is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    training = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", held_out(), TRAINING_ROWS)
    return quality_scores(docs, training).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
