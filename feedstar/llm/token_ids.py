"""Token ids of a corpus as compact files, in the order of the documents' ids.

The format is a folder of Parquet files.  A row is a segment: some whole
documents with their numbers of ids, and all those ids range-coded in blocks
that decode independently (``id_coder``).  Spark writes and commits the files,
so a lost executor costs only its unfinished tasks.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from feedstar.llm import id_coder
from feedstar.llm.tables import read_table, text_or_empty
from feedstar.session import new_work_dir

#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 23
#: Bytes of text whose words are gathered at a time, to bound a task's memory.
BYTES_AT_ONCE = 1 << 25
#: Words that the tokenizer gets in one string, and characters that it gets at a time.
WORDS_IN_RUN, CHARS_AT_ONCE = 256, 1 << 18
#: White space as tokenizers see it.  Python's own class has four characters more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_WORD = re.compile(f" (?=[^{SPACE}])")
END_ID = 2


def keeps_words_apart(tokenizer: Tokenizer) -> bool:
    """Whether the ids of a text are those of its parts, if it is cut before spaces that precede a word.

    This holds for byte-level vocabularies that split texts by the usual pattern,
    which takes such a space together with the word.
    """
    saved = json.loads(tokenizer.to_str())
    split = saved["pre_tokenizer"] or {}
    return (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not (saved["normalizer"] or saved["truncation"] or saved["padding"] or saved["model"].get("dropout"))
            and all(token["special"] for token in saved["added_tokens"]))


class Encoder:
    """The ids of texts by a tokenizer file.

    Most words of a text occur again in it or in others, so the tokenizer gets
    each word once and every place takes the word's ids.  Vocabularies that
    don't keep words apart get whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.apart = keeps_words_apart(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab() if self.apart else {}
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]      # a character for each byte

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        found, some, length = [np.zeros(0, np.uint32)], [], 0
        for n, text in enumerate(texts):
            some.append(text)
            length += len(text)
            if length >= CHARS_AT_ONCE or n == len(texts) - 1:
                batch = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
                found.extend(np.array(encoding.ids, np.uint32) for encoding in batch)
                some, length = [], 0
        return np.concatenate(found), np.array([len(f) for f in found[1:]], np.int64)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words with a space before each: where each one's start, and how many it has.

        Words are tokenized in long runs, which is faster, and told apart by the bytes that ids stand for.
        """
        in_run = pc.match_substring_regex(words, f"^[^{SPACE}]").to_numpy(zero_copy_only=False)
        listed = words.filter(pa.array(in_run))
        values = listed.to_pylist()
        ids, _ = self.whole([" " + " ".join(values[n:n + WORDS_IN_RUN]) for n in range(0, len(values), WORDS_IN_RUN)])
        ends = np.cumsum(pc.binary_length(listed).to_numpy() + np.int64(1))
        others, n_others = self.whole([" " + word for word in words.filter(pa.array(~in_run)).to_pylist()])
        lengths = np.empty(len(words), np.int64)
        lengths[in_run] = np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, "right"), prepend=0)
        lengths[~in_run] = n_others
        starts = np.empty(len(words), np.int64)
        starts[in_run] = np.cumsum(lengths[in_run]) - lengths[in_run]
        starts[~in_run] = len(ids) + np.cumsum(n_others) - n_others
        return np.concatenate([ids, others]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        if not self.apart:
            return self.whole(texts.to_pylist())
        if pc.any(pc.match_substring_regex(texts, f"[{SPACE}] ([{SPACE}]|$)")).as_py():
            parts = pa.array([BEFORE_WORD.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(texts, " ")                    # the same ids, since no white space is longer
        coded = parts.flatten().dictionary_encode()
        at = coded.indices.to_numpy().astype(np.int64)
        ids, starts, lengths = self.words(coded.dictionary)
        # The first part of a text has no space before it.
        first = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        distinct, number = np.unique(at[first], return_inverse=True)
        more, n_more = self.whole(coded.dictionary.take(pa.array(distinct)).to_pylist())
        at[first] = len(starts) + number
        starts = np.concatenate([starts, len(ids) + np.cumsum(n_more) - n_more])[at]
        lengths = np.concatenate([lengths, n_more])[at]
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths)
        places += np.arange(len(places))
        return np.concatenate([ids, more])[places], np.add.reduceat(lengths, first)


@lru_cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def tokenized(texts: pa.Array, encoder: Encoder, end_id: int):
    """Yield the ids of each text, the end id included."""
    upto = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    done = 0
    while done < len(texts):
        before = upto[done - 1] if done else 0
        n = max(int(np.searchsorted(upto, before + BYTES_AT_ONCE, "right")) - done, 1)
        ids, lengths = encoder.encode(texts.slice(done, n))
        ends = np.cumsum(lengths)
        yield from np.split(np.insert(ids, ends, end_id), (ends + np.arange(1, n + 1))[:-1])
        done += n


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Write every text's ids and ``end_id`` to the new folder ``path``, in ascending order of the document ids.

    Documents without an id come first; equal ids are ordered by text.  A NULL
    text has only the end id.  Special tokens spelled out in a text are
    ordinary text.  ``tokenizer_file`` is read by the tasks.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    kind = rows.schema["id"].dataType
    names = ["part", "segment", "ids", "lengths", "coded"]

    def segments(batches):
        part, number, owners, found, total = TaskContext.get().partitionId(), 0, [], [], 0

        def segment():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([owners], pa.list_(to_arrow_type(kind))), pa.array([[len(f) for f in found]], pa.list_(pa.int64())),
                 pa.array([id_coder.encode(np.concatenate(found))], pa.binary())], names)

        for batch in batches:
            for owner, ids in zip(batch.column(0).to_pylist(), tokenized(batch.column(1), encoder(tokenizer_file), end_id)):
                owners.append(owner)
                found.append(ids)
                total += len(ids)
                if total >= SEGMENT_IDS:
                    yield segment()
                    number, owners, found, total = number + 1, [], [], 0
        if found:
            yield segment()

    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, f"part int, segment int, ids array<{kind.simpleString()}>, lengths array<bigint>, coded binary")
     .write.parquet(path))


def read_token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the files: per document its id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType

    def decoded(batches):
        for batch in batches:
            for part, segment, owners, lengths, coded in zip(*[c.to_pylist() for c in batch.columns]):
                ids = id_coder.decode(coded).astype("<u4")
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[end - n:end].tobytes()) for end, n in zip(ends, lengths)]
                n = len(owners)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([segment] * n, pa.int32()),
                     pa.array(owners, to_arrow_type(kind)), pa.array(ends - lengths), pa.array(lengths, pa.int64()),
                     pa.array(checks, pa.int64())], ["part", "segment", "id", "inside", "n_tokens", "ids_crc32"])

    sizes = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("before"))
    starts = (sizes.withColumn("within", earlier(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
              .select("part", "segment", (F.col("before") + F.col("within")).alias("before")))
    rows = files.mapInArrow(decoded, f"part int, segment int, id {kind.simpleString()}, inside long, n_tokens long, "
                                     "ids_crc32 long")
    return rows.join(starts, ["part", "segment"]).select(
        F.col("id").alias(id_col), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents and return the index read back from the files."""
    path = new_work_dir(spark, "token-ids") + "/ids"
    write_token_ids(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_index(spark, path)
