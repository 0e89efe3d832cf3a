from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from feedstar.llm import id_coder, token_ids
from feedstar.llm.token_ids import Encoder, default_tokenizer, encode_documents, read_token_index, write_token_ids


@pytest.mark.parametrize("n", [0, 1, 255, 257, 5_000, 600_000])
@pytest.mark.parametrize("most", [1, 3, 50_000, 2**32 - 1])
def test_ids_survive_coding(n, most):
    draw = np.random.default_rng(n + most)
    ids = draw.integers(0, most, n, dtype=np.uint32, endpoint=True)
    assert (id_coder.decode(id_coder.encode(ids)) == ids).all()


def test_repetitive_ids_shrink_and_damage_is_noticed():
    ids = np.tile(np.arange(1000, 1050, dtype=np.uint32), 2_000)
    data = id_coder.encode(ids)
    assert len(data) < len(ids) and (id_coder.decode(data) == ids).all()
    broken = bytearray(data)
    broken[-1] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(broken))
    with pytest.raises(ValueError):
        id_coder.decode(b"XXXX" + data[4:])


def test_mixed_predictions_beat_plain_frequencies():
    """Made-up ids where each pair often calls for the same next id."""
    draw = np.random.default_rng(3)
    follows = draw.integers(0, 300, (300, 300))
    ids = draw.integers(0, 300, 200_000)
    for n in np.flatnonzero(draw.random(len(ids)) < 0.7):
        if n > 1:
            ids[n] = follows[ids[n - 2] % 20, ids[n - 1] % 20]
    ids = ids.astype(np.uint32)
    share = np.bincount(ids) / len(ids)
    plain = -(share[share > 0] * np.log2(share[share > 0])).sum()
    data = id_coder.encode(ids)
    assert 8 * len(data) / len(ids) < 0.9 * plain and (id_coder.decode(data) == ids).all()


def test_damage_to_the_table_is_noticed():
    data = bytearray(id_coder.encode(np.arange(5_000, dtype=np.uint32)))
    data[id_coder.HEADER.size + 3] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(data))


@pytest.mark.parametrize("most_bytes", [50, 1 << 24])
@pytest.mark.parametrize("spaces", [" ", " \t\n\x0b\x1c\x1f\x85\xa0\u2003\u2028\u3000\u200b    "])
def test_ids_are_those_of_whole_texts(spaces, most_bytes, monkeypatch):
    """Made-up texts with all kinds of white space, and special tokens spelled out."""
    monkeypatch.setattr(token_ids, "BYTES_AT_ONCE", most_bytes)
    draw = random.Random(5)
    parts = [*"ab1!é字'", "'ll", "<|endoftext|>", *spaces, *spaces]
    texts = ["", *("".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(3_000)), ""]
    encoder = Encoder(default_tokenizer())
    whole = [[*e.ids, 7] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in token_ids.tokenized(pa.array(texts), encoder, 7)] == whole


def test_a_repeated_word_is_tokenized_once():
    encoder = Encoder(default_tokenizer())
    given = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counting()
    list(token_ids.tokenized(pa.array(["some words come again and again " * 1_000] * 3), encoder, 2))
    assert sum(map(len, given)) < 100


def test_vocabularies_that_change_texts_get_them_whole(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, " ": 2, "b ": 3, "b a": 4}, [("b", " "), ("b ", "a")]))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.save(f"{tmp_path}/small.json")
    found = token_ids.tokenized(pa.array(["B a b", "", "a"]), Encoder(f"{tmp_path}/small.json"), 9)
    assert [ids.tolist() for ids in found] == [[4, 2, 1, 9], [9], [0, 9]]


def test_index_matches_the_tokenizer(spark, folder, corpus_rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    start, expected = 0, []
    for d, t in sorted({(d, t): 0 for d, t, *_ in corpus_rows} | {}, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        for _ in range(sum((d, t) == (r[0], r[1]) for r in corpus_rows)):
            expected.append((d, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
    rows = [tuple(r) for r in encode_documents(spark, folder).collect()]
    assert sorted(rows, key=lambda r: r[1]) == expected


def test_empty_table(no_docs, tmp_path):
    path = os.path.join(tmp_path, "ids")
    write_token_ids(no_docs, path, default_tokenizer())
    assert read_token_index(no_docs.sparkSession, path).count() == 0
