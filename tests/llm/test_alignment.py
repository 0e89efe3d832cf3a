from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from feedstar.llm.alignment import align_documents, aligned_documents, default_vocabularies
from feedstar.llm.vocabularies import byte_level

#: Made-up texts with characters that one of the vocabularies lacks, respells or splits.
TEXTS = ["Hello world, hello!", "  two  spaces\n\nand\tlines ", "▁ stands for a space", "naïve 中文龘 😀 ﬁ", "<|endoftext|> </s>",
         "\x00 control", "a", " ", "x" * 500, "don't I'll"]


def plain_alignment(texts: dict) -> dict:
    """Each document's figures from byte offsets, one token at a time."""
    file_a, file_b = default_vocabularies()
    tokenizer = Tokenizer.from_file(file_a)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=file_b)
    spelled = byte_level(file_a).bytes_of

    def piece_bytes(n):
        piece = pieces.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(n) else piece.replace("▁", " ").encode()

    def ends(ids, bytes_of):
        at, out = 0, {}
        for i in ids:
            at += len(bytes_of(i))
            out[at] = i
        return out

    groups, links = {}, {}
    for key, text in texts.items():
        ids_a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = pieces.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(spelled[i] for i in ids_a) != whole or b"".join(map(piece_bytes, ids_b)) != whole:
            ids_a, ids_b = [], []
        a, b = ends(ids_a, spelled.__getitem__), ends(ids_b, piece_bytes)
        cuts = sorted(set(a) & set(b))
        written, left_a, left_b = [], list(a)[::-1], list(b)[::-1]
        for cut in cuts:
            sides = [[], []]
            for side, ids, left in zip(sides, (a, b), (left_a, left_b)):
                while left and left[-1] <= cut:
                    side.append(str(ids[left.pop()]))
            written.append("|".join(map(",".join, sides)))
        groups[key] = (len(ids_a), len(ids_b), ";".join(written))
        links[key] = [(a[e], b[e]) for e in cuts]
    counts = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {key: (n_a, n_b, len(links[key]), len(links[key]), sum(counts[p] == most[p[1]] for p in links[key]),
                  sum(counts[p] for p in links[key]), hashlib.sha256(written.encode()).hexdigest() if written else "")
            for key, (n_a, n_b, written) in groups.items()}, counts


def test_figures_match_a_plain_alignment(spark, corpus_rows):
    texts = dict(enumerate([row[1] or "" for row in corpus_rows] + TEXTS))
    draw = random.Random(2)
    for n in range(30):
        texts[1000 + n] = "".join(draw.choices("ab é\n▁1中.,'", k=draw.randint(1, 40)))
    rows = [(key, text or None, 0) for key, text in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found, pairs = aligned_documents(table, *default_vocabularies())
    want, counts = plain_alignment(texts)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts


def test_every_row_has_a_result(spark, folder, corpus_rows):
    found = align_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(row[0] for row in corpus_rows)


def test_fast_encoder_matches_the_tokenizer():
    file = default_vocabularies()[0]
    tokenizer, encode = Tokenizer.from_file(file), byte_level(file).encode
    tokenizer.encode_special_tokens = True
    draw = random.Random(4)
    for _ in range(3_000):
        points = [32, 39, 10, *(draw.randrange(low, high) for low, high in [(32, 127), (1, 0xD800), (0xE000, 0x20000)])]
        text = "".join(map(chr, draw.choices(points, k=draw.randint(0, 30))))
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_empty_table(no_docs):
    found, pairs = aligned_documents(no_docs, *default_vocabularies())
    assert found.count() == pairs.count() == 0
