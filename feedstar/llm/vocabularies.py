"""Tokenizer files as fast encoders, with the bytes that every id stands for.

``encode`` takes a text and returns its ids; special tokens spelled out in the
text are ordinary text.  A worker loads each file once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that byte-level vocabularies spell as the character of the same number.  All others follow from 256 on.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The character that stands for a space in word pieces.
PIECE_SPACE = "▁"


class Vocabulary(NamedTuple):
    encode: Callable[[str], list[int]]
    bytes_of: np.ndarray                  # of bytes objects, one per id


def _objects(values: list) -> np.ndarray:
    out = np.empty(len(values), object)
    out[:] = values
    return out


@lru_cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary (``tokenizers`` JSON), whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    others = [b for b in range(256) if b not in PLAIN_BYTES]
    byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"] for token in saved["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in saved["model"]["vocab"].items() if token not in special}
    size = max(saved["model"]["vocab"].values(), default=-1) + 1
    spelled = {n: token for token, n in ranks.items()}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding.encode_ordinary, _objects([spelled.get(n, b"") for n in range(size)]))


@lru_cache
def word_pieces(path: str) -> Vocabulary:
    """A sentencepiece model.  It puts a space before every text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(n)[1:-1], 16)]) if model.is_byte(n)
              else b"" if model.is_control(n) or model.is_unknown(n)
              else model.id_to_piece(n).replace(PIECE_SPACE, " ").encode() for n in range(model.vocab_size())]
    return Vocabulary(model.encode, _objects(pieces))


def same_bytes(a: Vocabulary, b: Vocabulary) -> np.ndarray:
    """Per id of ``a`` the id of ``b`` with the same bytes, or -1.

    Where ``b`` has a byte both as a piece and for characters it doesn't know, the piece counts.
    """
    numbers: dict[bytes, int] = {}
    for n, spelled in enumerate(b.bytes_of):
        numbers[spelled] = n                                  # single bytes come before the pieces
    numbers.pop(b"", None)
    return np.array([numbers.get(spelled, -1) for spelled in a.bytes_of], np.int64)
