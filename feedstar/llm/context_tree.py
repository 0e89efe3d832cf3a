"""Context-tree weighting over the bytes of texts.

A text is coded as its words, each with the space that ends it, and one end.
Each byte is coded as eight binary decisions.  A decision's probability mixes
the Krichevsky-Trofimov estimates of the contexts of depth 0 to 7, each
weighted by how well it and its extensions have coded the training bytes.
Contexts reach across words, back to the beginning of the text.  A context that
was never seen gives both outcomes of a decision the same chance.

A *window* is a byte with the seven before it, packed into a number with the
nearest byte on top and the coded byte at the bottom.  Windows that share their
two nearest bytes form a subtree; ``subtrees`` evaluates any of them by themselves.
What lies above, at most 257 contexts, is mixed in by ``Top``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

DEPTH = 7
#: Depth at which the subtrees begin.
ROOT = 2
#: Bytes that UTF-8 never uses: those before each text, and the token that ends it.
START, END = b"\xfe", b"\xff"
#: Bytes handled at a time, few enough for a processor's cache.
BYTES_AT_ONCE = 1 << 17
HALF = np.log(0.5)


def windows(texts: Iterable[bytes]):
    """Yield the windows of all bytes of ``texts`` in runs, and for each the number of its text."""
    pieces, owners, length = [], [], 0
    for n, text in enumerate(texts):
        whole = START * DEPTH + text
        for begin in range(0, len(text), BYTES_AT_ONCE):
            pieces.append(whole[begin:begin + BYTES_AT_ONCE + DEPTH])
            owners.append(n)
            length += len(pieces[-1])
            if length >= BYTES_AT_ONCE:
                yield _windows(pieces, owners)
                pieces, owners, length = [], [], 0
    if pieces:
        yield _windows(pieces, owners)


def _windows(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all but the first seven bytes of each piece."""
    data = b"\0" + b"".join(pieces)
    before = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))      # the eight bytes before each byte
    keys = before & np.uint64(2 ** 64 - 256) | np.frombuffer(data, np.uint8)[8:]
    sizes = np.array([len(piece) for piece in pieces])
    coded = np.ones(len(data) - 1, bool)
    coded[(np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)] = False
    return keys[coded[DEPTH:]], np.repeat(owners, sizes - DEPTH)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 6, brought back by the recurrence."""
    y = x + 6.0
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3)
    product = x.copy()
    for k in range(1, 6):
        product *= x + k
    return series - np.log(product)


#: Logarithms of the gamma function at k + 0.5 and k + 1, for the counts k that are common.
SMALL = {shift: _log_gamma(np.arange(1 << 12) + shift) for shift in (0.5, 1.0)}


def _log_gamma_of_counts(counts: np.ndarray, shift: float) -> np.ndarray:
    known = SMALL[shift]
    out = known[np.minimum(counts, len(known) - 1).astype(np.int64)]
    large = counts >= len(known)
    out[large] = _log_gamma(counts[large] + shift)
    return out


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma_of_counts(zeros, 0.5) + _log_gamma_of_counts(ones, 0.5)
            - _log_gamma_of_counts(zeros + ones, 1.0) - np.log(np.pi))


def _weigh(own: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's weighted log-probability, and the share that its own estimate has in it."""
    both = np.logaddexp(own, split) + HALF
    return both, np.exp(own + HALF - both)


def subtrees(keys: np.ndarray, n: np.ndarray, mix: bool = True) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Evaluate the distinct windows of whole subtrees, seen ``n`` times in training.

    Returns the probability of each window's eight decisions, and the decisions of
    the roots: their numbers (as ``Top`` takes them), zeros, ones and weighted log-probabilities.
    Without ``mix``, the windows' probabilities are left out.
    """
    # Distinct bytes in their contexts at each depth, deepest first, and where each is one depth above.
    sorting = np.argsort(keys)
    levels, above = [(keys[sorting], n[sorting].astype(float))], []
    for _ in range(DEPTH - ROOT):
        deeper, counts = levels[-1]
        byte_in_context = deeper >> np.uint64(16) << np.uint64(8) | deeper & np.uint64(0xFF)
        order = np.argsort(byte_in_context, kind="stable")
        ranked = byte_in_context[order]
        begins = np.append(True, ranked[1:] != ranked[:-1])
        found, up = ranked[begins], np.empty(len(order), np.int64)
        up[order] = np.cumsum(begins) - 1
        levels.append((found, np.bincount(up, counts)))
        above.append(up)
    chances = np.empty((len(keys) if mix else 0, 8))
    roots = []
    for bit in range(8):
        weighted, steps = None, []
        for level, (found, counts) in enumerate(levels):
            one = (found >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            decision = found >> np.uint64(8 - bit)
            begins = np.append(True, decision[1:] != decision[:-1])
            node, first = np.cumsum(begins) - 1, np.flatnonzero(begins)
            ones, total = np.add.reduceat(counts * one, first), np.add.reduceat(counts, first)
            own = _block(total - ones, ones)
            if weighted is None:
                weighted, share = own, np.ones(len(own))
            else:
                weighted, share = _weigh(own, np.bincount(node[above[level - 1][examples]], weighted))
            examples = first                                  # one byte of each decision
            if mix:
                zero = ((total - ones + 0.5) / (total + 1.0))[node]
                steps.append((share[node], np.where(one, 1 - zero, zero)))
        if mix:
            share, chance = steps.pop()
            chance, left = share * chance, 1 - share
            for (share, estimate), up in zip(reversed(steps), reversed(above)):
                chance, left = chance[up] + left[up] * share * estimate, left[up] * (1 - share)
            chances[sorting, bit] = chance
        byte = found[examples].astype(np.int64)
        number = 256 * (byte >> 8 * ROOT) + ((1 << bit) | (byte & 255) >> 8 - bit)
        roots.append((number, total - ones, ones, weighted))
    return chances, tuple(np.concatenate(column) for column in zip(*roots))


class Top:
    """Depths 0 and 1 of the tree.

    ``at`` numbers the decisions after each nearest byte (256 * byte + 1 to 255);
    ``split`` sums the weighted log-probabilities of the subtrees below.
    """

    def __init__(self, at: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray):
        z, o, below = (np.zeros(65_536) for _ in range(3))
        z[at], o[at], below[at] = zeros, ones, split
        z, o, below = (x.reshape(256, 256) for x in (z, o, below))
        weighted, share = _weigh(_block(z, o), below)
        all_z, all_o = z.sum(axis=0), o.sum(axis=0)
        _, all_share = _weigh(_block(all_z, all_o), weighted.sum(axis=0))
        zero, all_zero = (z + 0.5) / (z + o + 1), (all_z + 0.5) / (all_z + all_o + 1)
        #: What these depths add for a zero, and the share of what lies deeper.
        self.zero = (all_share * all_zero + (1 - all_share) * share * zero).ravel()
        self.rest = ((1 - all_share) * (1 - share)).ravel()

    def log10(self, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """log10 of the probability of each window's byte, from what ``subtrees`` returned."""
        symbol, nearest = (keys & np.uint64(0xFF)).astype(np.int64), (keys >> np.uint64(56)).astype(np.int64)
        chance = np.ones(len(keys))
        for bit in range(8):
            at = 256 * nearest + ((1 << bit) | (symbol >> (8 - bit)))
            one = (symbol >> (7 - bit) & 1).astype(bool)
            above = np.where(one, 1 - self.rest[at] - self.zero[at], self.zero[at])
            chance *= above + self.rest[at] * chances[:, bit]
        return np.log10(chance)
