"""A context-mixing range coder for token ids, many blocks at a time.

Three predictions of the next id are mixed.  Order 0 is how often each id occurs
in all; this table is saved once and shared by the blocks.  Orders 1 and 2
remember, per block, which id last followed the same one or two ids.  Each has a
weight that depends on how often the predictions were right lately, and moves
towards the share that each had in foreseeing the ids so far.  An id's interval
in the mixture takes a few operations, since orders 1 and 2 each add theirs at a
single id.

Blocks start from a fresh state and carry a checksum, so each decodes on its own
with the shared table.  One numpy step codes the next id of every block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Most blocks that are coded side by side, and the fewest ids of a block.
BLOCKS, LEAST_IDS = 4_096, 2_048
HEADER = struct.Struct("<4sIIII")       # mark, number of ids, ids per block, size and checksum of the table
MARK = b"IDS3"
SLOT_BITS = 10                          # 2^SLOT_BITS predictions are kept per block and order
TRUST = 4                               # 0: no prediction yet; then one more than its latest hits
LEAST_TABLE_BITS = 18                   # the ids' frequencies add up to 2^18, or more if there are many ids
SPARE_BITS = 4                          # order 0 keeps at least 1/16 of the mixture
#: Weights move after every so many ids of a block, by this rate.
WEIGH_EVERY, RATE = 4, 1 / 12
#: Weights that orders 2 and 1 start with, by their trust.
FIRST_WEIGHTS = np.array([[0.0, 0.25, 0.5, 0.7], [0.0, 0.1, 0.25, 0.4]], np.float32)
U = np.uint64
#: Ids below this are counted in a vector, others by sorting.
MOST_COUNTED = 1 << 22
#: Once a range is narrower than 2^32, 32 bits of it are settled and written.
NARROW = U(1 << 32)


class _Table:
    """The ids that occur and their frequencies, scaled to add up to 2^bits."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids, counts
        self.bits = max(LEAST_TABLE_BITS, len(ids).bit_length() + 1)
        # Every id gets 1, and the rest is shared by frequency.
        upto = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
        spare = (1 << self.bits) - len(ids)
        self.upto = np.floor(upto * (spare / upto[-1])).astype(np.int64) + np.arange(len(ids) + 1)
        self.upto[-1] = 1 << self.bits

    def packed(self) -> bytes:
        gaps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(np.concatenate([gaps, self.counts.astype("<u4")]).view(np.uint8).reshape(-1, 4).T.tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> _Table:
        values = np.frombuffer(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.tobytes(), "<u4")
        gaps, counts = values.reshape(2, -1)
        return cls(np.cumsum(gaps, dtype=np.uint64).astype(np.uint32), counts)


class _Model:
    """The adaptive state of all blocks, the same for coder and decoder.  Ids are numbers of the table's entries.

    Arrays of two rows hold order 2, then order 1.  A slot is four times its guess, plus its trust.
    """

    def __init__(self, blocks: int, table: _Table):
        self.upto, self.bits, self.scale = table.upto, table.bits, table.bits + SPARE_BITS
        self.whole, self.most = 1 << self.scale, (1 << self.scale) * (1 - 2.0 ** -SPARE_BITS)
        self.base = np.arange(2 * blocks).reshape(2, -1) << SLOT_BITS
        self.slots = np.zeros(2 * blocks << SLOT_BITS, np.int32)
        contexts = TRUST * TRUST
        self.rows = np.arange(2 * blocks).reshape(2, -1) * contexts
        trusts = np.divmod(np.arange(contexts), TRUST)
        self.share = np.concatenate([np.tile(FIRST_WEIGHTS[k][trusts[k]] * 0.9 * self.most, blocks)
                                     for k in (0, 1)]).astype(np.int64)
        self.hashes = np.zeros((2, blocks), np.uint32)
        self.last, self.before, self.steps = np.zeros(blocks, np.int32), np.zeros(blocks, np.int32), 0

    def predict(self) -> None:
        two, one = self.hashes
        np.multiply(self.last.view(np.uint32), np.uint32(2_654_435_761), out=one)
        np.bitwise_xor(one, self.before.view(np.uint32), out=two)
        two *= np.uint32(2_246_822_519)
        self.at = self.base + (self.hashes >> np.uint32(32 - SLOT_BITS))
        slots = self.slots[self.at]
        self.trusts, self.guesses = slots & (TRUST - 1), slots >> 2
        self.context = self.rows + (self.trusts[0] * TRUST + self.trusts[1])
        self.shares = self.share[self.context]
        self.rest = self.whole - self.shares[0] - self.shares[1]

    def plain(self, upto: np.ndarray) -> np.ndarray:
        """Order 0's part of the mixture below a sum of frequencies."""
        return upto * self.rest >> self.bits

    def interval(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of these entries' intervals."""
        start = self.plain(self.upto[numbers])
        width = self.plain(self.upto[numbers + 1])
        width -= start
        self.hits = numbers == self.guesses
        self.foreseen = self.shares * self.hits
        before = self.shares * (numbers > self.guesses)
        start += before[0]
        start += before[1]
        width += self.foreseen[0]
        width += self.foreseen[1]
        self.width = width
        return start.view(U), width.view(U)

    def entry(self, values: np.ndarray) -> np.ndarray:
        """The entries whose intervals hold these values."""
        guesses, others, shares = self.guesses, self.guesses[::-1], self.shares[::-1]
        start = self.plain(self.upto[guesses]) + shares * (guesses > others)
        end = self.plain(self.upto[guesses + 1]) + self.shares + shares * (guesses >= others)
        past = values >= end
        inside = (values >= start) ^ past
        before = self.shares * past
        plain = np.minimum(values - before[0] - before[1], self.rest - 1)
        plain += 1
        plain <<= self.bits
        plain -= 1
        found = self.entry_at[plain // self.rest]
        np.copyto(found, guesses[0], where=inside[0])
        np.copyto(found, guesses[1], where=inside[1])
        return found

    def learn(self, numbers: np.ndarray) -> None:
        """Take in the entries that ``interval`` was last asked for."""
        if self.steps % WEIGH_EVERY == 0:
            self.share[self.context] = self.shares * (1 - RATE) + self.foreseen / self.width * (self.most * RATE)
        self.steps += 1
        trusts = self.trusts * self.hits
        trusts += 1
        np.minimum(trusts, TRUST - 1, out=trusts)
        trusts += numbers << 2
        self.slots[self.at] = trusts
        self.last, self.before = numbers, self.last


def _narrowed(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The blocks whose range is narrow.  A range across a multiple of 2^32 keeps its longer side only."""
    narrow = np.flatnonzero(size < NARROW)
    if len(narrow):
        start, wide = low[narrow], size[narrow]
        first = (~start & (NARROW - U(1))) + U(1)             # what lies before the next multiple
        crosses = first < wide
        later = crosses & (wide - first > first)
        low[narrow] = np.where(later, start + first, start)
        size[narrow] = np.where(later, wide - first, np.where(crosses, first, wide))
    return narrow


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, each id's number among them, and how often each occurs."""
    if ids.max() >= MOST_COUNTED:
        known, numbers, counts = np.unique(ids, return_inverse=True, return_counts=True)
        return known, numbers.astype(np.int32), counts
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    return known.astype(np.uint32), (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids], counts[known]


def encode(ids: np.ndarray) -> bytes:
    """The ids (unsigned 32 bits) as a header, their table, the blocks' sizes and checksums, and the blocks."""
    n = len(ids)
    if not n:
        return HEADER.pack(MARK, 0, LEAST_IDS, 0, 0)
    length = max(min(LEAST_IDS, n), -(-n // BLOCKS))
    blocks = -(-n // length)
    known, numbers, counts = _numbered(ids)
    table = _Table(known, counts)
    padded = np.zeros(length * blocks, np.int32)
    padded[:n] = numbers
    low, size = np.zeros(blocks, U), np.full(blocks, ~U(0))
    out, used = np.zeros((blocks, length + 2), np.uint32), np.zeros(blocks, np.int64)
    model = _Model(blocks, table)
    scale = U(model.scale)
    for row in np.ascontiguousarray(padded.reshape(blocks, length).T):
        model.predict()
        start, width = model.interval(row)
        size >>= scale
        low += size * start
        size *= width
        ready = _narrowed(low, size)
        out[ready, used[ready]] = low[ready] >> U(32)
        used[ready] += 1
        low[ready] <<= U(32)
        size[ready] <<= U(32)
        model.learn(row)
    for _ in range(2):
        out[np.arange(blocks), used] = low >> U(32)
        used += 1
        low <<= U(32)
    coded = [out[b, :used[b]].astype("<u4").tobytes() for b in range(blocks)]
    directory = np.array([[len(c), zlib.crc32(c)] for c in coded], "<u4").tobytes()
    packed = table.packed()
    return HEADER.pack(MARK, n, length, len(packed), zlib.crc32(packed)) + packed + directory + b"".join(coded)


def _blocks(data: bytes, at: int, blocks: int) -> np.ndarray:
    """The checked blocks, each padded to one width."""
    directory = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(-1, 2).tolist()
    at += 8 * blocks
    parts = []
    for b, (size, check) in enumerate(directory):
        parts.append(data[at:at + size])
        at += size
        if len(parts[-1]) != size or zlib.crc32(parts[-1]) != check:
            raise ValueError(f"block {b} is damaged")
    width = max(map(len, parts)) + 8
    return np.frombuffer(b"".join(part.ljust(width, b"\0") for part in parts), "<u4").reshape(blocks, -1)


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; ValueError if the table or a block is damaged."""
    mark, n, length, table_size, check = HEADER.unpack_from(data)
    if mark != MARK:
        raise ValueError("these are not coded ids")
    if not n:
        return np.zeros(0, np.uint32)
    packed = data[HEADER.size:HEADER.size + table_size]
    if zlib.crc32(packed) != check:
        raise ValueError("the table is damaged")
    table = _Table.unpacked(packed)
    blocks = -(-n // length)
    source = _blocks(data, HEADER.size + table_size, blocks)
    low, size = np.zeros(blocks, U), np.full(blocks, ~U(0))
    code = source[:, 0].astype(U) << U(32) | source[:, 1]
    used = np.full(blocks, 2)
    model = _Model(blocks, table)
    model.entry_at = np.repeat(np.arange(len(table.ids), dtype=np.int32), np.diff(table.upto))
    scale = U(model.scale)
    out = np.zeros((length, blocks), np.int32)
    for row in out:
        model.predict()
        size >>= scale
        row[:] = model.entry(np.minimum((code - low) // size, U((1 << model.scale) - 1)).view(np.int64))
        start, width = model.interval(row)
        low += size * start
        size *= width
        ready = _narrowed(low, size)
        code[ready] = code[ready] << U(32) | source[ready, used[ready]]
        used[ready] += 1
        low[ready] <<= U(32)
        size[ready] <<= U(32)
        model.learn(row)
    return table.ids[out.T.reshape(-1)[:n]]
