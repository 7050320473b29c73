"""Adaptive arithmetic coding of token ids in independent blocks.

A block's ids are coded one after the other with mixed probabilities of three
orders.  Order 2 and order 1 each name the id that last followed the same two
ids or the same id in the block, and order 0 knows how often each id occurs in
all blocks.  For every id their probabilities are added up, weighted by how
often each order was right so far in the block, and a range coder turns the sum
into bits.

The frequencies of ids stand once before all blocks.  Apart from them every
block starts with an empty model and has its own checksum, so blocks can be read
and checked one by one.  That also lets numpy code many blocks in step, one id
of each at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
# An id completes one word at most; two more follow at the end.
_MOST_WORDS = BLOCK_IDS + 4
_U = np.uint64
_WORD, _LOW_WORD = _U(32), _U(0xFFFFFFFF)
_HEAD = struct.Struct("<4sIII")
_MAGIC = b"TGR3"
_CONTEXTS = 1 << 10
_GUESSING_ORDERS = (2, 1)
# Those of the guessing orders that have a weight; order 0 always has one.
_MIXED_ORDERS = _GUESSING_ORDERS
# Ids from here on are numbered by rank, so that tables of all ids stay small.
_MOST_PLAIN_IDS = 1 << 20
# The weight of order 0 is a whole number of 256ths.
_WEIGHT_BITS = 8
# Weights follow the hits after so many ids.
_STEPS_PER_WEIGHT = 16


class _Frequencies:
    """Order 0: the share of each symbol in ``1 << bits`` slots, in order of the symbols."""

    def __init__(self, counts: np.ndarray):
        different = int(np.count_nonzero(counts))
        self.bits = max(min(different.bit_length() + 4, 20), different.bit_length() + 1)
        slots, self.symbols = 1 << self.bits, len(counts)
        own = np.where(counts > 0, 1 + counts * (slots - different) // max(int(counts.sum()), 1), 0)
        own[own.argmax()] += slots - own.sum()
        # Two symbols that never occur stand for "nothing has followed yet".
        self.own = np.concatenate([own, [0, 0]])
        self.before = np.cumsum(self.own) - self.own
        self.symbol_at = np.append(np.repeat(np.arange(len(own), dtype=np.uint32), own), np.uint32(0))


class _Coder:
    """Range coder states of many blocks; writes words when encoding and reads them when decoding."""

    def __init__(self, lanes: int, total_bits: int, words: np.ndarray | None = None):
        self.low, self.range = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
        self.at = np.zeros(lanes, np.int64)
        self.total_bits, self.least_range = _U(total_bits), _U(1 << max(24, total_bits))
        self.words = np.zeros((lanes, _MOST_WORDS), np.uint32) if words is None else words
        self.decoding = words is not None
        if self.decoding:
            self.code = words[:, 0].astype(_U) << _WORD | words[:, 1]
            self.at += 2

    def value(self, lanes: int) -> np.ndarray:
        """Where the next symbol of the first lanes lies between 0 and the total."""
        unit = self.range[:lanes] >> self.total_bits
        value = (self.code[:lanes] - self.low[:lanes]) // unit
        return np.minimum(value, (_U(1) << self.total_bits) - _U(1)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Code one symbol in each of the first lanes, given its part of the total."""
        low, width = self.low[: len(start)], self.range[: len(start)]
        width >>= self.total_bits
        low += width * start.view(_U)
        width *= size.view(_U)
        # Whether even the end has the same upper word; so a width that is shifted stays below 64 bits.
        same = (low ^ (low + width)) <= _LOW_WORD
        tight = (width < self.least_range) & ~same
        if tight.any():  # cut the range where the upper word would change
            width[tight] = (_LOW_WORD - (low[tight] & _LOW_WORD)) + _U(1)
            same[tight] = True
        full = np.flatnonzero(same)
        if len(full):
            at = self.at[full]
            if self.decoding:
                self.code[full] = self.code[full] << _WORD | self.words[full, at]
            else:
                self.words[full, at] = low[full] >> _WORD
            self.at[full] = at + 1
            low[full] <<= _WORD
            width[full] <<= _WORD

    def finish(self) -> list[bytes]:
        rows = np.arange(len(self.at))
        self.words[rows, self.at] = self.low >> _WORD
        self.words[rows, self.at + 1] = self.low & _LOW_WORD
        return [own[: n + 2].astype("<u4").tobytes() for own, n in zip(self.words, self.at, strict=True)]


class _Model:
    """What each block has taught so far; tables hold the rows of all blocks one after the other."""

    def __init__(self, lanes: int, frequencies: _Frequencies):
        self.frequencies = frequencies
        self.lanes = np.arange(lanes)
        # As few bytes per symbol as will do, so that more of the tables stays in the processor's cache.
        kind = np.min_scalar_type(frequencies.symbols + len(_GUESSING_ORDERS))
        self.follows = [np.full(lanes * _CONTEXTS, frequencies.symbols + i, kind) for i in range(len(_GUESSING_ORDERS))]
        # How often order 2, order 1 and only order 0 were right: without a guess of order 2, with one, and with both alike.
        self.hits = np.tile(np.array([1.0, 1.0, 8.0]), (lanes * 3, 1))
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.steps = 0

    def _weigh(self) -> None:
        """Share the total out among the orders in proportion to their hits, in whole numbers."""
        second, first = (self.hits[:, i] * (order in _MIXED_ORDERS) for i, order in enumerate(_GUESSING_ORDERS))
        guessed, most = second + first, 1 << _WEIGHT_BITS
        plain = np.clip(np.rint(most * self.hits[:, 2] / (guessed + self.hits[:, 2])), 1, most)
        rest = (most - plain) * (1 << self.frequencies.bits)
        own = np.floor(rest * second / np.maximum(guessed, 1))
        self.weights = [w.astype(np.int64) for w in (plain, own, rest - own)]

    def code(self, coder: _Coder, lanes: int, symbols: np.ndarray | None) -> np.ndarray:
        """Code the next symbol of each of the first lanes; returns the symbols."""
        if self.steps % _STEPS_PER_WEIGHT == 0:
            self._weigh()
        self.steps += 1
        before, last, own, slots_before = self.before[:lanes], self.last[:lanes], self.frequencies.own, self.frequencies.before
        key, base = last * 40503, self.lanes[:lanes] * _CONTEXTS
        places = [base + (k & (_CONTEXTS - 1)) for k in (key ^ before * 30011, key >> 4)]
        second, first = (follows.take(at).astype(np.int64) for follows, at in zip(self.follows, places, strict=True))
        row = 3 * self.lanes[:lanes] + (second < self.frequencies.symbols) + (second == first)
        plain, second_weight, first_weight = (w.take(row) for w in self.weights)

        # A guess's weight comes before the slots that order 0 gives to the same symbol.
        if symbols is None:
            value = coder.value(lanes)
            start = plain * slots_before.take(second) + first_weight * (first < second)
            value = value - np.minimum(np.maximum(value - start, 0), second_weight)
            start = plain * slots_before.take(first)
            value -= np.minimum(np.maximum(value - start, 0), first_weight)
            symbols = self.frequencies.symbol_at.take((value / plain).astype(np.int64)).astype(np.int64)
        second_right, first_right = second == symbols, first == symbols
        start = plain * slots_before.take(symbols) + second_weight * (second < symbols) + first_weight * (first < symbols)
        coder.narrow(start, plain * own.take(symbols) + second_weight * second_right + first_weight * first_right)

        right = (np.uint8(2) - first_right.view(np.uint8)) * (~second_right).view(np.uint8)
        self.hits.reshape(-1)[3 * row + right] += 6
        for follows, at in zip(self.follows, places, strict=True):
            follows[at] = symbols
        before[:], last[:] = last, symbols
        return symbols


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids; the result holds all that ``decode_ids`` needs."""
    ids = np.ascontiguousarray(ids, "<u4")
    names, symbols = np.zeros(0, "<u4"), ids
    if ids.max(initial=0) >= _MOST_PLAIN_IDS:
        names, symbols = np.unique(ids, return_inverse=True)
    counts = np.bincount(symbols, minlength=1)
    table = zlib.compress(names.tobytes() + counts.astype("<u4").tobytes())
    blocks, frequencies = -(-len(ids) // BLOCK_IDS), _Frequencies(counts)
    coder, model = _Coder(blocks, frequencies.bits + _WEIGHT_BITS), _Model(blocks, frequencies)
    for at in range(min(BLOCK_IDS, len(ids))):
        own = symbols[at::BLOCK_IDS].astype(np.int64)
        model.code(coder, len(own), own)
    data = coder.finish()
    checks = [(len(x), zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].tobytes())) for i, x in enumerate(data)]
    return _HEAD.pack(_MAGIC, len(ids), len(names), len(table)) + table + np.array(checks, "<u4").tobytes() + b"".join(data)


def decode_ids(data: bytes) -> np.ndarray:
    """The ids coded by ``encode_ids``; raises ValueError if a block's checksum does not match."""
    magic, n, named, table_size = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block file of token ids")
    at = _HEAD.size + table_size
    try:
        table = np.frombuffer(zlib.decompress(data[_HEAD.size : at]), "<u4")
    except zlib.error as error:
        raise ValueError("the frequencies are damaged") from error
    names, frequencies = table[:named], _Frequencies(table[named:].astype(np.int64))
    blocks = -(-n // BLOCK_IDS)
    sizes, checks = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(-1, 2).T
    words = np.zeros((blocks, _MOST_WORDS), np.uint32)
    at += 8 * blocks
    for block, size in enumerate(sizes.tolist()):
        words[block, : size // 4] = np.frombuffer(data, "<u4", size // 4, at)
        at += size
    out = np.zeros(n, "<u4")
    if blocks:
        coder, model = _Coder(blocks, frequencies.bits + _WEIGHT_BITS, words), _Model(blocks, frequencies)
        for at in range(min(BLOCK_IDS, n)):
            own = out[at::BLOCK_IDS]
            own[:] = model.code(coder, len(own), None)
    out = names[out] if named else out
    for block, check in enumerate(checks.tolist()):
        if zlib.crc32(out[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].tobytes()) != check:
            raise ValueError(f"block {block} is damaged")
    return out
