"""Splitting text into the pieces that byte-level BPE encodes one by one.

Pieces never influence each other, so the ids of a piece can be remembered.
Natural text repeats its pieces so often that looking them up is several times
faster than encoding every text afresh.  Many texts are split at once: numpy
finds where pieces start, and Arrow looks for the different ones.
"""

from __future__ import annotations

import functools
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

# The split pattern published with the vocabulary: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@functools.cache
def _kinds() -> np.ndarray:
    """Which of the pattern's four kinds of characters each code point is."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), _OTHER, np.uint8)
    for kind, members in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(members, every):
            kinds[slice(*run.span())] = kind
    return kinds


def _piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each code point and the end, whether a match of the pattern starts there.

    The code points are those of many texts; ``first`` says where a text starts.
    """
    kinds, starts = _kinds().take(codes), first.copy()
    changes = kinds[1:] != kinds[:-1]
    starts[1:-1] |= changes
    # The last white space before something else leaves its run; a blank then joins what follows.
    last = np.flatnonzero(changes & (kinds[:-1] == _SPACE) & ~first[1:-1])
    starts[last] = True
    starts[last + 1] = codes[last] != ord(" ")
    # An apostrophe that starts a piece may start a contraction, which ends even within a word.
    apostrophes = np.flatnonzero(starts[:-1] & (codes == ord("'")))
    for ending in (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"):
        at = apostrophes
        for letter in ending:
            at = at[~first[at + 1]] + 1
            at = at[codes[at] == letter]
        starts[at + 1 - len(ending)] = False
        starts[at + 1] = True
    return starts


def split_texts(texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The pieces of all texts in order, in UTF-8, and how many stand before each text and before the end."""
    text = "".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    first = np.zeros(len(text) + 1, bool)
    first[bounds] = True
    edges = np.flatnonzero(_piece_starts(np.frombuffer(text.encode("utf-32-le"), "<u4"), first)) if text else np.zeros(1, np.int64)
    before, data = edges.searchsorted(bounds), text.encode()
    if len(data) > len(text):
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        edges = np.append(characters, len(data))[edges]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]), before


def _join(values: pa.LargeBinaryArray, bounds: np.ndarray | slice) -> list[bytes]:
    """The values between each two bounds, joined; with all bounds, every value by itself."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64)
    at = ends[bounds].tolist()
    joined = data.to_pybytes() if data else b""
    return [joined[start:end] for start, end in zip(at, at[1:])]


class PieceCache:
    """Encodes texts by looking their pieces up, after encoding those that are new.

    ``encode`` turns a list of pieces, in UTF-8, into their ids, as bytes.  Once
    it holds more than ``most`` pieces, only those of the next texts stay, so
    its memory is bounded and frequent pieces are kept; the ids are the
    same either way.
    """

    def __init__(self, encode: Callable[[list[bytes]], pa.LargeBinaryArray], most: int = 600_000):
        self._encode, self._most = encode, most
        self._restart([])
        self._ids = pa.array([], pa.large_binary())

    def _restart(self, pieces: list[bytes]) -> None:
        """Number these pieces from 0 on, and every later one when it is first looked up."""
        self._places: defaultdict[bytes, int] = defaultdict(None, zip(pieces, range(len(pieces))))
        self._places.default_factory = self._places.__len__

    def _look_up(self, pieces: list[bytes]) -> pa.LargeBinaryArray:
        """The ids of these different pieces, after encoding those that are new."""
        if len(self._places) > self._most:
            held = [piece for piece in pieces if piece in self._places]
            self._ids = self._ids.take(pa.array(map(self._places.__getitem__, held), pa.int64()))
            self._restart(held)
        places = np.fromiter(map(self._places.__getitem__, pieces), np.int64, len(pieces))
        new = np.flatnonzero(places >= len(self._ids)).tolist()
        self._ids = pa.concat_arrays([self._ids, self._encode([pieces[i] for i in new])])
        return self._ids.take(pa.array(places))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for group in _groups(texts):
            pieces, before = split_texts(group)
            pieces = pieces.dictionary_encode()
            ids = self._look_up(_join(pieces.dictionary, slice(None))).take(pieces.indices)
            yield from _join(ids, before)


def _groups(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in groups of about so many characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
