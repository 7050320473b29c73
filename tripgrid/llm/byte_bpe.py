"""Byte-level BPE encoding and decoding from a rank file.

A piece starts as single bytes.  Its neighbouring pairs lie in a segment tree
whose nodes hold the smallest (rank, position) below them, so the root names
the pair to merge next: the leftmost of the lowest rank.  A merge changes the
pairs of at most two live neighbours, and each change is one walk from leaf to
root.  A piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, on_batches, texts
from tripgrid.llm.pieces import PieceCache

_NO_PAIR = 1 << 62
_CODES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    shift = width.bit_length() - 1
    end = list(range(1, n + 1))  # of the part that starts here
    before = list(range(-1, n - 1))  # start of the part before
    get = ranks.get

    def pair(start: int) -> int:
        """(rank, position) of the part that starts here with the next one, as one number."""
        if end[start] < n and (rank := get(piece[start : end[end[start]]])) is not None:
            return rank << shift | start
        return _NO_PAIR

    tree = [_NO_PAIR] * (2 * width)
    for i in range(n - 1):
        tree[width + i] = pair(i)
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    while (least := tree[1]) != _NO_PAIR:
        start = least & (width - 1)
        gone = end[start]
        after = end[start] = end[gone]
        changed = [(gone, _NO_PAIR), (start, pair(start))]
        if after < n:
            before[after] = start
        if start:
            changed.append((before[start], pair(before[start])))
        for leaf, value in changed:
            node = leaf + width
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : end[at]]])
        at = end[at]
    return out


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        def encode(pieces: list[bytes]) -> pa.LargeBinaryArray:
            return pa.array((array("I", merge_piece(piece, ranks)).tobytes() for piece in pieces), pa.large_binary())

        self._cache = PieceCache(encode)
        self._tokens = {rank: token for token, rank in ranks.items()}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        return self._cache.encode_all(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def load(rank_file: str) -> ByteBpe:
    """The encoder of a rank file, kept for the life of the worker."""
    with open(rank_file, "rb") as lines:
        return ByteBpe(read_ranks(lines))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) per document; a null text counts as empty and has no ids.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` the bytes
    they decode to.  The rank file must be readable on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(rank_file)
        for batch in batches:
            coded = zip(batch.column(0).to_pylist(), codec.encode_all(batch.column(1).to_pylist()), strict=True)
            yield as_batch(_CODES, [(doc_id, len(ids) // 4, ids, codec.decode(ids)) for doc_id, ids in coded])

    return on_batches(texts(docs), encode, _CODES)


def code_digests(codes: DataFrame) -> DataFrame:
    """The encoded documents with SHA-256 digests in place of ids and bytes."""
    return codes.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
