"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from tripgrid.llm.pieces import PieceCache

END_ID = 0
ID_BYTES = 4
# Never occurs in UTF-8, so it can stand between pieces.
_NO_BYTE = 0xFF
_PIECES_PER_CALL = 20_000


def _byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(256)
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


@functools.cache
def text_encoder(tokenizer_file: str) -> PieceCache:
    """An encoder for a byte-level BPE file of the ``tokenizers`` library, kept for the life of the worker.

    The strings of special tokens count as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    # The model alone codes a piece; what the whole tokenizer adds around it is not needed.
    tokenizer = Tokenizer(Tokenizer.from_file(tokenizer_file).model)
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    letters = np.array([*map(ord, _byte_letters())], "<u4")
    letters[_NO_BYTE] = ord(" ")
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [*map(len, vocabulary)]

    def encode(pieces: list[bytes]) -> pa.LargeBinaryArray:
        """Code many pieces in one call; the bytes that each id stands for show where a piece ends."""
        coded = [np.zeros(0, "<u4")]
        for at in range(0, len(pieces), _PIECES_PER_CALL):
            joined = bytes([_NO_BYTE]).join(pieces[at : at + _PIECES_PER_CALL])
            spelled = letters.take(np.frombuffer(joined, np.uint8)).tobytes().decode("utf-32-le")
            coded.append(np.array(tokenizer.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4"))
        ids, ends = np.concatenate(coded), np.cumsum([0, *map(len, pieces)])
        own = sizes.take(ids)
        if own.sum() != ends[-1]:
            raise ValueError("the tokenizer's vocabulary lacks some of the single bytes")
        bounds = ID_BYTES * np.cumsum(own).searchsorted(ends, "right")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    return PieceCache(encode)


def document_ids(texts: Iterable[str], tokenizer_file: str) -> Iterator[bytes]:
    """The ids of each text and the end id, as little-endian unsigned 32-bit integers."""
    end = END_ID.to_bytes(ID_BYTES, "little")
    return (ids + end for ids in text_encoder(tokenizer_file).encode_all(texts))
