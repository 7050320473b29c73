"""Order-independent document fingerprints that can be updated and compared.

Every paragraph hashes to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors modulo 2**16.  The order of paragraphs therefore does
not matter, and a stored fingerprint takes in or gives up a paragraph without
the rest of the text: see :func:`with_paragraph` and :func:`without_paragraph`.

Such sums are equal or not, but say nothing of how alike two documents are.  A
sketch beside them does: the sum of vectors of +1 and -1 entries, one for each
run of four words.  The squared distance of two sketches estimates how many runs
the documents do not share.  A run that comes again in its document counts as a
run of its own, the second, third and so on, or one line that is repeated often
would outweigh all the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, keep, on_batches, row_tuples, texts

LANES = 512
RUN_WORDS = 4
_GROUP_CHARS = 500_000
_NEIGHBOURS = pa.schema(
    [
        ("part", pa.int64()),
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("text", pa.string()),
    ]
)
_RESULT = _NEIGHBOURS.names[2:-1]


def _runs(text: str) -> np.ndarray:
    """Hashes of the word runs in each of a text's paragraphs; of a paragraph with fewer words, all of them are one run."""
    out = []
    for paragraph in text.split("\n"):
        words = paragraph.split()
        out += [xxhash.xxh3_64_intdigest(" ".join(words[i : i + RUN_WORDS])) for i in range(max(len(words) - RUN_WORDS + 1, min(len(words), 1)))]
    hashes = np.array(out, np.uint64)
    order = np.argsort(hashes, kind="stable")
    ranked, places = hashes[order], np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(ranked)], places, 0))
    return ranked + (places - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """``LANES`` pseudo-random bits for every hash, one byte each."""
    steps = np.arange(1, LANES // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = hashes[:, None] + steps
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.unpackbits((z ^ (z >> np.uint64(31))).view(np.uint8), axis=1)


def sketches(documents: Sequence[str]) -> np.ndarray:
    """One row of ``LANES`` signed 16-bit sums per document, to be compared by :func:`likeness`."""
    runs = [_runs(text) for text in documents]
    out = np.zeros((len(runs), LANES), np.uint16)
    for row, hashes in enumerate(runs):
        for at in range(0, len(hashes), 255):  # as many as one byte can count
            part = hashes[at : at + 255]
            ones = _signs(part).sum(axis=0, dtype=np.uint8).astype(np.int64)
            out[row] += (2 * ones - len(part)).astype(np.uint16)
    return out.view(np.int16)


def _paragraph_vector(paragraph: str) -> np.ndarray:
    return np.frombuffer(hashlib.shake_128(paragraph.encode()).digest(2 * LANES), "<u2")


def fingerprint(text: str) -> bytes:
    """The sum of the vectors of a text's paragraphs, ``LANES`` little-endian unsigned 16-bit numbers; zero for an empty text."""
    total = np.zeros(LANES, "<u2")
    for paragraph in text.split("\n") if text else ():
        total += _paragraph_vector(paragraph)
    return total.tobytes()


def with_paragraph(stored: bytes, paragraph: str) -> bytes:
    """The fingerprint of a document after a paragraph was added anywhere in it."""
    return (np.frombuffer(stored, "<u2") + _paragraph_vector(paragraph)).tobytes()


def without_paragraph(stored: bytes, paragraph: str) -> bytes:
    """The fingerprint of a document after one of its paragraphs was removed."""
    return (np.frombuffer(stored, "<u2") - _paragraph_vector(paragraph)).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of word runs that documents have in common, from their sketches row by row; 1 for equal ones."""

    def squares(x: np.ndarray) -> np.ndarray:
        return (x.astype(np.float64) ** 2).sum(axis=-1)

    total = squares(a) + squares(b)
    return np.where(total > 0, np.clip(1 - squares(a - b) / np.maximum(total, 1), 0, 1), 1.0)


def _short_form(text: str) -> str:
    return hashlib.blake2b(fingerprint(text), digest_size=16).hexdigest()


_FINGERPRINT = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.binary()), ("sketch", pa.binary())])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, sketch), one row per document, to be stored, updated and compared; a null text counts as empty."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in row_tuples(batch):
                yield as_batch(_FINGERPRINT, [(doc_id, fingerprint(text), sketches([text])[0].astype("<i2").tobytes())])

    return on_batches(texts(docs), step, _FINGERPRINT)


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the start of the following text, or all it has."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _compare(rows: list[tuple[int, int, int | None, str, str]]) -> Iterator[tuple]:
    """Result rows for successive documents as (part, row, doc_id, text, following text)."""
    edited = [edited_text(text, following) for *_, text, following in rows]
    chain, changed = sketches([rows[0][3], *(r[4] for r in rows)]), sketches(edited)
    own, after = chain[:-1], chain[1:]
    near = zip(likeness(own, changed).tolist(), likeness(own, after).tolist(), strict=True)
    for (part, row, doc_id, text, _), other, (near_edited, near_next) in zip(rows, edited, near, strict=True):
        sha = hashlib.sha256(other.encode()).hexdigest()
        yield part, row, doc_id, len(text), sha, _short_form(text), _short_form(other), near_edited, near_next, None


def compare_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and its likeness to both that and the next document.

    The next document follows in descending doc_id (equal ids: by text; null
    ids last) and the first follows the last.  A null text counts as empty.
    Fingerprints are given in a short form, a digest of the sum.
    Documents are sorted by range, so a task sees each with its successor; only
    the last row of a range waits for the first of the next one, and these
    pairs, two per range, are compared afterwards.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, group, size, part, at = None, [], 0, 0, 0
        for batch in batches:
            for part, doc_id, text in row_tuples(batch):
                if waiting is None:
                    yield as_batch(_NEIGHBOURS, [(part, -1, doc_id, *[None] * 6, text)])
                else:
                    group.append((part, at, *waiting, text))
                    size += len(text)
                    at += 1
                waiting = (doc_id, text)
                if size > _GROUP_CHARS:
                    yield as_batch(_NEIGHBOURS, list(_compare(group)))
                    group, size = [], 0
        if group:
            yield as_batch(_NEIGHBOURS, list(_compare(group)))
        if waiting:
            yield as_batch(_NEIGHBOURS, [(part, at, waiting[0], *[None] * 6, waiting[1])])

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text")]
    ranges = texts(docs).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    rows = keep(on_batches(ranges.select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text"), compare, _NEIGHBOURS))
    return rows.where("text is null").select(*_RESULT).unionByName(_across_ranges(rows.where("text is not null")))


def _across_ranges(ends: DataFrame) -> DataFrame:
    """Compare the last document of each range with the first of the next; ``ends`` has two rows per range."""
    ranges = [r.part for r in ends.where("row = -1").select("part").orderBy("part").collect()]
    following = dict(zip(ranges, ranges[1:] + ranges[:1], strict=True))
    pairs = ends.sparkSession.createDataFrame(list(following.items()), "part bigint, next_part bigint")
    first = ends.where("row = -1").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    last = ends.where("row >= 0").select("part", "row", "doc_id", "text")
    rows = last.join(pairs, "part").join(first, "next_part").select("part", "row", "doc_id", "text", "following")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in row_tuples(batch):
                yield as_batch(_NEIGHBOURS, list(_compare([row])))

    return on_batches(rows, compare, _NEIGHBOURS).select(*_RESULT)
