"""Scoring documents by quality with two classifiers that teach each other.

One classifier sees a document's words, the other only what is known about the
page: its source, language, size and layout.  Both start from labelled
documents.  In every round each view looks at all unlabelled documents, labels
those that it is sure about, and the other view learns from them.  At the end both are
calibrated on labelled documents that neither has learnt from, and combined
into one probability.

Only the rows that weights are fitted to are a sample, with documented bounds;
every document is scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, keep, on_batches, row_tuples, ship

# About the most documents to fit a view to, with a label and labelled by the other view, and most words to tell them apart by.
LABELLED, UNLABELLED, VOCABULARY = 9_000, 3_000, 1_500
ROUNDS = 3
# A view passes a label on if it is at least this sure of it.
CONFIDENT = 0.98
KEEP_FROM = 0.4

_WORD = re.compile(r"\w+|[^\w\s]+")
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SOURCES, _LANGUAGES = 64, 16
_SHAPES = 9
_VIEWS = _SHAPES + _SOURCES + _LANGUAGES
_WORDS = pa.schema([("word", pa.string()), ("good", pa.bool_())])
_VIEW_FIELDS = [("words", pa.list_(pa.int32())), ("page", pa.list_(pa.float32()))]
_EXAMPLES = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("good", pa.bool_()), *_VIEW_FIELDS])
_JUDGED = pa.schema([("place", pa.int64()), ("by_words", pa.bool_()), ("by_page", pa.bool_()), *_VIEW_FIELDS])
# Places are spread evenly below this number by a hash, so that a bound on them draws a sample.
_PLACES = 1_000_000_000


def words_of(text: str) -> set[str]:
    """Distinct lower-case words and runs of signs."""
    return set(_WORD.findall(text.lower()))


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Source, language, size and layout of a document as numbers."""
    raw = text.encode()
    words, lines = text.split(), text.count("\n") + 1
    out = np.zeros(_VIEWS, np.float32)
    # A few letters say little about a page, so shares start from an even text of 40 bytes.
    shares = [(len(raw) - len(raw.translate(None, chars))) / (len(raw) + 40) for chars in (_UPPER, _DIGITS, _SIGNS)]
    out[:_SHAPES] = (
        1,
        np.log1p(len(raw)) / 10,
        np.log1p(len(raw) / lines) / 10,
        *(4 * share for share in shares),
        len(set(words)) / max(1, len(words)),
        len(raw) / max(1, len(words)) / 20,
        len(set(text.split("\n"))) / lines,
    )
    out[_SHAPES + zlib.crc32((source or "").encode()) % _SOURCES] = 1
    out[_SHAPES + _SOURCES + zlib.crc32((lang or "").encode()) % _LANGUAGES] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 150, shrink: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, by gradient steps scaled per feature."""
    w, seen = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(steps):
        gradient = x.T @ (_probability(x @ w) - y) / len(y) + shrink * w
        seen += gradient**2
        w -= 0.5 * gradient / np.sqrt(seen)
    return w


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class QualityModel:
    """Weights of both views and of their calibrated combination."""

    vocabulary: dict[str, int]
    word_weights: np.ndarray
    page_weights: np.ndarray
    word_scale: np.ndarray
    page_scale: np.ndarray
    combined: np.ndarray

    def scores(self, text: str, lang: str | None, source: str | None) -> tuple[float, float, float]:
        """Probability that a document is good: by its words, by its page, and by both."""
        at = [i for i in map(self.vocabulary.get, words_of(text)) if i is not None]
        margins = np.array([[self.word_weights[at].sum() + self.word_weights[-1], page_view(text, lang, source) @ self.page_weights]])
        return tuple(float(p[0]) for p in self.calibrated(margins))

    def calibrated(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one = np.ones(len(margins))
        by_words, by_page = (np.stack([margins[:, i], one], 1) @ s for i, s in enumerate((self.word_scale, self.page_scale)))
        return _probability(by_words), _probability(by_page), _probability(np.stack([by_words, by_page, one], 1) @ self.combined)


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of doc_id."""
    total = rows.count()
    return rows if total <= most else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / total))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train both views; ``labels`` has doc_id, quality and toxic (0 or 1).

    A document is good if its quality is 1 and it is not toxic.  Labels with a
    null or without their document are ignored.  None if good or bad examples
    are missing.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), good.alias("good")).dropna().dropDuplicates(["doc_id"])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_PLACES)).alias("place")
    pages = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), place, "text", "lang", "source").fillna({"text": ""})
    # At most about LABELLED short rows, so the broadcast is bounded.
    examples = pages.join(F.broadcast(_sampled(known, LABELLED)), "doc_id")
    vocabulary = _telling_words(examples.select("text", "good"))
    rows = _described(examples, vocabulary).toArrow()
    if len(set(rows["good"].to_pylist())) < 2:
        return None
    # Documents without an id have no label; their places keep them from meeting in one task.
    spread = F.when(F.col("doc_id").isNull(), F.col("place")).otherwise(0)
    described = _described(pages.withColumn("good", F.lit(None).cast("boolean")), vocabulary).withColumn("spread", spread)
    unlabelled = described.join(known.select("doc_id", F.lit(0).cast("bigint").alias("spread")), ["doc_id", "spread"], "left_anti")
    model = _co_train(vocabulary, rows, keep(unlabelled.select("place", "words", "page")))
    del rows
    pa.default_memory_pool().release_unused()  # else the driver keeps the room of the examples
    return model


def _described(examples: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Both views of documents with doc_id, place, text, lang, source and good."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch(
                _EXAMPLES,
                [
                    (doc_id, place, good, sorted(vocabulary[w] for w in words_of(text) & vocabulary.keys()), page_view(text, lang, source))
                    for doc_id, place, text, lang, source, good in row_tuples(batch)
                ],
            )

    return on_batches(examples.select("doc_id", "place", "text", "lang", "source", "good"), describe, _EXAMPLES)


def _telling_words(examples: DataFrame) -> dict[str, int]:
    """The words whose presence says most about the label, by the chi-squared statistic."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in row_tuples(batch):
                own = list(words_of(text))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.bool_())], schema=_WORDS)

    total = examples.agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b")).first()
    counts = on_batches(examples, distinct, _WORDS).groupBy("word").agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b"))
    seen, g, b = F.col("g") + F.col("b"), float(total.g), float(total.b)
    chi = (F.col("g") * b - F.col("b") * g) ** 2 / (seen * (g + b - seen + 1))
    top = counts.where(seen >= 3).orderBy(chi.desc(), "word").limit(VOCABULARY).select("word").collect()
    return {row.word: i for i, row in enumerate(top)}


def _matrices(rows: pa.Table | pa.RecordBatch, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Both views of described documents, one row each; the last column of the words is 1."""
    words = np.zeros((rows.num_rows, vocabulary + 1), np.float32)
    words[:, -1] = 1
    lengths = pc.list_value_length(rows["words"]).to_numpy()
    words[np.repeat(np.arange(rows.num_rows), lengths), pc.list_flatten(rows["words"]).to_numpy()] = 1
    return words, pc.list_flatten(rows["page"]).to_numpy().reshape(-1, _VIEWS)


def _with_one(margins: np.ndarray) -> np.ndarray:
    return np.stack([margins, np.ones(len(margins))], 1).astype(np.float32)


def _co_train(vocabulary: dict[str, int], rows: pa.Table, unlabelled: DataFrame) -> QualityModel:
    every = np.arange(rows.num_rows)
    held = every[::4] if len(every) >= 40 else every  # for calibration
    taught = np.setdiff1d(every, held) if len(every) >= 40 else every
    y = np.array(rows["good"].to_pylist(), np.float32)
    known, tests = (_matrices(rows.take(at), len(vocabulary)) for at in (taught, held))
    lessons = [(view[:0], y[:0]) for view in known]
    for last in [False] * ROUNDS + [True]:
        weights = [fit_logistic(np.concatenate([view, more]), np.concatenate([y[taught], goal])) for view, (more, goal) in zip(known, lessons, strict=True)]
        margins = [view @ w for view, w in zip(tests, weights, strict=True)]
        scales = [fit_logistic(_with_one(m), y[held]) for m in margins]
        if not last:
            lessons = _lessons(unlabelled, weights, scales)
    model = QualityModel(vocabulary, *weights, *scales, np.ones(3))
    both = [_with_one(m) @ s for m, s in zip(margins, scales, strict=True)]
    model.combined = fit_logistic(np.stack([*both, np.ones(len(held))], 1).astype(np.float32), y[held])
    return model


def _lessons(unlabelled: DataFrame, weights: list[np.ndarray], scales: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """What each view learns from the other: rows of its own matrix, and the labels that the other is sure of.

    Both views judge every unlabelled document; of those that one is sure
    about, the other gets about ``UNLABELLED`` at most.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, at = pc.list_value_length(batch["words"]).to_numpy(), pc.list_flatten(batch["words"]).to_numpy()
            by_words = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights[0][at], len(lengths)) + weights[0][-1]
            by_page = pc.list_flatten(batch["page"]).to_numpy().reshape(-1, _VIEWS) @ weights[1]
            chances = [_probability(_with_one(m) @ s) for m, s in zip((by_words, by_page), scales, strict=True)]
            labels = [pa.array(p > 0.5, mask=np.maximum(p, 1 - p) < CONFIDENT) for p in chances]
            yield pa.RecordBatch.from_arrays([batch["place"], *labels, batch["words"], batch["page"]], schema=_JUDGED)

    judged, names = on_batches(unlabelled, judge, _JUDGED), ("by_words", "by_page")
    sure = judged.agg(*(F.count(name).alias(name) for name in names)).first()
    drawn = [F.when(F.col("place") < int(_PLACES * min(1, UNLABELLED / max(1, sure[name]))), F.col(name)).alias(name) for name in names]
    rows = judged.select(*drawn, "words", "page").where("by_words is not null or by_page is not null").toArrow()
    out = []
    for view, other in enumerate(reversed(names)):
        own = rows.filter(pc.is_valid(rows[other]))
        out.append((_matrices(own, len(weights[0]) - 1)[view], np.array(own[other].to_pylist(), np.float32)))
    return out


def quality_scores(docs: DataFrame, model: QualityModel | None) -> Column:
    """A struct column (by_words, by_page, quality) for documents with text, lang and source; 1 throughout without a model."""
    ship(docs.sparkSession)

    @F.pandas_udf("by_words double, by_page double, quality double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        rows = [model.scores(*row) if model else (1.0, 1.0, 1.0) for row in zip(text, lang, source, strict=True)]
        return pd.DataFrame(rows, columns=["by_words", "by_page", "quality"], dtype="float64")

    return score(F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("lang").cast("string"), F.col("source").cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, by_words, by_page, quality, kept) for every document; a null text counts as empty."""
    scores = quality_scores(docs, learn_quality(docs, labels))
    return docs.select("doc_id", scores.alias("s")).select("doc_id", "s.*", (F.col("s.quality") >= KEEP_FROM).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, with all their columns."""
    return docs.where(quality_scores(docs, learn_quality(docs, labels))["quality"] >= KEEP_FROM)
